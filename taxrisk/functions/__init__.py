"""Column expressions: key cleaning, rounding and ratios, bands, display formats."""

from taxrisk.functions.bands import band_above, band_at_least, band_up_to, ordinal
from taxrisk.functions.keys import activity_code, activity_prefix, format_tax_id, normalize_tax_id
from taxrisk.functions.numeric import (
    clip,
    finite_or_zero,
    flag,
    mean_2dp,
    mean_exact,
    null_if_nan,
    pct,
    ratio,
    round_half_up,
)
from taxrisk.functions.text import brl_money, brl_percent, count_with_share, truncated_text

__all__ = [
    "activity_code", "activity_prefix", "band_above", "band_at_least", "band_up_to", "brl_money", "brl_percent",
    "clip", "count_with_share", "finite_or_zero", "flag", "format_tax_id", "mean_2dp", "mean_exact",
    "normalize_tax_id", "null_if_nan", "ordinal", "pct", "ratio", "round_half_up", "truncated_text",
]
