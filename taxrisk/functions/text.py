"""Brazilian display formats for exported reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _swap_separators(c: Column) -> Column:
    # format_number writes 1,234.56; the Brazilian form is 1.234,56.
    return F.translate(c, ",.", ".,")


def brl_money(value: Column | str, scaled: bool = True) -> Column:
    """Money as ``1.234,56``; from a million on, ``2,50 mi`` and ``1,20 bi`` when scaled. NULL is ``0,00``."""
    v = F.coalesce(_col(value).cast("double"), F.lit(0.0))
    plain = _swap_separators(F.format_number(v, 2))
    if not scaled:
        return plain
    mi = F.concat(_swap_separators(F.format_number(v / F.lit(1e6), 2)), F.lit(" mi"))
    bi = F.concat(_swap_separators(F.format_number(v / F.lit(1e9), 2)), F.lit(" bi"))
    return F.when(v >= 1e9, bi).when(v >= 1e6, mi).otherwise(plain)


def brl_percent(value: Column | str, places: int = 1) -> Column:
    """Percent as ``12,3%``; NULL is ``0,0%``."""
    v = F.coalesce(_col(value).cast("double"), F.lit(0.0))
    return F.concat(_swap_separators(F.format_number(v, places)), F.lit("%"))


def truncated_text(value: Column | str, width: int) -> Column:
    """Text cut to ``width`` characters; NULL is ``N/A``."""
    return F.coalesce(F.substring(_col(value), 1, width), F.lit("N/A"))


def count_with_share(count: Column | str, share: Column | str) -> Column:
    """``n (p%)`` label used in KPI lines."""
    return F.concat(_col(count).cast("string"), F.lit(" ("), brl_percent(share), F.lit(")"))
