"""Arithmetic helpers with the business rounding and division rules.

Rates and means are computed in decimal arithmetic and rounded half up, so a
value such as 12.345 becomes 12.35 regardless of its binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_decimal(c: Column | str, scale: int = 2, precision: int = 20) -> Column:
    return _col(c).cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half up to ``places`` and return a double."""
    return F.round(_col(c), places).cast("double")


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """100 * part / whole rounded half up; NULL when whole is 0 or NULL."""
    num = _col(part).cast("decimal(20,0)") * F.lit(100)
    den = _col(whole).cast("decimal(20,0)")
    return F.round(F.try_divide(num, F.when(den != 0, den)), places).cast("double")


def mean_2dp(c: Column | str, places: int = 2) -> Column:
    """Mean of a value kept at two decimals, rounded half up; an aggregate."""
    return F.round(F.avg(_col(c).cast("decimal(20,2)")), places).cast("double")


def mean_exact(c: Column | str, places: int = 2, scale: int = 6) -> Column:
    """Mean of a numeric column in decimal arithmetic, rounded half up; an aggregate."""
    return F.round(F.avg(_col(c).cast(f"decimal(28,{scale})")), places).cast("double")


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b where a zero divisor is replaced by 1, so the result is a itself."""
    bb = _col(b).cast("double")
    return _col(a).cast("double") / F.when(bb == 0, F.lit(1.0)).otherwise(bb)


def flag(cond: Column) -> Column:
    """Boolean condition as int 0/1, with NULL as 0."""
    return F.when(cond, 1).otherwise(0).cast("int")


def clip(c: Column | str, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_col(c), F.lit(lo)), F.lit(hi))


def finite_or_zero(c: Column | str) -> Column:
    """NULL, NaN and infinite values become 0.0.

    One comparison covers all three: it is NULL for NULL and false for NaN
    (NaN sorts above every number) and for infinities.
    """
    x = _col(c).cast("double")
    return F.when(F.abs(x) < F.lit(float("inf")), x).otherwise(F.lit(0.0))


def null_if_nan(c: Column | str) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)
