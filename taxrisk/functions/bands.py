"""Labels from numeric cut-offs, and the business order of labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_at_least(value: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """First label whose cut-off the value reaches (value >= cut), else the last label.

    ``labels`` has one more entry than ``cuts``; cuts are in descending order.
    A NULL value gets the last label.
    """
    v = _col(value)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v >= F.lit(cut), F.lit(label)) if expr is None else expr.when(v >= F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_above(value: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Like band_at_least but each band needs value > cut (closed on the right)."""
    v = _col(value)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v > F.lit(cut), F.lit(label)) if expr is None else expr.when(v > F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def band_up_to(value: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """First label whose upper edge the value does not exceed (value <= cut), else the last.

    Cuts are ascending. NULL stays NULL.
    """
    v = _col(value)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(v <= F.lit(cut), F.lit(label)) if expr is None else expr.when(v <= F.lit(cut), F.lit(label))
    return F.when(v.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def ordinal(label: Column | str, order: Sequence[str]) -> Column:
    """Position 1..n of a label in the business order; unknown labels get NULL."""
    c = _col(label)
    expr = None
    for i, name in enumerate(order, start=1):
        expr = F.when(c == F.lit(name), F.lit(i)) if expr is None else expr.when(c == F.lit(name), F.lit(i))
    return expr.cast("int")
