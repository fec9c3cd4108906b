"""Pick one row per key by a preference order, as a partial aggregation.

``max(struct(order..., payload...))`` is combined map-side like any other
aggregate, so a key with a huge number of rows never has to be sorted or
gathered in one task (unlike a ``row_number`` window per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_max(df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the payload of the row whose ``order`` tuple is greatest.

    ``order`` entries are compared left to right, each ascending; negate or
    invert a column to prefer its smaller values.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
