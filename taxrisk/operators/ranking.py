"""Ranks and top-n selections that never funnel a whole table into one task.

``global_rank`` numbers every row 1..N in a strict order. An unpartitioned
``row_number()`` window would move the table to a single partition; instead the
rows are range-partitioned on the sort key (order-preserving buckets, sized by
sampling), sorted within each bucket, numbered locally, and shifted by the row
count of all earlier buckets. Only the per-bucket counts (one row per
partition) are gathered and broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.operators.materialize import Workspace, checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33.


def global_rank(df: DataFrame, order: Sequence[Column], name: str, write_numbering: bool | None = None) -> DataFrame:
    """Add column ``name`` (bigint) numbering rows 1..N by ``order``.

    ``order`` must be a total order (end it with a unique key) so the numbering
    is deterministic. Rows keep all their columns; the output is not sorted.
    ``write_numbering`` chooses how both reads of the numbered rows are made to
    agree (see ``_numbered_partitions``); by default the numbering is written
    when the session has a checkpoint folder.
    """
    order = list(order)
    if write_numbering is None:
        write_numbering = checkpoint_root(df.sparkSession) is not None
    parts = _numbered_partitions(df, order, write_numbering)
    counts = parts.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"))
    # One row per partition: a window over it is tiny whatever the table size.
    offsets = counts.select(
        "_rk_part",
        F.coalesce(
            F.sum("_rk_n").over(Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_rk_offset"),
    )
    ranked = parts.join(F.broadcast(offsets), "_rk_part").withColumn(
        name,
        (F.col("_rk_offset") + F.col("_rk_id") - F.shiftleft(F.col("_rk_part"), _PARTITION_SHIFT) + 1).cast("long"),
    )
    return ranked.drop("_rk_id", "_rk_part", "_rk_offset")


def _numbered_partitions(df: DataFrame, order: list[Column], write_numbering: bool) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, with a partition-local id, read identically by every consumer.

    The rows are read twice (for the numbering and for the per-partition
    counts). With a checkpoint folder they are written there once, with the id
    (which carries the partition index), so both reads see the same numbering.
    Without one, each input partition is sorted first so that the range bounds
    sampled by each read are the same; the id column placed after that sort
    keeps the optimizer from dropping it.
    """
    if write_numbering:
        parts = df.repartitionByRange(*order).sortWithinPartitions(*order)
        parts = parts.withColumn("_rk_id", F.monotonically_increasing_id())
        parts = Workspace(df.sparkSession).write(parts, f"ranks/{uuid.uuid4().hex}")
    else:
        pinned = df.sortWithinPartitions(*order).withColumn("_rk_pin", F.monotonically_increasing_id())
        parts = pinned.repartitionByRange(*order).sortWithinPartitions(*order).drop("_rk_pin")
        parts = parts.withColumn("_rk_id", F.monotonically_increasing_id())
    return parts.withColumn("_rk_part", F.shiftright("_rk_id", _PARTITION_SHIFT))


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in column ``name`` (int).

    Plans as a per-partition top-n followed by a merge of at most n rows per
    partition, so it is cheap on any input size.
    """
    order = list(order)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n (int).

    A rank filter on ``row_number`` plans as a WindowGroupLimit, which keeps at
    most n rows per group in every partition before the shuffle, so a hot group
    does not move all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
