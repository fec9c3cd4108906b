"""Exact stratified hold-out and balanced class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.operators.ranking import global_rank


def seeded_hash(key: str, seed: int):
    """Reproducible pseudo-random order of keys: md5 of seed and key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_holdout(df: DataFrame, label: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Add ``is_holdout`` (int): exactly round-half-up(fraction * n_c) rows of each class c.

    Only the (key, label) pairs are ordered, by (label, seeded hash of the key,
    key) with a scalable global rank; a key is held out when its position inside
    its class is within the class quota, and the flag is joined back to the rows.
    Keys must be unique.
    """
    keys = df.select(key, label)
    ranked = global_rank(keys, [F.col(label).asc(), seeded_hash(key, seed).asc(), F.col(key).asc()], "_pos")
    sizes = keys.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # One row per class: cumulative offsets of earlier classes.
    sizes = sizes.select(
        label, "_n",
        F.coalesce(F.sum("_n").over(Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    quota = F.floor((F.col("_n") * F.lit(round(fraction * 1_000_000)) + F.lit(500_000)) / F.lit(1_000_000))
    flags = ranked.join(F.broadcast(sizes), label).select(
        key, F.when(F.col("_pos") - F.col("_before") <= quota, 1).otherwise(0).cast("int").alias("is_holdout")
    )
    return df.join(flags, key)


def with_balanced_weights(df: DataFrame, label: str, weight: str = "class_weight") -> DataFrame:
    """Weight = rows / (classes * rows of the class), the usual balanced weighting."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy()  # over the class-count table: one row per class
    w = sizes.select(
        label, (F.sum("_n").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_n"))).alias(weight)
    )
    return df.join(F.broadcast(w), label)
