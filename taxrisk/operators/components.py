"""Groups of connected nodes, found with joins alone."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.operators.materialize import Workspace


def connected_groups(ties: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its group) for every node in ``ties`` (a, b); chains of any length count.

    Every turn hangs the neighbours of a node, first the larger ones and then the smaller ones, on the smallest node
    it knows. The number of turns grows with the logarithm of the longest chain. Each turn is written and read back,
    so a lost executor repeats one turn at most. A node with very many ties is combined before each shuffle.
    """
    space, label = Workspace(ties.sparkSession), f"groups/{uuid.uuid4().hex}"
    edges = space.write(ties.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{label}/0")
    before, turn = None, 0
    while True:
        turn += 1
        # Larger neighbours move to the smallest known node, the node itself included.
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        ends = edges.select(F.col("a").alias("high"), F.col("b").alias("mid"))
        lifted = ends.join(smallest.withColumnRenamed("a", "mid"), "mid", "left")
        lifted = lifted.select(F.col("high").alias("a"), F.coalesce("low", "mid").alias("b")).distinct()
        # Then a node's smaller neighbours, and the node, move to the smallest of them.
        smallest = lifted.groupBy("a").agg(F.min("b").alias("low"))
        hung = lifted.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = space.write(hung.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct(), f"{label}/{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = now
