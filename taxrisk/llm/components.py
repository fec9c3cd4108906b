"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.steps import Steps


def connected_components(steps: Steps, links: DataFrame, label: str) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node in ``links`` (a, b).

    Large and small stars alternate until every node hangs on the smallest of its component. Each round only
    groups and joins links, so a node with very many links is combined before the shuffle.
    """
    links = steps.save(links.where("a <> b").distinct(), f"{label}-0")
    state, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        turn += 1
        new = steps.save(small.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), f"{label}-{turn}")
        now = new.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        steps.drop(f"{label}-{turn - 1}")
        links = new
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
