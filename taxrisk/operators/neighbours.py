"""Exact nearest neighbours of many points among many others."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.operators.materialize import Workspace
from taxrisk.operators.ranking import top_n_per_group

_CELLS = 2000  # most cells that the points are dealt into; their corners are sent to every task
_BLOCK = 500  # points, or askers, that are compared at a time


def _blocks(points: DataFrame) -> DataFrame:
    """The points (id, v) of each cell, packed into blocks of about ``_BLOCK``."""
    sizes = points.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"))
    packed = points.join(F.broadcast(sizes), "cell").groupBy("cell", F.pmod(F.xxhash64("v", "id"), "blocks").alias("block"))
    return packed.agg(F.collect_list(F.struct("id", "v")).alias("rows")).select(
        "cell", F.col("rows.id").alias("p_id"), F.flatten("rows.v").alias("p_v")
    )


def nearest(askers: DataFrame, points: DataFrame, n: int) -> DataFrame:
    """For each vector ``v`` of ``askers``, ``near``: its n nearest ``points`` (id, v) as an array of (distance, id).

    Equal askers are answered once, and of equal points n are kept, so a vector that a third of all rows share costs
    no more than another. The points are dealt into cells around some of them. An asker first looks into the cells
    around it. The n-th distance found there then tells which other cells can hold nearer points: those whose
    bounding box is nearer than that. Nothing else is left out, so the answer is exact. Vectors hold no NULL or NaN.
    """
    space, label = Workspace(points.sparkSession), f"nearest/{uuid.uuid4().hex}"
    points = space.write(top_n_per_group(points.select("id", "v"), ["v"], [F.col("id")], n, "place").drop("place"), f"{label}/points")
    different = points.select("v").distinct()
    cells = min(_CELLS, int(different.count() ** 0.5) + 1)
    centres = np.array([row.v for row in different.orderBy(F.xxhash64("v"), "v").limit(cells).collect()])
    if not len(centres):
        return askers.select("v", F.array().cast("array<struct<distance:double,id:string>>").alias("near")).distinct()
    width = centres.shape[1]

    # The functions that run in tasks are made here, so that executors need no copy of this package.
    def to_centres(vectors):
        for start in range(0, len(vectors), 1000):
            some = np.stack(vectors[start:start + 1000])
            yield some, (some**2).sum(1)[:, None] - 2 * some @ centres.T + (centres**2).sum(1)

    @F.pandas_udf("int")
    def own_cell(v: pd.Series) -> pd.Series:
        return pd.Series([c for _, far in to_centres(v.to_numpy()) for c in far.argmin(1)], dtype="int32")

    points = space.write(points.withColumn("cell", own_cell("v")), f"{label}/cells")
    corners = [F.min(F.col("v")[i]).alias(f"low{i}") for i in range(width)] + [F.max(F.col("v")[i]).alias(f"high{i}") for i in range(width)]
    boxes = np.array([list(map(float, row)) for row in points.groupBy("cell").agg(F.count(F.lit(1)), *corners).collect()])
    number, size = boxes[:, 0].astype(int), np.zeros(len(centres))
    low, high = np.full((len(centres), width), np.inf), np.full((len(centres), width), np.inf)
    size[number], low[number], high[number] = boxes[:, 1], boxes[:, 2:2 + width], boxes[:, 2 + width:]

    @F.pandas_udf("array<int>")
    def cells_around(v: pd.Series) -> pd.Series:
        """The cells with the nearest centres that hold n points together."""
        found = []
        for _, far in to_centres(v.to_numpy()):
            order = far.argsort(1)
            enough = (size[order].cumsum(1) < n).sum(1) + 1
            found += [cells[:count] for cells, count in zip(order, enough)]
        return pd.Series(found)

    @F.pandas_udf("array<int>")
    def cells_within(v: pd.Series, reach: pd.Series) -> pd.Series:
        """The cells whose box begins nearer than ``reach``."""
        found = []
        for start in range(0, len(v), 200):
            some = np.stack(v.to_numpy()[start:start + 200])[:, None]
            gap = np.maximum(np.maximum(low - some, some - high), 0)
            gap = np.where(size > 0, np.sqrt((np.where(np.isfinite(gap), gap, 0) ** 2).sum(2)), np.inf)
            found += [np.flatnonzero(row) for row in gap < reach.to_numpy()[start:start + 200, None]]
        return pd.Series(found)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The points of a block that are within reach of each asker, n at most; askers without any are left out."""
        for batch in batches:
            for a, reach, ids, p in zip(batch["a_v"], batch["a_reach"], batch["p_id"], batch["p_v"]):
                a, p, ids = np.reshape(a, (-1, width)), np.reshape(p, (-1, width)), np.asarray(ids)
                for start in range(0, len(a), block):
                    some, limit = a[start:start + block], reach[start:start + block]
                    far = np.sqrt(sum((some[:, i, None] - p[:, i]) ** 2 for i in range(width)))
                    hit = far.min(1) < limit
                    if not hit.any():
                        continue
                    some, far, limit = some[hit], far[hit], limit[hit]
                    first = far.argsort(1)[:, :n]
                    far = np.take_along_axis(far, first, 1)
                    count = (far < limit[:, None]).sum(1)
                    yield pd.DataFrame({"v": list(some), "distance": [x[:k] for x, k in zip(far, count)], "id": [ids[x[:k]] for x, k in zip(first, count)]})

    packed, block = space.write(_blocks(points), f"{label}/blocks"), _BLOCK

    def look(asked: DataFrame, name: str) -> DataFrame:
        """What askers (v, reach) find in their ``cells``.

        An asker is sent once to each of its cells, and the points of a cell once to every few thousand askers there.
        """
        rows = asked.select("v", "reach", F.explode("cells").alias("cell"))
        parts = rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / (4 * _BLOCK)).alias("parts"))
        parts = F.broadcast(space.write(parts, f"{label}/{name}-parts"))  # a row per cell
        there = rows.join(parts, "cell").groupBy("cell", F.pmod(F.xxhash64("v"), "parts").alias("part"))
        there = there.agg(F.collect_list(F.struct("v", "reach")).alias("rows")).select(
            "cell", "part", F.flatten("rows.v").alias("a_v"), F.col("rows.reach").alias("a_reach"))
        dealt = packed.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        pairs = there.join(dealt, ["cell", "part"]).select("a_v", "a_reach", "p_id", "p_v")
        found = pairs.mapInPandas(compare, "v array<double>, distance array<double>, id array<string>")
        return found.select("v", F.arrays_zip("distance", "id").alias("near"))

    def best(found: DataFrame) -> DataFrame:
        return found.groupBy("v").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, n).alias("near"))

    asked = askers.select("v").distinct().select("v", F.lit(float("inf")).alias("reach"), cells_around("v").alias("cells"))
    asked = space.write(asked, f"{label}/asked")
    first = space.write(best(look(asked, "first")), f"{label}/first")
    reach = F.when(F.size("near") == n, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
    more = first.select("v", reach.alias("reach")).join(asked.select("v", "cells"), "v")
    more = more.select("v", "reach", F.array_except(cells_within("v", "reach"), "cells").alias("cells")).where(F.size("cells") > 0)
    return best(first.unionByName(look(space.write(more, f"{label}/more"), "more")))
