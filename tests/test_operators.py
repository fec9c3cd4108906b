"""Distributed operators against brute-force Python results."""

from __future__ import annotations

import math
import random

import pytest

from pyspark.sql import functions as F

from taxrisk.operators.choose import pick_max
from taxrisk.operators.ranking import global_rank, top_n_per_group
from taxrisk.operators.split import stratified_holdout, with_balanced_weights
from taxrisk.operators.stats import discrete_percentile, equal_width_histogram, interpolated_percentiles_by_rank


@pytest.mark.parametrize("write_numbering", [True, False])
def test_global_rank_is_exact_with_ties_and_many_partitions(spark, write_numbering):
    rnd = random.Random(7)
    rows = [(i, float(rnd.randint(0, 20)), rnd.choice([None, 1.0, 2.0])) for i in range(3000)]
    # The input comes out of a shuffle, so its row order inside partitions is not fixed.
    df = spark.createDataFrame(rows, "id long, s double, b double").repartition(13, "id")
    order = [F.col("s").desc(), F.col("b").desc_nulls_last(), F.col("id").asc()]
    ranked = global_rank(df, order, "rk", write_numbering=write_numbering)
    got = {r.id: r.rk for r in ranked.collect()}
    expected = sorted(rows, key=lambda r: (-r[1], 0 if r[2] is not None else 1, -(r[2] or 0), r[0]))
    assert [got[r[0]] for r in expected] == list(range(1, len(rows) + 1))


def test_global_rank_windows_only_over_partition_counts(spark):
    df = spark.range(100).withColumn("s", F.col("id") % 7)
    plan = global_rank(df, [F.col("s").desc(), F.col("id")], "rk")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.split("\n") if "windowspecdefinition" in line]
    assert windows and all("windowspecdefinition(_rk_part" in w for w in windows)


def test_global_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, s double")
    assert global_rank(df, [F.col("s"), F.col("id")], "rk").count() == 0


def test_pick_max_prefers_the_greatest_order_tuple(spark):
    rows = [("a", 1, 5, "x"), ("a", 2, 1, "y"), ("a", 2, 3, "z"), ("b", None, 1, "n"), ("b", 0, 0, "m")]
    df = spark.createDataFrame(rows, "k string, o1 int, o2 int, v string")
    got = {r.k: r.v for r in pick_max(df, ["k"], [F.col("o1"), F.col("o2")], ["v"]).collect()}
    assert got == {"a": "z", "b": "m"}


def test_stratified_holdout_takes_exact_quotas(spark):
    rows = [(f"k{i:04d}", 1 if i % 7 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "cnpj string, label int")
    out = stratified_holdout(df, "label", "cnpj", 0.2, 42)
    counts = {(r.label, r.is_holdout): r["count"] for r in out.groupBy("label", "is_holdout").count().collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    n0 = len(rows) - n1
    assert counts[(1, 1)] == math.floor(n1 * 0.2 + 0.5)
    assert counts[(0, 1)] == math.floor(n0 * 0.2 + 0.5)
    again = stratified_holdout(df, "label", "cnpj", 0.2, 42).where("is_holdout = 1").select("cnpj")
    assert sorted(r.cnpj for r in again.collect()) == sorted(r.cnpj for r in out.where("is_holdout = 1").collect())


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (0,)], "label int")
    w = sorted({(r.label, round(r.class_weight, 6)) for r in with_balanced_weights(df, "label").collect()})
    assert w == [(0, 2.0), (1, round(2 / 3, 6))]


def test_discrete_percentile_and_interpolation(spark):
    vals = [float(x) for x in [5, 1, 3, 3, 9, 7, 2, 8, 6, 4]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    p95 = df.agg(discrete_percentile("v", 0.95).alias("p")).first().p
    assert p95 == sorted(vals)[math.ceil(0.95 * len(vals)) - 1]
    ranked = global_rank(df, [F.col("v").desc(), F.col("id")], "rk")
    got = {r.metrica: r.valor for r in interpolated_percentiles_by_rank(ranked, "v", "rk", [0.1, 0.5, 0.99],
                                                                          ["p10", "p50", "p99"]).collect()}
    s = sorted(vals)

    def interp(p):
        h = (len(s) - 1) * p
        lo = math.floor(h)
        return s[lo] + (s[min(lo + 1, len(s) - 1)] - s[lo]) * (h - lo)

    for name, p in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
        assert abs(got[name] - interp(p)) < 1e-12


def test_histogram_has_every_bin_and_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.019,), (0.02,), (0.06,), (0.999,), (1.0,)], "p double")
    h = {r.bin: r.qtd_empresas for r in equal_width_histogram(df, "p", 50, 0.0, 1.0).collect()}
    assert len(h) == 50 and sum(h.values()) == 6
    assert h[1] == 2 and h[2] == 1 and h[4] == 1 and h[50] == 2


def test_top_n_per_group(spark):
    rows = [(g, i) for g in range(3) for i in range(30)]
    df = spark.createDataFrame(rows, "g int, v int")
    out = top_n_per_group(df, ["g"], [F.col("v").desc()], 5, "pos")
    got = sorted((r.g, r.pos, r.v) for r in out.collect())
    assert got == sorted((g, p, 30 - p) for g in range(3) for p in range(1, 6))
