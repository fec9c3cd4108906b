"""Relational helpers and catalog readers."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxrisk.operators.relational import (
    coerce_numeric, crosstab, describe, ensure_columns, explode_list, lookup, overlay, seeded_cap, select_existing,
    split_by_status, value_counts,
)
from taxrisk.sources.catalog import cohort_from_keys, read_csv


def test_select_and_ensure_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert select_existing(df, ["y", "z", "x"], {"y": "w"}).columns == ["w", "x"]
    assert ensure_columns(df, {"z": 0, "x": 9}).first().asDict() == {"x": 1, "y": "a", "z": 0}


def test_coerce_numeric(spark):
    df = spark.createDataFrame([("1,5",), ("2.25",), (None,), ("NaN",)], "v string")
    assert [r.v for r in coerce_numeric(df, ["v"]).collect()] == [0.0, 2.25, 0.0, 0.0]


def test_split_lookup_and_overlay(spark):
    df = spark.createDataFrame([("00.000.000/0001-91", 0, 5), ("292", 1, 7)], "k string, flag_atualmente_cancelada int, v int")
    active, cancelled, counts = split_by_status(df)
    assert (active.count(), cancelled.count(), tuple(counts.first())) == (1, 1, (1, 1))
    assert lookup(df, "k", "00000000000191", digits_only=True).count() == 1
    other = spark.createDataFrame([("292", 3)], "k string, v int")
    assert sorted(tuple(r) for r in overlay(df, other, "k", ["v"]).select("k", "v").collect()) == [
        ("00.000.000/0001-91", 0), ("292", 3)]


def test_explode_value_counts_crosstab_describe(spark):
    df = spark.createDataFrame([("a | b", "X", 1.0), ("b", "Y", 3.0), (None, "X", 0.0)], "lst string, g string, v double")
    items = [(r.pos, r.item) for r in explode_list(df.where(F.col("lst").isNotNull()), "lst").orderBy("lst", "pos").collect()]
    assert items == [(0, "a"), (1, "b"), (0, "b")]
    vc = value_counts(df, "g").collect()
    assert (vc[0].g, vc[0].qtd, vc[0].percentual) == ("X", 2, 66.67)
    wide = {r.g: (r.a, r.b) for r in crosstab(explode_list(df.where("lst is not null"), "lst"), "g", "item", ["a", "b"])
            .collect()}
    assert wide == {"X": (1, 1), "Y": (0, 1)}
    d = describe(df, ["v"]).first()
    assert (d.positivos, d.maximo, d.q50) == (2, 3.0, 1.0)


def test_seeded_cap_is_reproducible(spark):
    df = spark.createDataFrame([(f"{i:014d}",) for i in range(500)], "cnpj string")
    a = sorted(r.cnpj for r in seeded_cap(df, "cnpj", 50, 42).collect())
    b = sorted(r.cnpj for r in seeded_cap(df.repartition(7), "cnpj", 50, 42).collect())
    assert len(a) == 50 and a == b and a != sorted(r.cnpj for r in df.collect())[:50]


def test_csv_checkpoint_keeps_leading_zeros(spark, scratch_dir):
    keys = cohort_from_keys(spark, ["00000000000191", "00000000000191", "01234567000100"])
    assert keys.count() == 2
    keys.write.option("header", True).csv(f"{scratch_dir}/k")
    back = read_csv(spark, f"{scratch_dir}/k", keys.schema)
    assert sorted(r.cnpj for r in back.collect()) == ["00000000000191", "01234567000100"]
