"""Column functions: key cleaning, display formats, ratios, rounding and bands."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxrisk.functions import (
    activity_code, activity_prefix, band_above, band_at_least, brl_money, brl_percent, format_tax_id,
    normalize_tax_id, pct, ratio,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_normalize_tax_id_cases(spark):
    rows = ["191", "191.0", "abc", None, "1234567890123456", "12.345.678/0001-95", " 00606649000151  ",
            "455809000109.0", "00.408.295/0001-31"]
    df = spark.createDataFrame([(r,) for r in rows], "v string").select(normalize_tax_id("v").alias("k"))
    assert [r.k for r in df.collect()] == [
        "00000000000191", "00000000000191", None, None, None, "12345678000195", "00606649000151",
        "00455809000109", "00408295000131",
    ]


def test_masked_and_bare_ids_give_the_same_key(spark):
    df = spark.createDataFrame([("00.408.295/0001-31", "408295000131")], "a string, b string")
    r = df.select(normalize_tax_id("a").alias("a"), normalize_tax_id("b").alias("b")).first()
    assert r.a == r.b == "00408295000131"


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="0123456789./- x", max_size=20))
def test_cleaning_a_key_returns_the_key(spark, raw):
    r = spark.createDataFrame([(raw,)], "v string").select(normalize_tax_id("v").alias("k")).first().k
    if r is not None:
        assert len(r) == 14 and r.isdigit()
        again = spark.createDataFrame([(r,)], "v string").select(normalize_tax_id("v").alias("k")).first().k
        assert again == r


def test_format_tax_id(spark):
    assert _one(spark, format_tax_id(normalize_tax_id("v")), "191") == "00.000.000/0001-91"
    assert _one(spark, format_tax_id("v"), None) is None


def test_activity_code_and_prefix(spark):
    assert _one(spark, activity_code("v"), 111301, "v int") == "0111301"
    assert _one(spark, activity_prefix(activity_code("v")), 111301, "v int") == "01"
    assert _one(spark, activity_prefix(activity_code("v")), None, "v int") == "00"


def test_ratio_replaces_a_zero_divisor_by_one(spark):
    df = spark.createDataFrame([(10.0, 0.0), (0.0, 0.0), (10.0, 4.0)], "a double, b double")
    assert [r.r for r in df.select(ratio("a", "b").alias("r")).collect()] == [10.0, 0.0, 2.5]


def test_pct_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (1, 3), (0, 0)], "a long, b long")
    assert [r.p for r in df.select(pct("a", "b").alias("p")).collect()] == [12.5, 3.13, 33.33, None]


def test_probability_bands(spark):
    cuts, labels = (0.9, 0.7, 0.5, 0.3), ["MUITO ALTO", "ALTO", "MÉDIO", "BAIXO", "MUITO BAIXO"]
    df = spark.createDataFrame([(0.0,), (0.3,), (0.5,), (0.9,)], "p double")
    left = [r.b for r in df.select(band_at_least("p", cuts, labels).alias("b")).collect()]
    right = [r.b for r in df.select(band_above("p", cuts, labels).alias("b")).collect()]
    assert left == ["MUITO BAIXO", "BAIXO", "MÉDIO", "MUITO ALTO"]
    assert right == ["MUITO BAIXO", "MUITO BAIXO", "BAIXO", "ALTO"]


def test_brazilian_formats(spark):
    df = spark.createDataFrame([(1234.5,), (2500000.0,), (-2500000.0,), (None,)], "v double")
    assert [r.m for r in df.select(brl_money("v").alias("m")).collect()] == [
        "1.234,50", "2,50 mi", "-2.500.000,00", "0,00"]
    assert _one(spark, brl_percent("v"), 12.34, "v double") == "12,3%"
    assert _one(spark, brl_percent("v"), None, "v double") == "0,0%"


def test_no_python_udf_in_key_cleaning(spark):
    plan = spark.range(3).select(normalize_tax_id(F.col("id").cast("string")))._jdf.queryExecution().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
