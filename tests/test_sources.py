"""Declared schemas, ingestion counts and spreadsheet exports."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql.types import StructField, StructType, TimestampType

from taxrisk.sources.export import export_spreadsheet
from taxrisk.sources.ingest import ingest_validated_sources
from taxrisk.sources.reader import SchemaDriftError, Sources, check_schema
from taxrisk.sources.schemas import PROTOCOLS


def test_schema_drift_fails(spark, sf001, scratch_dir):
    df = spark.read.parquet(f"{sf001}/payments.parquet").withColumnRenamed("vl_total", "valor")
    df.write.parquet(f"{scratch_dir}/payments.parquet")
    with pytest.raises(SchemaDriftError):
        Sources(spark, scratch_dir).table("payments")


def test_ingest_counts_add_up(spark, odd_dir, scratch_dir):
    rows = ingest_validated_sources(spark, odd_dir, f"{scratch_dir}/out").collect()
    assert len(rows) == 12
    for r in rows:
        assert r.rows_read == r.rows_valid + r.rows_quarantined
        assert r.rows_read == spark.read.parquet(f"{odd_dir}/{r.table_name}.parquet").count()
    written = spark.read.parquet(f"{scratch_dir}/out/payments")
    assert written.where("status = 'quarantine'").count() == next(
        r.rows_quarantined for r in rows if r.table_name == "payments")


def test_spreadsheet_export_keeps_zeros_accents_and_bom(spark, scratch_dir):
    df = spark.createDataFrame([("00000000000191", "SÃO JOSÉ", "1.234,50")], "cnpj string, municipio string, v string")
    path = export_spreadsheet(df, scratch_dir, "teste", stamp="20260101_000000")
    assert path.endswith("teste_20260101_000000")
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*.csv")))
    assert text.startswith("﻿cnpj;municipio;v")
    assert "00000000000191;SÃO JOSÉ;\"1.234,50\"" in text or "00000000000191;SÃO JOSÉ;1.234,50" in text


def test_schema_check_accepts_either_timestamp_inference():
    as_local = StructType([StructField(f.name, TimestampType() if f.name == "dt_carga" else f.dataType)
                           for f in PROTOCOLS.fields])
    check_schema(as_local, PROTOCOLS, "protocols")
