"""Ingest the raw source tables: enforce schemas, key the rows, quarantine invalid ones, write clean copies.

Each table is written once, partitioned by ``status`` (``valid`` or
``quarantine``); quarantined rows carry the table name and the reason. Row
counts are then taken from the written copy, where counting a partition reads
only Parquet footers, so every raw table is read exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.functions import normalize_tax_id
from taxrisk.sources.reader import Sources
from taxrisk.sources.schemas import COMPANY_ID_COLUMN, PERIOD_COLUMN, SOURCE_SCHEMAS


def valid_period(period: Column) -> Column:
    """A yyyymm integer naming a real calendar month."""
    month = period % 100
    year = F.floor(period / 100)
    return period.isNotNull() & month.between(1, 12) & year.between(1900, 2999)


def quarantine_reason(df: DataFrame, table: str) -> Column:
    """Why a row cannot be used (NULL when it is valid)."""
    key = normalize_tax_id(F.col(COMPANY_ID_COLUMN[table]))
    reason = F.when(key.isNull(), F.lit("CHAVE_INVALIDA"))
    if table in PERIOD_COLUMN:
        reason = reason.when(~valid_period(F.col(PERIOD_COLUMN[table])), F.lit("PERIODO_INVALIDO"))
    return reason


def ingest_table(sources: Sources, table: str, out_root: str) -> tuple[int, int]:
    """Write ``table`` with its company key and status; return (rows read, rows valid)."""
    df = sources.table(table)
    reason = quarantine_reason(df, table)
    keyed = df.select(
        "*",
        normalize_tax_id(F.col(COMPANY_ID_COLUMN[table])).alias("cnpj_chave"),
        reason.alias("motivo_quarentena"),
    ).withColumns({
        "tabela": F.lit(table),
        "status": F.when(F.col("motivo_quarentena").isNull(), "valid").otherwise("quarantine"),
    })
    path = f"{out_root.rstrip('/')}/{table}"
    keyed.write.mode("overwrite").partitionBy("status").parquet(path)
    counts = {r["status"]: r["count"] for r in sources.spark.read.parquet(path).groupBy("status").count().collect()}
    return sum(counts.values()), counts.get("valid", 0)


def ingest_validated_sources(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Ingest all twelve source tables; one row of counts per table.

    A table whose file schema differs from the declared one raises
    ``SchemaDriftError`` before anything is written for it.
    """
    sources = Sources(spark, root)
    rows = []
    for table in SOURCE_SCHEMAS:
        read, valid = ingest_table(sources, table, out_root)
        rows.append((table, read, valid, read - valid))
    return spark.createDataFrame(rows, "table_name string, rows_read long, rows_valid long, rows_quarantined long")
