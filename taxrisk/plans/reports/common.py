"""Shared measures and helpers of the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.functions import pct

HIGH_RISK = ("CRÍTICO", "ALTO")
MONEY = "decimal(18,2)"


def mean2(c: Column | str, places: int = 2) -> Column:
    """Mean rounded half up, computed in decimal arithmetic (an aggregate)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.avg(col.cast("decimal(30,6)")), places).cast("double")


def round2(c: Column | str, places: int = 2) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col.cast("decimal(38,10)"), places).cast("double")


def money_sum(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def money_sum0(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def count_if(cond: Column) -> Column:
    return F.count_if(cond)


def is_high_risk(tier: str = "classificacao_risco_final") -> Column:
    return F.col(tier).isin(*HIGH_RISK)


def with_share(grouped: DataFrame, count_col: str, name: str = "percentual") -> DataFrame:
    """Add 100 * count / total count of the grouped rows (the grouped table is small)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(name, pct(F.col(count_col), total))


def scored_companies(scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every scored company with its case metrics (the population of the standard analyses)."""
    return scores.join(
        metrics.select("cnpj", "qtde_automaticos", "qtde_manuais", "qtde_massivos", "qtde_ainda_cancelada",
                       "qtde_reativada", "taxa_permanencia_cancelamento_perc", "taxa_reativacao_perc",
                       "data_primeiro_cancelamento", "data_ultimo_cancelamento", "qtde_usuarios_distintos"),
        "cnpj",
    )


def with_registration(df: DataFrame, registrations: DataFrame, columns: list[str]) -> DataFrame:
    """Attach attributes of each company's chosen registration (NULL when unregistered)."""
    return df.join(registrations.select("cnpj", *columns), "cnpj", "left")
