"""Companies as they were known on a given day, to test how well cancellations are foretold.

Every source is read as dated facts, each from the day on which it was known: returns when filed, invoices when they
arrived, monthly and yearly totals after their period. Features count and add up the facts before the day. Nothing
is used that tells of today, such as registration status or whether a case still stands.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import normalize_tax_id
from taxrisk.sources.reader import Sources

_NEVER = 9999  # days since something that has not happened
_MEASURES = ("qtd_12m", "valor_12m", "qtd_antes", "dias_desde_ultimo")


def all_cases(protocols: DataFrame) -> DataFrame:
    """Every case once, of any date, with the company's key."""
    rows = protocols.select("protocolo", normalize_tax_id("cnpj").alias("cnpj"), "data_inicio_protocolo", "data_reativacao")
    return rows.where(F.col("cnpj").isNotNull()).dropDuplicates(["protocolo"])


def at_risk(registry: DataFrame, cases: DataFrame, day: dt.date) -> DataFrame:
    """Companies open before ``day`` whose earlier cases had all ended, their age, and whether a case opens within a year.

    Columns: cnpj, idade (days) and label.
    """
    keys = registry.select(normalize_tax_id("nu_cnpj").alias("cnpj"), "dt_inicio_icms").where(F.col("cnpj").isNotNull())
    keys = keys.groupBy("cnpj").agg(F.min("dt_inicio_icms").alias("inicio")).where(F.col("inicio") < day)
    opened, ended = F.col("data_inicio_protocolo"), F.coalesce(F.col("data_reativacao") < day, F.lit(False))
    state = cases.groupBy("cnpj").agg(
        F.max((opened < day) & ~ended).alias("aberto"),
        F.max((opened >= day) & (opened < day.replace(year=day.year + 1))).alias("novo"),
    )
    rows = keys.join(state, "cnpj", "left").where(~F.coalesce("aberto", F.lit(False)))
    return rows.select("cnpj", F.date_diff(F.lit(day), "inicio").alias("idade"), F.coalesce("novo", F.lit(False)).cast("int").alias("label"))


def dated_facts(sources: Sources, cases: DataFrame) -> dict[str, DataFrame]:
    """For each source its facts: cnpj, dia (when it was known) and valor."""
    nfe = "procnfe.nfe.infnfe"
    holder = F.regexp_replace("ato_nu_cnpjmf", r"^\s+|\s+$", "")
    month_end = F.last_day(F.to_date(F.col("ato_dt_referencia").cast("string"), "yyyyMM"))
    received = sum((F.coalesce(F.col(f"ato_vl_{kind}"), F.lit(0)) for kind in ("credito", "debito", "pix")), F.lit(0))
    score = F.when(~F.isnan("nu_score"), F.col("nu_score"))

    def facts(rows: DataFrame, key: F.Column | str, day: F.Column | str, value: F.Column | str = F.lit(0)) -> DataFrame:
        day, value = (F.col(c) if isinstance(c, str) else c for c in (day, value))
        rows = rows.select(normalize_tax_id(key).alias("cnpj"), day.cast("date").alias("dia"), value.cast("decimal(18,2)").alias("valor"))
        return rows.where(F.col("cnpj").isNotNull() & F.col("dia").isNotNull())

    s = sources
    return {
        "casos": facts(cases, "cnpj", "data_inicio_protocolo"),
        "indicios": facts(s.indications, "nu_cpf_cnpj", "dt_geracao", score),
        "simples": facts(s.simplified_returns, "nu_cnpj", "dh_transmissao", "vl_rec_bruta_estab"),
        "normal": facts(s.normal_returns, "nu_cnpj", "dh_entrega", "vl_faturamento"),
        "pagamentos": facts(s.payments, "nu_cnpj", "dt_pagamento", "vl_total"),
        "cartoes": facts(s.card_totals.where(F.length(holder) == 14), holder, month_end, received),
        "emitidas": facts(s.invoices, F.col(f"{nfe}.emit.cnpj"), "dh_recebimento", f"{nfe}.total.icmstot.vnf"),
        "recebidas": facts(s.invoices, F.col(f"{nfe}.dest.cnpj"), "dh_recebimento", f"{nfe}.total.icmstot.vnf"),
        "socios": facts(s.ownership_links, "nu_cnpj_princ", "dt_inicio_relacao", "pe_capital_empresa"),
        "empregos": facts(s.employment, "cnpj_cei", F.make_date("ano_arquivo", F.lit(12), F.lit(31)), "vl_remun_media_nom"),
        "contas": facts(s.bank_accounts, "nr_cnpj", "dt_abertura"),
    }


def features_before(companies: DataFrame, facts: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """``companies`` with, for each source, facts and amounts of the last year, earlier facts and days since the last."""
    year = day.replace(year=day.year - 1)
    recent = F.col("dia") >= year
    rows = reduce(DataFrame.unionByName, (f.where(F.col("dia") < day).withColumn("fonte", F.lit(name)) for name, f in facts.items()))
    # Sums per source first: a company with very many facts is added up before it meets in one place.
    sums = rows.groupBy("cnpj", "fonte").agg(
        F.count_if(recent).alias("qtd_12m"), F.sum(F.when(recent, F.col("valor"))).cast("double").alias("valor_12m"),
        F.count_if(~recent).alias("qtd_antes"), F.date_diff(F.lit(day), F.max("dia")).alias("dias_desde_ultimo"),
    )
    wide = sums.groupBy("cnpj").pivot("fonte", list(facts)).agg(*(F.first(c).alias(c) for c in _MEASURES))
    names = feature_names(facts)[1:]
    missing = {c: _NEVER if c.endswith(_MEASURES[-1]) else 0 for c in names}
    return companies.join(wide, "cnpj", "left").fillna(missing).select(*companies.columns, *(F.col(c).cast("double").alias(c) for c in names))


def feature_names(facts: dict[str, DataFrame]) -> list[str]:
    return ["idade", *(f"{name}_{c}" for name in facts for c in _MEASURES)]


def forest(features: list[str], seed: int) -> Pipeline:
    """The classifier; column ``peso`` weighs the rows."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="peso", numTrees=60, maxDepth=8, minInstancesPerNode=10, seed=seed),
    ])
