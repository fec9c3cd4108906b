"""Months in which active companies filed no return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import flag, normalize_tax_id


def _count_months(year: Column, month: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return (year * 12 + month - 1).cast("int")


def _months_of(period: Column) -> Column:
    """The same for a yyyymm period; NULL where that is no calendar month."""
    return F.when((period % 100).between(1, 12), _count_months(F.floor(period / 100), period % 100))


def _period(months: Column) -> Column:
    return (F.floor(months / 12) * 100 + months % 12 + 1).cast("int")


def filing_gaps(
    registrations: DataFrame, simplified_returns: DataFrame, normal_returns: DataFrame, invoices: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every unbroken run of months without a return of an active company, and what it invoiced meanwhile.

    A company's months start with the case window, or with its own registration if that is later. Its filed months
    fit in one short array; a run lies between two neighbours in it. Invoices are told apart by access key before
    they are added up, which also spreads the invoices of a very large issuer.
    """
    first, last = _months_of(F.lit(cfg.credit_60m_start)), _months_of(F.lit(cfg.period_end))
    opened = F.greatest(first, _count_months(F.year("dt_inicio_icms"), F.month("dt_inicio_icms")))
    active = registrations.where(F.col("cd_sit_cadastral") == 1).select("cnpj", opened.alias("inicio")).where(F.col("inicio") <= last)

    returns = simplified_returns.select("nu_cnpj", "nu_per_ref").unionByName(normal_returns.select("nu_cnpj", "nu_per_ref"))
    filed = returns.select(normalize_tax_id("nu_cnpj").alias("cnpj"), _months_of(F.col("nu_per_ref")).alias("mes"))
    filed = filed.where(F.col("cnpj").isNotNull() & F.col("mes").between(first, last)).groupBy("cnpj").agg(F.collect_set("mes").alias("meses"))

    own = F.filter(F.coalesce("meses", F.array().cast("array<int>")), lambda m: m >= F.col("inicio"))
    runs = active.join(filed, "cnpj", "left").withColumn("m", F.array_sort(F.array_union(own, F.array(F.col("inicio") - 1, last + 1))))
    neighbours = F.transform(F.slice("m", 2, F.size("m")), lambda after, i: F.struct(F.element_at("m", i + 1).alias("antes"), after.alias("depois")))
    runs = runs.select("cnpj", F.inline(neighbours)).where("depois - antes > 1")
    runs = runs.select("cnpj", (F.col("antes") + 1).alias("de"), (F.col("depois") - 1).alias("ate"))

    nfe = "procnfe.nfe.infnfe"
    sold = invoices.where(F.col(f"{nfe}.ide.tpnf") == 1).select(
        "chave", normalize_tax_id(f"{nfe}.emit.cnpj").alias("cnpj"), F.col(f"{nfe}.total.icmstot.vnf").alias("vnf"),
        _months_of(F.col("ano_emissao") * 100 + F.col("mes_emissao")).alias("mes"),
    )
    sold = sold.where(F.col("cnpj").isNotNull() & F.col("mes").between(first, last)).distinct()
    sold = sold.groupBy("cnpj", "mes").agg(F.sum("vnf").alias("vendas"))

    r, s = runs.alias("r"), sold.alias("s")
    found = r.join(s, (F.col("r.cnpj") == F.col("s.cnpj")) & F.col("s.mes").between(F.col("r.de"), F.col("r.ate")), "left")
    found = found.groupBy("r.cnpj", "r.de", "r.ate").agg(F.coalesce(F.sum("vendas"), F.lit(0)).cast("decimal(18,2)").alias("valor_nfe"))
    return found.select(
        "cnpj", _period(F.col("de")).alias("periodo_inicio"), _period(F.col("ate")).alias("periodo_fim"),
        (F.col("ate") - F.col("de") + 1).alias("meses_omissos"), flag(F.col("ate") == last).alias("em_aberto"), "valor_nfe",
    )
