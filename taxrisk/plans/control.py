"""Groups of companies that the same persons or companies control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import null_if_nan, normalize_tax_id
from taxrisk.operators.components import connected_groups

_COMPANY, _PERSON = "c", "p"  # first letters of nodes: companies sort first, so a group's root is a company


def control_ties(ownership_links: DataFrame) -> DataFrame:
    """Ties (a, b) between a company and the partner, company or person, who holds more than half of it."""
    held = F.col("nm_relacao").isin("SOCIO", "SÓCIO") & (F.col("sn_relacao_ativa") == 1) & (null_if_nan("pe_capital_empresa") > 50)
    company = F.concat(F.lit(_COMPANY), normalize_tax_id("nu_cnpj_princ"))
    partner = F.coalesce(F.concat(F.lit(_COMPANY), normalize_tax_id("nu_cnpj_secund")), F.concat(F.lit(_PERSON), "nu_cpf_secund"))
    return ownership_links.where(held).select(company.alias("a"), partner.alias("b")).dropna().distinct()


def control_groups(ownership_links: DataFrame, metrics: DataFrame, balance: DataFrame) -> DataFrame:
    """One row per company of a group of two or more, with the group's cancelled companies and credit balance.

    Companies belong together when a chain of controlling partners leads from one to the other. A group is named
    after its smallest company key. Companies without cases or without a balance count as not cancelled and as 0.
    """
    nodes = connected_groups(control_ties(ownership_links)).where(F.col("node").startswith(_COMPANY))
    members = nodes.select(F.substring("node", 2, 14).alias("cnpj"), F.substring("root", 2, 14).alias("grupo"))
    known = members.join(metrics.select("cnpj", "flag_atualmente_cancelada"), "cnpj", "left")
    known = known.join(balance.select("cnpj", "saldo_credor_atual"), "cnpj", "left")
    groups = known.groupBy("grupo").agg(
        F.count(F.lit(1)).alias("empresas_no_grupo"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("canceladas_no_grupo"),
        F.coalesce(F.sum("saldo_credor_atual"), F.lit(0)).cast("decimal(18,2)").alias("saldo_do_grupo"),
    )
    return members.join(groups.where("empresas_no_grupo > 1"), "grupo").select("cnpj", *groups.columns)
