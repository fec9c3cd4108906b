"""Cancelled companies that resemble an active one, as precedents for the auditor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import finite_or_zero
from taxrisk.operators.neighbours import nearest

MEASURES = (
    "qtd_indicios", "receita_12m", "faturamento_dime", "meses_zerados_dime",
    "valor_total_pagamentos", "total_meios_pagamento", "valor_total_nfes", "valor_total_nfes_recebidas",
)


def similar_cancelled_companies(active: DataFrame, cancelled: DataFrame, features: DataFrame, n: int = 5) -> DataFrame:
    """The n cancelled companies nearest to each active one, which is never its own precedent.

    Companies are compared by the logarithms of eight measures, each in units of its own deviation over all companies
    of both kinds. A missing or negative measure counts as 0, and one that is the same everywhere doesn't count.
    """
    marks = active.select("cnpj", F.lit(True).alias("ativa")).join(cancelled.select("cnpj", F.lit(True).alias("cancelada")), "cnpj", "full")
    logs = [F.log1p(F.greatest(finite_or_zero(name), F.lit(0.0))).alias(name) for name in MEASURES]
    companies = marks.join(features.select("cnpj", *MEASURES), "cnpj", "left").select("cnpj", "ativa", "cancelada", *logs)
    spread = companies.agg(*(F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(name) for name in MEASURES)).first()
    used = [F.col(name) / spread[name] for name in MEASURES if spread[name]]
    companies = companies.select("cnpj", "ativa", "cancelada", F.array(*(used or [F.lit(0.0)])).alias("v"))

    # One more than asked for, as the company itself may be among them.
    asking = companies.where("ativa").select("cnpj", "v")
    found = nearest(asking, companies.where("cancelada").select(F.col("cnpj").alias("id"), "v"), n + 1)
    others = F.slice(F.filter("near", lambda near: near["id"] != F.col("cnpj")), 1, n)
    return asking.join(found, "v").select("cnpj", F.posexplode(others).alias("lugar", "perto")).select(
        "cnpj", (F.col("lugar") + 1).alias("posicao"), F.col("perto.id").alias("cnpj_cancelada"), F.col("perto.distance").alias("distancia")
    )
