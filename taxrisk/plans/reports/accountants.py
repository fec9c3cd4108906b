"""Accountants scored by their client portfolios, and the accountant views.

Each company's accountant is the one on its chosen registration. Portfolio
measures count companies, so a firm with a large share of all companies is
aggregated map-side like any other key.

Score parts (each capped): volume of clients with cancellation history
(3 points each, up to 30), concentration of currently cancelled clients
(half the portfolio cancellation rate, up to 25), client risk (5 per critical,
3 per high and 1 per medium client, up to 25) and balances of the clients
(1 point per 50,000, up to 20).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import ordinal, pct
from taxrisk.operators.ranking import global_rank, top_n
from taxrisk.plans.reports.common import MONEY, mean2, money_sum0

LONG = "long"
ACCOUNTANT_TIERS = ("CRÍTICO", "ALTO", "MÉDIO", "BAIXO", "MUITO BAIXO")
ACCOUNTANT_ALERTS = ("INVESTIGAR", "ATENÇÃO ESPECIAL", "MONITORAR", "NORMAL")


def accountant_companies(registrations: DataFrame, metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per (accountant, client company) with the client's case and score measures."""
    regs = registrations.where(F.col("cpf_cnpj_contador").isNotNull()).select(
        F.regexp_replace("cpf_cnpj_contador", r"[^0-9]", "").alias("cpf_cnpj_contador"),
        "cnpj", F.col("nm_razao_social").alias("nome_contribuinte"), F.col("nm_munic").alias("municipio"),
        F.col("cd_uf").alias("uf"), "cd_cnae", "cd_sit_cadastral", "nm_contador", "nu_crc_contador",
    ).where(F.length("cpf_cnpj_contador") > 0)
    m = metrics.select("cnpj", "flag_atualmente_cancelada", "qtde_reativada", F.lit(1).alias("_hist"))
    s = scores.select("cnpj", "score_total", "classificacao_risco_final", "saldo_credor_atual", "qtde_indicios",
                      "qtde_indicios_graves")
    return regs.join(m, "cnpj", "left").join(s, "cnpj", "left")


def accountant_scores(companies: DataFrame) -> DataFrame:
    """Per accountant: portfolio, cancelled share, effectiveness, client risk, balances, score, tier, alert, rank."""
    tier = F.col("classificacao_risco_final")
    agg = companies.groupBy("cpf_cnpj_contador").agg(
        F.max("nm_contador").alias("nome_contador"),
        F.max("nu_crc_contador").alias("crc_contador"),
        F.max("municipio").alias("municipio_contador"),
        F.max("uf").alias("uf_contador"),
        F.count(F.lit(1)).alias("total_empresas_carteira"),
        F.count_if(F.col("cd_sit_cadastral") == 1).alias("empresas_ativas_carteira"),
        F.count_if(F.col("_hist") == 1).alias("qtde_empresas_com_cancelamento"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("qtde_empresas_ainda_canceladas"),
        F.count_if(F.col("qtde_reativada") > 0).alias("qtde_empresas_reativadas"),
        F.count_if(tier == "CRÍTICO").alias("qtde_empresas_risco_critico"),
        F.count_if(tier == "ALTO").alias("qtde_empresas_risco_alto"),
        F.count_if(tier == "MÉDIO").alias("qtde_empresas_risco_medio"),
        F.coalesce(F.sum("qtde_indicios"), F.lit(0)).cast(LONG).alias("total_indicios"),
        F.coalesce(F.sum("qtde_indicios_graves"), F.lit(0)).cast(LONG).alias("total_indicios_graves"),
        money_sum0("saldo_credor_atual").alias("saldo_credor_total"),
    )
    rate = pct("qtde_empresas_ainda_canceladas", "total_empresas_carteira")
    eff = pct("qtde_empresas_ainda_canceladas", "qtde_empresas_com_cancelamento")
    agg = agg.withColumn("taxa_cancelamento_carteira_perc", F.coalesce(rate, F.lit(0.0))).withColumn(
        "taxa_efetividade_perc", F.coalesce(eff, F.lit(0.0)))
    parts = {
        "score_volume": F.least(F.lit(30.0), F.col("qtde_empresas_com_cancelamento") * 3.0),
        "score_concentracao": F.least(F.lit(25.0), F.col("taxa_cancelamento_carteira_perc") * 0.5),
        "score_risco_empresas": F.least(F.lit(25.0), F.col("qtde_empresas_risco_critico") * 5.0
                                        + F.col("qtde_empresas_risco_alto") * 3.0
                                        + F.col("qtde_empresas_risco_medio") * 1.0),
        "score_financeiro": F.least(F.lit(20.0), F.col("saldo_credor_total").cast("double") / 50_000.0),
    }
    agg = agg.withColumns({k: F.round(v, 2) for k, v in parts.items()})
    total = F.round(sum((F.col(k) for k in parts), F.lit(0.0)), 2)
    agg = agg.withColumn("score_total_contador", total)
    t = F.col("score_total_contador")
    agg = agg.withColumn("classificacao_risco_contador", F.when(t >= 70, "CRÍTICO").when(t >= 50, "ALTO")
                         .when(t >= 30, "MÉDIO").when(t >= 15, "BAIXO").otherwise("MUITO BAIXO"))
    c = F.col("classificacao_risco_contador")
    agg = agg.withColumn("nivel_alerta_contador",
                         F.when((c == "CRÍTICO") & (F.col("taxa_cancelamento_carteira_perc") > 20), "INVESTIGAR")
                         .when(c.isin("CRÍTICO", "ALTO"), "ATENÇÃO ESPECIAL").when(c == "MÉDIO", "MONITORAR")
                         .otherwise("NORMAL"))
    return global_rank(agg, [t.desc(), F.col("cpf_cnpj_contador").asc()], "ranking_contador")


def accountant_ranking(accountants: DataFrame, tiers: Sequence[str] = ("CRÍTICO", "ALTO", "MÉDIO"),
                       min_cancelled: int = 1, min_rate: float = 0.0, order_by: str = "ranking_contador",
                       n: int = 20) -> DataFrame:
    """Accountants under tier, cancelled-count and rate filters, by the chosen key, with totals of the filtered set.

    Besides the first ``n``, all accountants with a rate above 20 percent are listed, marked by ``acima_20``. An
    empty tier list selects nothing.
    """
    keys = {"ranking_contador": F.col("ranking_contador").asc(),
            "score_total_contador": F.col("score_total_contador").desc(),
            "qtde_empresas_ainda_canceladas": F.col("qtde_empresas_ainda_canceladas").desc(),
            "taxa_cancelamento_carteira_perc": F.col("taxa_cancelamento_carteira_perc").desc(),
            "taxa_efetividade_perc": F.col("taxa_efetividade_perc").desc(),
            "total_empresas_carteira": F.col("total_empresas_carteira").desc(),
            "saldo_credor_total": F.col("saldo_credor_total").desc(),
            "total_indicios_graves": F.col("total_indicios_graves").desc()}
    if order_by not in keys:
        raise ValueError(f"order_by must be one of {sorted(keys)}")
    rows = accountants.where(F.col("classificacao_risco_contador").isin(*tiers) if tiers else F.lit(False))
    rows = rows.where((F.col("qtde_empresas_ainda_canceladas") >= min_cancelled)
                      & (F.col("taxa_cancelamento_carteira_perc") >= min_rate))
    totals = rows.agg(F.count(F.lit(1)).alias("qtd_filtrados"),
                      F.sum("total_empresas_carteira").cast(LONG).alias("empresas_filtradas"),
                      F.sum("qtde_empresas_ainda_canceladas").cast(LONG).alias("canceladas_filtradas"),
                      F.sum("saldo_credor_total").cast(MONEY).alias("saldo_filtrado"))
    ranked = global_rank(rows, [keys[order_by], F.col("cpf_cnpj_contador").asc()], "posicao")
    head = ranked.where((F.col("posicao") <= n) | (F.col("taxa_cancelamento_carteira_perc") > 20))
    return head.select("posicao", "ranking_contador", "cpf_cnpj_contador", "nome_contador", "classificacao_risco_contador",
                       "nivel_alerta_contador", "score_total_contador", "total_empresas_carteira",
                       "qtde_empresas_ainda_canceladas", "taxa_cancelamento_carteira_perc", "saldo_credor_total",
                       (F.col("taxa_cancelamento_carteira_perc") > 20).cast("int").alias("acima_20"),
                       *[totals.select(c).scalar().alias(c) for c in ("qtd_filtrados", "empresas_filtradas",
                                                                      "canceladas_filtradas", "saldo_filtrado")])


RATE_BANDS = ("0-5", "5-10", "10-20", "20-50", "50-100")


def accountant_overview(accountants: DataFrame) -> DataFrame:
    """Accountant totals in one row, with counts by tier, alert, municipality and rate band, and balances by alert, as map columns."""
    rate = F.col("taxa_cancelamento_carteira_perc")
    band = (F.when(rate <= 5, "0-5").when(rate <= 10, "5-10").when(rate <= 20, "10-20").when(rate <= 50, "20-50")
            .otherwise("50-100"))
    tier, alert = F.col("classificacao_risco_contador"), F.col("nivel_alerta_contador")
    places = accountants.groupBy(F.coalesce("municipio_contador", F.lit("NÃO INFORMADO")).alias("municipio")).agg(
        F.count(F.lit(1)).alias("n"))
    places = places.agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("municipio", "n")))).alias("m"))
    return accountants.agg(
        F.count(F.lit(1)).alias("total_contadores"),
        F.sum("total_empresas_carteira").cast(LONG).alias("total_empresas_carteira"),
        F.sum("qtde_empresas_ainda_canceladas").cast(LONG).alias("empresas_ainda_canceladas"),
        F.sum("qtde_empresas_risco_critico").cast(LONG).alias("empresas_risco_critico"),
        F.count_if(alert == "INVESTIGAR").alias("contadores_investigar"),
        money_sum0("saldo_credor_total").alias("saldo_credor_total"),
        mean2("taxa_cancelamento_carteira_perc").alias("taxa_cancelamento_media"),
        mean2("taxa_efetividade_perc").alias("taxa_efetividade_media"),
        F.count_if(rate > 20).alias("contadores_taxa_acima_20"),
        F.count_if(rate > 50).alias("contadores_taxa_acima_50"),
        F.map_from_arrays(F.array(*[F.lit(t) for t in ACCOUNTANT_TIERS]),
                          F.array(*[F.count_if(tier == t) for t in ACCOUNTANT_TIERS])).alias("por_classificacao"),
        F.map_from_arrays(F.array(*[F.lit(a) for a in ACCOUNTANT_ALERTS]),
                          F.array(*[F.count_if(alert == a) for a in ACCOUNTANT_ALERTS])).alias("por_alerta"),
        F.map_from_arrays(F.array(*[F.lit(a) for a in ACCOUNTANT_ALERTS]),
                          F.array(*[money_sum0(F.when(alert == a, F.col("saldo_credor_total"))) for a in ACCOUNTANT_ALERTS])
                          ).alias("saldo_por_alerta"),
        F.map_from_arrays(F.array(*[F.lit(b) for b in RATE_BANDS]),
                          F.array(*[F.count_if(band == b) for b in RATE_BANDS])).alias("por_faixa_taxa"),
    ).withColumn("por_municipio", places.scalar())


def accountants_by_municipality(accountants: DataFrame, n: int = 15) -> DataFrame:
    g = accountants.groupBy("municipio_contador").agg(
        F.count(F.lit(1)).alias("qtd_contadores"), F.sum("total_empresas_carteira").cast(LONG).alias("carteira"),
        F.sum("qtde_empresas_ainda_canceladas").cast(LONG).alias("canceladas"),
        money_sum0("saldo_credor_total").alias("saldo_total"), mean2("taxa_cancelamento_carteira_perc").alias("taxa_media"))
    return top_n(g, [F.col("qtd_contadores").desc(), F.col("municipio_contador").asc_nulls_last()], n, "posicao")


def accountant_watchlist(accountants: DataFrame) -> DataFrame:
    """First five accountants to investigate by rank, and the ten highest portfolio rates, graded by rate."""
    inv = top_n(accountants.where(F.col("nivel_alerta_contador") == "INVESTIGAR"),
                [F.col("ranking_contador").asc()], 5, "posicao").withColumn("lista", F.lit("INVESTIGAR"))
    rate = F.col("taxa_cancelamento_carteira_perc")
    top_rate = top_n(accountants, [rate.desc(), F.col("cpf_cnpj_contador").asc()], 10, "posicao").withColumn(
        "lista", F.lit("MAIOR_TAXA"))
    out = inv.unionByName(top_rate)
    grade = F.when(rate > 50, "MUITO ALTA").when(rate > 20, "ALTA").otherwise("MODERADA")
    return out.select("lista", "posicao", "ranking_contador", "cpf_cnpj_contador", "nome_contador",
                      "classificacao_risco_contador", "nivel_alerta_contador", "total_empresas_carteira",
                      "qtde_empresas_ainda_canceladas", rate.alias("taxa_cancelamento_carteira_perc"),
                      grade.alias("gravidade_taxa"))


def top_accountant(accountants: DataFrame) -> DataFrame:
    return accountants.where(F.col("ranking_contador") == 1).select("cpf_cnpj_contador")


def accountant_portfolio(companies: DataFrame, accountant: str | DataFrame) -> DataFrame:
    """One accountant's clients by score (one row per company), with portfolio counts repeated on each row.

    ``clientes_municipio_classe`` counts the clients in the row's municipality and risk tier.
    """
    if isinstance(accountant, str):
        rows = companies.where(F.col("cpf_cnpj_contador") == F.regexp_replace(F.lit(accountant), r"[^0-9]", ""))
    else:
        rows = companies.join(F.broadcast(accountant.select("cpf_cnpj_contador")), "cpf_cnpj_contador", "left_semi")
    totals = rows.agg(
        F.count_distinct(F.when(F.col("flag_atualmente_cancelada") == 1, F.col("cnpj"))).alias("empresas_canceladas"),
        F.count_distinct(F.when(F.col("qtde_reativada") > 0, F.col("cnpj"))).alias("empresas_reativadas"),
        F.count_distinct(F.when(F.col("classificacao_risco_final") == "CRÍTICO", F.col("cnpj"))).alias("empresas_criticas"),
        F.count_distinct("municipio").alias("municipios_distintos"),
    )
    alike = rows.groupBy(F.col("municipio").alias("_place"), F.col("classificacao_risco_final").alias("_tier")).agg(
        F.count_distinct("cnpj").alias("clientes_municipio_classe"))
    rows = rows.join(alike, F.col("municipio").eqNullSafe(F.col("_place"))
                     & F.col("classificacao_risco_final").eqNullSafe(F.col("_tier")))
    ranked = global_rank(rows, [F.col("score_total").desc_nulls_last(), F.col("cnpj").asc()], "posicao")
    return ranked.select("posicao", "cpf_cnpj_contador", "cnpj", "nome_contribuinte", "municipio", "cd_cnae",
                         "classificacao_risco_final", "score_total", "saldo_credor_atual", "qtde_indicios_graves",
                         "flag_atualmente_cancelada", "clientes_municipio_classe",
                         *[totals.select(c).scalar().alias(c) for c in ("empresas_canceladas", "empresas_reativadas",
                                                                        "empresas_criticas", "municipios_distintos")])



def accountant_rate_bands(accountants: DataFrame) -> DataFrame:
    """Accountants per rate band (0-5], (5-10], (10-20], (20-50], (50-100]; a zero rate is in the first band."""
    rate = F.col("taxa_cancelamento_carteira_perc")
    band = (F.when(rate <= 5, "0-5").when(rate <= 10, "5-10").when(rate <= 20, "10-20").when(rate <= 50, "20-50")
            .otherwise("50-100"))
    return accountants.groupBy(band.alias("faixa_taxa")).agg(
        F.count(F.lit(1)).alias("qtd_contadores"),
        F.sum("total_empresas_carteira").cast(LONG).alias("empresas_carteira"),
        F.sum("qtde_empresas_ainda_canceladas").cast(LONG).alias("empresas_canceladas"),
        money_sum0("saldo_credor_total").alias("saldo_total"),
    ).withColumn("ordem", ordinal("faixa_taxa", RATE_BANDS))
