"""The standard analyses of the scored companies, cases, auditors and credit.

Each function takes marts and returns one DataFrame. ``S`` below is every
scored company with its case metrics (``scored_companies``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.config import INDICATION_TIERS, RISK_TIERS
from taxrisk.functions import band_up_to, brl_money, brl_percent, ordinal, pct
from taxrisk.operators.ranking import global_rank, top_n, top_n_per_group
from taxrisk.operators.stats import discrete_percentile
from taxrisk.plans.reports.common import (
    MONEY, is_high_risk, mean2, money_sum, money_sum0, round2, with_registration, with_share,
)

LONG = "long"


# Cases and trends ----------------------------------------------------------------------
def monthly_trend(monthly: DataFrame, months: int = 24) -> DataFrame:
    """The latest months of cancellation activity, newest first, with automatic share and days to reactivation."""
    head = top_n(monthly, [F.col("ano_cancelamento").desc(), F.col("mes_cancelamento").desc()], months, "posicao")
    return head.select(
        "posicao", "periodo_cancelamento", "ano_cancelamento", "mes_cancelamento", "qtde_protocolos",
        "qtde_empresas_distintas", "qtde_automaticos", "qtde_manuais",
        pct("qtde_automaticos", "qtde_protocolos").alias("perc_automaticos"),
        "qtde_ainda_canceladas", "qtde_reativadas", "taxa_permanencia_perc", "taxa_reativacao_perc",
        F.round(F.col("media_dias_ate_reativacao").cast("decimal(30,10)"), 0).cast(LONG).alias("dias_medios_reativacao"),
    )


def annual_trend(monthly: DataFrame) -> DataFrame:
    """Monthly table rolled up to years; company counts are sums of monthly distinct counts."""
    agg = monthly.groupBy("ano_cancelamento").agg(
        F.sum("qtde_protocolos").cast(LONG).alias("total_protocolos"),
        F.sum("qtde_empresas_distintas").cast(LONG).alias("empresas_distintas"),
        F.sum("qtde_automaticos").cast(LONG).alias("total_automaticos"),
        F.sum("qtde_manuais").cast(LONG).alias("total_manuais"),
        F.sum("qtde_ainda_canceladas").cast(LONG).alias("total_ainda_canceladas"),
        F.sum("qtde_reativadas").cast(LONG).alias("total_reativadas"),
        F.count(F.lit(1)).alias("meses_com_atividade"),
        mean2("qtde_protocolos").alias("media_mensal_protocolos"),
        F.max("qtde_protocolos").cast(LONG).alias("pico_mensal"),
    )
    return agg.select(
        "ano_cancelamento", "total_protocolos", "empresas_distintas", "total_automaticos", "total_manuais",
        pct("total_automaticos", "total_protocolos").alias("perc_automaticos"),
        "total_ainda_canceladas", "total_reativadas",
        pct("total_ainda_canceladas", "total_protocolos").alias("taxa_permanencia_anual"),
        "meses_com_atividade", "media_mensal_protocolos", "pico_mensal",
    )


def temporal_overview(monthly: DataFrame) -> DataFrame:
    """Per year: sums of the monthly counts and the plain mean of the monthly permanence rates."""
    return monthly.groupBy("ano_cancelamento").agg(
        F.sum("qtde_protocolos").cast(LONG).alias("qtde_protocolos"),
        F.sum("qtde_empresas_distintas").cast(LONG).alias("qtde_empresas_distintas"),
        F.sum("qtde_ainda_canceladas").cast(LONG).alias("qtde_ainda_canceladas"),
        F.sum("qtde_reativadas").cast(LONG).alias("qtde_reativadas"),
        mean2("taxa_permanencia_perc").alias("taxa_permanencia_media"),
        F.count(F.lit(1)).alias("meses"),
    )


def automatic_vs_manual(case_base: DataFrame) -> DataFrame:
    """Automatic against manual cancellations; both rows are always present."""
    spark = case_base.sparkSession
    labels = spark.createDataFrame([("AUTOMÁTICO",), ("MANUAL",)], "tipo string")
    tipo = F.when(F.col("flag_cancelamento_automatico") == 1, "AUTOMÁTICO").otherwise("MANUAL")
    agg = case_base.groupBy(tipo.alias("tipo")).agg(
        F.count_distinct("cnpj").alias("empresas_distintas"),
        F.count(F.lit(1)).alias("qtde_eventos"),
        F.count_if(F.col("flag_ainda_cancelada") == 1).alias("ainda_canceladas"),
        F.count_if(F.col("flag_reativada") == 1).alias("reativadas"),
        F.round(F.avg(F.col("dias_desde_cancelamento").cast("decimal(20,0)")), 0).cast(LONG).alias("_dias"),
    )
    out = labels.join(agg, "tipo", "left")
    return out.select(
        "tipo",
        F.coalesce("empresas_distintas", F.lit(0)).cast(LONG).alias("empresas_distintas"),
        F.coalesce("qtde_eventos", F.lit(0)).cast(LONG).alias("qtde_eventos"),
        F.coalesce("ainda_canceladas", F.lit(0)).cast(LONG).alias("ainda_canceladas"),
        pct("ainda_canceladas", "qtde_eventos").alias("taxa_permanencia"),
        F.coalesce("reativadas", F.lit(0)).cast(LONG).alias("reativadas"),
        F.col("_dias").alias("media_dias_desde_cancelamento"),
    )


def reason_breakdown(case_base: DataFrame) -> DataFrame:
    """Per reason code and event type: cases, companies, still cancelled, reactivated, rates, first and last date."""
    agg = case_base.where(F.col("cod_motivo").isNotNull()).groupBy("cod_motivo", "tipo_evento").agg(
        F.count_distinct("protocolo").alias("qtde_protocolos"),
        F.count_distinct("cnpj").alias("qtde_empresas"),
        F.count_if(F.col("flag_ainda_cancelada") == 1).alias("qtde_ainda_canceladas"),
        F.count_if(F.col("flag_reativada") == 1).alias("qtde_reativadas"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("data_inicio_protocolo").alias("primeira_data"),
        F.max("data_inicio_protocolo").alias("ultima_data"),
    )
    return agg.select(
        "cod_motivo", "tipo_evento", "qtde_protocolos", "qtde_empresas", "qtde_ainda_canceladas", "qtde_reativadas",
        pct("qtde_ainda_canceladas", "_rows").alias("taxa_permanencia"),
        pct("qtde_reativadas", "_rows").alias("taxa_reativacao"),
        "primeira_data", "ultima_data",
    )


def reason_overview(reasons: DataFrame) -> DataFrame:
    """Reason overview as (secao, item, valor) rows: totals, the leading reason, top 10 and event-type totals."""
    per_reason = reasons.groupBy("cod_motivo").agg(
        F.sum("qtde_protocolos").alias("casos"), F.sum("qtde_ainda_canceladas").alias("ainda"),
    )
    totals = per_reason.agg(
        F.count(F.lit(1)).alias("motivos_distintos"),
        F.sum("casos").alias("total_casos"),
        F.max_by("cod_motivo", F.struct(F.col("casos"), -F.col("cod_motivo"))).alias("motivo_principal"),
        F.round(F.avg(F.col("ainda") * F.lit(100).cast("decimal(20,0)") / F.col("casos")), 2).alias("perm_media"),
    )
    def line(item: str, value: str) -> F.Column:
        return F.struct(F.lit("resumo").alias("secao"), F.lit(item).alias("item"),
                        F.col(value).cast("double").alias("valor"))

    head = totals.select(F.explode(F.array(
        line("motivos_distintos", "motivos_distintos"), line("total_casos", "total_casos"),
        line("motivo_principal", "motivo_principal"), line("permanencia_media", "perm_media"),
    )).alias("r")).select("r.*")
    top10 = top_n(per_reason, [F.col("casos").desc(), F.col("cod_motivo").asc()], 10, "_pos").select(
        F.lit("top10_motivos").alias("secao"), F.col("cod_motivo").cast("string").alias("item"),
        F.col("casos").cast("double").alias("valor"),
    )
    by_type = reasons.groupBy("tipo_evento").agg(F.sum("qtde_protocolos").alias("casos")).select(
        F.lit("por_tipo_evento").alias("secao"), F.coalesce("tipo_evento", F.lit("N/A")).alias("item"),
        F.col("casos").cast("double").alias("valor"),
    )
    return head.unionByName(top10).unionByName(by_type)


def reason_cases(case_base: DataFrame, motivo: int = 2, n: int = 100) -> DataFrame:
    """The latest cases of one reason code."""
    rows = case_base.where(F.col("cod_motivo") == F.lit(motivo))
    head = top_n(rows, [F.col("data_inicio_protocolo").desc(), F.col("protocolo").desc()], n, "posicao")
    return head.select("posicao", "protocolo", "cnpj", "nome_contribuinte", "data_inicio_protocolo", "tipo_evento",
                       "parecer", "nome_fiscal", "flag_ainda_cancelada", "flag_reativada")


# Auditors -------------------------------------------------------------------------------------
def auditor_performance(auditors: DataFrame) -> DataFrame:
    """Every auditor by volume, with processing days, cases per company and days between first and last case."""
    ranked = global_rank(auditors, [F.col("qtde_protocolos_fiscal").desc(), F.col("matricula_fiscal").asc()], "posicao")
    return ranked.select(
        "posicao", "matricula_fiscal", "nome_fiscal", "qtde_protocolos_fiscal", "qtde_empresas_distintas",
        "anos_atuacao", "qtde_cancelamentos_efetivos", "taxa_efetividade_perc", "taxa_reativacao_perc",
        round2("media_dias_processamento", 1).alias("dias_processamento_medio"),
        F.round(F.col("qtde_protocolos_fiscal").cast("decimal(20,0)") / F.col("qtde_empresas_distintas"), 2)
        .cast("double").alias("media_protocolos_empresa"),
        "qtde_casos_reincidentes", "qtde_individuais", "qtde_massivos",
        F.datediff("data_ultimo_protocolo", "data_primeiro_protocolo").cast("int").alias("dias_atuacao"),
    )


def auditor_ranking(auditors: DataFrame, min_cases: int = 10, n: int = 15) -> DataFrame:
    """Auditors with enough manual cases, by effectiveness then volume."""
    rows = auditors.where(F.col("qtde_protocolos_fiscal") >= min_cases)
    head = top_n(rows, [F.col("taxa_efetividade_perc").desc(), F.col("qtde_protocolos_fiscal").desc(),
                        F.col("matricula_fiscal").asc()], n, "ranking")
    return head.select(
        "ranking", "matricula_fiscal", "nome_fiscal", "qtde_protocolos_fiscal", "qtde_cancelamentos_efetivos",
        "taxa_efetividade_perc", "taxa_reativacao_perc",
        round2("media_dias_processamento", 1).alias("dias_processamento"), "qtde_casos_reincidentes",
    )


# Scored companies ---------------------------------------------------------------------------
def general_statistics(s: DataFrame) -> DataFrame:
    """One-row overview of the scored companies."""
    tier = F.col("classificacao_risco_final")
    bal = F.col("saldo_credor_atual")
    agg = s.agg(
        F.count(F.lit(1)).alias("total_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.max("total_protocolos").cast(LONG).alias("max_protocolos"),
        *[F.count_if(tier == t).alias(a) for t, a in zip(RISK_TIERS, ("criticos", "altos", "medios", "baixos"))],
        mean2("score_total").alias("score_medio"),
        round2(F.stddev_samp("score_total")).alias("score_desvio"),
        round2(F.min("score_total")).alias("score_min"),
        round2(F.max("score_total")).alias("score_max"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        F.count_if(F.col("qtde_reativada") > 0).alias("reativadas"),
        F.count_if(F.col("flag_empresa_reincidente") == 1).alias("reincidentes"),
        money_sum(bal).alias("saldo_total"),
        mean2(bal).alias("saldo_medio"),
        F.count_if(bal > 1_000_000).alias("saldo_acima_1mi"),
        F.count_if(bal > 10_000_000).alias("saldo_acima_10mi"),
        F.count_if(F.col("qtde_indicios") > 0).alias("com_indicios"),
        F.count_if(F.col("qtde_indicios_graves") > 0).alias("com_graves"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        mean2(F.when(F.col("qtde_indicios") > 0, F.col("qtde_indicios"))).alias("media_indicios_quando_ha"),
    )
    return agg.select(
        "total_empresas", "total_protocolos", "media_protocolos", "max_protocolos", "criticos", "altos", "medios",
        "baixos", "score_medio", "score_desvio", "score_min", "score_max", "ainda_canceladas",
        pct("ainda_canceladas", "total_empresas").alias("perc_ainda_canceladas"), "reativadas", "reincidentes",
        pct("reincidentes", "total_empresas").alias("perc_reincidentes"), "saldo_total", "saldo_medio",
        "saldo_acima_1mi", "saldo_acima_10mi", "com_indicios", "com_graves", "total_indicios",
        "media_indicios_quando_ha",
    )


def by_risk_tier(s: DataFrame) -> DataFrame:
    """Per fixed risk tier, in severity order."""
    bal = F.col("saldo_credor_atual")
    agg = s.groupBy("classificacao_risco_final").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        mean2("score_total").alias("score_total_medio"),
        mean2("score_comportamento").alias("score_comportamento_medio"),
        mean2("score_credito").alias("score_credito_medio"),
        mean2("score_indicios").alias("score_indicios_medio"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        mean2("taxa_permanencia_cancelamento_perc").alias("media_permanencia"),
        money_sum(bal).alias("saldo_total"),
        mean2(bal).alias("saldo_medio"),
        F.max(bal).cast(MONEY).alias("saldo_maximo"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        mean2("qtde_indicios").alias("media_indicios"),
        F.sum("qtde_indicios_graves").cast(LONG).alias("total_graves"),
        F.sum("flag_empresa_reincidente").cast(LONG).alias("reincidentes"),
        F.count_if(F.col("qtde_indicios") > 0).alias("com_indicios"),
    )
    agg = with_share(agg, "qtd_empresas").withColumn("ordem", ordinal("classificacao_risco_final", RISK_TIERS))
    return agg.select(
        "classificacao_risco_final", "ordem", "qtd_empresas", "percentual", "score_total_medio",
        "score_comportamento_medio", "score_credito_medio", "score_indicios_medio", "total_protocolos",
        "media_protocolos", "ainda_canceladas", "media_permanencia", "saldo_total", "saldo_medio", "saldo_maximo",
        "total_indicios", "media_indicios", "total_graves", "reincidentes", "com_indicios",
    )


def by_municipality(s: DataFrame, registrations: DataFrame, min_companies: int = 5, n: int = 20) -> DataFrame:
    """Municipalities with enough scored companies, by company count."""
    rows = with_registration(s, registrations, ["nm_munic", "cd_uf", "nm_gerfe", "cd_cnae"])
    agg = rows.where(F.col("nm_munic").isNotNull()).groupBy("nm_munic", "cd_uf", "nm_gerfe").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.count_if(is_high_risk()).alias("alto_risco"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        mean2("taxa_permanencia_cancelamento_perc").alias("media_permanencia"),
        F.sum("flag_empresa_reincidente").cast(LONG).alias("reincidentes"),
        F.count_distinct("cd_cnae").alias("atividades_distintas"),
    ).where(F.col("qtd_empresas") >= min_companies)
    head = top_n(agg, [F.col("qtd_empresas").desc(), F.col("nm_munic").asc_nulls_last(),
                       F.col("cd_uf").asc_nulls_last(), F.col("nm_gerfe").asc_nulls_last()], n, "posicao")
    return head.select(
        "posicao", "nm_munic", "cd_uf", "nm_gerfe", "qtd_empresas", "total_protocolos", "media_protocolos",
        "alto_risco", pct("alto_risco", "qtd_empresas").alias("perc_alto_risco"), "ainda_canceladas",
        "media_permanencia", "reincidentes", "atividades_distintas",
    )


def by_regional_office(s: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per regional tax office."""
    rows = with_registration(s, registrations, ["nm_munic", "nm_gerfe", "cd_cnae"])
    tier = F.col("classificacao_risco_final")
    agg = rows.where(F.col("nm_gerfe").isNotNull()).groupBy("nm_gerfe").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.count_distinct("nm_munic").alias("municipios_distintos"),
        F.count_distinct("cd_cnae").alias("atividades_distintas"),
        F.count_if(tier == "CRÍTICO").alias("criticos"),
        F.count_if(tier == "ALTO").alias("altos"),
        mean2("score_total").alias("score_medio"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        mean2("taxa_permanencia_cancelamento_perc").alias("media_permanencia"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("saldo_credor_atual").alias("saldo_medio"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        mean2("qtde_indicios").alias("media_indicios"),
    )
    return agg.select(
        "nm_gerfe", "qtd_empresas", "total_protocolos", "media_protocolos", "municipios_distintos",
        "atividades_distintas", "criticos", "altos",
        pct(F.col("criticos") + F.col("altos"), "qtd_empresas").alias("perc_alto_risco"), "score_medio",
        "ainda_canceladas", "media_permanencia", "saldo_total", "saldo_medio", "total_indicios", "media_indicios",
    )


def by_activity(s: DataFrame, registrations: DataFrame, min_companies: int = 10, n: int = 15) -> DataFrame:
    """Activity codes with enough scored companies, by company count."""
    rows = with_registration(s, registrations, ["cd_cnae", "de_cnae"])
    agg = rows.where(F.col("cd_cnae").isNotNull()).groupBy("cd_cnae").agg(
        F.max("de_cnae").alias("descricao"),
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.count_if(is_high_risk()).alias("alto_risco"),
        mean2("score_total").alias("score_total_medio"),
        mean2("score_comportamento").alias("score_comportamento_medio"),
        mean2("score_credito").alias("score_credito_medio"),
        mean2("score_indicios").alias("score_indicios_medio"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("saldo_credor_atual").alias("saldo_medio"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        F.sum("qtde_indicios_graves").cast(LONG).alias("total_graves"),
        F.sum("flag_empresa_reincidente").cast(LONG).alias("reincidentes"),
    ).where(F.col("qtd_empresas") >= min_companies)
    head = top_n(agg, [F.col("qtd_empresas").desc(), F.col("cd_cnae").asc()], n, "posicao")
    return head.select(
        "posicao", "cd_cnae", "descricao", "qtd_empresas", "total_protocolos", "media_protocolos", "alto_risco",
        pct("alto_risco", "qtd_empresas").alias("perc_alto_risco"), "score_total_medio", "score_comportamento_medio",
        "score_credito_medio", "score_indicios_medio", "saldo_total", "saldo_medio", "total_indicios", "total_graves",
        "reincidentes", pct("reincidentes", "qtd_empresas").alias("perc_reincidentes"),
    )


def by_indication_tier(indication_summary: DataFrame) -> DataFrame:
    """Per indication tier, in severity order, companies without indications last."""
    agg = indication_summary.groupBy("classificacao_risco_indicios").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        mean2("qtde_indicios").alias("media_indicios"),
        F.max("qtde_indicios").cast(LONG).alias("max_indicios"),
        F.sum("qtde_indicios_graves").cast(LONG).alias("total_graves"),
        mean2("qtde_indicios_graves").alias("media_graves"),
        round2(F.sum("soma_scores_indicios")).alias("soma_total_scores"),
        mean2("soma_scores_indicios").alias("media_scores"),
        F.sum("flag_tem_indicios").cast(LONG).alias("com_indicios"),
        F.sum("flag_tem_indicios_graves").cast(LONG).alias("com_indicios_graves"),
    )
    agg = with_share(agg, "qtd_empresas").withColumn("ordem", ordinal("classificacao_risco_indicios", INDICATION_TIERS))
    return agg.select(
        "classificacao_risco_indicios", "ordem", "qtd_empresas", "percentual", "total_indicios", "media_indicios",
        "max_indicios", "total_graves", "media_graves", "soma_total_scores", "media_scores", "com_indicios",
        "com_indicios_graves",
    )


def top_indications(indication_summary: DataFrame, scores: DataFrame, n: int = 20) -> DataFrame:
    """Scored companies with the heaviest current indications."""
    rows = indication_summary.where(F.col("qtde_indicios") > 0).join(
        scores.select("cnpj", "score_total", "classificacao_risco_final", "total_protocolos"), "cnpj"
    )
    head = top_n(rows, [F.col("soma_scores_indicios").desc(), F.col("qtde_indicios").desc(), F.col("cnpj").asc()],
                 n, "posicao")
    return head.select(
        "posicao", "cnpj", "qtde_indicios", "qtde_tipos_indicios_distintos", "qtde_indicios_graves",
        "soma_scores_indicios", "classificacao_risco_indicios", "score_total", "classificacao_risco_final",
        "total_protocolos",
    )


def risk_credit_matrix(s: DataFrame) -> DataFrame:
    """Fixed tiers crossed with credit-balance bands; a NULL balance counts only in the total."""
    bal = F.col("saldo_credor_atual")
    agg = s.groupBy("classificacao_risco_final").agg(
        F.count_if(bal <= 0).alias("ate_zero"),
        F.count_if((bal > 0) & (bal <= 100_000)).alias("ate_100k"),
        F.count_if((bal > 100_000) & (bal <= 1_000_000)).alias("ate_1mi"),
        F.count_if(bal > 1_000_000).alias("acima_1mi"),
        F.count(F.lit(1)).alias("total"),
        money_sum(bal).alias("saldo_total"),
        mean2(bal).alias("saldo_medio"),
    )
    return agg.withColumn("ordem", ordinal("classificacao_risco_final", RISK_TIERS)).select(
        "classificacao_risco_final", "ordem", "ate_zero", "ate_100k", "ate_1mi", "acima_1mi", "total", "saldo_total",
        "saldo_medio",
    )


RECURRENCE_BANDS = ("1", "2", "3-5", "6-10", ">10")


def by_recurrence(s: DataFrame) -> DataFrame:
    """Per band of case count: 1, 2, 3-5, 6-10, more than 10."""
    n = F.col("total_protocolos")
    faixa = F.when(n == 1, "1").when(n == 2, "2").when(n <= 5, "3-5").when(n <= 10, "6-10").otherwise(">10")
    agg = s.groupBy(faixa.alias("faixa")).agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("taxa_permanencia_cancelamento_perc").alias("media_permanencia"),
        mean2("taxa_reativacao_perc").alias("media_reativacao"),
        F.count_if(is_high_risk()).alias("alto_risco"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("saldo_credor_atual").alias("saldo_medio"),
    )
    agg = with_share(agg, "qtd_empresas").withColumn("ordem", ordinal("faixa", RECURRENCE_BANDS))
    return agg.select(
        "faixa", "ordem", "qtd_empresas", "percentual", "total_protocolos", "media_permanencia", "media_reativacao",
        "alto_risco", pct("alto_risco", "qtd_empresas").alias("perc_alto_risco"), "ainda_canceladas", "saldo_total",
        "saldo_medio",
    )


def by_taxpayer_type(s: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per taxpayer type of the chosen registration."""
    rows = with_registration(s, registrations, ["nm_tipo_contribuinte"])
    agg = rows.where(F.col("nm_tipo_contribuinte").isNotNull()).groupBy("nm_tipo_contribuinte").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.count_if(is_high_risk()).alias("alto_risco"),
        mean2("score_total").alias("score_medio"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        mean2("taxa_permanencia_cancelamento_perc").alias("media_permanencia"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("saldo_credor_atual").alias("saldo_medio"),
    )
    return agg.select(
        "nm_tipo_contribuinte", "qtd_empresas", "total_protocolos", "media_protocolos", "alto_risco",
        pct("alto_risco", "qtd_empresas").alias("perc_alto_risco"), "score_medio", "ainda_canceladas",
        "media_permanencia", "saldo_total", "saldo_medio",
    )


def by_tax_regime(s: DataFrame, registrations: DataFrame, credit: DataFrame) -> DataFrame:
    """Per tax regime of the chosen registration: cases, critical and high counts, score, balance and credits."""
    rows = with_registration(s, registrations, ["nm_reg_apuracao"]).join(
        credit.select("cnpj", "vl_credito_presumido_60m"), "cnpj", "left")
    tier = F.col("classificacao_risco_final")
    return rows.where(F.col("nm_reg_apuracao").isNotNull()).groupBy("nm_reg_apuracao").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        F.count_if(tier == "CRÍTICO").alias("criticos"),
        F.count_if(tier == "ALTO").alias("altos"),
        mean2("score_total").alias("score_medio"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        money_sum0("vl_credito_presumido_60m").alias("credito_presumido_60m"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
    )


def active_risk_distribution(s: DataFrame) -> DataFrame:
    """Active (not currently cancelled) scored companies per fixed tier."""
    return s.where(F.col("flag_atualmente_cancelada") == 0).groupBy("classificacao_risco_final").agg(
        F.count(F.lit(1)).alias("qtde"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("score_total").alias("score_medio"),
        mean2("qtde_indicios").alias("indicios_medio"),
    )


BALANCE_BANDS = ("0 - Sem saldo", "1 - Até 10k", "2 - 10k a 100k", "3 - 100k a 500k", "4 - 500k a 1M", "5 - 1M a 10M",
                 "6 - Acima de 10M")
WARNING_FLAGS = ("flag_saldo_alto_cancelada", "flag_suspeita_valores_repetidos", "flag_saldo_sem_declaracao",
                 "flag_credito_muito_estavel", "flag_crescimento_anormal_saldo")


def by_balance_band(credit: DataFrame) -> DataFrame:
    """Companies per credit-balance band (NULL balance has no band): balances, credits and warning flags."""
    band = band_up_to("saldo_credor_atual", [0, 10_000, 100_000, 500_000, 1_000_000, 10_000_000], BALANCE_BANDS)
    agg = credit.groupBy(band.alias("faixa_saldo")).agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("saldo_credor_atual").alias("saldo_medio"),
        money_sum0("vl_credito_60m").alias("credito_60m"),
        money_sum0("vl_credito_presumido_60m").alias("credito_presumido_60m"),
        *[F.sum(f).cast(LONG).alias(f) for f in WARNING_FLAGS],
    )
    agg = agg.withColumn("total_flags", sum((F.col(f) for f in WARNING_FLAGS), F.lit(0)).cast(LONG))
    return with_share(agg, "qtd_empresas").withColumn("ordem", ordinal("faixa_saldo", BALANCE_BANDS))


def top_balances(credit: DataFrame, scores: DataFrame, n: int = 20) -> DataFrame:
    """Currently cancelled companies with the largest positive credit balance."""
    rows = credit.where(F.col("saldo_credor_atual") > 0).join(
        scores.select("cnpj", "flag_atualmente_cancelada", "score_total", "classificacao_risco_final",
                      "total_protocolos", "qtde_indicios"), "cnpj"
    ).where(F.col("flag_atualmente_cancelada") == 1)
    head = top_n(rows, [F.col("saldo_credor_atual").desc(), F.col("cnpj").asc()], n, "posicao")
    return head.select(
        "posicao", "cnpj", "saldo_credor_atual", "vl_credito_12m", "vl_credito_60m", "vl_credito_presumido_60m",
        "perc_valores_iguais_12m", "variacao_saldo_perc_60m", *WARNING_FLAGS, "score_total",
        "classificacao_risco_final", "total_protocolos", "qtde_indicios",
    )


def critical_cases(s: DataFrame, credit: DataFrame, n: int = 50) -> DataFrame:
    """Companies meeting any of four critical rules, tagged with six reasons; top n by score then balance."""
    rows = s.join(credit.select("cnpj", "flag_crescimento_anormal_saldo", "perc_valores_iguais_12m"), "cnpj", "left")
    bal, cancelled = F.col("saldo_credor_atual"), F.col("flag_atualmente_cancelada") == 1
    r1 = F.col("classificacao_risco_final") == "CRÍTICO"
    r2 = (bal > 1_000_000) & cancelled
    r3 = F.col("qtde_indicios_graves") >= 3
    r4 = (F.col("total_protocolos") >= 5) & cancelled
    tags = [
        (r1, "[RISCO_CRÍTICO]"), (r2, "[SALDO>1M_CANCELADA]"), (r3, "[INDÍCIOS_GRAVES>=3]"),
        (F.col("total_protocolos") >= 5, "[MUITO_REINCIDENTE]"),
        (F.col("flag_crescimento_anormal_saldo") == 1, "[CRESCIMENTO_ANORMAL]"),
        (F.col("perc_valores_iguais_12m") >= 80, "[VALORES_REPETIDOS]"),
    ]
    motives = F.concat_ws(" ", F.filter(F.array(*[F.when(c, F.lit(t)) for c, t in tags]), lambda x: x.isNotNull()))
    keep = rows.where(F.coalesce(r1 | r2 | r3 | r4, F.lit(False))).withColumn("motivos", motives)
    head = top_n(keep, [F.col("score_total").desc(), bal.desc_nulls_last(), F.col("cnpj").asc()], n, "posicao")
    return head.select("posicao", "cnpj", "score_total", "classificacao_risco_final", "saldo_credor_atual",
                       "total_protocolos", "qtde_indicios_graves", "flag_atualmente_cancelada", "motivos")


def cancellation_pattern(s: DataFrame) -> F.Column:
    return (F.when(F.col("qtde_automaticos") > F.col("qtde_manuais"), "AUTOMÁTICO")
            .when(F.col("qtde_manuais") > F.col("qtde_automaticos"), "MANUAL").otherwise("MISTO"))


def by_cancellation_pattern(s: DataFrame) -> DataFrame:
    """Companies by their dominant cancellation pattern (majority of automatic or manual cases)."""
    agg = s.groupBy(cancellation_pattern(s).alias("padrao_cancelamento_predominante")).agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2("total_protocolos").alias("media_protocolos"),
        F.sum("qtde_automaticos").cast(LONG).alias("total_automaticos"),
        F.sum("qtde_manuais").cast(LONG).alias("total_manuais"),
        mean2("taxa_permanencia_cancelamento_perc").alias("media_permanencia"),
        mean2("taxa_reativacao_perc").alias("media_reativacao"),
        F.count_if(is_high_risk()).alias("alto_risco"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
        F.sum("flag_empresa_reincidente").cast(LONG).alias("reincidentes"),
    )
    return with_share(agg, "qtd_empresas")


EFFECTIVENESS_CLASSES = ("EFETIVO", "PARCIALMENTE_EFETIVO", "POUCO_EFETIVO", "INEFETIVO")


def by_effectiveness(s: DataFrame, cases: DataFrame) -> DataFrame:
    """Companies per cancellation-effectiveness class (permanence >= 80, 50, 20, else)."""
    days = cases.where((F.col("flag_reativada") == 1) & F.col("data_reativacao").isNotNull()).groupBy("cnpj").agg(
        F.avg(F.datediff("data_reativacao", "data_inicio_protocolo").cast("double")).alias("_dias"))
    perm = F.col("taxa_permanencia_cancelamento_perc")
    cls = (F.when(perm >= 80, "EFETIVO").when(perm >= 50, "PARCIALMENTE_EFETIVO").when(perm >= 20, "POUCO_EFETIVO")
           .otherwise("INEFETIVO"))
    agg = s.join(days, "cnpj", "left").groupBy(cls.alias("efetividade_cancelamento")).agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
        mean2(perm).alias("media_permanencia"),
        F.round(F.avg("_dias"), 0).cast(LONG).alias("dias_medios_reativacao"),
        F.sum("flag_empresa_reincidente").cast(LONG).alias("reincidentes"),
        mean2("score_total").alias("score_medio"),
        money_sum("saldo_credor_atual").alias("saldo_total"),
        mean2("saldo_credor_atual").alias("saldo_medio"),
    )
    agg = with_share(agg, "qtd_empresas").withColumn("ordem", ordinal("efetividade_cancelamento",
                                                                      EFFECTIVENESS_CLASSES))
    return agg.withColumn("perc_reincidentes", pct("reincidentes", "qtd_empresas"))


def priority_list(alerts: DataFrame, scores: DataFrame, n: int = 100) -> DataFrame:
    """The companies first in audit rank with tier, alert, score, balance and case measures."""
    rows = scores.where(F.col("ranking_fiscalizacao") <= n).join(
        alerts.select("cnpj", "nivel_alerta", "prioridade_num"), "cnpj")
    return rows.select(
        "ranking_fiscalizacao", "cnpj", "score_total", "classificacao_risco_final", "nivel_alerta", "prioridade_num",
        "saldo_credor_atual", "total_protocolos", "qtde_indicios_graves", "flag_atualmente_cancelada",
    )


def full_export(s: DataFrame, registrations: DataFrame, credit: DataFrame, indication_summary: DataFrame,
                n: int = 1000) -> DataFrame:
    """Wide record of the companies first in audit rank."""
    rows = s.where(F.col("ranking_fiscalizacao") <= n)
    rows = with_registration(rows, registrations, ["nm_razao_social", "nm_munic", "cd_uf", "nm_gerfe", "cd_cnae",
                                                   "de_cnae", "nm_tipo_contribuinte", "nm_reg_apuracao"])
    rows = rows.join(credit.drop("saldo_credor_atual"), "cnpj", "left").join(
        indication_summary.select("cnpj", "qtde_tipos_indicios_distintos", "soma_scores_indicios",
                                  "classificacao_risco_indicios",
                                  F.array_join("lista_indicios_detalhada", " | ").alias("lista_indicios_detalhada")),
        "cnpj", "left")
    return rows


def executive_kpis(summary: DataFrame) -> DataFrame:
    """Seven KPI lines (secao, metrica, valor, observacao) from the executive summary."""
    r = summary
    lines = [
        ("VOLUME", "Empresas analisadas", F.col("total_empresas").cast("string"), "Empresas com histórico de cancelamento"),
        ("VOLUME", "Protocolos", F.col("total_protocolos").cast("string"), "Casos nos últimos 60 meses"),
        ("RISCO", "Risco crítico", F.concat(F.col("empresas_risco_critico").cast("string"), F.lit(" ("),
                                            brl_percent("perc_risco_critico"), F.lit(")")), "Score total >= 70"),
        ("RISCO", "Risco alto", F.col("empresas_risco_alto").cast("string"), "Score total >= 50"),
        ("EFETIVIDADE", "Permanência média", brl_percent("taxa_media_permanencia"), "Cancelamentos em vigor"),
        ("CREDITO", "Saldo credor total", F.concat(F.lit("R$ "), brl_money("saldo_credor_total")),
         "Saldo credor acumulado"),
        ("INDICIOS", "Empresas com indícios", F.col("empresas_com_indicios").cast("string"), "Indícios atuais"),
    ]
    return r.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("secao"), F.lit(b).alias("metrica"), c.alias("valor"), F.lit(d).alias("observacao"))
        for a, b, c, d in lines
    ])).alias("k")).select("k.*")


def statistical_summary(s: DataFrame, alerts: DataFrame) -> DataFrame:
    """Fifteen (categoria, metrica, valor) lines on volume, risk, score, status, credit, indications and alerts."""
    j = s.join(alerts.select("cnpj", "prioridade_num"), "cnpj", "left")
    tier = F.col("classificacao_risco_final")
    a = j.agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_protocolos").alias("cases"),
        F.count_if(tier == "CRÍTICO").alias("crit"), F.count_if(tier == "ALTO").alias("alto"),
        F.count_if(tier == "MÉDIO").alias("medio"), F.count_if(tier == "BAIXO").alias("baixo"),
        mean2("score_total").alias("score"), round2(F.max("score_total")).alias("score_max"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("canc"),
        F.count_if(F.col("flag_empresa_reincidente") == 1).alias("reinc"),
        F.coalesce(F.sum("saldo_credor_atual"), F.lit(0)).alias("saldo"),
        F.count_if(F.col("saldo_credor_atual") > 1_000_000).alias("saldo1mi"),
        F.count_if(F.col("qtde_indicios") > 0).alias("ind"), F.count_if(F.col("qtde_indicios_graves") > 0).alias("grav"),
        F.count_if(F.col("prioridade_num") <= 2).alias("urg"),
    )

    def share(c):
        return brl_percent(F.round(F.col(c) * F.lit(100).cast("decimal(20,0)") / F.col("n"), 1), 1)

    def with_pct(c):
        return F.concat(F.col(c).cast("string"), F.lit(" ("), share(c), F.lit(")"))

    lines = [
        ("VOLUME", "Total de empresas", F.col("n").cast("string")),
        ("VOLUME", "Total de protocolos", F.col("cases").cast("string")),
        ("RISCO", "Críticas", with_pct("crit")), ("RISCO", "Alto risco", with_pct("alto")),
        ("RISCO", "Médio risco", with_pct("medio")), ("RISCO", "Baixo risco", with_pct("baixo")),
        ("SCORE", "Score médio", F.col("score").cast("string")), ("SCORE", "Score máximo", F.col("score_max").cast("string")),
        ("SITUACAO", "Ainda canceladas", with_pct("canc")), ("SITUACAO", "Reincidentes", with_pct("reinc")),
        ("CREDITO", "Saldo credor total", F.concat(F.lit("R$ "), brl_money("saldo"))),
        ("CREDITO", "Saldo acima de 1 mi", F.col("saldo1mi").cast("string")),
        ("INDICIOS", "Com indícios", with_pct("ind")), ("INDICIOS", "Com indícios graves", with_pct("grav")),
        ("ALERTAS", "Ação imediata ou muito urgente", with_pct("urg")),
    ]
    return a.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("categoria"), F.lit(m).alias("metrica"), v.alias("valor")) for c, m, v in lines
    ])).alias("k")).select("k.*")


# Recalibration reports ------------------------------------------------------------------------
def score_distribution(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, mean, deviation, extremes and approximate percentiles of score_total (one row)."""
    ps = [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    agg = scores.agg(
        F.count(F.lit(1)).alias("total"),
        mean2("score_total").alias("media"),
        round2(F.stddev_samp("score_total")).alias("desvio_padrao"),
        round2(F.min("score_total")).alias("minimo"),
        round2(F.max("score_total")).alias("maximo"),
        F.percentile_approx("score_total", ps, accuracy).alias("_p"),
    )
    names = ["percentil_25", "mediana", "percentil_75", "percentil_90", "percentil_95", "percentil_99"]
    return agg.select("total", "media", "desvio_padrao", "minimo", "maximo",
                      *[round2(F.col("_p")[i]).alias(nm) for i, nm in enumerate(names)])


def component_distribution(scores: DataFrame) -> DataFrame:
    """Mean, maximum and discrete 95th percentile of each rule-score component."""
    comps = [("comportamento", "score_comportamento"), ("credito", "score_credito"), ("indicios", "score_indicios")]
    agg = scores.agg(*[x for _, c in comps for x in (
        mean2(c).alias(f"{c}_m"), round2(F.max(c)).alias(f"{c}_x"), round2(discrete_percentile(c, 0.95)).alias(f"{c}_p"),
    )])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("componente"), F.lit(i).alias("ordem"), F.col(f"{c}_m").alias("media"),
                 F.col(f"{c}_x").alias("maximo"), F.col(f"{c}_p").alias("p95"))
        for i, (name, c) in enumerate(comps, start=1)
    ])).alias("r")).select("r.*")


def tier_distribution(recalibrated: DataFrame, scores: DataFrame) -> DataFrame:
    """Companies per recalibrated tier with share, balance and mean score."""
    rows = recalibrated.select("cnpj", "classificacao_nova", "score_total").join(
        scores.select("cnpj", "saldo_credor_atual"), "cnpj")
    agg = rows.groupBy("classificacao_nova").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        money_sum0("saldo_credor_atual").alias("saldo_total"),
        mean2("score_total").alias("score_medio"),
    )
    agg = with_share(agg, "qtd_empresas").withColumn("ordem", ordinal("classificacao_nova", RISK_TIERS))
    return agg.select("classificacao_nova", "ordem", "qtd_empresas", "percentual", "saldo_total", "score_medio")


def tier_migration(recalibrated: DataFrame) -> DataFrame:
    """Companies per (fixed tier, recalibrated tier) pair."""
    return recalibrated.groupBy("classificacao_risco_final", "classificacao_nova").agg(
        F.count(F.lit(1)).alias("qtd_empresas"))


def alert_indicator_counts(scores: DataFrame) -> DataFrame:
    """Companies meeting each of ten alert indicators (overlapping)."""
    g, bal, n = F.col("qtde_indicios_graves"), F.col("saldo_credor_atual"), F.col("total_protocolos")
    return scores.agg(
        F.count_if(g >= 3).alias("graves_3_mais"), F.count_if(g == 2).alias("graves_2"),
        F.count_if(g == 1).alias("graves_1"),
        F.count_if(bal > 100_000).alias("saldo_acima_100k"), F.count_if(bal > 50_000).alias("saldo_acima_50k"),
        F.count_if(bal > 10_000).alias("saldo_acima_10k"),
        F.count_if(F.col("flag_empresa_reincidente") == 1).alias("reincidentes"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("canceladas"),
        F.count_if(n >= 5).alias("protocolos_5_mais"), F.count_if(n >= 3).alias("protocolos_3_mais"),
    )


def alert_distribution(alerts: DataFrame) -> DataFrame:
    """Companies per alert level with priority, share and balance."""
    agg = alerts.groupBy("nivel_alerta", "prioridade_num").agg(
        F.count(F.lit(1)).alias("qtd_empresas"), money_sum0("saldo_credor_atual").alias("saldo_total"))
    return with_share(agg, "qtd_empresas").select("nivel_alerta", "prioridade_num", "qtd_empresas", "percentual",
                                                  "saldo_total")


def top_by_alert(alerts: DataFrame, levels=(1, 2, 3), n: int = 20) -> DataFrame:
    """The highest-scored companies of each of the most urgent alert levels."""
    rows = alerts.where(F.col("prioridade_num").isin(*levels))
    top = top_n_per_group(rows, ["prioridade_num"], [F.col("score_total").desc(), F.col("cnpj").asc()], n, "posicao")
    return top.select("prioridade_num", "nivel_alerta", "posicao", "cnpj", "score_total", "classificacao_nova",
                      "saldo_credor_atual")


def recalibration_summary(alerts: DataFrame) -> DataFrame:
    """One row after recalibration: tiers, alert levels, score and balances."""
    t, lvl = F.col("classificacao_nova"), F.col("prioridade_num")
    return alerts.agg(
        F.count(F.lit(1)).alias("total_empresas"),
        *[F.count_if(t == x).alias(a) for x, a in zip(RISK_TIERS, ("criticos", "altos", "medios", "baixos"))],
        *[F.count_if(lvl == i).alias(a) for i, a in enumerate(
            ("acao_imediata", "muito_urgente", "urgente", "prioridade_alta", "monitorar"), start=1)],
        mean2("score_total").alias("score_medio"),
        round2(F.max("score_total")).alias("score_maximo"),
        money_sum0("saldo_credor_atual").alias("saldo_total"),
        money_sum0(F.when(lvl <= 2, F.col("saldo_credor_atual"))).alias("saldo_niveis_1_2"),
    )

