"""Weighted rule score, fixed and percentile tiers, audit rank and alert levels.

Scores are computed in decimal arithmetic from exact inputs and rounded half
up to two places, so the same inputs give the same tiers on any engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.config import ALERT_LEVELS, DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import band_at_least, pct
from taxrisk.operators.ranking import global_rank
from taxrisk.operators.stats import discrete_percentile

D = "decimal(20,4)"


def _d(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast(D)


def behaviour_score(total_cases, repeat_flag, permanence_pct) -> F.Column:
    """10 per case up to 5, 20 for a repeat company, 0.3 per point of permanence."""
    return (
        F.lit(10).cast(D) * F.least(_d(total_cases), F.lit(5).cast(D))
        + F.lit(20).cast(D) * _d(repeat_flag)
        + F.lit("0.3").cast(D) * _d(permanence_pct)
    )


def credit_score(balance) -> F.Column:
    """Points by carried-forward credit balance band; no balance scores 0."""
    b = F.col(balance) if isinstance(balance, str) else balance
    return (
        F.when(b > 1_000_000, 50).when(b > 500_000, 40).when(b > 100_000, 30).when(b > 10_000, 15)
        .when(b > 0, 5).otherwise(0).cast(D)
    )


def indication_score(count, severe, types) -> F.Column:
    """8 per indication up to 5, 15 per severe one up to 3, 5 per distinct type up to 3."""
    return (
        F.lit(8).cast(D) * F.least(_d(count), F.lit(5).cast(D))
        + F.lit(15).cast(D) * F.least(_d(severe), F.lit(3).cast(D))
        + F.lit(5).cast(D) * F.least(_d(types), F.lit(3).cast(D))
    )


def fixed_tier(score, cfg: RiskConfig = DEFAULT_CONFIG) -> F.Column:
    return band_at_least(score, cfg.tier_cutoffs, ["CRÍTICO", "ALTO", "MÉDIO", "BAIXO"])


def company_scores(
    metrics: DataFrame, balance: DataFrame, indication_summary: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Score every company with case history and rank it for audit.

    ranking_fiscalizacao orders by score_total descending, balance descending
    with NULL last, then company key.
    """
    base = (
        metrics.select("cnpj", "total_protocolos", "flag_atualmente_cancelada", "flag_empresa_reincidente",
                       "taxa_permanencia_cancelamento_perc")
        .join(balance.select("cnpj", "saldo_credor_atual"), "cnpj", "left")
        .join(indication_summary.select("cnpj", "qtde_indicios", "qtde_indicios_graves", "qtde_tipos_indicios_distintos"),
              "cnpj", "left")
    )
    zero = F.lit(0)
    comp = behaviour_score("total_protocolos", "flag_empresa_reincidente",
                           F.coalesce("taxa_permanencia_cancelamento_perc", F.lit(0.0)))
    cred = credit_score("saldo_credor_atual")
    ind = indication_score(F.coalesce("qtde_indicios", zero), F.coalesce("qtde_indicios_graves", zero),
                           F.coalesce("qtde_tipos_indicios_distintos", zero))
    total = (F.lit(cfg.weight_behaviour).cast(D) * comp + F.lit(cfg.weight_credit).cast(D) * cred
             + F.lit(cfg.weight_indications).cast(D) * ind)
    scored = base.select(
        "cnpj",
        F.round(comp, 2).cast("double").alias("score_comportamento"),
        F.round(cred, 2).cast("double").alias("score_credito"),
        F.round(ind, 2).cast("double").alias("score_indicios"),
        F.round(total, 2).cast("double").alias("score_total"),
        "total_protocolos",
        "flag_atualmente_cancelada",
        "flag_empresa_reincidente",
        F.col("saldo_credor_atual").cast("decimal(18,2)").alias("saldo_credor_atual"),
        F.coalesce("qtde_indicios", zero).cast("long").alias("qtde_indicios"),
        F.coalesce("qtde_indicios_graves", zero).cast("long").alias("qtde_indicios_graves"),
    ).withColumn("classificacao_risco_final", fixed_tier("score_total", cfg))
    ranked = global_rank(
        scored,
        [F.col("score_total").desc(), F.col("saldo_credor_atual").desc_nulls_last(), F.col("cnpj").asc()],
        "ranking_fiscalizacao",
    )
    return ranked.select(
        "cnpj", "score_comportamento", "score_credito", "score_indicios", "score_total", "classificacao_risco_final",
        "ranking_fiscalizacao", "total_protocolos", "flag_atualmente_cancelada", "flag_empresa_reincidente",
        "saldo_credor_atual", "qtde_indicios", "qtde_indicios_graves",
    )


def tier_cutoffs(scores: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: discrete percentiles of score_total (rounded to 2 places) that recalibrate the tiers.

    score_total has at most 10,001 distinct values (two decimals in 0..100), so
    the percentile buffers stay small whatever the number of companies.
    """
    pc, pa, pm = cfg.recalibration_percentiles
    return scores.agg(
        F.round(discrete_percentile("score_total", pc), 2).cast("double").alias("limiar_critico"),
        F.round(discrete_percentile("score_total", pa), 2).cast("double").alias("limiar_alto"),
        F.round(discrete_percentile("score_total", pm), 2).cast("double").alias("limiar_medio"),
    )


def recalibrate(scores: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """New tier from percentile cut-offs over all scored companies, and the risk rank."""
    cut = tier_cutoffs(scores, cfg)
    crit, high, mid = (cut.select(c).scalar() for c in ("limiar_critico", "limiar_alto", "limiar_medio"))
    s = scores.select("cnpj", "score_total", "classificacao_risco_final").select(
        "*", crit.alias("limiar_critico"), high.alias("limiar_alto"), mid.alias("limiar_medio"),
    )
    tier = (
        F.when(F.col("score_total") >= F.col("limiar_critico"), "CRÍTICO")
        .when(F.col("score_total") >= F.col("limiar_alto"), "ALTO")
        .when(F.col("score_total") >= F.col("limiar_medio"), "MÉDIO")
        .otherwise("BAIXO")
    )
    s = s.withColumn("classificacao_nova", tier)
    ranked = global_rank(s, [F.col("score_total").desc(), F.col("cnpj").asc()], "ranking_risco")
    return ranked.select(
        "cnpj", "score_total", "classificacao_risco_final", "classificacao_nova", "ranking_risco",
        "limiar_critico", "limiar_alto", "limiar_medio",
    )


def alert_priority(tier, severe, balance, repeat, cases) -> F.Column:
    """Alert level 1..5; the first matching rule wins."""
    t = F.col(tier)
    sev, bal, rep, cas = (F.col(c) for c in (severe, balance, repeat, cases))
    return (
        F.when((t == "CRÍTICO") & ((sev >= 1) | (bal > 50000)), 1)
        .when((t == "CRÍTICO") | ((t == "ALTO") & ((sev >= 1) | (rep == 1))), 2)
        .when((t == "ALTO") | ((t == "MÉDIO") & ((cas >= 3) | (bal > 10000))), 3)
        .when(t == "MÉDIO", 4)
        .otherwise(5)
        .cast("int")
    )


def alert_label(priority) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in ALERT_LEVELS]), F.col(priority) if isinstance(priority, str) else priority)


def assign_alerts(recalibrated: DataFrame, scores: DataFrame) -> DataFrame:
    """Alert level of every scored company from its new tier, severity, balance, repeat status and cases."""
    j = recalibrated.select("cnpj", "classificacao_nova", "score_total").join(
        scores.select("cnpj", "qtde_indicios_graves", "saldo_credor_atual", "flag_empresa_reincidente",
                      "total_protocolos", "flag_atualmente_cancelada"),
        "cnpj",
    )
    j = j.withColumn("_bal", F.coalesce("saldo_credor_atual", F.lit(0)))
    j = j.withColumn(
        "prioridade_num",
        alert_priority("classificacao_nova", "qtde_indicios_graves", "_bal", "flag_empresa_reincidente", "total_protocolos"),
    )
    return j.select(
        "cnpj", alert_label("prioridade_num").alias("nivel_alerta"), "prioridade_num", "classificacao_nova",
        "score_total", "saldo_credor_atual", "flag_atualmente_cancelada",
    )


def executive_summary(alerts: DataFrame, scores: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row of totals by tier, status, indications and alert level, with balances."""
    j = (
        alerts.select("cnpj", "prioridade_num")
        .join(scores.select("cnpj", "total_protocolos", "classificacao_risco_final", "flag_atualmente_cancelada",
                            "flag_empresa_reincidente", "qtde_indicios", "qtde_indicios_graves", "score_total",
                            "saldo_credor_atual"), "cnpj")
        .join(metrics.select("cnpj", "taxa_permanencia_cancelamento_perc"), "cnpj")
    )
    lvl = F.col("prioridade_num")
    money = "decimal(18,2)"
    agg = j.agg(
        F.count(F.lit(1)).alias("total_empresas"),
        F.sum("total_protocolos").cast("long").alias("total_protocolos"),
        F.count_if(F.col("classificacao_risco_final") == "CRÍTICO").alias("empresas_risco_critico"),
        F.count_if(F.col("classificacao_risco_final") == "ALTO").alias("empresas_risco_alto"),
        F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("empresas_ainda_canceladas"),
        F.count_if(F.col("flag_empresa_reincidente") == 1).alias("empresas_reincidentes"),
        F.count_if(F.col("qtde_indicios") > 0).alias("empresas_com_indicios"),
        F.count_if(F.col("qtde_indicios_graves") > 0).alias("empresas_indicios_graves"),
        *[F.count_if(lvl == i).alias(name) for i, name in enumerate(
            ["alertas_acao_imediata", "alertas_muito_urgente", "alertas_urgente", "alertas_prioridade_alta",
             "alertas_monitorar"], start=1)],
        F.round(F.avg(F.col("score_total").cast("decimal(20,2)")), 2).cast("double").alias("score_medio_total"),
        F.round(F.avg(F.col("taxa_permanencia_cancelamento_perc").cast("decimal(20,2)")), 2).cast("double")
        .alias("taxa_media_permanencia"),
        F.coalesce(F.sum("saldo_credor_atual"), F.lit(0)).cast(money).alias("saldo_credor_total"),
        F.coalesce(F.sum(F.when(lvl == 1, F.col("saldo_credor_atual"))), F.lit(0)).cast(money).alias("saldo_acao_imediata"),
        F.coalesce(F.sum(F.when(lvl <= 3, F.col("saldo_credor_atual"))), F.lit(0)).cast(money).alias("saldo_alertas_urgentes"),
    )
    return agg.select(
        "total_empresas", "total_protocolos", "empresas_risco_critico", "empresas_risco_alto",
        "empresas_ainda_canceladas", "empresas_reincidentes", "empresas_com_indicios", "empresas_indicios_graves",
        "alertas_acao_imediata", "alertas_muito_urgente", "alertas_urgente", "alertas_prioridade_alta",
        "alertas_monitorar",
        pct("empresas_risco_critico", "total_empresas").alias("perc_risco_critico"),
        pct("empresas_ainda_canceladas", "total_empresas").alias("perc_ainda_canceladas"),
        "score_medio_total", "taxa_media_permanencia", "saldo_credor_total", "saldo_acao_imediata",
        "saldo_alertas_urgentes",
    )


def recalibrated_table(recalibrated: DataFrame, alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """The scores with old and new tier, alert level, priority, risk rank and the cut-offs, for publication."""
    return (
        scores.drop("score_total", "classificacao_risco_final")
        .join(recalibrated, "cnpj")
        .join(alerts.select("cnpj", "nivel_alerta", "prioridade_num"), "cnpj")
    )
