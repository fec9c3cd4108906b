"""Tax-credit balances from normal monthly returns, and the company credit mart.

A month can be declared several times (rectifying returns); the standing
return of a month is the one delivered last, ties by the larger declaration id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import flag, normalize_tax_id
from taxrisk.operators.choose import pick_max

MONEY = "decimal(18,2)"


def standing_returns(normal_returns: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One return per (company key, period) up to the reference month: the latest delivered."""
    keyed = (
        normal_returns.where(F.col("nu_per_ref") <= cfg.period_end)
        .withColumn("cnpj", normalize_tax_id("nu_cnpj"))
        .where(F.col("cnpj").isNotNull())
    )
    return pick_max(
        keyed, ["cnpj", "nu_per_ref"], [F.col("dh_entrega"), F.col("id_declaracao")],
        ["vl_cred_mes_seguinte", "vl_tot_cred"],
    )


def current_credit_balance(normal_returns: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per company: latest period, its carried-forward credit, and credits over 12 and 60 months."""
    return balance_from_standing(standing_returns(normal_returns, cfg), cfg)


def balance_from_standing(months: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The balance table from standing returns (one row per company and period)."""
    in_12 = F.col("nu_per_ref").between(cfg.credit_12m_start, cfg.period_end)
    in_60 = F.col("nu_per_ref").between(cfg.credit_60m_start, cfg.period_end)
    agg = months.groupBy("cnpj").agg(
        F.max(F.struct("nu_per_ref", "vl_cred_mes_seguinte")).alias("_last"),
        F.sum(F.when(in_12, F.col("vl_tot_cred"))).alias("_c12"),
        F.sum(F.when(in_60, F.col("vl_tot_cred"))).alias("_c60"),
    )
    return agg.select(
        "cnpj",
        F.col("_last.nu_per_ref").alias("periodo_saldo"),
        F.col("_last.vl_cred_mes_seguinte").cast(MONEY).alias("saldo_credor_atual"),
        F.coalesce(F.col("_c12"), F.lit(0)).cast(MONEY).alias("vl_credito_12m"),
        F.coalesce(F.col("_c60"), F.lit(0)).cast(MONEY).alias("vl_credito_60m"),
    )


def _months_before(period: int, n: int) -> int:
    y, m = divmod(period, 100)
    m -= n
    while m <= 0:
        m += 12
        y -= 1
    return y * 100 + m


def credit_mart(
    normal_returns: DataFrame,
    presumed_credits: DataFrame,
    metrics: DataFrame,
    cfg: RiskConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Company credit table for companies with case history (see ``credit_mart_from_standing``)."""
    months = standing_returns(normal_returns, cfg)
    return credit_mart_from_standing(months, balance_from_standing(months, cfg), presumed_credits, metrics, cfg)


def credit_mart_from_standing(
    months: DataFrame,
    balance: DataFrame,
    presumed_credits: DataFrame,
    metrics: DataFrame,
    cfg: RiskConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Company credit table for companies with case history.

    Balance and credits as in ``current_credit_balance``; presumed credits over
    12 and 60 months; ``perc_valores_iguais_12m`` the share of the 12-month
    positive balances equal to their commonest value; ``variacao_saldo_perc_60m``
    the change from the first positive balance of the 60 months to the current
    one. Warning flags: repeated values (share >= 80 over >= 3 months), very
    stable credit (variation < 5% over >= 3 months), abnormal growth (> 200%),
    a high balance (> 100,000) on a cancelled company, and a balance with no
    return in the last 6 months.
    """
    p12 = F.col("nu_per_ref").between(cfg.credit_12m_start, cfg.period_end)
    p60 = F.col("nu_per_ref").between(cfg.credit_60m_start, cfg.period_end)

    # Commonest positive balance of the last 12 months: count per (company, value), keep the largest count.
    recent = months.where(p12 & (F.col("vl_cred_mes_seguinte") > 0))
    per_value = recent.groupBy("cnpj", "vl_cred_mes_seguinte").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_value.groupBy("cnpj").agg(F.max("_n").alias("_top"), F.sum("_n").alias("_months12"))

    # One pass: the first positive balance of the 60 months, and the spread of the last 12.
    value = F.col("vl_cred_mes_seguinte")
    per_company = months.where(p60).groupBy("cnpj").agg(
        F.min(F.when(value > 0, F.struct("nu_per_ref", "vl_cred_mes_seguinte"))).alias("_firstpos"),
        F.min(F.when(p12, value)).alias("_min12"), F.max(F.when(p12, value)).alias("_max12"),
        F.count(F.when(p12, value)).alias("_n12"),
    ).withColumn("_first", F.col("_firstpos.vl_cred_mes_seguinte")).drop("_firstpos")

    presumed = (
        presumed_credits.withColumn("cnpj", normalize_tax_id("nu_cnpj"))
        .where(F.col("cnpj").isNotNull() & (F.col("nu_per_ref") <= cfg.period_end))
        .groupBy("cnpj")
        .agg(
            F.sum(F.when(F.col("nu_per_ref") >= cfg.credit_12m_start, F.col("vl_credito_presumido"))).alias("_pc12"),
            F.sum(F.when(F.col("nu_per_ref") >= cfg.credit_60m_start, F.col("vl_credito_presumido"))).alias("_pc60"),
        )
    )

    spine = metrics.select("cnpj", "flag_atualmente_cancelada")
    m = (
        spine.join(balance, "cnpj", "left")
        .join(repeated, "cnpj", "left")
        .join(per_company, "cnpj", "left")
        .join(presumed, "cnpj", "left")
    )
    saldo = F.col("saldo_credor_atual")
    perc_equal = F.when(F.col("_months12") > 0, F.round(F.col("_top") * 100.0 / F.col("_months12"), 2))
    variation = F.when(F.col("_first") > 0, F.round((saldo - F.col("_first")) * 100.0 / F.col("_first"), 2))
    stable = F.when(
        (F.col("_n12") >= 3) & (F.col("_max12") > 0),
        (F.col("_max12") - F.col("_min12")) * 100.0 / F.col("_max12") < 5,
    )
    stale_limit = _months_before(cfg.period_end, 6)
    return m.select(
        "cnpj",
        "periodo_saldo",
        saldo.alias("saldo_credor_atual"),
        F.coalesce("vl_credito_12m", F.lit(0)).cast(MONEY).alias("vl_credito_12m"),
        F.coalesce("vl_credito_60m", F.lit(0)).cast(MONEY).alias("vl_credito_60m"),
        F.coalesce("_pc12", F.lit(0)).cast(MONEY).alias("vl_credito_presumido_12m"),
        F.coalesce("_pc60", F.lit(0)).cast(MONEY).alias("vl_credito_presumido_60m"),
        perc_equal.cast("double").alias("perc_valores_iguais_12m"),
        variation.cast("double").alias("variacao_saldo_perc_60m"),
        flag((saldo > 100000) & (F.col("flag_atualmente_cancelada") == 1)).alias("flag_saldo_alto_cancelada"),
        flag((perc_equal >= 80) & (F.col("_months12") >= 3)).alias("flag_suspeita_valores_repetidos"),
        flag((saldo > 0) & (F.col("periodo_saldo") <= stale_limit)).alias("flag_saldo_sem_declaracao"),
        flag(stable).alias("flag_credito_muito_estavel"),
        flag(variation > 200).alias("flag_crescimento_anormal_saldo"),
    )
