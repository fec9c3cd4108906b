"""Companies that carry on where a cancelled one stopped, found through the partners they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import flag, normalize_tax_id

_SLICE = 1000  # cancelled companies of one partner that are paired in one place


def partners(ownership_links: DataFrame) -> DataFrame:
    """cnpj and socio for every company and partner, each pair once, active or not."""
    rows = ownership_links.where(F.col("nm_relacao").isin("SOCIO", "SÓCIO"))
    pairs = rows.select(normalize_tax_id("nu_cnpj_princ").alias("cnpj"), F.coalesce("nu_cnpj_secund", "nu_cpf_secund").alias("socio"))
    return pairs.where(F.col("cnpj").isNotNull() & F.col("socio").isNotNull()).distinct()


def successor_companies(metrics: DataFrame, registrations: DataFrame, ownership_links: DataFrame, days: int = 730) -> DataFrame:
    """Pairs of a cancelled company and an active one that shares a partner and opened 1 to ``days`` days later.

    The join is on partner and opening period, so only companies near in time meet: periods are ``days`` long, and
    a cancellation looks into its own period and the next. A partner of very many companies is dealt out by the
    cancelled company, so that no task has to pair all of them.
    """
    places = ["cnpj", "cd_cnae", "cd_munic"]
    cancelled = metrics.where(F.col("flag_atualmente_cancelada") == 1).select("cnpj", F.col("data_ultimo_cancelamento").alias("dia"))
    opened = registrations.where((F.col("cd_sit_cadastral") == 1) & F.col("dt_inicio_icms").isNotNull())
    period = F.floor(F.unix_date("dia") / days)
    cancelled = cancelled.join(registrations.select(*places), "cnpj", "left").withColumn("periodo", F.explode(F.array(period, period + 1)))
    opened = opened.select(*places, F.col("dt_inicio_icms").alias("dia")).withColumn("periodo", period)

    links = partners(ownership_links)
    before, after = links.join(cancelled, "cnpj"), links.join(opened, "cnpj")
    # Partners with few companies stay in one slice; the others' successors are repeated for each slice.
    met = before.groupBy("socio", "periodo").agg(F.ceil(F.count(F.lit(1)) / _SLICE).alias("fatias"))
    before = before.join(met, ["socio", "periodo"]).withColumn("fatia", F.pmod(F.xxhash64("cnpj"), "fatias"))
    after = after.join(met, ["socio", "periodo"]).withColumn("fatia", F.explode(F.sequence(F.lit(0).cast("long"), F.col("fatias") - 1)))

    a, b = before.alias("a"), after.alias("b")
    gap = F.date_diff("b.dia", "a.dia")
    same = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in ("socio", "periodo", "fatia")]
    pairs = a.join(b, [*same, F.col("a.cnpj") != F.col("b.cnpj"), gap.between(1, days)])
    return pairs.groupBy(F.col("a.cnpj").alias("cnpj_cancelada"), F.col("b.cnpj").alias("cnpj_sucessora")).agg(
        F.count(F.lit(1)).alias("socios_em_comum"),
        F.max(gap).alias("dias_ate_abertura"),
        F.max(flag(F.col("a.cd_cnae") == F.col("b.cd_cnae"))).alias("mesma_atividade"),
        F.max(flag(F.col("a.cd_munic") == F.col("b.cd_munic"))).alias("mesmo_municipio"),
    )
