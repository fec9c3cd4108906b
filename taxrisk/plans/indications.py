"""Current indications of irregularity, summarised per company with case history."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, INDICATION_CATEGORIES, RiskConfig
from taxrisk.functions import flag, normalize_tax_id


def current_indications(indications: DataFrame) -> DataFrame:
    """Current indication rows (cd_atual = 1) keyed by the cleaned company id, with NaN scores as NULL."""
    return (
        indications.where(F.col("cd_atual") == 1)
        .withColumn("cnpj", normalize_tax_id("nu_cpf_cnpj"))
        .where(F.col("cnpj").isNotNull())
        .withColumn("score", F.when(~F.isnan("nu_score"), F.col("nu_score")))
    )


def indication_summary(indications: DataFrame, spine: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per spine company: counts, severity by score, score sum, indication tier and descriptions.

    A missing (NULL or NaN) score adds 0 to the sum and is neither severe nor
    critical. Companies without current indications get zeros, the tier
    SEM_INDICIOS and an empty list.
    """
    rows = current_indications(indications).join(spine.select("cnpj").distinct(), "cnpj", "left_semi")
    agg = rows.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("qtde_indicios"),
        F.count_distinct("cd_indicio").alias("qtde_tipos_indicios_distintos"),
        F.count_if(F.col("score") >= cfg.severe_indication_score).alias("qtde_indicios_graves"),
        F.count_if(F.col("score") >= cfg.critical_indication_score).alias("qtde_indicios_criticos"),
        F.sum(F.coalesce("score", F.lit(0.0))).alias("soma_scores_indicios"),
        # Bounded by the number of indication types.
        F.array_sort(F.collect_set("de_indicio")).alias("lista_indicios_detalhada"),
    )
    out = spine.select("cnpj").distinct().join(agg, "cnpj", "left")
    n = F.coalesce("qtde_indicios", F.lit(0)).cast("long")
    total = F.coalesce("soma_scores_indicios", F.lit(0.0))
    tier = (
        F.when(n == 0, "SEM_INDICIOS")
        .when(total >= 200, "CRÍTICO")
        .when(total >= 100, "ALTO")
        .when(total >= 50, "MÉDIO")
        .otherwise("BAIXO")
    )
    graves = F.coalesce("qtde_indicios_graves", F.lit(0)).cast("long")
    return out.select(
        "cnpj",
        n.alias("qtde_indicios"),
        F.coalesce("qtde_tipos_indicios_distintos", F.lit(0)).cast("long").alias("qtde_tipos_indicios_distintos"),
        graves.alias("qtde_indicios_graves"),
        F.coalesce("qtde_indicios_criticos", F.lit(0)).cast("long").alias("qtde_indicios_criticos"),
        total.cast("double").alias("soma_scores_indicios"),
        flag(n > 0).alias("flag_tem_indicios"),
        flag(graves > 0).alias("flag_tem_indicios_graves"),
        tier.alias("classificacao_risco_indicios"),
        F.coalesce("lista_indicios_detalhada", F.array().cast("array<string>")).alias("lista_indicios_detalhada"),
    )


def indication_type_breakdown(indications: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per indication type: current rows, companies, mean score and rows at severe and critical scores.

    Description is the greatest non-NULL description of the code. Scores that
    are NULL or NaN are left out of the mean and are neither severe nor critical.
    """
    rows = current_indications(indications)
    agg = rows.groupBy("cd_indicio").agg(
        F.max("de_indicio").alias("de_indicio"),
        F.count(F.lit(1)).alias("qtde_indicios"),
        F.count_distinct("cnpj").alias("qtde_empresas"),
        F.round(F.avg(F.col("score").cast("decimal(30,6)")), 2).cast("double").alias("score_medio"),
        F.count_if(F.col("score") >= cfg.severe_indication_score).alias("qtde_graves"),
        F.count_if(F.col("score") >= cfg.critical_indication_score).alias("qtde_criticos"),
    )
    return agg.select("cd_indicio", "de_indicio", "qtde_indicios", "qtde_empresas", "score_medio", "qtde_graves",
                      "qtde_criticos")


def indication_categories(indications: DataFrame, summary: DataFrame, categories: Mapping[str, Collection[int]] = INDICATION_CATEGORIES) -> DataFrame:
    """The current indications of each company in ``summary``, counted per category of their codes.

    ``categories`` names the codes of each category; other codes count in none.
    """
    counts = {f"qtde_indicios_{name}": F.count_if(F.col("cd_indicio").isin(*codes)) for name, codes in categories.items()}
    found = current_indications(indications).groupBy("cnpj").agg(*(count.alias(name) for name, count in counts.items()))
    rows = summary.select("cnpj", "classificacao_risco_indicios", "qtde_indicios").join(found, "cnpj", "left")
    return rows.fillna(0, list(counts))


def categories_by_tier(categories: DataFrame) -> DataFrame:
    """The category counts summed per indication tier."""
    names = [c for c in categories.columns if c.startswith("qtde_indicios_")]
    return categories.groupBy("classificacao_risco_indicios").agg(*(F.sum(c).alias(c) for c in names))
