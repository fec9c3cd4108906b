"""Labelled training cohort, scoring cohort and the wide feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import normalize_tax_id
from taxrisk.operators.relational import seeded_cap
from taxrisk.plans.derived import derive_all
from taxrisk.plans.features import BLOCK_COLUMNS, CATEGORICAL_COLUMNS


def training_cohort(metrics: DataFrame, registrations: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Companies with case history labelled by current cancellation, plus never-cancelled active negatives.

    Negatives are companies without a case in the window whose chosen
    registration is ``ATIVO``. When there are more than the configured maximum,
    a reproducible pseudo-random subset of exactly that size is kept: those with
    the lowest seeded hashes of their keys.
    """
    positives = metrics.select(
        "cnpj", F.col("flag_atualmente_cancelada").cast("int").alias("target_deve_cancelar"),
        F.lit("HISTORICO").alias("origem"),
    )
    candidates = (
        registrations.where(F.col("nm_sit_cadastral") == "ATIVO").select("cnpj")
        .join(metrics.select("cnpj"), "cnpj", "left_anti")
    )
    negatives = seeded_cap(candidates, "cnpj", cfg.max_training_negatives, cfg.seed).select(
        "cnpj", F.lit(0).cast("int").alias("target_deve_cancelar"), F.lit("SEM_HISTORICO").alias("origem")
    )
    return positives.unionByName(negatives)


def scoring_cohort(registry: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every company with a registration exactly ``ATIVO`` in the home state; no cap."""
    rows = registry.where((F.col("nm_sit_cadastral") == "ATIVO") & (F.col("cd_uf") == cfg.home_state))
    return rows.select(normalize_tax_id("nu_cnpj").alias("cnpj")).where(F.col("cnpj").isNotNull()).distinct()


def cohort_marks(metrics: DataFrame, registrations: DataFrame, scored: DataFrame) -> DataFrame:
    """Flags (0/1) of each company: treino if training draws from it, all negatives included, and atual if it is scored."""
    drawn = metrics.select("cnpj").unionByName(registrations.where(F.col("nm_sit_cadastral") == "ATIVO").select("cnpj"))
    sides = drawn.select("cnpj", F.lit(1).alias("treino"), F.lit(0).alias("atual"))
    sides = sides.unionByName(scored.select("cnpj", F.lit(0).alias("treino"), F.lit(1).alias("atual")))
    return sides.groupBy("cnpj").agg(F.max("treino").alias("treino"), F.max("atual").alias("atual"))


def assemble_features(spine: DataFrame, blocks: dict[str, DataFrame]) -> DataFrame:
    """Put the feature blocks beside the spine rows, default missing numbers to 0, and derive the ratios.

    Every block is one row per company. The rows of the spine and of all blocks are brought together by one shuffle,
    each block's columns packed into one. So a task sorts once, however many blocks there are, and wide rows are only
    made at the end.
    """
    rows = spine.withColumn("_listed", F.lit(True))
    for name, block in blocks.items():
        packed = F.struct(*[c for c in block.columns if c != "cnpj"]).alias(name)
        rows = rows.unionByName(block.select("cnpj", packed), allowMissingColumns=True)
    company = Window.partitionBy("cnpj")
    df = rows.withColumns({name: F.first(name, ignorenulls=True).over(company) for name in blocks}).where("_listed")
    df = df.select(*spine.columns, *[
        F.col(name)[c].alias(c) for name, block in blocks.items() for c in block.columns if c != "cnpj"])
    numeric = [c for cols in BLOCK_COLUMNS.values() for c in cols]
    df = df.fillna(0, subset=numeric)
    return derive_all(df)


def all_company_keys(registrations: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every company known to the registry or to the case history."""
    return registrations.select("cnpj").unionByName(metrics.select("cnpj")).distinct()


FEATURE_ID_COLUMNS = ["cnpj"] + CATEGORICAL_COLUMNS
