"""Jobs that build and publish the marts, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.functions import flag, format_tax_id, normalize_tax_id
from taxrisk.operators.materialize import Workspace
from taxrisk.plans import indications as I
from taxrisk.plans import scores as S
from taxrisk.plans.marts import Marts
from taxrisk.sources.ingest import ingest_validated_sources as ingest


def normalize_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw company id of the case feed with its key, masked form and validity."""
    raw = Marts.of(spark, root).sources.protocols.select(F.col("cnpj").alias("cnpj_bruto"))
    raw = raw.where(F.col("cnpj_bruto").isNotNull()).distinct()
    key = normalize_tax_id("cnpj_bruto")
    return raw.select(
        "cnpj_bruto",
        key.alias("cnpj"),
        F.when(key.isNotNull(), format_tax_id(key)).alias("cnpj_formatado"),
        flag(key.isNotNull()).alias("valido"),
    )


def build_case_base(spark: SparkSession, root: str) -> DataFrame:
    """One row per case of the last 60 months with the company's registration attributes."""
    return Marts.of(spark, root).case_base


def build_company_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-company case counts, permanence and reactivation rates, repeat and cancellation flags."""
    return Marts.of(spark, root).metrics


def current_credit_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per-company carried-forward credit balance and 12- and 60-month credits."""
    return Marts.of(spark, root).balance


def build_credit_mart(spark: SparkSession, root: str) -> DataFrame:
    """Company credit table with presumed credits, repeated-value share, balance change and warnings."""
    return Marts.of(spark, root).credit


def build_indication_summary(spark: SparkSession, root: str) -> DataFrame:
    """Current indications per company with case history: counts, severity, tier and descriptions."""
    return Marts.of(spark, root).indication_summary


def build_company_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rule score, fixed tier and audit rank of every company with case history."""
    return Marts.of(spark, root).scores


def build_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cancellation activity."""
    return Marts.of(spark, root).monthly


def build_auditor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-auditor volume and effectiveness over manual cases."""
    return Marts.of(spark, root).auditors


def recalibrate_score_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Percentile-based tiers and risk rank of every scored company, with the cut-offs."""
    return Marts.of(spark, root).recalibrated


def assign_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert level of every scored company; the recalibrated table with the alert columns is written beside it."""
    m = Marts.of(spark, root)
    m.extra("recalibrated_scores", lambda: S.recalibrated_table(m.recalibrated, m.alerts, m.scores))
    return m.alerts


def build_executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row executive summary, written as a table."""
    m = Marts.of(spark, root)
    return m.extra("executive_summary", lambda: S.executive_summary(m.alerts, m.scores, m.metrics))


def company_current_status(spark: SparkSession, root: str) -> DataFrame:
    """Live registration status of each company with case history."""
    m = Marts.of(spark, root)
    keys = m.metrics.select("cnpj")
    regs = m.registrations.select("cnpj", "cd_sit_cadastral", "nm_sit_cadastral")
    return keys.join(regs, "cnpj", "left").select(
        "cnpj", "cd_sit_cadastral", "nm_sit_cadastral", flag(F.col("cd_sit_cadastral") == 1).alias("esta_ativa_agora")
    )


def refresh_cancelled_flag(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the current-cancellation flag of the scores from the live registry.

    The flag becomes 0 when any registration of the company is active, else 1.
    A new scores snapshot carrying the refreshed flag is written beside the
    previous one; the result reports each company's old and new flag.
    """
    m = Marts.of(spark, root)
    active = (
        m.sources.registry.where(F.col("cd_sit_cadastral") == 1)
        .select(normalize_tax_id("nu_cnpj").alias("cnpj"))
        .where(F.col("cnpj").isNotNull())
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    report = m.metrics.select("cnpj", F.col("flag_atualmente_cancelada").alias("flag_anterior")).join(
        active, "cnpj", "left"
    ).select(
        "cnpj",
        "flag_anterior",
        F.when(F.col("_active") == 1, 0).otherwise(1).cast("int").alias("flag_atualmente_cancelada"),
    ).withColumn("alterada", flag(F.col("flag_anterior") != F.col("flag_atualmente_cancelada")))
    snapshot = m.scores.drop("flag_atualmente_cancelada").join(
        report.select("cnpj", "flag_atualmente_cancelada"), "cnpj", "left"
    )
    m.extra("scores_refreshed", lambda: snapshot)
    return report


def ingest_validated_sources(spark: SparkSession, root: str) -> DataFrame:
    """Read the twelve raw tables under their declared schemas and write keyed, validated copies.

    The copies go under the session's workspace (``ingested/<table>/status=...``).
    """
    return ingest(spark, root, Workspace(spark).path("ingested", Marts.of(spark, root).tag))


def indication_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Current indications per type: rows, companies, mean score, severe and critical rows."""
    return I.indication_type_breakdown(Marts.of(spark, root).sources.indications)
