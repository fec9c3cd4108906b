"""Report jobs over the marts, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxrisk.jobs.marts import build_executive_summary

from taxrisk.functions import format_tax_id
from taxrisk.operators.materialize import Workspace
from taxrisk.plans.marts import Marts
from taxrisk.plans.reports import standard as R
from taxrisk.plans.reports.common import scored_companies
from taxrisk.sources.export import export_spreadsheet, localize, write_csv


def _s(m: Marts) -> DataFrame:
    return scored_companies(m.scores, m.metrics)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Latest 24 months of cancellation activity."""
    return R.monthly_trend(Marts.of(spark, root).monthly)


def annual_trend(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation activity per year."""
    return R.annual_trend(Marts.of(spark, root).monthly)


def temporal_overview(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard time view per year."""
    return R.temporal_overview(Marts.of(spark, root).monthly)


def auditor_performance(spark: SparkSession, root: str) -> DataFrame:
    """Every auditor by case volume."""
    return R.auditor_performance(Marts.of(spark, root).auditors)


def auditor_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 auditors with at least 10 manual cases by effectiveness."""
    return R.auditor_ranking(Marts.of(spark, root).auditors)


def automatic_vs_manual(spark: SparkSession, root: str) -> DataFrame:
    """Automatic against manual cancellations."""
    return R.automatic_vs_manual(Marts.of(spark, root).case_base)


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Cases per reason code and event type."""
    return R.reason_breakdown(Marts.of(spark, root).case_base)


def reason_overview(spark: SparkSession, root: str) -> DataFrame:
    """Totals, leading reason, top 10 reasons and totals per event type."""
    return R.reason_overview(R.reason_breakdown(Marts.of(spark, root).case_base))


def reason_cases(spark: SparkSession, root: str, motivo: int = 2) -> DataFrame:
    """Latest 100 cases of one reason code (default 2)."""
    return R.reason_cases(Marts.of(spark, root).case_base, motivo)


def general_statistics(spark: SparkSession, root: str) -> DataFrame:
    """One-row overview of the scored companies."""
    return R.general_statistics(_s(Marts.of(spark, root)))


def by_risk_tier(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies per fixed risk tier."""
    return R.by_risk_tier(_s(Marts.of(spark, root)))


def by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 municipalities with at least five scored companies."""
    m = Marts.of(spark, root)
    return R.by_municipality(_s(m), m.registrations)


def by_regional_office(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies per regional tax office."""
    m = Marts.of(spark, root)
    return R.by_regional_office(_s(m), m.registrations)


def by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 activity codes with at least ten scored companies."""
    m = Marts.of(spark, root)
    return R.by_activity(_s(m), m.registrations)


def by_indication_tier(spark: SparkSession, root: str) -> DataFrame:
    """Companies per indication tier."""
    return R.by_indication_tier(Marts.of(spark, root).indication_summary)


def top_indications(spark: SparkSession, root: str) -> DataFrame:
    """The 20 scored companies with the heaviest current indications."""
    m = Marts.of(spark, root)
    return R.top_indications(m.indication_summary, m.scores)


def risk_credit_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Fixed risk tiers crossed with credit-balance bands."""
    return R.risk_credit_matrix(_s(Marts.of(spark, root)))


def by_recurrence(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies per band of case count."""
    return R.by_recurrence(_s(Marts.of(spark, root)))


def by_taxpayer_type(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies per taxpayer type."""
    m = Marts.of(spark, root)
    return R.by_taxpayer_type(_s(m), m.registrations)


def by_tax_regime(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies per tax regime."""
    m = Marts.of(spark, root)
    return R.by_tax_regime(_s(m), m.registrations, m.credit)


def active_risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active scored companies per fixed tier."""
    return R.active_risk_distribution(_s(Marts.of(spark, root)))


def by_balance_band(spark: SparkSession, root: str) -> DataFrame:
    """Companies per credit-balance band."""
    return R.by_balance_band(Marts.of(spark, root).credit)


def top_balances(spark: SparkSession, root: str) -> DataFrame:
    """The 20 cancelled companies with the largest positive credit balance."""
    m = Marts.of(spark, root)
    return R.top_balances(m.credit, m.scores)


def critical_cases(spark: SparkSession, root: str) -> DataFrame:
    """Critical companies by four rules, tagged with six reasons."""
    m = Marts.of(spark, root)
    return R.critical_cases(_s(m), m.credit)


def by_cancellation_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies by dominant cancellation pattern."""
    return R.by_cancellation_pattern(_s(Marts.of(spark, root)))


def by_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Scored companies per cancellation-effectiveness class."""
    m = Marts.of(spark, root)
    return R.by_effectiveness(_s(m), m.cases)


def priority_list(spark: SparkSession, root: str) -> DataFrame:
    """The 100 companies first in audit rank, written as the top-100 table."""
    m = Marts.of(spark, root)
    return m.extra("top100", lambda: R.priority_list(m.alerts, m.scores))


def full_export(spark: SparkSession, root: str) -> DataFrame:
    """Wide record of the 1,000 companies first in audit rank."""
    m = Marts.of(spark, root)
    return R.full_export(_s(m), m.registrations, m.credit, m.indication_summary)


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Seven executive KPI lines."""
    return R.executive_kpis(build_executive_summary(spark, root))


def statistical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen summary lines."""
    m = Marts.of(spark, root)
    return R.statistical_summary(_s(m), m.alerts)


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the total rule score."""
    return R.score_distribution(Marts.of(spark, root).scores)


def component_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum and 95th percentile of the three score components."""
    return R.component_distribution(Marts.of(spark, root).scores)


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Companies per recalibrated tier."""
    m = Marts.of(spark, root)
    return R.tier_distribution(m.recalibrated, m.scores)


def tier_migration(spark: SparkSession, root: str) -> DataFrame:
    """Fixed tiers against recalibrated tiers."""
    return R.tier_migration(Marts.of(spark, root).recalibrated)


def alert_indicator_counts(spark: SparkSession, root: str) -> DataFrame:
    """Companies meeting each of ten alert indicators."""
    return R.alert_indicator_counts(Marts.of(spark, root).scores)


def alert_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Companies per alert level."""
    return R.alert_distribution(Marts.of(spark, root).alerts)


def top_by_alert(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 companies of each of the three most urgent alert levels."""
    return R.top_by_alert(Marts.of(spark, root).alerts)


def recalibration_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary after recalibration."""
    return R.recalibration_summary(Marts.of(spark, root).alerts)


# The standard analyses in their usual order, with the names their outputs are saved under.
STANDARD_ANALYSES = (
    ("Indicadores Executivos", executive_kpis),
    ("Estatisticas Gerais", general_statistics),
    ("Analise por Classificacao de Risco", by_risk_tier),
    ("Evolucao Mensal", monthly_trend),
    ("Evolucao Anual", annual_trend),
    ("Analise por Municipio", by_municipality),
    ("Analise por Gerencia Regional", by_regional_office),
    ("Analise por Atividade Economica", by_activity),
    ("Faixas de Saldo Credor", by_balance_band),
    ("Maiores Saldos em Empresas Canceladas", top_balances),
    ("Classificacao de Indicios", by_indication_tier),
    ("Maiores Indicios", top_indications),
    ("Desempenho dos Fiscais", auditor_performance),
    ("Ranking de Fiscais", auditor_ranking),
    ("Matriz Risco x Credito", risk_credit_matrix),
    ("Analise de Reincidencia", by_recurrence),
    ("Casos Criticos", critical_cases),
    ("Padrao de Cancelamento", by_cancellation_pattern),
    ("Efetividade do Cancelamento", by_effectiveness),
    ("Automatico x Manual", automatic_vs_manual),
    ("Analise por Tipo de Contribuinte", by_taxpayer_type),
    ("Analise por Regime de Apuracao", by_tax_regime),
    ("Lista de Prioridades", priority_list),
    ("Resumo Estatistico", statistical_summary),
    ("Exportacao Completa", full_export),
)


def analysis_file_name(title: str) -> str:
    """The saved name of an analysis: lower case, spaces as underscores."""
    return title.lower().replace(" ", "_")


def run_standard_analyses(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Run the standard analyses by name (all by default) and save each as CSV; list what was saved."""
    folder = Workspace(spark).path("analyses", Marts.of(spark, root).tag)
    chosen = [(t, f) for t, f in STANDARD_ANALYSES if names is None or t in names]
    unknown = set(names or []) - {t for t, _ in STANDARD_ANALYSES}
    if unknown:
        raise ValueError(f"unknown analyses: {sorted(unknown)}")
    rows = []
    for i, (title, job) in enumerate(chosen, start=1):
        name = analysis_file_name(title)
        result = job(spark, root)
        path = write_csv(result, f"{folder}/{name}")
        rows.append((i, title, name, path, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(rows, "numero int, analise string, nome_arquivo string, caminho string, linhas long")


def export_priority_spreadsheet(spark: SparkSession, root: str) -> DataFrame:
    """Export every scored company in audit-rank order as a spreadsheet with Brazilian number formats."""
    m = Marts.of(spark, root)
    rows = m.scores.join(m.alerts.select("cnpj", "nivel_alerta"), "cnpj").join(
        m.registrations.select("cnpj", "nm_razao_social", "nm_munic"), "cnpj", "left").join(
        m.metrics.select("cnpj", "taxa_permanencia_cancelamento_perc"), "cnpj")
    out = localize(rows.select(
        "ranking_fiscalizacao", "cnpj", "nm_razao_social", "nm_munic", "classificacao_risco_final", "nivel_alerta",
        "score_total", "saldo_credor_atual", "taxa_permanencia_cancelamento_perc", "total_protocolos",
        "qtde_indicios_graves",
    ).withColumn("cnpj", format_tax_id("cnpj")), money=["saldo_credor_atual"],
        percent=["taxa_permanencia_cancelamento_perc"]).orderBy("ranking_fiscalizacao")
    export_spreadsheet(out, Workspace(spark).path("exports"), "ranking_empresas")
    return out
