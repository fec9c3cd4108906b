"""Auditor, dashboard, case-load and accountant jobs, each a function of (spark, source folder).

Views scoped to one auditor, company or accountant take it as a keyword; the
default is chosen from the data by a lazy plan (the busiest auditor, the
company and the accountant first in their ranks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.config import RISK_TIERS
from taxrisk.jobs.marts import build_executive_summary
from taxrisk.operators.ranking import top_n
from taxrisk.plans.marts import Marts
from taxrisk.plans.reports import accountants as A
from taxrisk.plans.reports import caseload as L
from taxrisk.plans.reports import dashboard as V
from taxrisk.plans.reports.common import scored_companies
from taxrisk.sources.export import export_spreadsheet


def _auditor(m: Marts, matricula: str | None):
    return matricula if matricula is not None else V.busiest_auditor(m.auditors)


def _auditor_cases(spark: SparkSession, root: str, matricula: str | None) -> DataFrame:
    m = Marts.of(spark, root)
    return V.auditor_cases(m.case_base, m.scores, m.indication_summary, _auditor(m, matricula))


def auditor_cases(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's manual cases with company scores, tier, balance and indications."""
    return _auditor_cases(spark, root, matricula)


def auditor_case_summary(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """Summary of one auditor's manual cases."""
    return V.auditor_case_summary(_auditor_cases(spark, root, matricula))


def auditor_breakdown(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's cases by tier, reason, municipality and year."""
    return V.auditor_breakdown(_auditor_cases(spark, root, matricula))


def auditor_priorities(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's 20 highest-scored cases; all high-risk cases are exported as a spreadsheet."""
    m = Marts.of(spark, root)
    cases = _auditor_cases(spark, root, matricula)
    export_spreadsheet(V.high_risk_cases(cases).orderBy(F.col("score_total").desc_nulls_last(), "protocolo"),
                       m.workspace.path("exports"), "casos_alto_risco_fiscal")
    return V.auditor_priorities(cases)


def high_balance_cancelled(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's still-cancelled cases with balance above 100,000: count, total and the 15 largest."""
    return V.high_balance_cancelled(_auditor_cases(spark, root, matricula))


def auditor_overview(spark: SparkSession, root: str) -> DataFrame:
    """Auditor count, total cases, mean effectiveness and processing days, with the top 10 auditors by volume."""
    a = Marts.of(spark, root).auditors
    totals = a.agg(F.count(F.lit(1)).alias("total_fiscais"),
                   F.sum("qtde_protocolos_fiscal").cast("long").alias("total_protocolos"),
                   F.round(F.avg("taxa_efetividade_perc"), 2).alias("efetividade_media"),
                   F.round(F.avg("media_dias_processamento"), 1).alias("dias_processamento_medio"))
    top = top_n(a, [F.col("qtde_protocolos_fiscal").desc(), F.col("matricula_fiscal").asc()], 10, "posicao")
    return top.select("posicao", "matricula_fiscal", "nome_fiscal", "qtde_protocolos_fiscal", "taxa_efetividade_perc",
                      *[totals.select(c).scalar().alias(c) for c in totals.columns])


def company_ranking(spark: SparkSession, root: str, tiers: Sequence[str] = RISK_TIERS, min_score: float = 0.0,
                    municipality: str | None = None, repeat_only: bool = False, min_cases: int = 1,
                    order_by: str = "score_total", n: int = 50) -> DataFrame:
    """Active scored companies under filters, ranked by the chosen key, first n."""
    m = Marts.of(spark, root)
    return V.company_ranking(scored_companies(m.scores, m.metrics), m.registrations, tiers, min_score, municipality,
                             repeat_only, min_cases, order_by, n)


def alert_queue(spark: SparkSession, root: str, levels: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Active companies of the chosen alert levels, most urgent first."""
    return V.alert_queue(Marts.of(spark, root).alerts, levels)


def alert_overview(spark: SparkSession, root: str) -> DataFrame:
    """Active companies per alert level with the first ten of the three most urgent."""
    return V.alert_overview(Marts.of(spark, root).alerts)


def dashboard_overview(spark: SparkSession, root: str) -> DataFrame:
    """Landing data: the summary, the first 100 active companies, months newest first and auditors by volume."""
    m = Marts.of(spark, root)
    return V.overview(build_executive_summary(spark, root), V.active_top(m.scores, m.alerts, 100), m.monthly, m.auditors)


def sector_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per regional office and activity code: companies, cases, still cancelled and repeats."""
    m = Marts.of(spark, root)
    return V.sector_breakdown(scored_companies(m.scores, m.metrics), m.registrations)


def company_profile(spark: SparkSession, root: str, cnpj: str | None = None) -> DataFrame:
    """One company's full profile (default: the company first in audit rank)."""
    m = Marts.of(spark, root)
    company = cnpj if cnpj is not None else m.scores.where(F.col("ranking_fiscalizacao") == 1).select("cnpj")
    return V.company_profile(company, m.metrics, m.credit, m.indication_summary, m.scores, m.registrations,
                             m.case_base)


# Case load -------------------------------------------------------------------------------------------
def build_caseload(spark: SparkSession, root: str) -> DataFrame:
    """Every auditor's manual cases with indication, invoice, payment and filing measures."""
    m = Marts.of(spark, root)

    def build() -> DataFrame:
        rows = m.case_base.where((F.col("flag_cancelamento_automatico") == 0) & F.col("cod_usuario_inicio").isNotNull())
        reasons = m.cases.select("protocolo", "de_motivo")
        return L.build_caseload(rows, reasons, m.registrations, m.scores, m.indication_summary, m.company_features,
                                m.cfg)

    return m.extra("caseload", build)


def _caseload(spark: SparkSession, root: str, matricula: str | None) -> DataFrame:
    """One auditor's rows of the case-load table (default: the busiest auditor)."""
    return L.caseload_of(build_caseload(spark, root), _auditor(Marts.of(spark, root), matricula))


def caseload_overview(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's case load in one row."""
    return L.caseload_overview(_caseload(spark, root, matricula))


def caseload_breakdowns(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's case load by tier, category, reason, municipality, office and year."""
    return L.caseload_breakdowns(_caseload(spark, root, matricula))


def filing_omissions(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """Filing omissions per return type in one auditor's case load."""
    return L.filing_omissions(_caseload(spark, root, matricula))


def invoices_vs_returns(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """Companies' invoices against their declared revenue in one auditor's case load."""
    return L.invoices_vs_returns(_caseload(spark, root, matricula))


def caseload_priorities(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """One auditor's top 20 cases by priority score and 15 largest still-cancelled balances."""
    return L.caseload_priorities(_caseload(spark, root, matricula))


def caseload_final_summary(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """Closing figures of one auditor's case load."""
    return L.caseload_final_summary(_caseload(spark, root, matricula))


def caseload_report_tables(spark: SparkSession, root: str, matricula: str | None = None) -> DataFrame:
    """Write one auditor's tier summary, category summary and all high-risk case rows; list the tables written."""
    m = Marts.of(spark, root)
    c = _caseload(spark, root, matricula)
    tables = {
        "caseload_tier_summary": L.tier_summary(c),
        "caseload_category_summary": L.category_summary(c),
        "caseload_high_risk_cases": c.where(F.col("classificacao_risco_final").isin("CRÍTICO", "ALTO")),
    }
    rows = []
    for table, df in tables.items():
        name = table if matricula is None else f"{table}_{matricula}"
        written = m.extra(name, lambda df=df: df)
        rows.append((name, m.table_path(name), written.count()))
    return spark.createDataFrame(rows, "tabela string, caminho string, linhas long")


# Accountants -------------------------------------------------------------------------------------------
def _accountant_companies(m: Marts) -> DataFrame:
    return m.extra("accountant_companies", lambda: A.accountant_companies(m.registrations, m.metrics, m.scores))


def accountant_scores(spark: SparkSession, root: str) -> DataFrame:
    m = Marts.of(spark, root)
    return m.extra("accountant_scores", lambda: A.accountant_scores(_accountant_companies(m)))


def build_accountant_scores(spark: SparkSession, root: str) -> DataFrame:
    """Accountants scored by their client portfolios, with rank, tier and alert."""
    return accountant_scores(spark, root)


def accountant_ranking(spark: SparkSession, root: str, tiers: Sequence[str] = ("CRÍTICO", "ALTO", "MÉDIO"),
                       min_cancelled: int = 1, min_rate: float = 0.0, order_by: str = "ranking_contador",
                       n: int = 20) -> DataFrame:
    """First n accountants under the filters and all with a rate above 20 percent, with totals."""
    return A.accountant_ranking(accountant_scores(spark, root), tiers, min_cancelled, min_rate, order_by, n)


def accountant_overview(spark: SparkSession, root: str) -> DataFrame:
    """Accountant totals with counts by tier, alert, municipality and rate band."""
    return A.accountant_overview(accountant_scores(spark, root))


def accountant_watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Accountants to investigate first, and the highest portfolio cancellation rates."""
    return A.accountant_watchlist(accountant_scores(spark, root))


def accountant_portfolio(spark: SparkSession, root: str, accountant: str | None = None) -> DataFrame:
    """One accountant's client companies (default: the accountant first in rank)."""
    m = Marts.of(spark, root)
    who = accountant if accountant is not None else A.top_accountant(accountant_scores(spark, root))
    return A.accountant_portfolio(_accountant_companies(m), who)


def accountant_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """The 15 municipalities with most accountants: portfolio, cancelled clients, balance and mean rate."""
    return A.accountants_by_municipality(accountant_scores(spark, root))


def accountant_rate_bands(spark: SparkSession, root: str) -> DataFrame:
    """Accountants per portfolio-cancellation-rate band: accountants, portfolio, cancelled clients, balance."""
    return A.accountant_rate_bands(accountant_scores(spark, root))
