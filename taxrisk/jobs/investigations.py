"""Jobs that look for companies and months worth an audit, each a function of (spark, source folder)."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from taxrisk.config import INDICATION_CATEGORIES
from taxrisk.plans import control, crosscheck, filing, indications, precedents, successors, trade
from taxrisk.plans.marts import Marts


def monthly_revenue_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Declared revenue against invoiced sales and card receipts per company and month."""
    m = Marts.of(spark, root)
    src = m.sources
    return crosscheck.monthly_revenue_crosscheck(src.normal_returns, src.simplified_returns, src.invoices, src.card_totals, m.cfg)


def successor_companies(spark: SparkSession, root: str) -> DataFrame:
    """Active companies that partners of a cancelled company opened within two years after its cancellation."""
    m = Marts.of(spark, root)
    return successors.successor_companies(m.metrics, m.registrations, m.sources.ownership_links)


def company_indication_categories(
    spark: SparkSession, root: str, categories: Mapping[str, Collection[int]] = INDICATION_CATEGORIES
) -> DataFrame:
    """Current indications per company and category; the sums per indication tier are written beside them."""
    m = Marts.of(spark, root)
    found = indications.indication_categories(m.sources.indications, m.indication_summary, categories)
    m.workspace.write(indications.categories_by_tier(found), f"{m.tag}/indication_categories_by_tier")
    return found


def filing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken run of months in which an active company filed no return, and what it invoiced meanwhile."""
    m = Marts.of(spark, root)
    src = m.sources
    return filing.filing_gaps(m.registrations, src.simplified_returns, src.normal_returns, src.invoices, m.cfg)


def purchases_from_cancelled(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and suppliers whose registration was cancelled on the day of the invoice, with the tax credit at stake."""
    src = Marts.of(spark, root).sources
    return trade.purchases_from_cancelled(src.invoices, src.protocols)


def circular_trade(spark: SparkSession, root: str) -> DataFrame:
    """Three companies that sold to one another in a circle within a year; the yearly sales are written once for it."""
    m = Marts.of(spark, root)
    return trade.circular_trade(m.extra("yearly_sales", lambda: trade.yearly_sales(m.sources.invoices)))


def control_groups(spark: SparkSession, root: str) -> DataFrame:
    """Companies under common control, with the cancelled companies and the credit balance of their group."""
    m = Marts.of(spark, root)
    return control.control_groups(m.sources.ownership_links, m.metrics, m.balance)


def similar_cancelled_companies(spark: SparkSession, root: str) -> DataFrame:
    """For each active company, the five cancelled companies that resemble it most."""
    m = Marts.of(spark, root)
    cancelled = m.metrics.where("flag_atualmente_cancelada = 1")
    return precedents.similar_cancelled_companies(m.scoring_cohort, cancelled, m.company_features)
