"""Feature, cohort and feature-table jobs, each a function of (spark, source folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxrisk.plans import cohorts as H
from taxrisk.plans import derived as D
from taxrisk.plans import drift
from taxrisk.plans.features import BLOCK_COLUMNS
from taxrisk.plans.marts import Marts


def indication_features(spark: SparkSession, root: str) -> DataFrame:
    """Current indications per company: rows, score sum, types, omission and severe-code flags."""
    return Marts.of(spark, root).block("indications")


def simplified_return_features(spark: SparkSession, root: str) -> DataFrame:
    """Revenue statistics from simplified monthly returns."""
    return Marts.of(spark, root).block("simplified")


def normal_return_features(spark: SparkSession, root: str) -> DataFrame:
    """Sums and month counts from normal monthly returns."""
    return Marts.of(spark, root).block("normal")


def payment_features(spark: SparkSession, root: str) -> DataFrame:
    """ICMS payments under the listed revenue codes."""
    return Marts.of(spark, root).block("payments")


def card_features(spark: SparkSession, root: str) -> DataFrame:
    """Card and instant-payment totals reported by payment institutions."""
    return Marts.of(spark, root).block("cards")


def issued_invoice_features(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing e-invoices per issuing company."""
    return Marts.of(spark, root).block("issued")


def received_invoice_features(spark: SparkSession, root: str) -> DataFrame:
    """Incoming e-invoices per recipient company."""
    return Marts.of(spark, root).block("received")


def ownership_features(spark: SparkSession, root: str) -> DataFrame:
    """Partners and capital structure per company."""
    return Marts.of(spark, root).block("ownership")


def employment_features(spark: SparkSession, root: str) -> DataFrame:
    """Employees active at year end and their pay."""
    return Marts.of(spark, root).block("employment")


def bank_account_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid bank accounts per company."""
    return Marts.of(spark, root).block("banking")


def registry_features(spark: SparkSession, root: str) -> DataFrame:
    """Registration attributes of each company for the models."""
    return Marts.of(spark, root).block("registry")


def _union_of_blocks(m: Marts, names: list[str]) -> DataFrame:
    """The listed blocks joined over the union of their keys, missing measures as 0."""
    keys = None
    for n in names:
        k = m.block(n).select("cnpj")
        keys = k if keys is None else keys.unionByName(k)
    df = keys.distinct()
    for n in names:
        df = df.join(m.block(n), "cnpj", "left")
    cols = [c for n in names for c in BLOCK_COLUMNS[n]]
    return df.fillna(0, subset=cols)


def derived_revenue_features(spark: SparkSession, root: str) -> DataFrame:
    """Combined revenue, revenue per month, variation and zero-month rates per company."""
    m = Marts.of(spark, root)
    df = D.derive_zero_month_rates(D.derive_revenue(_union_of_blocks(m, ["simplified", "normal"])))
    return df.select("cnpj", *D.REVENUE_COLUMNS, "taxa_meses_zerados_pgdas", "taxa_meses_zerados_dime",
                     "taxa_meses_sem_movimento_dime")


def derived_payment_card_features(spark: SparkSession, root: str) -> DataFrame:
    """Payment and card ratios per company, against combined declared revenue."""
    m = Marts.of(spark, root)
    df = D.derive_card(D.derive_payment(D.derive_revenue(
        _union_of_blocks(m, ["simplified", "normal", "payments", "cards"])
    )))
    return df.select(
        "cnpj", "tem_pagamentos_icms", "pagamento_por_mes", "ratio_pagamento_receita", "tem_debito_recolher",
        "ratio_debito_credito_dime", "tem_meios_pagamento", "proporcao_pix", "divergencia_dimp_receita",
        "ratio_dimp_receita", "flag_dimp_maior_receita",
    )


def derived_structure_features(spark: SparkSession, root: str) -> DataFrame:
    """Invoice, ownership, employment, banking and indication ratios and presence flags per company."""
    wide = Marts.of(spark, root).company_features
    return wide.select(
        "cnpj", *D.INVOICE_COLUMNS, *D.OWNERSHIP_COLUMNS, *D.EMPLOYMENT_COLUMNS, *D.BANKING_COLUMNS,
        *D.INDICATION_COLUMNS,
    )


def derived_age_features(spark: SparkSession, root: str) -> DataFrame:
    """Company age in years and the new/old company flags."""
    return D.derive_age(Marts.of(spark, root).block("registry")).select("cnpj", *D.AGE_COLUMNS)


def derived_rule_scores(spark: SparkSession, root: str) -> DataFrame:
    """Omission, divergence, structure and combined basic scores and their interactions with indications."""
    wide = Marts.of(spark, root).company_features
    return wide.select("cnpj", *D.SCORE_COLUMNS, *D.INTERACTION_COLUMNS)


def training_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training cohort, written as a table."""
    return Marts.of(spark, root).training_cohort


def scoring_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Active home-state companies to score."""
    return Marts.of(spark, root).scoring_cohort


def build_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide training table: labelled cohort with every base and derived feature."""
    return Marts.of(spark, root).training_features


def build_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Wide feature table of the scoring cohort, written as the checkpoint the scoring job reads."""
    return Marts.of(spark, root).scoring_features


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feature, how far the companies being scored differ from all those that training draws from."""
    m = Marts.of(spark, root)
    features = [name for columns in BLOCK_COLUMNS.values() for name in columns]
    marked = H.cohort_marks(m.metrics, m.registrations, m.scoring_cohort)
    return drift.feature_drift(marked.join(m.company_features.select("cnpj", *features), "cnpj", "left"), features)
