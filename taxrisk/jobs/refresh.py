"""All risk tables built in one run and published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxrisk.jobs import marts, model, views
from taxrisk.plans.marts import Marts

#: The published tables and the jobs that build them.
RISK_TABLES = {
    "case_base": marts.build_case_base,
    "company_metrics": marts.build_company_metrics,
    "credit_mart": marts.build_credit_mart,
    "indication_summary": marts.build_indication_summary,
    "company_scores": marts.build_company_scores,
    "monthly_summary": marts.build_monthly_summary,
    "auditor_summary": marts.build_auditor_summary,
    "accountant_scores": views.build_accountant_scores,
    "caseload": views.build_caseload,
    "executive_summary": marts.build_executive_summary,
    "recalibrated_scores": marts.assign_alerts,
    "predictions": model.active_company_scores,
}


def refresh_risk_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build all risk tables from the sources as they are now and publish them together; their row counts.

    ``taxrisk.sources.store.Store(spark, root).table(name)`` reads a table by its name in any later session. If a
    build fails, the job fails and the tables of the run before stay in place.
    """
    Marts.forget(spark, root)
    m = Marts.of(spark, root)
    m.refresh()
    return m.store.publish({name: lambda job=job: job(spark, root) for name, job in RISK_TABLES.items()})
