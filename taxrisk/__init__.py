"""Taxpayer-risk analytics on Spark.

From state VAT registrations, cancellation cases, returns, payments, invoices
and ownership records, build company features and rule scores, train Spark ML
models that find active companies resembling cancelled ones, and produce
ranked audit queues and reports.
"""

from taxrisk.config import DEFAULT_CONFIG, RiskConfig

__all__ = ["DEFAULT_CONFIG", "RiskConfig"]
