"""The marts of one data folder, built once per Spark session and reused by every report.

Each mart is a lazy plan over the raw sources. The first time a mart is asked
for it is written as Parquet under the session's checkpoint folder and read
back, so the many reports over the same marts scan small files with short
lineages. Without a checkpoint folder they go to the session's warehouse.
"""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.operators.materialize import Workspace
from taxrisk.plans import cases as C
from taxrisk.plans import cohorts as H
from taxrisk.plans import features as X
from taxrisk.plans import credit as K
from taxrisk.plans import indications as I
from taxrisk.plans import scores as S
from taxrisk.sources.reader import Sources
from taxrisk.sources.store import Store

_LOCK = threading.Lock()
_CACHE: dict[tuple, "Marts"] = {}


class Marts:
    """Lazily built, materialised marts over the sources in ``root``."""

    def __init__(self, spark: SparkSession, root: str, cfg: RiskConfig = DEFAULT_CONFIG, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.cfg = cfg
        self.sources = Sources(spark, root)
        self.store = Store(spark, root)
        self.workspace: Workspace | None = Workspace(spark) if materialize else None
        self._built: dict[str, DataFrame] = {}
        self._objects: dict[str, object] = {}
        self._locks: dict[str, threading.RLock] = {}
        self._locks_guard = threading.Lock()
        # Each registry writes under its own folder, so two registries never overwrite each other's files.
        self.tag = uuid.uuid4().hex[:12]

    @classmethod
    def of(cls, spark: SparkSession, root: str, cfg: RiskConfig = DEFAULT_CONFIG) -> "Marts":
        """The shared instance for this session, folder and configuration."""
        key = (spark.sparkContext.applicationId, os.path.abspath(root), cfg)
        with _LOCK:
            if key not in _CACHE:
                _CACHE[key] = cls(spark, root, cfg)
            return _CACHE[key]

    @classmethod
    def forget(cls, spark: SparkSession, root: str, cfg: RiskConfig = DEFAULT_CONFIG) -> None:
        """Drop the shared instance, so the next job rebuilds the marts from the current source tables."""
        with _LOCK:
            _CACHE.pop((spark.sparkContext.applicationId, os.path.abspath(root), cfg), None)

    def _lock(self, name: str) -> threading.RLock:
        with self._locks_guard:
            return self._locks.setdefault(name, threading.RLock())

    def _mart(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        # One builder per mart even when several threads ask for it; marts only wait on the marts they read,
        # which form a DAG, so the locks cannot deadlock.
        with self._lock(name):
            if name not in self._built:
                df = build()
                if self.workspace is not None:
                    df = self.workspace.write(df, f"{self.tag}/{name}")
                self._built[name] = df
            return self._built[name]

    # Marts in dependency order: each group only reads marts of earlier groups.
    REFRESH_ORDER = (
        ("cases", "registrations", "standing_returns"),
        ("case_base", "metrics", "monthly", "balance"),
        ("auditors", "credit", "indication_summary"),
        ("scores",),
        ("recalibrated",),
        ("alerts",),
    )

    def refresh(self, parallelism: int = 4) -> None:
        """Build every mart, running the independent ones of each group as concurrent Spark jobs."""
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for group in self.REFRESH_ORDER:
                list(pool.map(lambda name: getattr(self, name), group))

    def table_path(self, name: str) -> str | None:
        return self.workspace.path("tables", f"{self.tag}/{name}") if self.workspace else None

    # Case marts -----------------------------------------------------------------
    @property
    def cases(self) -> DataFrame:
        return self._mart("cases", lambda: C.window_cases(self.sources.protocols, self.cfg))

    @property
    def registrations(self) -> DataFrame:
        return self._mart("registrations", lambda: C.chosen_registrations(self.sources.registry))

    @property
    def case_base(self) -> DataFrame:
        return self._mart("case_base", lambda: C.case_base(self.cases, self.registrations, self.cfg))

    @property
    def metrics(self) -> DataFrame:
        return self._mart("metrics", lambda: C.company_metrics(self.cases))

    @property
    def monthly(self) -> DataFrame:
        return self._mart("monthly", lambda: C.monthly_summary(self.cases))

    @property
    def auditors(self) -> DataFrame:
        return self._mart("auditors", lambda: C.auditor_summary(self.cases, self.metrics))

    # Credit and indications -------------------------------------------------------
    @property
    def standing_returns(self) -> DataFrame:
        """The standing normal return of each company and month (rectifications resolved)."""
        return self._mart("standing_returns", lambda: K.standing_returns(self.sources.normal_returns, self.cfg))

    @property
    def balance(self) -> DataFrame:
        return self._mart("balance", lambda: K.balance_from_standing(self.standing_returns, self.cfg))

    @property
    def credit(self) -> DataFrame:
        return self._mart(
            "credit",
            lambda: K.credit_mart_from_standing(self.standing_returns, self.balance, self.sources.presumed_credits,
                                                self.metrics, self.cfg),
        )

    @property
    def indication_summary(self) -> DataFrame:
        return self._mart(
            "indication_summary", lambda: I.indication_summary(self.sources.indications, self.metrics, self.cfg)
        )

    # Scores -------------------------------------------------------------------------
    @property
    def scores(self) -> DataFrame:
        return self._mart(
            "scores", lambda: S.company_scores(self.metrics, self.balance, self.indication_summary, self.cfg)
        )

    @property
    def recalibrated(self) -> DataFrame:
        return self._mart("recalibrated", lambda: S.recalibrate(self.scores, self.cfg))

    @property
    def alerts(self) -> DataFrame:
        return self._mart("alerts", lambda: S.assign_alerts(self.recalibrated, self.scores))

    # Features and cohorts ------------------------------------------------------------
    @property
    def invoice_sides(self) -> DataFrame:
        """Invoice totals per issuer and per recipient, from one scan of the largest source."""
        return self._mart("invoice_sides", lambda: X.invoice_sides(self.sources.invoices, self.cfg))

    def block(self, name: str) -> DataFrame:
        """One per-company feature block, as a lazy plan over its source."""
        src, cfg = self.sources, self.cfg
        builders = {
            "indications": lambda: X.indication_features(src.indications),
            "simplified": lambda: X.simplified_return_features(src.simplified_returns, cfg),
            "normal": lambda: X.normal_return_features(src.normal_returns, cfg),
            "payments": lambda: X.payment_features(src.payments, cfg),
            "cards": lambda: X.card_features(src.card_totals, cfg),
            "issued": lambda: X.issued_invoice_features(self.invoice_sides),
            "received": lambda: X.received_invoice_features(self.invoice_sides),
            "ownership": lambda: X.ownership_features(src.ownership_links),
            "employment": lambda: X.employment_features(src.employment, cfg),
            "banking": lambda: X.bank_account_features(src.bank_accounts),
            "registry": lambda: X.registration_features(self.registrations, cfg),
        }
        return builders[name]()

    def blocks(self, parallelism: int = 4) -> dict[str, DataFrame]:
        """All feature blocks, each written once, so that the tasks that join them don't aggregate the sources too."""
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            tables = pool.map(lambda name: self._mart(f"{name}_features", lambda: self.block(name)), X.BLOCK_COLUMNS)
            return dict(zip(X.BLOCK_COLUMNS, tables))

    @property
    def company_features(self) -> DataFrame:
        """The wide feature row of every known company, built once and shared by training and scoring."""
        return self._mart(
            "company_features",
            lambda: H.assemble_features(H.all_company_keys(self.registrations, self.metrics), self.blocks()),
        )

    @property
    def training_cohort(self) -> DataFrame:
        return self._mart("training_cohort", lambda: H.training_cohort(self.metrics, self.registrations, self.cfg))

    @property
    def scoring_cohort(self) -> DataFrame:
        return self._mart("scoring_cohort", lambda: H.scoring_cohort(self.sources.registry, self.cfg))

    @property
    def training_features(self) -> DataFrame:
        return self._mart(
            "training_features", lambda: self.training_cohort.join(self.company_features, "cnpj", "left")
        )

    @property
    def scoring_features(self) -> DataFrame:
        return self._mart("scoring_features", lambda: self.scoring_cohort.join(self.company_features, "cnpj", "left"))

    def memo(self, name: str, build: Callable[[], object]) -> object:
        """Build a non-table result (a fitted model...) once per instance."""
        with self._lock(f"memo:{name}"):
            if name not in self._objects:
                self._objects[name] = build()
            return self._objects[name]

    def extra(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Materialise another derived table under this folder's workspace, once."""
        return self._mart(name, build)
