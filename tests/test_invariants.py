"""Invariants: keys unique, ranks dense, no cancelled company in queues, plans free of UDFs and cartesian joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from taxrisk.jobs import features, marts, reports, views
from taxrisk.plans.marts import Marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_and_mart_keys_are_unique(spark, sf001):
    for df in (marts.build_company_scores(spark, sf001), features.build_scoring_features(spark, sf001),
               features.build_training_features(spark, sf001), features.registry_features(spark, sf001)):
        assert df.count() == df.select("cnpj").distinct().count()


def test_ranks_are_dense(spark, sf001):
    for df, col in ((marts.build_company_scores(spark, sf001), "ranking_fiscalizacao"),
                    (marts.recalibrate_score_tiers(spark, sf001), "ranking_risco")):
        ranks = sorted(r[0] for r in df.select(col).collect())
        assert ranks == list(range(1, len(ranks) + 1))


def test_no_cancelled_company_in_queues(spark, sf001):
    cancelled = marts.build_company_scores(spark, sf001).where("flag_atualmente_cancelada = 1").select("cnpj")
    for df in (views.alert_queue(spark, sf001), views.company_ranking(spark, sf001)):
        assert df.join(cancelled, "cnpj", "left_semi").count() == 0
    regs = spark.read.parquet(f"{sf001}/registry.parquet")
    cohort = features.scoring_cohort(spark, sf001)
    active = regs.where((F.col("nm_sit_cadastral") == "ATIVO") & (F.col("cd_uf") == "SC"))
    assert cohort.count() == active.select(F.expr("lpad(regexp_replace(nu_cnpj, '[^0-9]', ''), 14, '0')")).distinct().count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        fresh = Marts(spark, sf001)
        a = sorted(tuple(r) for r in fresh.scores.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    b = sorted(tuple(r) for r in marts.build_company_scores(spark, sf001).collect())
    assert a == b


def test_plans_have_no_python_udf_or_cartesian_join(spark, sf001):
    m = Marts(spark, sf001, materialize=False)
    from taxrisk.plans import cohorts

    plans = [
        _plan(m.scores), _plan(m.alerts), _plan(cohorts.assemble_features(cohorts.all_company_keys(
            m.registrations, m.metrics), m.blocks())),
        _plan(reports.by_municipality(spark, sf001)), _plan(views.caseload_overview(spark, sf001)),
    ]
    for p in plans:
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in p, bad


def test_concurrent_refresh_builds_the_same_marts(spark, sf001):
    fresh = Marts(spark, sf001)
    fresh.refresh(parallelism=4)
    for name in ("scores", "alerts", "credit", "auditors"):
        a = sorted(tuple(r) for r in getattr(fresh, name).collect())
        b = sorted(tuple(r) for r in getattr(Marts.of(spark, sf001), name).collect())
        assert a == b, name


def test_forget_gives_a_fresh_registry(spark, sf001):
    first = Marts.of(spark, sf001)
    Marts.forget(spark, sf001)
    second = Marts.of(spark, sf001)
    assert second is not first and Marts.of(spark, sf001) is second
