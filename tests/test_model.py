"""Model pipeline pieces: evaluation, threshold sweep, planted-signal forest and save/load."""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from taxrisk.plans import model as M


def _holdout(spark, pairs):
    return spark.createDataFrame([(float(y), float(p)) for y, p in pairs], "label double, probability_1 double")


def test_evaluation_rows_on_fixed_predictions(spark):
    h = _holdout(spark, [(1, 0.9), (1, 0.6), (1, 0.2), (0, 0.7), (0, 0.1), (0, 0.3)])
    rows = {(r.metrica, r.classe): r.valor for r in M.evaluation_rows(h, 0.5).collect()}
    assert (rows[("tp", "all")], rows[("fn", "all")], rows[("fp", "all")], rows[("tn", "all")]) == (2, 1, 1, 2)
    assert rows[("precision", "1")] == 2 / 3 and rows[("recall", "1")] == 2 / 3
    assert rows[("support", "0")] + rows[("support", "1")] == 6
    assert rows[("accuracy", "all")] == 4 / 6


def test_threshold_sweep_is_exact_and_monotone(spark):
    h = _holdout(spark, [(1, 0.95), (1, 0.65), (0, 0.45), (0, 0.25), (1, 0.35)])
    rows = sorted(M.threshold_sweep(h).collect(), key=lambda r: r.limiar)
    flagged = [r.qtd_sinalizados for r in rows]
    assert flagged == sorted(flagged, reverse=True)
    r05 = next(r for r in rows if abs(r.limiar - 0.5) < 1e-9)
    assert (r05.qtd_sinalizados, r05.precisao, r05.recall, r05.perc_sinalizados) == (2, 1.0, 0.6667, 40.0)


def test_no_probability_reaches_the_threshold(spark):
    rows = M.threshold_sweep(_holdout(spark, [(1, 0.1), (0, 0.2)])).where("limiar = 0.8").first()
    assert (rows.precisao, rows.recall, rows.f1, rows.qtd_sinalizados) == (0.0, 0.0, 0.0, 0)


def test_roc_auc_exact(spark):
    h = _holdout(spark, [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.1)])
    assert abs(M.roc_auc(h) - 0.75) < 1e-12
    assert M.roc_auc(_holdout(spark, [(1, 0.9), (1, 0.2)])) == 0.0


def test_forest_finds_a_planted_signal_and_round_trips(spark, scratch_dir):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        x, noise = rnd.random(), rnd.random()
        rows.append((f"{i:014d}", x, noise, 1 if x > 0.6 else 0))
    df = spark.createDataFrame(rows, "cnpj string, x double, noise double, y int")
    data = M.split_and_weight(df, "y")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x", "noise"], outputCol="features"),
                            RandomForestClassifier(labelCol="label", weightCol="class_weight", numTrees=10, maxDepth=4,
                                                   seed=42)])
    model = pipe.fit(data.where("is_holdout = 0"))
    hold = M.probability_of_one(model.transform(data.where("is_holdout = 1")))
    assert M.roc_auc(hold) > 0.95
    model.write().overwrite().save(f"{scratch_dir}/m")
    again = M.probability_of_one(PipelineModel.load(f"{scratch_dir}/m").transform(data.where("is_holdout = 1")))
    a = {r.cnpj: r.probability_1 for r in hold.collect()}
    b = {r.cnpj: r.probability_1 for r in again.collect()}
    assert a == b
    shuffled = df.withColumn("y", (F.rand(5) > 0.6).cast("int"))
    data2 = M.split_and_weight(shuffled, "y")
    hold2 = M.probability_of_one(pipe.fit(data2.where("is_holdout = 0")).transform(data2.where("is_holdout = 1")))
    assert M.roc_auc(hold2) < 0.75


def test_wide_model_on_the_tables(spark, sf001):
    from taxrisk.jobs import model as jobs

    rows = {(r.metrica, r.classe): r.valor for r in jobs.train_cancellation_model(spark, sf001).collect()}
    assert rows[("roc_auc", "all")] >= 0.7
    n = rows[("tn", "all")] + rows[("fp", "all")] + rows[("fn", "all")] + rows[("tp", "all")]
    assert n == rows[("support", "0")] + rows[("support", "1")]
    imp = jobs.cancellation_feature_importance(spark, sf001).collect()
    assert [r.posicao for r in imp] == list(range(1, len(imp) + 1))
    assert all(a.importancia >= b.importancia for a, b in zip(imp, imp[1:]))
    pred = jobs.score_active_companies(spark, sf001)
    ranks = sorted(r.posicao_ranking for r in pred.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    hist = jobs.candidate_probability_histogram(spark, sf001).collect()
    assert len(hist) == 50 and sum(r.qtd_empresas for r in hist) == jobs.score_candidates_compact(spark, sf001).count()


def test_compact_model_with_a_single_class_reports_zero_auc(spark):
    # Made-up rows: every company in class 0.
    rows = spark.createDataFrame(
        [(f"{i:014d}", *[float(i % 7)] * len(M.COMPACT_FEATURES), 0) for i in range(50)],
        "cnpj string, " + ", ".join(f"{c} double" for c in M.COMPACT_FEATURES) + ", flag_atualmente_cancelada int")
    data = M.split_and_weight(rows, M.COMPACT.label)
    model = M.compact_pipeline(num_trees=3).fit(data.where("is_holdout = 0"))
    hold = M.probability_of_one(model.transform(data.where("is_holdout = 1")))
    auc = M.roc_auc(hold)
    rows = {(r.metrica, r.classe): r.valor for r in M.evaluation_rows(hold, auc).collect()}
    assert auc == 0.0 and rows[("roc_auc", "all")] == 0.0 and rows[("support", "0")] == 10
