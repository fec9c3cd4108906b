"""Random-forest models that tell which companies resemble cancelled ones.

Two presets share one training path:

* ``wide``: 131 features from the assembled feature table (65 base measures,
  63 derived ones and 3 encoded categories), label ``target_deve_cancelar``.
* ``compact``: 15 measures of the rule-score marts, standardised, label
  ``flag_atualmente_cancelada``.

Training, scoring and evaluation are Spark ML pipelines and DataFrame
aggregations; rows never pass through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import activity_prefix, band_above, band_at_least, finite_or_zero
from taxrisk.operators.split import stratified_holdout, with_balanced_weights
from taxrisk.plans.derived import DERIVED_COLUMNS
from taxrisk.plans.features import BLOCK_COLUMNS

# Base measures left out of the wide model: period markers and carried-forward sums.
EXCLUDED_BASE = {"primeiro_periodo_pgdas", "ultimo_periodo_pgdas", "ultimo_periodo_dime", "ultimo_periodo_pagamento",
                 "cred_mes_anterior_dime", "cred_mes_seguinte_dime"}
WIDE_BASE = [c for cols in BLOCK_COLUMNS.values() for c in cols if c not in EXCLUDED_BASE]
ENCODED = ["regime_encoded", "uf_encoded", "cnae_encoded"]
# Feature-table column behind each encoded category, for naming importances.
ENCODED_SOURCE = {"regime_encoded": "nm_reg_apuracao", "uf_encoded": "cd_uf", "cnae_encoded": "cd_cnae"}
WIDE_FEATURES = WIDE_BASE + DERIVED_COLUMNS + ENCODED

COMPACT_FEATURES = [
    "score_comportamento", "score_credito", "score_indicios", "score_total", "total_protocolos",
    "taxa_permanencia_cancelamento_perc", "taxa_reativacao_perc", "saldo_credor_atual", "vl_credito_60m",
    "vl_credito_presumido_60m", "qtde_indicios", "soma_scores_indicios", "qtde_indicios_graves",
    "perc_valores_iguais_12m", "variacao_saldo_perc_60m",
]


@dataclass(frozen=True)
class ForestPreset:
    label: str
    num_trees: int
    max_depth: int
    min_instances_per_node: int
    standardize: bool


WIDE = ForestPreset("target_deve_cancelar", 100, 15, 10, False)
COMPACT = ForestPreset("flag_atualmente_cancelada", 100, 10, 2, True)


def prepare_wide(features: DataFrame) -> DataFrame:
    """Numeric features with NULL, NaN and infinities as 0, and the three categories with explicit unknowns."""
    numeric = [c for c in WIDE_BASE + DERIVED_COLUMNS]
    cols = {c: finite_or_zero(c) for c in numeric}
    cols["regime_cat"] = F.coalesce(F.col("nm_reg_apuracao"), F.lit("DESCONHECIDO"))
    cols["uf_cat"] = F.coalesce(F.col("cd_uf"), F.lit("XX"))
    cols["cnae_cat"] = activity_prefix("cd_cnae")
    return features.withColumns(cols)


def wide_pipeline(preset: ForestPreset = WIDE, seed: int = 42, num_trees: int | None = None) -> Pipeline:
    """Encoders (alphabetical codes, unseen values get their own code), assembler and forest.

    The codes enter the forest as numbers (their order is alphabetical), so
    the activity prefix's hundred-odd values need no wide bins.
    """
    indexer = StringIndexer(
        inputCols=["regime_cat", "uf_cat", "cnae_cat"], outputCols=["regime_code", "uf_code", "cnae_code"],
        stringOrderType="alphabetAsc", handleInvalid="keep",
    )
    as_numbers = SQLTransformer(statement=(
        "SELECT *, CAST(regime_code AS DOUBLE) AS regime_encoded, CAST(uf_code AS DOUBLE) AS uf_encoded, "
        "CAST(cnae_code AS DOUBLE) AS cnae_encoded FROM __THIS__"))
    assembler = VectorAssembler(inputCols=WIDE_FEATURES, outputCol="features")
    forest = _forest(preset, "features", seed, num_trees)
    return Pipeline(stages=[indexer, as_numbers, assembler, forest])


def compact_pipeline(preset: ForestPreset = COMPACT, seed: int = 42, num_trees: int | None = None) -> Pipeline:
    assembler = VectorAssembler(inputCols=COMPACT_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    return Pipeline(stages=[assembler, scaler, _forest(preset, "features", seed, num_trees)])


def _forest(preset: ForestPreset, features: str, seed: int, num_trees: int | None) -> RandomForestClassifier:
    # Deep trees: a larger per-pass node budget and cached node ids mean fewer passes over the data;
    # the node-id cache is checkpointed to the session's checkpoint folder.
    return RandomForestClassifier(
        labelCol="label", featuresCol=features, weightCol="class_weight",
        numTrees=num_trees or preset.num_trees, maxDepth=preset.max_depth,
        minInstancesPerNode=preset.min_instances_per_node, featureSubsetStrategy="sqrt",
        maxBins=32, seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
    )


def check_trainable(df: DataFrame, label: str) -> None:
    """Refuse to train on no rows or on a single class."""
    classes = df.groupBy(label).count().collect()  # at most one row per class
    if not classes:
        raise ValueError("no training rows")
    if len(classes) < 2:
        raise ValueError(f"a single class in {label}: {classes[0][label]}")


def split_and_weight(df: DataFrame, label: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label column, exact stratified hold-out flag and balanced class weights."""
    df = df.withColumn("label", F.col(label).cast("double"))
    df = stratified_holdout(df, "label", "cnpj", cfg.test_fraction, cfg.seed)
    return with_balanced_weights(df, "label")


def probability_of_one(predictions: DataFrame) -> DataFrame:
    """Probability of class 1; 0 when the model only ever saw class 0."""
    p1 = F.try_element_at(vector_to_array("probability"), F.lit(2))
    return predictions.withColumn("probability_1", F.coalesce(p1, F.lit(0.0)))


def compact_feature_table(spine: DataFrame, scores: DataFrame, metrics: DataFrame,
                          indication_summary: DataFrame, credit: DataFrame) -> DataFrame:
    """The 15 compact features for every spine company: real values where they exist, else 0.

    ``indication_summary`` and ``credit`` must cover the whole spine; scores and metrics exist only for
    companies with case history.
    """
    df = (
        spine.select("cnpj")
        .join(scores.select("cnpj", "score_comportamento", "score_credito", "score_indicios", "score_total",
                            "total_protocolos"), "cnpj", "left")
        .join(metrics.select("cnpj", "taxa_permanencia_cancelamento_perc", "taxa_reativacao_perc"), "cnpj", "left")
        .join(indication_summary.select("cnpj", "qtde_indicios", "soma_scores_indicios", "qtde_indicios_graves"),
              "cnpj", "left")
        .join(credit.select("cnpj", "saldo_credor_atual", "vl_credito_60m", "vl_credito_presumido_60m",
                            "perc_valores_iguais_12m", "variacao_saldo_perc_60m"), "cnpj", "left")
    )
    return df.select("cnpj", *[finite_or_zero(c).alias(c) for c in COMPACT_FEATURES])


def fit(train: DataFrame, pipeline: Pipeline) -> PipelineModel:
    return pipeline.fit(train)


def evaluation_rows(holdout: DataFrame, roc_auc: float) -> DataFrame:
    """Accuracy, per-class and averaged precision/recall/F1/support, ROC AUC and confusion counts.

    ``holdout`` has ``label`` and ``probability_1``; positive means p >= 0.5.
    """
    pred = F.col("probability_1") >= 0.5
    pos = F.col("label") == 1.0
    c = holdout.agg(
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(pos & pred).alias("tp"),
    )
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))

    def safe(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    rows = [
        ("accuracy", "all", safe(tp + tn, n)),
        ("precision", "0", p0), ("recall", "0", r0), ("f1", "0", f1(p0, r0)), ("support", "0", s0),
        ("precision", "1", p1), ("recall", "1", r1), ("f1", "1", f1(p1, r1)), ("support", "1", s1),
        ("precision", "macro", (p0 + p1) / 2), ("recall", "macro", (r0 + r1) / 2),
        ("f1", "macro", (f1(p0, r0) + f1(p1, r1)) / 2), ("support", "macro", n),
        ("precision", "weighted", safe(p0 * s0 + p1 * s1, n)), ("recall", "weighted", safe(r0 * s0 + r1 * s1, n)),
        ("f1", "weighted", safe(f1(p0, r0) * s0 + f1(p1, r1) * s1, n)), ("support", "weighted", n),
        ("roc_auc", "all", F.lit(float(roc_auc))),
        ("tn", "all", tn), ("fp", "all", fp), ("fn", "all", fn), ("tp", "all", tp),
    ]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metrica"), F.lit(k).alias("classe"), v.cast("double").alias("valor"))
        for m, k, v in rows
    ])).alias("r")).select("r.*")


def roc_auc(holdout: DataFrame) -> float:
    """Exact area under the ROC curve of the hold-out (no binning); 0 with a single class."""
    classes = holdout.select("label").distinct().count()
    if classes < 2:
        return 0.0
    ev = BinaryClassificationEvaluator(rawPredictionCol="probability_1", labelCol="label",
                                       metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(holdout))


def threshold_sweep(holdout: DataFrame, thresholds=(0.3, 0.4, 0.5, 0.6, 0.7, 0.8)) -> DataFrame:
    """Precision, recall and F1 of class 1 and the flagged share at each threshold (p >= t flags)."""
    ts = F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("limiar")
    rows = holdout.select("label", "probability_1", ts)
    flagged = F.col("probability_1") >= F.col("limiar")
    agg = rows.groupBy("limiar").agg(
        F.count_if(flagged).alias("qtd_sinalizados"),
        F.count_if(flagged & (F.col("label") == 1.0)).alias("_tp"),
        F.count_if(F.col("label") == 1.0).alias("_pos"),
        F.count(F.lit(1)).alias("_n"),
    )
    p = F.when(F.col("qtd_sinalizados") > 0, F.col("_tp") / F.col("qtd_sinalizados")).otherwise(0.0)
    r = F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).otherwise(0.0)
    agg = agg.withColumn("_p", p).withColumn("_r", r)
    f1 = F.when(F.col("_p") + F.col("_r") > 0, 2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(0.0)
    return agg.select(
        F.col("limiar").cast("double").alias("limiar"),
        F.round("_p", 4).alias("precisao"),
        F.round("_r", 4).alias("recall"),
        F.round(f1, 4).alias("f1"),
        F.col("qtd_sinalizados").cast("long").alias("qtd_sinalizados"),
        F.round(F.col("qtd_sinalizados") * F.lit(100).cast("decimal(20,0)") / F.col("_n"), 2).cast("double")
        .alias("perc_sinalizados"),
    )


def feature_importance(spark: SparkSession, model: PipelineModel, names: list[str], top: int = 20) -> DataFrame:
    """Impurity importances named by the assembler's inputs; the top ``top`` by importance then name.

    The importances are model metadata (one value per feature), not data rows.
    """
    values = model.stages[-1].featureImportances.toArray().tolist()
    names = [ENCODED_SOURCE.get(n, n) for n in names]
    pairs = sorted(zip(names, values), key=lambda kv: (-kv[1], kv[0]))[:top]
    return spark.createDataFrame(
        [(i + 1, n, float(v)) for i, (n, v) in enumerate(pairs)], "posicao int, feature string, importancia double"
    )


def probability_bands(prob: str) -> dict[str, F.Column]:
    """nivel_risco (closed on the left) and classificacao_risco (closed on the right, 0 in the lowest band)."""
    cuts, labels = (0.9, 0.7, 0.5, 0.3), ["MUITO ALTO", "ALTO", "MÉDIO", "BAIXO", "MUITO BAIXO"]
    return {
        "pred_deve_cancelar": F.when(F.col(prob) >= 0.5, 1).otherwise(0).cast("int"),
        "nivel_risco": band_at_least(prob, cuts, labels),
        "classificacao_risco": band_above(prob, cuts, labels),
    }


def candidate_class(prob: str) -> F.Column:
    """Compact-model class: <= 0.3 BAIXO, <= 0.5 MÉDIO, <= 0.7 ALTO, <= 0.85 MUITO ALTO, else CRÍTICO."""
    p = F.col(prob)
    return (F.when(p <= 0.3, "BAIXO").when(p <= 0.5, "MÉDIO").when(p <= 0.7, "ALTO").when(p <= 0.85, "MUITO ALTO")
            .otherwise("CRÍTICO"))
