"""Model jobs: train, evaluate, score and report, each a function of (spark, source folder).

A trained model is kept for the session and saved in the store of its sources with
its encoders and ordered feature list (the pipeline's indexer and assembler).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxrisk.config import PROBABILITY_BANDS
from taxrisk.functions import normalize_tax_id, ordinal
from taxrisk.operators.ranking import global_rank, top_n
from taxrisk.operators.stats import equal_width_histogram, interpolated_percentiles_by_rank, metric_rows
from taxrisk.plans import model as M
from taxrisk.plans.cohorts import assemble_features
from taxrisk.plans.credit import credit_mart_from_standing
from taxrisk.plans.indications import indication_summary
from taxrisk.plans.marts import Marts
from taxrisk.sources.catalog import cohort_from_keys
from taxrisk.sources.export import export_spreadsheet


@dataclass
class Trained:
    model: PipelineModel
    holdout: DataFrame
    auc: float
    path: str


def trained_wide(spark: SparkSession, root: str) -> Trained:
    """The wide forest of this folder, trained once per session."""
    m = Marts.of(spark, root)

    def build() -> Trained:
        features = m.training_features
        M.check_trainable(features, M.WIDE.label)
        # Only keys, labels, hold-out flags and weights are written; the wide rows stay in the feature table.
        split = m.extra("wide_model_split", lambda: M.split_and_weight(
            features.select("cnpj", M.WIDE.label), M.WIDE.label, m.cfg).drop(M.WIDE.label))
        data = M.prepare_wide(features).join(split, "cnpj")
        model = M.wide_pipeline(seed=m.cfg.seed).fit(data.where(F.col("is_holdout") == 0))
        path = m.store.save_model("wide_model", model)
        scored = M.probability_of_one(model.transform(data.where(F.col("is_holdout") == 1)))
        holdout = m.extra("wide_holdout_predictions", lambda: scored.select("cnpj", "label", "probability_1"))
        return Trained(model, holdout, M.roc_auc(holdout), path)

    return m.memo("wide_model", build)


def train_cancellation_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the wide model and report its hold-out evaluation."""
    t = trained_wide(spark, root)
    return M.evaluation_rows(t.holdout, t.auc)


def cancellation_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and flagged share of the wide model at thresholds 0.3 to 0.8."""
    return M.threshold_sweep(trained_wide(spark, root).holdout)


def cancellation_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The 20 features of greatest impurity importance in the wide model."""
    return M.feature_importance(spark, trained_wide(spark, root).model, M.WIDE_FEATURES, 20)


def predictions(spark: SparkSession, root: str) -> DataFrame:
    """Published predictions of the wide model over the scoring cohort (built once per session)."""
    m = Marts.of(spark, root)

    def build() -> DataFrame:
        model = trained_wide(spark, root).model
        scored = M.probability_of_one(model.transform(M.prepare_wide(m.scoring_features)))
        scored = scored.select(
            "cnpj", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "probability_1")).alias("prob_alto_risco")
        ).withColumns(M.probability_bands("prob_alto_risco"))
        return global_rank(scored, [F.col("prob_alto_risco").desc(), F.col("cnpj").asc()], "posicao_ranking")

    return m.extra("predictions", build)


def active_company_scores(spark: SparkSession, root: str) -> DataFrame:
    """The scoring cohort with probability, bands and rank; the top 10,000 / 1,000 / 100 are written beside it."""
    m = Marts.of(spark, root)
    pred = predictions(spark, root)
    # Read back the published table's row count (a footer-only count) as a check of the write.
    m.memo("predictions_count", pred.count)
    # Ranking extracts: the top 10,000 predictions, the top 1,000 with every feature, a short top 100.
    m.extra("predictions_top10000", lambda: pred.where(F.col("posicao_ranking") <= 10000))
    m.extra("predictions_top1000", lambda: pred.where(F.col("posicao_ranking") <= 1000).join(
        m.scoring_features, "cnpj", "left"))
    m.extra("predictions_top100", lambda: pred.where(F.col("posicao_ranking") <= 100).join(
        m.scoring_features.select("cnpj", "qtd_indicios", "receita_12m", "cd_uf", "nm_reg_apuracao"), "cnpj", "left"
    ).select("posicao_ranking", "cnpj", "prob_alto_risco", "classificacao_risco", "qtd_indicios", "receita_12m",
             "cd_uf", "nm_reg_apuracao"))
    return pred.select("cnpj", "prob_alto_risco", "pred_deve_cancelar", "nivel_risco", "classificacao_risco",
                       "posicao_ranking")


def score_active_companies(spark: SparkSession, root: str) -> DataFrame:
    """Score the scoring cohort and publish the result as the table ``predictions``."""
    m, scores = Marts.of(spark, root), active_company_scores(spark, root)
    m.memo("predictions_published", lambda: m.store.publish({"predictions": lambda: scores}))
    return scores


def score_company_list(spark: SparkSession, root: str, ids: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Any companies scored with the saved wide model; by default every company of the registry.

    ``ids`` is a list of raw company ids, or a table with them in its first column. NULLs and ids without a key are left out, and spellings of one
    key give one row. The model is trained only if none was ever saved for these sources.
    """
    m = Marts.of(spark, root)
    if ids is None:
        given = m.sources.registry.select("nu_cnpj")
    else:
        given = ids if isinstance(ids, DataFrame) else cohort_from_keys(spark, ids)
    keys = given.select(normalize_tax_id(F.col(given.columns[0]).cast("string")).alias("cnpj"))
    keys = m.workspace.write(keys.where(F.col("cnpj").isNotNull()).distinct(), f"{m.tag}/scored-{uuid.uuid4().hex[:8]}")
    model = m.store.load_model("wide_model", M.WIDE_FEATURES) or trained_wide(spark, root).model
    # The feature table has every company of the registry and the case history; others are rare.
    features = keys.join(m.company_features, "cnpj")
    others = keys.join(m.company_features.select("cnpj"), "cnpj", "left_anti")
    if not others.isEmpty():
        features = features.unionByName(assemble_features(others, m.blocks()))
    registered = m.registrations.select("cnpj", F.lit(1).alias("em_cadastro"))
    scored = M.probability_of_one(model.transform(M.prepare_wide(features.join(registered, "cnpj", "left"))))
    probability = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "probability_1"))
    return scored.select(
        "cnpj", F.coalesce("em_cadastro", F.lit(0)).alias("em_cadastro"), probability.alias("prob_alto_risco"),
        F.when(probability >= 0.5, 1).otherwise(0).alias("pred_deve_cancelar"),
    )


def _ranked_with_measures(spark: SparkSession, root: str) -> DataFrame:
    # The feature table carries both measures, 0 for companies without rows in their sources.
    feats = Marts.of(spark, root).company_features.select("cnpj", "qtd_indicios", "receita_12m")
    return predictions(spark, root).join(feats, "cnpj", "left").fillna(0, subset=["qtd_indicios", "receita_12m"])


def prediction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per probability band: companies, probability spread, and companies with indications and revenue."""
    r = _ranked_with_measures(spark, root)
    agg = r.groupBy("classificacao_risco").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.round(F.avg("prob_alto_risco"), 4).alias("prob_media"),
        F.round(F.min("prob_alto_risco"), 4).alias("prob_min"),
        F.round(F.max("prob_alto_risco"), 4).alias("prob_max"),
        F.count_if(F.col("qtd_indicios") > 0).alias("empresas_com_indicios"),
        F.count_if(F.col("receita_12m") > 0).alias("empresas_com_receita"),
        F.round(F.avg(F.col("qtd_indicios").cast("decimal(20,0)")), 2).cast("double").alias("media_indicios"),
        F.round(F.avg(F.col("receita_12m").cast("decimal(24,2)")), 2).cast("double").alias("media_receita"),
    )
    out = agg.withColumn("ordem", ordinal("classificacao_risco", PROBABILITY_BANDS)).select(
        "classificacao_risco", "ordem", "qtd_empresas", "prob_media", "prob_min", "prob_max", "empresas_com_indicios",
        "empresas_com_receita", "media_indicios", "media_receita",
    )
    Marts.of(spark, root).extra("prediction_summary", lambda: out)
    return out


def ranking_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Counts at 0.5 and 0.9, interpolated probability percentiles, and top-100 / top-1,000 means."""
    r = _ranked_with_measures(spark, root)
    def top(n: int) -> F.Column:
        return F.col("posicao_ranking") <= n

    counts = r.agg(
        F.count_if(F.col("prob_alto_risco") >= 0.5).cast("double").alias("qtd_prob_ge_050"),
        F.count_if(F.col("prob_alto_risco") >= 0.9).cast("double").alias("qtd_prob_ge_090"),
        *[x for n in (100, 1000) for x in (
            F.avg(F.when(top(n), F.col("prob_alto_risco"))).alias(f"top{n}_prob_media"),
            F.avg(F.when(top(n), F.col("qtd_indicios").cast("double"))).alias(f"top{n}_indicios_media"),
            F.count_if(top(n) & (F.col("qtd_indicios") > 0)).cast("double").alias(f"top{n}_com_indicios"),
        )],
    )
    first = metric_rows(counts, ["qtd_prob_ge_050", "qtd_prob_ge_090"])
    ps = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
    pct = interpolated_percentiles_by_rank(r, "prob_alto_risco", "posicao_ranking", ps,
                                           [f"p{int(round(p * 100))}" for p in ps])
    last = metric_rows(counts, [f"top{n}_{k}" for n in (100, 1000) for k in ("prob_media", "indicios_media",
                                                                              "com_indicios")])
    return first.unionByName(pct).unionByName(last)


def _compact_rows(m: Marts) -> DataFrame:
    """The scored companies with their compact features and label."""
    return m.extra("compact_model_rows", lambda: M.compact_feature_table(
        m.scores, m.scores, m.metrics, m.indication_summary, m.credit).join(m.scores.select("cnpj", M.COMPACT.label), "cnpj"))


def _fit_compact(m: Marts, rows: DataFrame, name: str) -> Trained:
    """Split, train and evaluate the compact forest on ``rows``; its tables and the saved model begin with ``name``."""
    split = m.extra(f"{name}_split", lambda: M.split_and_weight(
        rows.select("cnpj", M.COMPACT.label), M.COMPACT.label, m.cfg).drop(M.COMPACT.label))
    data = rows.join(split, "cnpj")
    model = M.compact_pipeline(seed=m.cfg.seed).fit(data.where(F.col("is_holdout") == 0))
    path = m.store.save_model(name, model)
    scored = M.probability_of_one(model.transform(data.where(F.col("is_holdout") == 1)))
    holdout = m.extra(f"{name}_holdout", lambda: scored.select("cnpj", "label", "probability_1"))
    return Trained(model, holdout, M.roc_auc(holdout), path)


def trained_compact(spark: SparkSession, root: str) -> Trained | None:
    """The compact forest trained on the scored companies, once per session; None without rows."""
    m = Marts.of(spark, root)

    def build() -> Trained | None:
        rows = _compact_rows(m)
        return None if rows.isEmpty() else _fit_compact(m, rows, "compact_model")

    return m.memo("compact_model", build)


def train_compact_model_clean(spark: SparkSession, root: str) -> DataFrame:
    """Train the compact model with active companies that never had a case as further negatives, and evaluate it.

    They have their real balances, credits and indications. The model that ``train_compact_model`` saves stays.
    """
    m = Marts.of(spark, root)
    active = m.sources.registry.where(F.col("cd_sit_cadastral") == 1).select(normalize_tax_id("nu_cnpj").alias("cnpj"))
    with_case = m.sources.protocols.select(normalize_tax_id("cnpj").alias("cnpj"))
    clean = active.where(F.col("cnpj").isNotNull()).distinct().join(with_case, "cnpj", "left_anti")
    clean = m.extra("clean_companies", lambda: candidate_features(m, clean).withColumn(M.COMPACT.label, F.lit(0)))
    rows = m.extra("compact_model_clean_rows", lambda: _compact_rows(m).unionByName(clean))
    M.check_trainable(rows, M.COMPACT.label)
    t = m.memo("compact_model_clean", lambda: _fit_compact(m, rows, "compact_model_clean"))
    count = clean.agg(F.count(F.lit(1)).cast("double").alias("valor"))
    return M.evaluation_rows(t.holdout, t.auc).unionByName(
        count.select(F.lit("negativos_limpos").alias("metrica"), F.lit("all").alias("classe"), "valor"))


def train_compact_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the compact model on the scored companies and report its hold-out evaluation."""
    t = trained_compact(spark, root)
    if t is None:
        return spark.createDataFrame([], "metrica string, classe string, valor double")
    return M.evaluation_rows(t.holdout, t.auc)


def compact_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most important features of the compact model, shown beside the candidate ranking."""
    t = trained_compact(spark, root)
    if t is None:
        return spark.createDataFrame([], "posicao int, feature string, importancia double")
    return M.feature_importance(spark, t.model, M.COMPACT_FEATURES, 15)


def candidate_features(m: Marts, candidates: DataFrame) -> DataFrame:
    """The compact features of ``candidates`` (cnpj, none of them cancelled now).

    Most have no case history, which the credit and indication marts are limited to, so their balances, credits
    and indications are summed up from the sources.
    """
    spine = candidates.withColumn("flag_atualmente_cancelada", F.lit(0))
    credit = credit_mart_from_standing(m.standing_returns, m.balance, m.sources.presumed_credits, spine, m.cfg)
    indications = indication_summary(m.sources.indications, spine, m.cfg)
    return M.compact_feature_table(candidates, m.scores, m.metrics, indications, credit)


def compact_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Active companies (code 1 on some registration) not currently cancelled, scored by the compact model."""
    m = Marts.of(spark, root)

    def build() -> DataFrame:
        t = trained_compact(spark, root)
        active = (
            m.sources.registry.where(F.col("cd_sit_cadastral") == 1)
            .select(normalize_tax_id("nu_cnpj").alias("cnpj")).where(F.col("cnpj").isNotNull()).distinct()
        )
        cancelled = m.metrics.where(F.col("flag_atualmente_cancelada") != 0).select("cnpj")
        cands = active.join(cancelled, "cnpj", "left_anti")
        feats = candidate_features(m, cands)
        if t is None:
            scored = feats.withColumn("probability_1", F.lit(0.0))
        else:
            scored = M.probability_of_one(t.model.transform(feats))
        scored = scored.select(
            "cnpj", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "probability_1")).alias("prob_cancelamento")
        ).withColumns({
            "risco_cancelamento": F.col("prob_cancelamento") * 100,
            "classificacao_ml": M.candidate_class("prob_cancelamento"),
        })
        return global_rank(scored, [F.col("prob_cancelamento").desc(), F.col("cnpj").asc()], "posicao")

    return m.extra("compact_candidates", build)


def score_candidates_compact(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation-risk class and rank of every active, not cancelled company."""
    return compact_candidates(spark, root).select(
        "cnpj", "prob_cancelamento", "risco_cancelamento", "classificacao_ml", "posicao"
    )


def candidate_probability_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Scored candidates in 50 equal probability bins, every bin present."""
    return equal_width_histogram(compact_candidates(spark, root), "prob_cancelamento", 50, 0.0, 1.0)


def _long_rows(parts: list[tuple[str, str, F.Column]], source: DataFrame) -> DataFrame:
    """(secao, item, valor) rows from aggregate expressions over ``source``."""
    agg = source.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(parts)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(sec).alias("secao"), F.lit(item).alias("item"), F.col(f"_v{i}").cast("double").alias("valor"))
        for i, (sec, item, _) in enumerate(parts)
    ])).alias("r")).select("r.*")


def _ranked_profile_rows(spark: SparkSession, root: str) -> DataFrame:
    m = Marts.of(spark, root)
    feats = m.scoring_features.select("cnpj", "qtd_indicios", "receita_12m", "qtd_socios", "qt_vinculos_ativos",
                                      "score_basico", "nm_reg_apuracao", "cd_uf")
    return predictions(spark, root).join(feats, "cnpj", "left")


def top_ranked_profile(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Profile of the n highest-ranked companies: indications, revenue, partners, regimes and leading states."""
    top = _ranked_profile_rows(spark, root).where(F.col("posicao_ranking") <= n)
    ind, rev, partners = F.col("qtd_indicios"), F.col("receita_12m"), F.col("qtd_socios")
    head = _long_rows([
        ("indicios", "com_indicios", F.count_if(ind > 0)), ("indicios", "sem_indicios", F.count_if(~(ind > 0))),
        ("indicios", "media", F.avg(ind)), ("indicios", "mediana", F.percentile_approx(ind, 0.5, 10000)),
        ("receita", "com_receita", F.count_if(rev > 0)), ("receita", "sem_receita", F.count_if(~(rev > 0))),
        ("receita", "media_positiva", F.avg(F.when(rev > 0, rev))),
        ("socios", "zero", F.count_if(partners == 0)), ("socios", "um", F.count_if(partners == 1)),
        ("socios", "dois_ou_mais", F.count_if(partners >= 2)),
    ], top)
    regimes = top.groupBy(F.coalesce("nm_reg_apuracao", F.lit("DESCONHECIDO")).alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("valor")).withColumn("secao", F.lit("regime"))
    states = top.groupBy(F.coalesce("cd_uf", F.lit("XX")).alias("item")).agg(F.count(F.lit(1)).alias("_n"))
    states = from_top(states, 10).select(F.lit("uf_top10").alias("secao"), "item",
                                         F.col("_n").cast("double").alias("valor"))
    return head.unionByName(regimes.select("secao", "item", "valor")).unionByName(states)


def from_top(df: DataFrame, n: int) -> DataFrame:
    return top_n(df, [F.col("_n").desc(), F.col("item").asc()], n, "_pos")


def top_ranked_comparison(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n highest-ranked companies with against without indications."""
    top = _ranked_profile_rows(spark, root).where(F.col("posicao_ranking") <= n)
    grp = F.when(F.col("qtd_indicios") > 0, "COM_INDICIOS").otherwise("SEM_INDICIOS").alias("grupo")
    return top.groupBy(grp).agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.round(F.avg("prob_alto_risco"), 4).alias("prob_media"),
        F.round(F.avg("qtd_indicios"), 2).alias("indicios_medio"),
        F.round(F.avg("receita_12m"), 2).alias("receita_media"),
        F.round(F.avg("qtd_socios"), 2).alias("socios_medio"),
        F.round(F.avg("qt_vinculos_ativos"), 2).alias("vinculos_medio"),
        F.round(F.avg("score_basico"), 2).alias("score_basico_medio"),
    )


def model_report(spark: SparkSession, root: str) -> DataFrame:
    """Closing model report as (secao, item, valor) rows."""
    m = Marts.of(spark, root)
    ranked = _ranked_profile_rows(spark, root)
    cohort = m.training_cohort
    balance = cohort.groupBy(F.col("target_deve_cancelar").cast("string").alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("valor")).withColumn("secao", F.lit("classes_treino"))
    bands = ranked.groupBy(F.col("classificacao_risco").alias("item")).agg(F.count(F.lit(1)).alias("_n"))
    bands = bands.select(F.lit("faixas").alias("secao"), "item", F.col("_n").cast("double").alias("valor")).unionByName(
        bands.select(F.lit("faixas_perc").alias("secao"), "item",
                     F.round(F.col("_n") * 100.0 / F.sum("_n").over(Window.partitionBy()), 2).alias("valor")))
    prob, ind, rev = F.col("prob_alto_risco"), F.col("qtd_indicios"), F.col("receita_12m")
    summary = _long_rows([
        ("indicios", "perc_com_indicios", F.avg(F.when(ind > 0, 100.0).otherwise(0.0))),
        ("indicios", "media_quando_ha", F.avg(F.when(ind > 0, ind))),
        ("receita", "perc_com_receita", F.avg(F.when(rev > 0, 100.0).otherwise(0.0))),
        ("receita", "total", F.sum(rev)),
        ("prioridade", "prob_ge_090", F.count_if(prob >= 0.9)),
        ("prioridade", "prob_070_090", F.count_if((prob >= 0.7) & (prob < 0.9))),
        ("prioridade", "prob_050_070", F.count_if((prob >= 0.5) & (prob < 0.7))),
        *[("quantis", f"{c}_p{int(q * 100)}", F.percentile_approx(c, q, 10000))
          for c in ("qtd_indicios", "receita_12m", "qtd_socios", "qt_vinculos_ativos", "score_basico",
                    "prob_alto_risco") for q in (0.25, 0.5, 0.75)],
    ], ranked)
    states = ranked.groupBy(F.coalesce("cd_uf", F.lit("XX")).alias("item")).agg(F.count(F.lit(1)).alias("_n"))
    states = from_top(states, 5).select(F.lit("uf_top5").alias("secao"), "item",
                                        F.col("_n").cast("double").alias("valor"))
    regimes = ranked.groupBy(F.coalesce("nm_reg_apuracao", F.lit("DESCONHECIDO")).alias("item")).agg(
        F.count(F.lit(1)).cast("double").alias("valor")).withColumn("secao", F.lit("regime"))
    return (balance.select("secao", "item", "valor").unionByName(bands).unionByName(summary).unionByName(states)
            .unionByName(regimes.select("secao", "item", "valor")))


def candidate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Numbered top 50 candidates with the class counts and mean probability of all; the top 500 are exported."""
    m = Marts.of(spark, root)
    cands = compact_candidates(spark, root)
    cls = F.col("classificacao_ml")
    totals = cands.agg(
        F.count_if(cls == "CRÍTICO").alias("qtd_critico"), F.count_if(cls == "MUITO ALTO").alias("qtd_muito_alto"),
        F.count_if(cls == "ALTO").alias("qtd_alto"), F.round(F.avg("prob_cancelamento"), 4).alias("prob_media"))
    export_spreadsheet(cands.where(F.col("posicao") <= 500).orderBy("posicao"), m.workspace.path("exports"),
                       "candidatos_top500")
    return cands.where(F.col("posicao") <= 50).select(
        "posicao", "cnpj", "prob_cancelamento", "risco_cancelamento", "classificacao_ml",
        *[totals.select(c).scalar().alias(c) for c in totals.columns])
