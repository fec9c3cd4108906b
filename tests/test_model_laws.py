"""Outputs derived from model probabilities, checked exactly against Python over the same probabilities."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from taxrisk.functions import normalize_tax_id
from taxrisk.jobs import model as jobs
from taxrisk.plans.marts import Marts


def _band(p, cuts, labels, closed_left):
    for cut, label in zip(cuts, labels):
        if (p >= cut) if closed_left else (p > cut):
            return label
    return labels[-1]


def test_prediction_columns_follow_the_probability(spark, sf001):
    rows = jobs.score_active_companies(spark, sf001).collect()
    cuts, labels = (0.9, 0.7, 0.5, 0.3), ["MUITO ALTO", "ALTO", "MÉDIO", "BAIXO", "MUITO BAIXO"]
    for r in rows:
        assert 0.0 <= r.prob_alto_risco <= 1.0
        assert r.pred_deve_cancelar == (1 if r.prob_alto_risco >= 0.5 else 0)
        assert r.nivel_risco == _band(r.prob_alto_risco, cuts, labels, True)
        assert r.classificacao_risco == _band(r.prob_alto_risco, cuts, labels, False)
    order = sorted(rows, key=lambda r: (-r.prob_alto_risco, r.cnpj))
    assert [r.posicao_ranking for r in order] == list(range(1, len(rows) + 1))


def test_ranking_statistics_and_summary_are_exact(spark, sf001):
    preds = {r.cnpj: r for r in jobs.score_active_companies(spark, sf001).collect()}
    feats = {r.cnpj: r for r in Marts.of(spark, sf001).company_features.select(
        "cnpj", "qtd_indicios", "receita_12m").collect()}
    probs = sorted(r.prob_alto_risco for r in preds.values())
    stats = {r.metrica: r.valor for r in jobs.ranking_statistics(spark, sf001).collect()}
    n = len(probs)
    for p in (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99):
        h = (n - 1) * p
        lo = math.floor(h)
        want = probs[lo] + (probs[min(lo + 1, n - 1)] - probs[lo]) * (h - lo)
        assert abs(stats[f"p{int(round(p * 100))}"] - want) < 1e-12
    assert stats["qtd_prob_ge_050"] == sum(1 for p in probs if p >= 0.5)
    top = sorted(preds.values(), key=lambda r: r.posicao_ranking)[:100]
    ind = [feats[r.cnpj].qtd_indicios if r.cnpj in feats else 0 for r in top]
    assert abs(stats["top100_indicios_media"] - sum(ind) / len(ind)) < 1e-9
    assert stats["top100_com_indicios"] == sum(1 for x in ind if x > 0)
    summary = {r.classificacao_risco: r for r in jobs.prediction_summary(spark, sf001).collect()}
    for band, r in summary.items():
        members = [p for p in preds.values() if p.classificacao_risco == band]
        assert r.qtd_empresas == len(members)
        assert r.prob_max == round(max(p.prob_alto_risco for p in members), 4)


def test_candidates_without_cases_keep_their_real_features(spark, data_root):
    m = Marts.of(spark, f"{data_root}/sf0.01")
    with_cases = {r.cnpj for r in m.metrics.select("cnpj").collect()}
    registry = m.sources.registry.where("cd_sit_cadastral = 1").select(normalize_tax_id("nu_cnpj").alias("cnpj"))
    candidates = registry.where("cnpj IS NOT NULL").distinct().join(m.metrics, "cnpj", "left_anti")
    got = {r.cnpj: r for r in jobs.candidate_features(m, candidates).collect()}
    balances = {r.cnpj: float(r.saldo_credor_atual or 0) for r in m.balance.collect()}
    current = m.sources.indications.where("cd_atual = 1").groupBy(normalize_tax_id("nu_cpf_cnpj").alias("cnpj"))
    counts = {r.cnpj: r["count"] for r in current.count().collect()}
    in_60 = F.col("nu_per_ref").between(m.cfg.credit_60m_start, m.cfg.period_end)
    presumed = m.sources.presumed_credits.where(in_60).groupBy(normalize_tax_id("nu_cnpj").alias("cnpj"))
    credits = {r.cnpj: float(r.total or 0) for r in presumed.agg(F.sum("vl_credito_presumido").alias("total")).collect()}
    assert got and not with_cases & set(got)
    for column, want in (("saldo_credor_atual", balances), ("qtde_indicios", counts), ("vl_credito_presumido_60m", credits)):
        assert any(want.get(c) for c in got), column
        assert all(math.isclose(r[column], want.get(c, 0), abs_tol=0.01) for c, r in got.items()), column


def test_candidate_classes_and_histogram_are_exact(spark, sf001):
    rows = jobs.score_candidates_compact(spark, sf001).collect()
    for r in rows:
        p = r.prob_cancelamento
        want = ("BAIXO" if p <= 0.3 else "MÉDIO" if p <= 0.5 else "ALTO" if p <= 0.7 else "MUITO ALTO" if p <= 0.85
                else "CRÍTICO")
        assert r.classificacao_ml == want and abs(r.risco_cancelamento - 100 * p) < 1e-9
    order = sorted(rows, key=lambda r: (-r.prob_cancelamento, r.cnpj))
    assert [r.posicao for r in order] == list(range(1, len(rows) + 1))
    hist = {r.bin: r.qtd_empresas for r in jobs.candidate_probability_histogram(spark, sf001).collect()}
    want = {b: 0 for b in range(1, 51)}
    for r in rows:
        want[min(int(round(r.prob_cancelamento * 50, 9)) + 1, 50)] += 1
    assert hist == want


def _half_up(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_threshold_sweep_is_exact_on_the_holdout(spark, sf001):
    hold = [(r.label, r.probability_1) for r in jobs.trained_wide(spark, sf001).holdout.collect()]
    got = {round(r.limiar, 1): r for r in jobs.cancellation_threshold_sweep(spark, sf001).collect()}
    pos = sum(1 for y, _ in hold if y == 1.0)
    last = None
    for t in (0.3, 0.4, 0.5, 0.6, 0.7, 0.8):
        flagged = [(y, p) for y, p in hold if p >= t]
        tp = sum(1 for y, _ in flagged if y == 1.0)
        prec = tp / len(flagged) if flagged else 0.0
        rec = tp / pos if pos else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        r = got[t]
        assert r.qtd_sinalizados == len(flagged)
        assert (r.precisao, r.recall, r.f1) == (_half_up(prec, 4), _half_up(rec, 4), _half_up(f1, 4))
        assert last is None or r.qtd_sinalizados <= last
        last = r.qtd_sinalizados


def test_wide_holdout_takes_a_fifth_of_each_class(spark, sf001):
    cohort = Marts.of(spark, sf001).training_cohort.groupBy("target_deve_cancelar").count().collect()
    held = {r.label: r["count"] for r in jobs.trained_wide(spark, sf001).holdout.groupBy("label").count().collect()}
    for r in cohort:
        assert held.get(float(r.target_deve_cancelar), 0) == math.floor(r["count"] * 0.2 + 0.5)
    rows = {(r.metrica, r.classe): r.valor for r in jobs.train_cancellation_model(spark, sf001).collect()}
    assert rows[("support", "0")] == held.get(0.0, 0) and rows[("support", "1")] == held.get(1.0, 0)
    assert all(0.0 <= v <= 1.0 for (m, _), v in rows.items() if m in ("accuracy", "precision", "recall", "f1"))


def test_each_source_folder_keeps_its_own_model(spark, data_root):
    paths = [Marts(spark, f"{data_root}/{size}").store.save_model("empty_model", PipelineModel([])) for size in ("sf0.001", "sf0.01")]
    assert paths[0] != paths[1] and all(PipelineModel.load(p).stages == [] for p in paths)
