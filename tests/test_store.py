"""Published tables and saved models, read back by other sessions."""

from __future__ import annotations

import os

import pytest

from taxrisk.jobs import model, refresh
from taxrisk.plans.marts import Marts
from taxrisk.sources.store import Store
from tests.compare import _norm


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def _rows(df) -> list:
    return sorted(map(str, (tuple(map(_norm, r)) for r in df.collect())))


def test_tables_appear_together_and_survive_a_failed_run(spark, scratch_dir):
    store = Store(spark, "/a/sources", scratch_dir)
    with pytest.raises(LookupError):
        store.table("x")
    assert {tuple(r) for r in store.publish({"x": lambda: spark.range(3), "y": lambda: spark.range(0)}).collect()} == {("x", 3), ("y", 0)}
    with pytest.raises(ZeroDivisionError):
        store.publish({"x": lambda: spark.range(9), "y": lambda: spark.range(1 // 0)})
    other = Store(spark.newSession(), "file:/a/sources/", scratch_dir)
    assert (other.table("x").count(), other.table("y").count()) == (3, 0)
    store.publish({"x": lambda: spark.range(5)})
    assert (other.table("x").count(), other.table("y").count()) == (5, 0)
    with pytest.raises(LookupError):
        Store(spark, "/b/sources", scratch_dir).table("x")


def test_refresh_publishes_all_risk_tables(spark, small):
    counts = {r.tabela: r.linhas for r in refresh.refresh_risk_tables(spark, small).collect()}
    assert set(counts) == set(refresh.RISK_TABLES)
    later = Store(spark.newSession(), os.path.relpath(small))
    for name in ("company_scores", "recalibrated_scores", "predictions", "caseload"):
        table = later.table(name)
        assert table.count() == counts[name]
        assert _rows(table) == _rows(refresh.RISK_TABLES[name](spark, small))


def test_any_companies_are_scored_with_the_saved_model(spark, small, monkeypatch):
    active = {r.cnpj: r.prob_alto_risco for r in model.score_active_companies(spark, small).collect()}
    # A session that has trained nothing.
    Marts.forget(spark, small)
    monkeypatch.setattr(model, "trained_wide", lambda *_: pytest.fail("trained again"))
    every = {r.cnpj: r for r in model.score_company_list(spark, small).collect()}
    assert active and all(every[key].prob_alto_risco == p for key, p in active.items())
    assert all(r.em_cadastro == 1 and r.pred_deve_cancelar == int(r.prob_alto_risco >= 0.5) for r in every.values())
    known = sorted(active)[0]
    masked = f"{known[:2]}.{known[2:5]}.{known[5:8]}/{known[8:12]}-{known[12:]}"
    ids = [known, masked, None, "no digits", "99999999999999", f" {known}.0"]
    got = {r.cnpj: r for r in model.score_company_list(spark, small, ids).collect()}
    assert {k: r.em_cadastro for k, r in got.items()} == {known: 1, "99999999999999": 0}
    assert got[known].prob_alto_risco == active[known]


def test_a_model_of_other_features_is_refused(spark, small):
    with pytest.raises(ValueError, match="qtd_indicios"):
        Marts.of(spark, small).store.load_model("wide_model", model.M.WIDE_FEATURES[1:])
