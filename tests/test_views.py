"""Parameterised views checked against brute-force Python over the collected marts."""

from __future__ import annotations

from taxrisk.jobs import views
from taxrisk.plans.marts import Marts
from taxrisk.plans.reports import accountants as A
from taxrisk.plans.reports.common import scored_companies


def _rows(spark, sf001):
    m = Marts.of(spark, sf001)
    regs = {r.cnpj: r.nm_munic for r in m.registrations.select("cnpj", "nm_munic").collect()}
    rows = [r.asDict() for r in scored_companies(m.scores, m.metrics).collect()]
    for r in rows:
        r["nm_munic"] = regs.get(r["cnpj"])
    return rows


def test_company_ranking_filters_and_sort_keys(spark, sf001):
    rows = _rows(spark, sf001)
    munic = next(r["nm_munic"] for r in rows if r["nm_munic"] and r["flag_atualmente_cancelada"] == 0)
    for kwargs in ({}, {"tiers": ("ALTO", "MÉDIO"), "order_by": "saldo_credor_atual", "n": 7},
                   {"municipality": munic, "min_cases": 2, "order_by": "total_protocolos"},
                   {"repeat_only": True, "min_score": 20.0, "order_by": "qtde_indicios", "n": 5}):
        got = views.company_ranking(spark, sf001, **kwargs).collect()
        tiers = kwargs.get("tiers")
        keep = [r for r in rows if r["flag_atualmente_cancelada"] == 0
                and r["score_total"] >= kwargs.get("min_score", 0.0)
                and r["total_protocolos"] >= kwargs.get("min_cases", 1)
                and (not tiers or r["classificacao_risco_final"] in tiers)
                and (not kwargs.get("municipality") or r["nm_munic"] == kwargs["municipality"])
                and (not kwargs.get("repeat_only") or r["flag_empresa_reincidente"] == 1)]
        key = kwargs.get("order_by", "score_total")
        keep.sort(key=lambda r: (r[key] is None, -(float(r[key]) if r[key] is not None else 0), r["cnpj"]))
        expected = [r["cnpj"] for r in keep[:kwargs.get("n", 50)]]
        assert [r.cnpj for r in got] == expected
        assert [r.posicao for r in got] == list(range(1, len(got) + 1))
        if got:
            assert got[0].qtd_filtradas == len(keep)


def test_accountant_ranking_with_no_tier_selects_nothing(spark, sf001):
    scores = views.accountant_scores(spark, sf001)
    assert A.accountant_ranking(scores, tiers=()).count() == 0
    all_tiers = A.accountant_ranking(scores, tiers=A.ACCOUNTANT_TIERS, min_cancelled=0, n=1000)
    assert all_tiers.count() == scores.count()


def test_alert_overview_lists_at_most_ten_per_urgent_level(spark, sf001):
    for r in views.alert_overview(spark, sf001).collect():
        if r.primeiras_empresas is not None:
            assert r.prioridade_num <= 3 and len(r.primeiras_empresas) <= 10


def test_case_load_has_every_auditors_cases(spark, sf001):
    cases = {r.matricula_fiscal: r["count"] for r in
             views.build_caseload(spark, sf001).groupBy("matricula_fiscal").count().collect()}
    auditors = Marts.of(spark, sf001).auditors.collect()
    assert len(auditors) > 1 and cases == {r.matricula_fiscal: r.qtde_protocolos_fiscal for r in auditors}
    one = auditors[-1]
    assert views.caseload_overview(spark, sf001, one.matricula_fiscal).first().qtde_casos == one.qtde_protocolos_fiscal
    lists = views.caseload_priorities(spark, sf001).groupBy("lista").count().collect()
    assert {r.lista for r in lists} == {"PRIORIDADE", "MAIOR_SALDO"} and all(r["count"] <= 20 for r in lists)
