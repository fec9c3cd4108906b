"""Rule scores, tiers, recalibration and alert levels on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxrisk.plans import scores as S
from taxrisk.plans.cases import company_metrics, latest_case_flag, window_cases
from taxrisk.plans.credit import current_credit_balance
from taxrisk.plans.indications import indication_summary
from taxrisk.sources.schemas import INDICATIONS, NORMAL_RETURNS, PROTOCOLS

D = dt.date


def _protocol(n, cnpj, day, still=1, auto=0, user="F1"):
    return (n, cnpj, "CANCELAMENTO DE OFICIO", None, user, "Fiscal", 1, "X", day, None, None, auto, 0, still,
            1 - still, dt.datetime(2026, 1, 1))


def test_total_score_and_fixed_tier(spark):
    df = spark.createDataFrame([(80.0, 60.0, 72.5)], "c double, k double, i double")
    total = df.select(F.round(F.lit(0.25) * F.col("c") + F.lit(0.35) * F.col("k") + F.lit(0.40) * F.col("i"), 2)
                      .alias("t"))
    t = total.first().t
    assert t == 70.0
    tier = spark.createDataFrame([(t,), (69.99,), (50.0,), (30.0,), (29.99,)], "s double").select(
        S.fixed_tier("s").alias("tier"))
    assert [r.tier for r in tier.collect()] == ["CRÍTICO", "ALTO", "ALTO", "MÉDIO", "BAIXO"]


def test_scores_from_raw_rows(spark):
    # Made-up case, return and indication rows for two companies.
    protocols = spark.createDataFrame([
        _protocol(1, "00.000.000/0001-91", D(2022, 1, 1), still=1),
        _protocol(2, "191", D(2023, 1, 1), still=0),
        _protocol(2, "191", D(2023, 1, 1), still=0),  # re-sent copy
        _protocol(3, "292", D(2020, 1, 1), still=1),  # outside the window
        _protocol(4, "292", D(2024, 5, 1), still=1),
    ], PROTOCOLS)
    cases = window_cases(protocols)
    metrics = company_metrics(cases)
    m = {r.cnpj: r for r in metrics.collect()}
    assert m["00000000000191"].total_protocolos == 2
    assert m["00000000000191"].taxa_permanencia_cancelamento_perc == 50.0
    assert m["00000000000191"].flag_atualmente_cancelada == 0
    assert m["00000000000292"].total_protocolos == 1
    assert {r.cnpj: r.flag_atualmente_cancelada for r in latest_case_flag(cases).collect()}["00000000000191"] == 0

    returns = spark.createDataFrame([
        (1, "191", 202511, "ORIGINAL", None, None, 100.0, None, None, None, 60000.0, dt.datetime(2025, 12, 10)),
        (2, "191", 202511, "RETIFICADORA", None, None, 50.0, None, None, None, 70000.0, dt.datetime(2025, 12, 20)),
        (3, "191", 202401, "ORIGINAL", None, None, 10.0, None, None, None, 5.0, dt.datetime(2024, 2, 1)),
    ], "id_declaracao long, nu_cnpj string, nu_per_ref int, tp_declaracao string, vl_receita_bruta double, "
       "vl_faturamento double, vl_tot_cred double, vl_tot_deb double, vl_deb_recolher double, "
       "vl_cred_mes_anterior double, vl_cred_mes_seguinte double, dh_entrega timestamp_ntz")
    returns = returns.select([F.col(f.name).cast(f.dataType) for f in NORMAL_RETURNS.fields])
    balance = current_credit_balance(returns)
    b = balance.first()
    assert (b.periodo_saldo, float(b.saldo_credor_atual), float(b.vl_credito_12m), float(b.vl_credito_60m)) == (
        202511, 70000.0, 50.0, 60.0)

    inds = spark.createDataFrame([
        (1, "191", 1, "A", 60.0, 1, D(2025, 1, 1)), (2, "191", 2, "B", float("nan"), 1, D(2025, 1, 1)),
        (3, "191", 2, "B", 90.0, 1, D(2025, 1, 1)), (4, "191", 3, "C", 99.0, 0, D(2025, 1, 1)),
    ], INDICATIONS)
    summary = indication_summary(inds, metrics)
    i = {r.cnpj: r for r in summary.collect()}
    assert (i["00000000000191"].qtde_indicios, i["00000000000191"].qtde_indicios_graves,
            i["00000000000191"].qtde_indicios_criticos, i["00000000000191"].soma_scores_indicios) == (3, 2, 1, 150.0)
    assert i["00000000000191"].classificacao_risco_indicios == "ALTO"
    assert i["00000000000191"].lista_indicios_detalhada == ["A", "B"]
    assert i["00000000000292"].classificacao_risco_indicios == "SEM_INDICIOS"
    assert i["00000000000292"].lista_indicios_detalhada == []

    scores = {r.cnpj: r for r in S.company_scores(metrics, balance, summary).collect()}
    a = scores["00000000000191"]
    # Behaviour 10*2 + 20 + 0.3*50 = 55; credit 15 (balance 70,000); indications 8*3 + 15*2 + 5*2 = 64.
    assert (a.score_comportamento, a.score_credito, a.score_indicios) == (55.0, 15.0, 64.0)
    assert a.score_total == round(0.25 * 55 + 0.35 * 15 + 0.40 * 64, 2)
    assert a.ranking_fiscalizacao == 1 and scores["00000000000292"].ranking_fiscalizacao == 2


def test_equal_scores_are_all_critical(spark):
    scores = spark.createDataFrame([(f"{i:014d}", 12.5, "BAIXO") for i in range(20)],
                                   "cnpj string, score_total double, classificacao_risco_final string")
    out = S.recalibrate(scores)
    assert {r.classificacao_nova for r in out.collect()} == {"CRÍTICO"}
    assert sorted(r.ranking_risco for r in out.collect()) == list(range(1, 21))


def test_alert_levels(spark):
    rows = [
        ("CRÍTICO", 0, 50000.0, 0, 1), ("CRÍTICO", 0, 50000.01, 0, 1),
        ("ALTO", 0, 0.0, 1, 2), ("ALTO", 0, 0.0, 0, 1),
        ("MÉDIO", 0, 10000.0, 0, 3), ("MÉDIO", 0, 10000.0, 0, 2), ("BAIXO", 5, 1e9, 1, 9),
    ]
    df = spark.createDataFrame(rows, "tier string, sev int, bal double, rep int, cases int")
    got = [r.p for r in df.select(S.alert_priority("tier", "sev", "bal", "rep", "cases").alias("p")).collect()]
    assert got == [2, 1, 2, 3, 3, 4, 5]
