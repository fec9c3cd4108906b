"""The backtest over time and the compact model with clean companies."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxrisk.functions import normalize_tax_id
from taxrisk.jobs import backtest, model
from taxrisk.plans import backtest as B
from taxrisk.plans.marts import Marts


def test_who_is_at_risk_and_who_is_cancelled(spark):
    d = dt.date
    registry = spark.createDataFrame([("1", d(2020, 1, 1)), ("2", d(2020, 1, 1)), ("3", d(2024, 1, 1)), ("4", d(2019, 1, 1)), ("4", d(2024, 5, 1)), ("5", None)], "nu_cnpj string, dt_inicio_icms date")
    cases = [(1, "1", d(2021, 1, 1), d(2021, 2, 1)), (1, "1", d(2021, 1, 1), d(2021, 2, 1)), (2, "1", d(2024, 12, 31), None), (3, "2", d(2023, 1, 1), d(2024, 1, 1)), (4, "4", d(2025, 1, 1), None)]
    cases = B.all_cases(spark.createDataFrame(cases, "protocolo long, cnpj string, data_inicio_protocolo date, data_reativacao date"))
    assert {(int(r.cnpj), r.label) for r in B.at_risk(registry, cases, d(2024, 1, 1)).collect()} == {(1, 1), (4, 0)}


def test_later_facts_change_labels_but_no_probability(spark, data_root, scratch_dir):
    given, changed = f"{data_root}/sf0.01", f"{scratch_dir}/changed"
    os.makedirs(changed)
    for file in os.listdir(given):
        if file != "protocols.parquet" and file != "payments.parquet":
            os.symlink(f"{given}/{file}", f"{changed}/{file}")
    cases = spark.read.parquet(f"{given}/protocols.parquet")
    later = F.col("data_inicio_protocolo") >= dt.date(2025, 1, 1)
    moved = cases.where(~later | (F.col("protocolo") % 2 == 0))
    moved.write.parquet(f"{changed}/protocols.parquet")
    payments = spark.read.parquet(f"{given}/payments.parquet")
    payments.union(payments.where("dt_pagamento >= '2025-01-01'")).write.parquet(f"{changed}/payments.parquet")

    def run(folder: str) -> tuple[dict, dict, dict]:
        measures = {(r.metrica, r.classe): r.valor for r in backtest.backtest_cancellation_model(spark, folder).collect()}
        rows = Marts.of(spark, folder).extra("backtest_predictions", None).collect()
        return measures, {r.cnpj: r.probability_1 for r in rows}, {r.cnpj: r.label for r in rows}

    measures, probabilities, labels = run(given)
    _, same, fewer = run(changed)
    assert probabilities == same and labels != fewer
    assert len(measures) == 14 and measures["support", "1"] == sum(labels.values())
    first = sorted(labels, key=lambda k: (-probabilities[k], k))[: -(-len(labels) // 10)]
    assert measures["captura_10", "all"] == pytest.approx(sum(labels[k] for k in first) / sum(labels.values()))


def test_clean_companies_join_the_compact_model(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.metrica, r.classe): r.valor for r in model.train_compact_model_clean(spark, folder).collect()}
    m = Marts.of(spark, folder)
    keys = lambda df, c: {r[0] for r in df.select(normalize_tax_id(c)).collect() if r[0]}
    clean = keys(m.sources.registry.where("cd_sit_cadastral = 1"), "nu_cnpj") - keys(m.sources.protocols, "cnpj")
    assert got["negativos_limpos", "all"] == len(clean)
    cancelled = m.scores.where("flag_atualmente_cancelada = 1").count()
    others = m.scores.count() - cancelled + len(clean)
    assert (got["support", "1"], got["support", "0"]) == (int(cancelled * 0.2 + 0.5), int(others * 0.2 + 0.5))
    assert sum(got[c, "all"] for c in ("tn", "fp", "fn", "tp")) == got["support", "1"] + got["support", "0"]
    assert m.extra("clean_companies", None).where("saldo_credor_atual > 0").count() > 0
