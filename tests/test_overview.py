"""The landing data, the cap on training negatives, the single pass over invoices and the join of the features."""

from __future__ import annotations

from decimal import Decimal

import pytest

from taxrisk.jobs import views
from taxrisk.operators.relational import seeded_cap
from taxrisk.operators.split import seeded_hash
from taxrisk.plans.cohorts import assemble_features
from taxrisk.plans.marts import Marts
from taxrisk.sources.schemas import SOURCE_SCHEMAS


def test_overview_has_all_its_sections(spark, sf001):
    m, sections = Marts.of(spark, sf001), {}
    for r in views.dashboard_overview(spark, sf001).collect():
        sections.setdefault(r.secao, {})[r.posicao] = r
    ranks = {r.cnpj: r.ranking_fiscalizacao for r in m.scores.where("flag_atualmente_cancelada = 0").collect()}
    assert {k: len(v) for k, v in sections.items()} == {
        "resumo": 1, "empresas_ativas": min(100, len(ranks)), "meses": m.monthly.count(), "fiscais": m.auditors.count()}
    months = [sections["meses"][i + 1].chave for i in range(len(sections["meses"]))]
    assert months == sorted(months, reverse=True)
    volumes = [sections["fiscais"][i + 1].medidas["qtde_protocolos_fiscal"] for i in range(len(sections["fiscais"]))]
    assert volumes == sorted(volumes, reverse=True) and sum(volumes) == m.cases.where(
        "flag_cancelamento_automatico = 0 AND cod_usuario_inicio IS NOT NULL").count()
    active = [sections["empresas_ativas"][i + 1].chave for i in range(len(sections["empresas_ativas"]))]
    assert active == sorted(ranks, key=ranks.get)[:100]


@pytest.mark.parametrize("n", [1, 50, 2999, 3000, 9000])
def test_the_lowest_hashes_are_picked(spark, n):
    keys = spark.range(3000).selectExpr("lpad(id, 14, '0') AS cnpj")
    rows = sorted((r.h, r.cnpj) for r in keys.select(seeded_hash("cnpj", 42).alias("h"), "cnpj").collect())
    assert sorted(r.cnpj for r in seeded_cap(keys, "cnpj", n, 42).collect()) == sorted(k for _, k in rows[:n])


def test_features_scan_the_invoices_once(spark, sf001):
    m = Marts(spark, sf001, materialize=False)
    assert m.invoice_sides._jdf.queryExecution().executedPlan().toString().count("Scan parquet") == 1
    m = Marts.of(spark, sf001)
    plans = "".join(m.block(name)._jdf.queryExecution().optimizedPlan().toString() for name in ("issued", "received"))
    assert "procnfe" not in plans


def test_joining_the_feature_blocks_aggregates_no_source(spark, scratch_dir):
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [(1, "1", 202401, Decimal(5), None), (2, "1", 202402, Decimal(7), None)] if name == "simplified_returns" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    m = Marts(spark, scratch_dir)
    joined = assemble_features(spark.createDataFrame([(f"{n:014d}",) for n in (1, 2)], "cnpj string"), m.blocks())
    assert "Aggregate" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.cnpj, r.receita_12m, r.qtd_meses_declarados) for r in joined.collect()} == {(f"{1:014d}", 12, 2), (f"{2:014d}", 0, 0)}


def test_a_task_that_joins_the_feature_blocks_sorts_once(spark, scratch_dir):
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [(n, f"{n}", 202401, Decimal(n), None) for n in (1, 2, 3)] if name == "simplified_returns" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    spine = spark.createDataFrame([(f"{n:014d}", n) for n in (1, 2, 2, 4)], "cnpj string, linha int")
    joined = assemble_features(spine, Marts(spark, scratch_dir).blocks())
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    prepared = joined._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and prepared.count("Sort [") == 1
    assert sorted((r.linha, r.receita_12m) for r in joined.collect()) == [(1, 1), (2, 2), (2, 2), (4, 0)]
