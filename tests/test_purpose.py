"""Queries without a fixed output, checked against their stated purpose on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG
from taxrisk.plans.credit import credit_mart
from taxrisk.plans.reports import accountants as A
from taxrisk.plans.reports import caseload as L
from taxrisk.sources.schemas import NORMAL_RETURNS, PRESUMED_CREDITS


def _returns(spark, rows):
    df = spark.createDataFrame(rows, "id long, cnpj string, per int, cred double, seguinte double")
    return df.select(
        F.col("id").alias("id_declaracao"), F.col("cnpj").alias("nu_cnpj"), F.col("per").alias("nu_per_ref"),
        F.lit("ORIGINAL").alias("tp_declaracao"), *[F.lit(None).cast("decimal(18,2)").alias(c) for c in (
            "vl_receita_bruta", "vl_faturamento")],
        F.col("cred").cast("decimal(18,2)").alias("vl_tot_cred"), F.lit(None).cast("decimal(18,2)").alias("vl_tot_deb"),
        F.lit(None).cast("decimal(18,2)").alias("vl_deb_recolher"),
        F.lit(None).cast("decimal(18,2)").alias("vl_cred_mes_anterior"),
        F.col("seguinte").cast("decimal(18,2)").alias("vl_cred_mes_seguinte"),
        F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz").alias("dh_entrega"),
    ).select([f.name for f in NORMAL_RETURNS.fields])


def test_credit_mart_warnings(spark):
    # Made-up returns: company 1 repeats one balance all year and grows 300% from its first balance;
    # company 2 stops filing in mid-2024 with a high balance while cancelled.
    rows = [(i, "1", 202500 + m, 10.0, 400.0) for i, m in enumerate(range(1, 13))]
    rows += [(100, "1", 202101, 5.0, 100.0)]
    rows += [(200, "2", 202406, 1.0, 150000.0)]
    metrics = spark.createDataFrame([("00000000000001", 0), ("00000000000002", 1)],
                                    "cnpj string, flag_atualmente_cancelada int")
    presumed = spark.createDataFrame([("1", 202503, 7.5)], "nu_cnpj string, nu_per_ref int, v double").select(
        "nu_cnpj", "nu_per_ref", F.col("v").cast("decimal(18,2)").alias("vl_credito_presumido"))
    out = {r.cnpj: r for r in credit_mart(_returns(spark, rows), presumed.select(
        [f.name for f in PRESUMED_CREDITS.fields]), metrics).collect()}
    a, b = out["00000000000001"], out["00000000000002"]
    assert a.perc_valores_iguais_12m == 100.0 and a.flag_suspeita_valores_repetidos == 1
    assert a.variacao_saldo_perc_60m == 300.0 and a.flag_crescimento_anormal_saldo == 1
    assert a.flag_credito_muito_estavel == 1 and float(a.vl_credito_presumido_12m) == 7.5
    assert b.flag_saldo_alto_cancelada == 1 and b.flag_saldo_sem_declaracao == 1
    assert a.flag_saldo_sem_declaracao == 0 and a.flag_saldo_alto_cancelada == 0


def test_caseload_categories_and_omissions(spark):
    assert L.months_in_window(DEFAULT_CONFIG) == 36
    year, month = divmod(DEFAULT_CONFIG.period_end, 100)
    opened = spark.createDataFrame([(0, dt.date(year, month, 9)), (1, dt.date(year - 20, 1, 1)), (2, None),
                                    (3, dt.date(year + 1, month, 1))], "i int, opened date")
    assert [r.m for r in opened.orderBy("i").select(L.months_due(F.col("opened")).alias("m")).collect()] == [1, 36, 36, 0]
    rows = spark.createDataFrame([
        (1, "A", 5, 0.0, 0.0, 0, 0, 0, 0, 0.0, "BAIXO"),
        (2, "B", 0, 100.0, 0.0, 10, 0, 0, 0, 0.0, "ALTO"),
        (3, "C", 0, 100.0, 0.0, 0, 0, 0, 0, 200000.0, "CRÍTICO"),
        (4, "D", 0, 100.0, 0.0, 0, 0, 0, 0, 5.0, "BAIXO"),
    ], "protocolo long, cnpj string, qtde_nfe_emitidas long, vl_faturamento_dime double, "
       "vl_receita_bruta_pgdas double, periodos_omissos_dime long, periodos_omissos_pgdas long, "
       "flag_omissao_dime int, flag_omissao_pgdas int, saldo_credor_atual double, classificacao_risco_final string")
    got = {r.cnpj: r.c for r in rows.select("cnpj", L.behaviour_category().alias("c")).collect()}
    assert got == {"A": "NFE_SEM_DECLARACAO", "B": "OMISSAO_DECLARACOES", "C": "SALDO_CREDOR_ELEVADO", "D": "OUTROS"}
    summary = L.caseload_final_summary(rows.withColumn("saldo_credor_atual", F.col("saldo_credor_atual")
                                                       .cast("decimal(18,2)"))).first()
    assert (summary.criticos, summary.altos, summary.baixos, float(summary.saldo_critico_alto)) == (1, 1, 2, 200000.0)


def test_accountant_scores_are_capped_and_ranked(spark):
    companies = spark.createDataFrame(
        [("111", f"{i:014d}", "X", "SC", 1, 1 if i < 8 else 1, 1, 1, 1, "CRÍTICO", 2_000_000.0, 1, 1) for i in range(20)]
        + [("222", "99999999999999", "Y", "SC", 1, 0, 0, 0, None, "BAIXO", None, 0, 0)],
        "cpf_cnpj_contador string, cnpj string, municipio string, uf string, cd_sit_cadastral int, "
        "_hist int, flag_atualmente_cancelada int, qtde_reativada int, x int, classificacao_risco_final string, "
        "saldo_credor_atual double, qtde_indicios long, qtde_indicios_graves long",
    ).withColumns({"nm_contador": F.lit("N"), "nu_crc_contador": F.lit("C"),
                   "saldo_credor_atual": F.col("saldo_credor_atual").cast("decimal(18,2)")})
    scores = {r.cpf_cnpj_contador: r for r in A.accountant_scores(companies).collect()}
    top = scores["111"]
    assert (top.score_volume, top.score_concentracao, top.score_risco_empresas, top.score_financeiro) == (
        30.0, 25.0, 25.0, 20.0)
    assert top.score_total_contador == 100.0 and top.classificacao_risco_contador == "CRÍTICO"
    assert top.nivel_alerta_contador == "INVESTIGAR" and top.ranking_contador == 1
    assert scores["222"].ranking_contador == 2 and scores["222"].classificacao_risco_contador == "MUITO BAIXO"
    overview = A.accountant_overview(A.accountant_scores(companies)).first()
    assert {a: (overview.por_alerta[a], int(b)) for a, b in overview.saldo_por_alerta.items()} == {
        "INVESTIGAR": (1, 40_000_000), "ATENÇÃO ESPECIAL": (0, 0), "MONITORAR": (0, 0), "NORMAL": (1, 0)}


def test_portfolio_counts_clients_by_municipality_and_tier(spark):
    clients = [("1", "X", "ALTO"), ("2", "X", "ALTO"), ("3", "X", None), ("4", None, None), ("5", "Y", "ALTO")]
    companies = spark.createDataFrame(
        [("111", c, "N", place, "1", tier, 1.0, 0.0, 0, 0, 0) for c, place, tier in clients]
        + [("222", "6", "N", "X", "1", "ALTO", 1.0, 0.0, 0, 0, 0)],
        "cpf_cnpj_contador string, cnpj string, nome_contribuinte string, municipio string, cd_cnae string, "
        "classificacao_risco_final string, score_total double, saldo_credor_atual double, qtde_indicios_graves long, "
        "flag_atualmente_cancelada int, qtde_reativada int")
    got = {r.cnpj: r.clientes_municipio_classe for r in A.accountant_portfolio(companies, "111").collect()}
    assert got == {"1": 2, "2": 2, "3": 1, "4": 1, "5": 1}
