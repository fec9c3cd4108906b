"""Datasets behind the interactive views: auditors, company ranking, alerts, sectors and company profiles.

Views that take a parameter (an auditor, a company, a reason) accept either a
literal value or a one-row DataFrame that selects it, so a default such as
"the busiest auditor" stays a lazy plan instead of a value fetched to the
driver first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrisk.config import RISK_TIERS
from taxrisk.functions import normalize_tax_id, pct
from taxrisk.operators.ranking import global_rank, top_n, top_n_per_group
from taxrisk.plans.reports.common import HIGH_RISK, MONEY, mean2, money_sum0, with_registration

LONG = "long"


def busiest_auditor(auditors: DataFrame) -> DataFrame:
    """One row: the auditor with most manual cases (ties by the smaller id)."""
    return auditors.orderBy(F.col("qtde_protocolos_fiscal").desc(), F.col("matricula_fiscal").asc()).limit(1).select(
        "matricula_fiscal")


def _select_auditor(rows: DataFrame, auditor: str | DataFrame) -> DataFrame:
    if isinstance(auditor, str):
        return rows.where(F.col("cod_usuario_inicio") == F.lit(auditor))
    chosen = auditor.select(F.col("matricula_fiscal").alias("cod_usuario_inicio"))
    return rows.join(F.broadcast(chosen), "cod_usuario_inicio", "left_semi")


def auditor_cases(case_base: DataFrame, scores: DataFrame, indication_summary: DataFrame,
                  auditor: str | DataFrame) -> DataFrame:
    """One auditor's manual cases, one row per case, with the company's scores, tier, balance and indications."""
    rows = _select_auditor(case_base.where(F.col("flag_cancelamento_automatico") == 0), auditor)
    rows = rows.join(scores.select("cnpj", "score_comportamento", "score_credito", "score_indicios", "score_total",
                                   "classificacao_risco_final", "saldo_credor_atual"), "cnpj", "left")
    rows = rows.join(indication_summary.select("cnpj", "qtde_indicios", "qtde_indicios_graves",
                                               "classificacao_risco_indicios"), "cnpj", "left")
    return rows.select(
        "protocolo", "cnpj", "nome_contribuinte", "municipio", "cod_motivo", "data_inicio_protocolo",
        "flag_ainda_cancelada", "flag_reativada", "score_comportamento", "score_credito", "score_indicios",
        "score_total", "classificacao_risco_final", "saldo_credor_atual", "qtde_indicios", "qtde_indicios_graves",
        "classificacao_risco_indicios",
    )


def auditor_case_summary(cases: DataFrame) -> DataFrame:
    """One row over an auditor's case rows; company amounts are summed per case."""
    agg = cases.agg(
        F.count(F.lit(1)).alias("qtde_casos"),
        F.count_distinct("cnpj").alias("empresas_distintas"),
        F.count_if(F.col("flag_ainda_cancelada") == 1).alias("ainda_canceladas"),
        F.count_if(F.col("flag_reativada") == 1).alias("reativadas"),
        money_sum0("saldo_credor_atual").alias("saldo_total"),
        F.coalesce(F.sum("qtde_indicios"), F.lit(0)).cast(LONG).alias("total_indicios"),
        F.coalesce(F.sum("qtde_indicios_graves"), F.lit(0)).cast(LONG).alias("total_graves"),
        mean2("score_total").alias("score_medio"),
    )
    return agg.select(
        "qtde_casos", "empresas_distintas", "ainda_canceladas",
        pct("ainda_canceladas", "qtde_casos").alias("perc_ainda_canceladas"), "reativadas", "saldo_total",
        "total_indicios", "total_graves", "score_medio",
    )


def auditor_breakdown(cases: DataFrame, municipalities: int = 15) -> DataFrame:
    """An auditor's cases by tier, reason, municipality (top 15) and year, as (dimensao, valor, ...) rows."""
    def part(name: str, key: Column) -> DataFrame:
        return cases.groupBy(key.cast("string").alias("valor")).agg(
            F.count(F.lit(1)).alias("qtde_casos"),
            money_sum0("saldo_credor_atual").alias("saldo_total"),
            F.coalesce(F.sum("qtde_indicios_graves"), F.lit(0)).cast(LONG).alias("graves"),
            F.count_if(F.col("flag_ainda_cancelada") == 1).alias("ainda_canceladas"),
        ).withColumn("dimensao", F.lit(name))

    by_munic = top_n(part("municipio", F.col("municipio")), [F.col("qtde_casos").desc(), F.col("valor").asc()],
                     municipalities, "_p").drop("_p")
    out = (part("classificacao_risco", F.col("classificacao_risco_final"))
           .unionByName(part("motivo", F.col("cod_motivo")))
           .unionByName(by_munic)
           .unionByName(part("ano", F.year("data_inicio_protocolo"))))
    return out.select("dimensao", "valor", "qtde_casos", "saldo_total", "graves", "ainda_canceladas")


def auditor_priorities(cases: DataFrame, n: int = 20) -> DataFrame:
    """An auditor's highest-scored cases, numbered."""
    head = top_n(cases, [F.col("score_total").desc_nulls_last(), F.col("protocolo").asc()], n, "posicao")
    return head.select("posicao", "protocolo", "cnpj", "nome_contribuinte", "score_total", "classificacao_risco_final",
                       "saldo_credor_atual", "qtde_indicios_graves")


def high_risk_cases(cases: DataFrame) -> DataFrame:
    """All of an auditor's cases in the critical or high tier, for export."""
    return cases.where(F.col("classificacao_risco_final").isin(*HIGH_RISK))


def high_balance_cancelled(cases: DataFrame, above: int = 100_000, n: int = 15) -> DataFrame:
    """Still-cancelled cases with a balance above the limit: the n largest, with the count and total of all of them."""
    rows = cases.where((F.col("flag_ainda_cancelada") == 1) & (F.col("saldo_credor_atual") > above))
    totals = rows.agg(F.count(F.lit(1)).alias("qtde_total"), money_sum0("saldo_credor_atual").alias("saldo_total_geral"))
    head = top_n(rows, [F.col("saldo_credor_atual").desc(), F.col("protocolo").asc()], n, "posicao")
    # The one row of totals stays, with a count of 0, when no case qualifies.
    return totals.join(F.broadcast(head), F.lit(True), "left").select(
        "posicao", "protocolo", "cnpj", "nome_contribuinte", "saldo_credor_atual", "classificacao_risco_final",
        "score_total", "qtde_total", "saldo_total_geral")


# Company ranking and alerts ---------------------------------------------------------------------
RANKING_KEYS = ("score_total", "saldo_credor_atual", "total_protocolos", "qtde_indicios",
                "taxa_permanencia_cancelamento_perc")


def company_ranking(s: DataFrame, registrations: DataFrame, tiers: Sequence[str] = RISK_TIERS,
                    min_score: float = 0.0, municipality: str | None = None, repeat_only: bool = False,
                    min_cases: int = 1, order_by: str = "score_total", n: int = 50) -> DataFrame:
    """Active scored companies under the user's filters, by the chosen key, with totals of the filtered set."""
    if order_by not in RANKING_KEYS:
        raise ValueError(f"order_by must be one of {RANKING_KEYS}")
    rows = with_registration(s, registrations, ["nm_munic"]).where(F.col("flag_atualmente_cancelada") == 0)
    cond = (F.col("score_total") >= F.lit(min_score)) & (F.col("total_protocolos") >= F.lit(min_cases))
    if tiers and set(tiers) != set(RISK_TIERS):
        cond = cond & F.col("classificacao_risco_final").isin(*tiers)
    if municipality:
        cond = cond & (F.col("nm_munic") == F.lit(municipality))
    if repeat_only:
        cond = cond & (F.col("flag_empresa_reincidente") == 1)
    rows = rows.where(F.coalesce(cond, F.lit(False)))
    totals = rows.agg(
        F.count(F.lit(1)).alias("qtd_filtradas"),
        F.sum("saldo_credor_atual").cast(MONEY).alias("saldo_filtrado"),
        mean2("score_total").alias("score_medio_filtrado"),
        F.sum("qtde_indicios").cast(LONG).alias("indicios_filtrados"),
    )
    head = top_n(rows, [F.col(order_by).desc_nulls_last(), F.col("cnpj").asc()], n, "posicao")
    return head.select(
        "posicao", "cnpj", "nm_munic", "score_total", "classificacao_risco_final", "saldo_credor_atual",
        "total_protocolos", "qtde_indicios",
        *[totals.select(c).scalar().alias(c) for c in ("qtd_filtradas", "saldo_filtrado", "score_medio_filtrado",
                                                       "indicios_filtrados")],
    )


def alert_queue(alerts: DataFrame, levels: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Active companies of the chosen alert levels over all scored companies, most urgent first."""
    rows = alerts.where((F.col("flag_atualmente_cancelada") == 0) & F.col("prioridade_num").isin(*levels))
    ranked = global_rank(rows, [F.col("prioridade_num").asc(), F.col("score_total").desc(), F.col("cnpj").asc()],
                         "posicao")
    return ranked.select("posicao", "cnpj", "nivel_alerta", "prioridade_num", "classificacao_nova", "score_total",
                         "saldo_credor_atual")


def alert_overview(alerts: DataFrame, first: int = 10) -> DataFrame:
    """Active companies per alert level in priority order, with the first ten of the three most urgent levels."""
    active = alerts.where(F.col("flag_atualmente_cancelada") == 0)
    levels = active.groupBy("prioridade_num", "nivel_alerta").agg(
        F.count(F.lit(1)).alias("qtd_empresas"), money_sum0("saldo_credor_atual").alias("saldo_total"))
    firsts = top_n_per_group(active.where(F.col("prioridade_num") <= 3), ["prioridade_num"],
                             [F.col("score_total").desc(), F.col("cnpj").asc()], first, "_pos")
    # At most `first` rows per level are gathered.
    lists = firsts.groupBy("prioridade_num").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "cnpj", "score_total", "saldo_credor_atual")))
        .alias("primeiras_empresas"))
    return levels.join(lists, "prioridade_num", "left").orderBy("prioridade_num")


def active_top(scores: DataFrame, alerts: DataFrame, n: int = 100) -> DataFrame:
    """The first n active companies by audit rank, filtered over all scores before the cut."""
    rows = scores.where(F.col("flag_atualmente_cancelada") == 0).join(
        alerts.select("cnpj", "nivel_alerta", "prioridade_num", "classificacao_nova"), "cnpj")
    head = top_n(rows, [F.col("ranking_fiscalizacao").asc()], n, "posicao")
    return head.select("posicao", "ranking_fiscalizacao", "cnpj", "score_total", "classificacao_risco_final",
                       "nivel_alerta", "prioridade_num", "saldo_credor_atual", "total_protocolos", "qtde_indicios")


def sector_breakdown(s: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per regional office and per activity code: companies, cases, still cancelled and repeats."""
    rows = with_registration(s, registrations, ["nm_gerfe", "cd_cnae", "de_cnae"])

    def part(name: str, key: str, label: Column) -> DataFrame:
        return rows.groupBy(F.col(key).cast("string").alias("chave")).agg(
            label.alias("descricao"),
            F.count(F.lit(1)).alias("qtd_empresas"),
            F.sum("total_protocolos").cast(LONG).alias("total_protocolos"),
            F.count_if(F.col("flag_atualmente_cancelada") == 1).alias("ainda_canceladas"),
            F.sum("flag_empresa_reincidente").cast(LONG).alias("reincidentes"),
        ).withColumn("dimensao", F.lit(name))

    out = part("gerencia_regional", "nm_gerfe", F.max("nm_gerfe")).unionByName(
        part("atividade", "cd_cnae", F.max("de_cnae")))
    return out.select("dimensao", "chave", "descricao", "qtd_empresas", "total_protocolos", "ainda_canceladas",
                      "reincidentes")


def company_profile(company: str | DataFrame, metrics: DataFrame, credit: DataFrame, indication_summary: DataFrame,
                    scores: DataFrame, registrations: DataFrame, case_base: DataFrame) -> DataFrame:
    """One company's profile: registration, metrics, credit, indications, scores and credit warnings on every row,
    one row per case of its history (newest first in ``posicao_caso``); a company without cases has one row.

    The itemised indications are the company's distinct indication descriptions (bounded by the indication types).
    """
    if isinstance(company, str):
        key = metrics.sparkSession.range(1).select(normalize_tax_id(F.lit(company)).alias("cnpj"))
    else:
        key = company.select("cnpj")
    key = F.broadcast(key)
    reg = registrations.join(key, "cnpj", "left_semi").select(
        "cnpj", "nm_razao_social", "nm_sit_cadastral", "nm_munic", "cd_uf", "nm_gerfe", "cd_cnae", "de_cnae",
        "nm_reg_apuracao", "nm_tipo_contribuinte")
    cases = case_base.join(key, "cnpj", "left_semi").select(
        "cnpj", "protocolo", "data_inicio_protocolo", "tipo_evento", "cod_motivo",
        F.col("flag_ainda_cancelada").alias("caso_ainda_cancelado"), F.col("flag_reativada").alias("caso_reativado"))
    cases = global_rank(cases, [F.col("data_inicio_protocolo").desc(), F.col("protocolo").desc()], "posicao_caso")
    warnings = F.filter(F.array(
        F.when(F.col("flag_saldo_alto_cancelada") == 1, F.lit("SALDO ALTO EM EMPRESA CANCELADA")),
        F.when(F.col("flag_suspeita_valores_repetidos") == 1, F.lit("VALORES DE SALDO REPETIDOS")),
        F.when(F.col("flag_crescimento_anormal_saldo") == 1, F.lit("CRESCIMENTO ANORMAL DO SALDO")),
    ), lambda x: x.isNotNull())
    profile = (key.join(reg, "cnpj", "left")
               .join(metrics.drop("flag_atualmente_cancelada"), "cnpj", "left")
               .join(credit.drop("saldo_credor_atual"), "cnpj", "left")
               .join(indication_summary.select("cnpj", "qtde_indicios", "qtde_indicios_graves", "soma_scores_indicios",
                                               "classificacao_risco_indicios",
                                               F.col("lista_indicios_detalhada").alias("indicios_itemizados")),
                     "cnpj", "left")
               .join(scores.drop("total_protocolos", "qtde_indicios", "qtde_indicios_graves", "flag_empresa_reincidente"),
                     "cnpj", "left")
               .withColumn("alertas_credito", warnings))
    return profile.join(cases, "cnpj", "left")


def overview_section(rows: DataFrame, section: str, key: str, measures: Sequence[str], text: str | None = None) -> DataFrame:
    """Numbered rows as secao, posicao, chave, texto and medidas (the measures by name)."""
    named = [x for m in measures for x in (F.lit(m), F.col(m).cast("double"))]
    return rows.select(
        F.lit(section).alias("secao"), F.col("posicao").cast("long").alias("posicao"), F.col(key).cast("string").alias("chave"),
        (F.col(text) if text else F.lit(None)).cast("string").alias("texto"), F.create_map(*named).alias("medidas"),
    )


def overview(summary: DataFrame, active: DataFrame, monthly: DataFrame, auditors: DataFrame) -> DataFrame:
    """The landing page in one table: sections resumo, empresas_ativas, meses (newest first) and fiscais (by volume)."""
    figures = [f.name for f in summary.schema if f.dataType.typeName() not in ("string", "date", "timestamp")]
    summary = summary.withColumns({"posicao": F.lit(1), "chave": F.lit("total")})
    month = [F.desc("ano_cancelamento"), F.desc("mes_cancelamento")]
    volume = [F.desc("qtde_protocolos_fiscal"), F.asc("matricula_fiscal")]
    parts = [
        overview_section(summary, "resumo", "chave", figures),
        overview_section(active, "empresas_ativas", "cnpj", ["score_total", "saldo_credor_atual", "total_protocolos", "qtde_indicios"], "nivel_alerta"),
        overview_section(global_rank(monthly, month, "posicao"), "meses", "periodo_cancelamento",
                         ["qtde_protocolos", "qtde_empresas_distintas", "qtde_ainda_canceladas", "qtde_reativadas"]),
        overview_section(global_rank(auditors, volume, "posicao"), "fiscais", "matricula_fiscal",
                         ["qtde_protocolos_fiscal", "taxa_efetividade_perc", "media_dias_processamento"], "nome_fiscal"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
