"""Auditors' case loads: case rows with fiscal activity measures, and the report on one auditor's load.

The case-load table has one row per manual case, enriched with the
company's indications, invoices, payments and filings since the feature start
period. A company with several cases appears once per case, so company amounts
are summed per case in the report, as auditors count their work by case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RISK_TIERS, RiskConfig
from taxrisk.functions import flag, ordinal
from taxrisk.operators.ranking import top_n
from taxrisk.plans.reports.common import HIGH_RISK, MONEY, mean2, money_sum0, with_share

LONG = "long"
CATEGORIES = ("NFE_SEM_DECLARACAO", "OMISSAO_DECLARACOES", "SALDO_CREDOR_ELEVADO", "OUTROS")


def months_in_window(cfg: RiskConfig) -> int:
    y0, m0 = divmod(cfg.feature_since, 100)
    y1, m1 = divmod(cfg.period_end, 100)
    return (y1 - y0) * 12 + (m1 - m0) + 1


def months_due(opened: Column, cfg: RiskConfig = DEFAULT_CONFIG) -> Column:
    """Months of the feature window since a company opened; the whole window where that date is not known."""
    year, month = divmod(cfg.period_end, 100)
    since = F.lit(year * 12 + month + 1) - F.year(opened) * 12 - F.month(opened)
    window = F.lit(months_in_window(cfg))
    return F.greatest(F.lit(0), F.least(window, F.coalesce(since, window)))


def build_caseload(case_rows: DataFrame, protocols_reasons: DataFrame, registrations: DataFrame, scores: DataFrame,
                   indication_summary: DataFrame, features: DataFrame,
                   cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Case rows with their auditor and indication, invoice, payment and filing measures.

    ``features`` is the per-company feature table (one row per company, with
    the indication, invoice, payment and return measures).

    Missing periods are the months of the feature window, since the company
    opened, without a return of its regime; the behaviour category is the first of: invoices
    issued with no declared revenue, filing omissions, a credit balance above
    100,000, other. The priority score is the company's total rule score.
    """
    due = months_due(F.coalesce("dt_inicio_icms", "dt_constituicao_empresa"), cfg)
    regs = registrations.select("cnpj", F.col("de_cnae").alias("descricao_cnae"), "nm_reg_apuracao",
                                due.alias("_due"))
    rows = (
        case_rows.join(protocols_reasons, "protocolo", "left")
        .join(regs, "cnpj", "left")
        .join(scores.select("cnpj", "classificacao_risco_final", "saldo_credor_atual", "score_total"), "cnpj", "left")
        .join(indication_summary.select("cnpj", "qtde_indicios", "qtde_indicios_graves", "qtde_indicios_criticos"),
              "cnpj", "left")
        .join(features.select("cnpj", "flag_omissao_dime", "flag_omissao_pgdas", "qtd_nfes_emitidas",
                              "valor_total_nfes", "qtd_nfes_recebidas", "valor_total_nfes_recebidas",
                              "valor_total_pagamentos", "faturamento_dime", "qtd_meses_dime", "meses_zerados_dime",
                              "receita_12m", "qtd_meses_declarados", "meses_zerados_pgdas"), "cnpj", "left")
    )
    regime = F.col("nm_reg_apuracao")
    normal = regime == "NORMAL"
    simple = regime.isin("SIMPLES NACIONAL", "SIMEI", "SIMPLES SC")
    zero = F.lit(0)

    def missing(declared: str) -> Column:
        return F.greatest(F.col("_due") - F.coalesce(declared, zero), zero)

    out = rows.select(
        F.col("cod_usuario_inicio").alias("matricula_fiscal"), "protocolo", "cnpj", "ie", "nome_contribuinte", "municipio", "gerencia_regional", "cd_cnae", "descricao_cnae",
        "cod_motivo", F.col("de_motivo").alias("descricao_motivo_cancelamento"),
        F.col("data_inicio_protocolo").alias("data_cancelamento"), "flag_ainda_cancelada", "flag_reativada",
        "classificacao_risco_final", "saldo_credor_atual",
        F.coalesce("qtde_indicios", zero).cast(LONG).alias("qtde_indicios"),
        F.coalesce("qtde_indicios_graves", zero).cast(LONG).alias("qtde_indicios_graves"),
        F.coalesce("qtde_indicios_criticos", zero).cast(LONG).alias("qtde_indicios_criticos"),
        F.coalesce("flag_omissao_dime", zero).cast("int").alias("flag_omissao_dime"),
        F.coalesce("flag_omissao_pgdas", zero).cast("int").alias("flag_omissao_pgdas"),
        F.coalesce("qtd_nfes_emitidas", zero).cast(LONG).alias("qtde_nfe_emitidas"),
        F.coalesce("valor_total_nfes", zero).cast(MONEY).alias("vl_total_nfe_emitidas"),
        F.coalesce("qtd_nfes_recebidas", zero).cast(LONG).alias("qtde_nfe_recebidas"),
        F.coalesce("valor_total_nfes_recebidas", zero).cast(MONEY).alias("vl_total_nfe_recebidas"),
        F.coalesce("valor_total_pagamentos", zero).cast(MONEY).alias("valor_pagamentos"),
        F.coalesce("faturamento_dime", zero).cast(MONEY).alias("vl_faturamento_dime"),
        F.coalesce("receita_12m", zero).cast(MONEY).alias("vl_receita_bruta_pgdas"),
        F.when(normal, missing("qtd_meses_dime")).otherwise(zero).cast(LONG)
        .alias("periodos_omissos_dime"),
        F.when(simple, missing("qtd_meses_declarados")).otherwise(zero).cast(LONG)
        .alias("periodos_omissos_pgdas"),
        F.coalesce("meses_zerados_dime", zero).cast(LONG).alias("periodos_zerados_dime"),
        F.coalesce("meses_zerados_pgdas", zero).cast(LONG).alias("periodos_zerados_pgdas"),
        F.coalesce("score_total", F.lit(0.0)).alias("score_prioridade_acao"),
    )
    return out.withColumn("categoria_comportamento", behaviour_category())


def behaviour_category() -> Column:
    """First of: invoices issued with no declared revenue, filing omissions, a balance above 100,000, other."""
    no_revenue = (F.col("vl_faturamento_dime") == 0) & (F.col("vl_receita_bruta_pgdas") == 0)
    omission = ((F.col("periodos_omissos_dime") + F.col("periodos_omissos_pgdas")) > 0) | (
        (F.col("flag_omissao_dime") + F.col("flag_omissao_pgdas")) > 0)
    return (F.when((F.col("qtde_nfe_emitidas") > 0) & no_revenue, CATEGORIES[0])
            .when(omission, CATEGORIES[1])
            .when(F.col("saldo_credor_atual") > 100_000, CATEGORIES[2])
            .otherwise(CATEGORIES[3]))


def caseload_of(c: DataFrame, auditor: str | DataFrame) -> DataFrame:
    """The case-load rows of one auditor, given by id or as a one-row table."""
    if isinstance(auditor, str):
        return c.where(F.col("matricula_fiscal") == F.lit(auditor))
    return c.join(F.broadcast(auditor.select("matricula_fiscal")), "matricula_fiscal", "left_semi")


def caseload_overview(c: DataFrame) -> DataFrame:
    """One row: cases, companies, status, balance, indications, invoices, payments and mean priority."""
    return c.agg(
        F.count(F.lit(1)).alias("qtde_casos"),
        F.count_distinct("cnpj").alias("empresas_distintas"),
        F.count_if(F.col("flag_ainda_cancelada") == 1).alias("ainda_canceladas"),
        F.count_if(F.col("flag_reativada") == 1).alias("reativadas"),
        money_sum0("saldo_credor_atual").alias("saldo_total"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        F.sum("qtde_indicios_graves").cast(LONG).alias("total_indicios_graves"),
        F.sum("qtde_indicios_criticos").cast(LONG).alias("total_indicios_criticos"),
        F.sum("qtde_nfe_emitidas").cast(LONG).alias("qtde_nfe_emitidas"),
        money_sum0("vl_total_nfe_emitidas").alias("vl_total_nfe_emitidas"),
        F.sum("qtde_nfe_recebidas").cast(LONG).alias("qtde_nfe_recebidas"),
        money_sum0("vl_total_nfe_recebidas").alias("vl_total_nfe_recebidas"),
        money_sum0("valor_pagamentos").alias("valor_pagamentos"),
        mean2("score_prioridade_acao").alias("score_prioridade_medio"),
    )


def caseload_breakdowns(c: DataFrame, municipalities: int = 15) -> DataFrame:
    """Case load by tier, behaviour category, reason, municipality (top 15), office and year.

    Shares are of all case rows; a NULL year is not listed but stays in the denominator.
    """
    total = c.agg(F.count(F.lit(1)).alias("n"))

    def part(name: str, key: Column) -> DataFrame:
        g = c.groupBy(key.cast("string").alias("valor")).agg(
            F.count(F.lit(1)).alias("qtde_casos"),
            money_sum0("saldo_credor_atual").alias("saldo_total"),
            F.count_if(F.col("flag_ainda_cancelada") == 1).alias("ainda_canceladas"),
            F.sum("qtde_indicios_graves").cast(LONG).alias("indicios_graves"),
            F.count_if(F.col("classificacao_risco_final").isin(*HIGH_RISK)).alias("alto_risco"),
            mean2("score_prioridade_acao").alias("score_prioridade_medio"),
            F.sum("qtde_nfe_emitidas").cast(LONG).alias("qtde_nfe_emitidas"),
        )
        share = F.round(F.col("qtde_casos") * F.lit(100).cast("decimal(20,0)") / total.select("n").scalar(), 2)
        return g.withColumn("percentual", share.cast("double")).withColumn("dimensao", F.lit(name))

    tiers = part("classificacao_risco", F.col("classificacao_risco_final")).withColumn(
        "ordem", ordinal("valor", RISK_TIERS))
    munic = top_n(part("municipio", F.col("municipio")), [F.col("qtde_casos").desc(), F.col("valor").asc()],
                  municipalities, "ordem")
    years = part("ano", F.year("data_cancelamento")).where(F.col("valor").isNotNull())
    parts = [tiers, part("categoria", F.col("categoria_comportamento")).withColumn("ordem", F.lit(None).cast("int")),
             part("motivo", F.concat_ws(" - ", F.col("cod_motivo").cast("string"), "descricao_motivo_cancelamento"))
             .withColumn("ordem", F.lit(None).cast("int")),
             munic, part("gerencia_regional", F.col("gerencia_regional")).withColumn("ordem", F.lit(None).cast("int")),
             years.withColumn("ordem", F.lit(None).cast("int"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dimensao", "valor", "ordem", "qtde_casos", "percentual", "saldo_total", "ainda_canceladas",
                      "indicios_graves", "alto_risco", "score_prioridade_medio", "qtde_nfe_emitidas")


def filing_omissions(c: DataFrame) -> DataFrame:
    """Per return type: cases with missing periods, missing and zero periods, omission flags, declared revenue."""
    def part(kind: str, missing: str, zeros: str, flag_col: str, revenue: str) -> DataFrame:
        return c.agg(
            F.count_if(F.col(missing) > 0).alias("casos_com_omissao"),
            F.sum(missing).cast(LONG).alias("periodos_omissos"),
            F.sum(zeros).cast(LONG).alias("periodos_zerados"),
            F.count_if(F.col(flag_col) == 1).alias("casos_com_flag_omissao"),
            money_sum0(revenue).alias("receita_declarada"),
        ).withColumn("tipo_declaracao", F.lit(kind))

    out = part("DIME", "periodos_omissos_dime", "periodos_zerados_dime", "flag_omissao_dime", "vl_faturamento_dime")
    out = out.unionByName(part("PGDAS", "periodos_omissos_pgdas", "periodos_zerados_pgdas", "flag_omissao_pgdas",
                               "vl_receita_bruta_pgdas"))
    return out.select("tipo_declaracao", "casos_com_omissao", "periodos_omissos", "periodos_zerados",
                      "casos_com_flag_omissao", "receita_declarada")


def invoices_vs_returns(c: DataFrame) -> DataFrame:
    """Companies issuing invoices, those declaring no revenue and their invoice value, and revenue without invoices."""
    issued = F.col("qtde_nfe_emitidas") > 0
    no_rev = (F.col("vl_faturamento_dime") == 0) & (F.col("vl_receita_bruta_pgdas") == 0)
    return c.dropDuplicates(["cnpj"]).agg(  # all cases of a company carry the same measures
        F.count_if(issued).alias("empresas_com_nfe_emitida"),
        F.count_if(issued & no_rev).alias("empresas_nfe_sem_receita"),
        money_sum0(F.when(issued & no_rev, F.col("vl_total_nfe_emitidas"))).alias("vl_nfe_sem_receita"),
        F.count_if(~issued & ~no_rev).alias("empresas_receita_sem_nfe"),
    )


def caseload_priorities(c: DataFrame, n: int = 20, balances: int = 15) -> DataFrame:
    """The first ``n`` cases by priority score and the largest still-cancelled ``balances``, told apart by ``lista``.

    The first five by score are marked for full detail. ``qtde_lista`` and ``saldo_lista`` are the cases and the
    balance of a row's list.
    """
    first = top_n(c, [F.col("score_prioridade_acao").desc(), F.col("protocolo").asc()], n, "posicao")
    held = c.where((F.col("flag_ainda_cancelada") == 1) & (F.col("saldo_credor_atual") > 0))
    largest = top_n(held, [F.col("saldo_credor_atual").desc(), F.col("protocolo").asc()], balances, "posicao")
    rows = first.withColumn("lista", F.lit("PRIORIDADE")).unionByName(largest.withColumn("lista", F.lit("MAIOR_SALDO")))
    whole = Window.partitionBy("lista")
    return rows.withColumns({
        "detalhe_completo": flag((F.col("lista") == "PRIORIDADE") & (F.col("posicao") <= 5)),
        "qtde_lista": F.count(F.lit(1)).over(whole),
        "saldo_lista": F.coalesce(F.sum("saldo_credor_atual").over(whole), F.lit(0)).cast(MONEY),
    })


def caseload_final_summary(c: DataFrame) -> DataFrame:
    """Four tier counts and the balances in critical, high and both."""
    t = F.col("classificacao_risco_final")
    return c.agg(
        *[F.count_if(t == x).alias(a) for x, a in zip(RISK_TIERS, ("criticos", "altos", "medios", "baixos"))],
        money_sum0(F.when(t == "CRÍTICO", F.col("saldo_credor_atual"))).alias("saldo_critico"),
        money_sum0(F.when(t == "ALTO", F.col("saldo_credor_atual"))).alias("saldo_alto"),
        money_sum0(F.when(t.isin(*HIGH_RISK), F.col("saldo_credor_atual"))).alias("saldo_critico_alto"),
    )


def tier_summary(c: DataFrame) -> DataFrame:
    g = c.groupBy("classificacao_risco_final").agg(
        F.count(F.lit(1)).alias("qtde_casos"), money_sum0("saldo_credor_atual").alias("saldo_total"),
        F.sum("qtde_indicios_graves").cast(LONG).alias("indicios_graves"),
        F.sum("qtde_nfe_emitidas").cast(LONG).alias("qtde_nfe_emitidas"),
        money_sum0("vl_total_nfe_emitidas").alias("vl_total_nfe_emitidas"))
    return with_share(g, "qtde_casos").withColumn("ordem", ordinal("classificacao_risco_final", RISK_TIERS))


def category_summary(c: DataFrame) -> DataFrame:
    g = c.groupBy("categoria_comportamento").agg(
        F.count(F.lit(1)).alias("qtde_casos"), money_sum0("saldo_credor_atual").alias("saldo_total"),
        mean2("score_prioridade_acao").alias("score_prioridade_medio"),
        F.sum("qtde_indicios").cast(LONG).alias("total_indicios"),
        F.sum("qtde_nfe_emitidas").cast(LONG).alias("qtde_nfe_emitidas"))
    return with_share(g, "qtde_casos")
