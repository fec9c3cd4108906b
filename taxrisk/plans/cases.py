"""Cancellation cases and the marts built from them.

The case feed repeats some cases as identical rows and carries dirty company
ids. Every mart here starts from ``window_cases``: one row per case opened in
the 60-month window whose company id yields a key, with ``cnpj`` replaced by
the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import activity_code, flag, normalize_tax_id, pct
from taxrisk.operators.choose import pick_max

REGISTRATION_COLUMNS = [
    "nu_ie", "nu_cnpj", "nm_razao_social", "cd_sit_cadastral", "nm_sit_cadastral", "cd_cnae", "de_cnae", "cd_munic",
    "nm_munic", "nm_gerfe", "cd_uf", "nm_tipo_contribuinte", "nm_reg_apuracao", "nu_cnpj_grupo", "qt_socios_ativos",
    "qt_vinculos_ativos", "dt_inicio_icms", "dt_constituicao_empresa", "cpf_cnpj_contador", "nm_contador",
    "nu_crc_contador", "dt_atualizacao",
]


def chosen_registrations(registry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One registration per company key: active (code 1) first, then latest update, then largest IE.

    Companies with an older second registration keep the one that describes
    them now. Returns ``cnpj`` (the key) plus the requested registry columns.
    """
    cols = [c for c in (columns or REGISTRATION_COLUMNS)]
    keyed = registry.withColumn("cnpj", normalize_tax_id("nu_cnpj")).where(F.col("cnpj").isNotNull())
    order = [
        F.when(F.col("cd_sit_cadastral") == 1, 1).otherwise(0),
        F.col("dt_atualizacao"),
        F.col("nu_ie"),
    ]
    return pick_max(keyed, ["cnpj"], order, cols)


def window_cases(protocols: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct cases opened in the case window whose company id yields a key."""
    opened = F.col("data_inicio_protocolo").between(F.lit(cfg.case_window_start), F.lit(cfg.as_of))
    keyed = protocols.where(opened).withColumn("cnpj", normalize_tax_id("cnpj")).where(F.col("cnpj").isNotNull())
    # Re-sent cases are identical rows sharing the protocol number.
    return keyed.dropDuplicates(["protocolo"])


def case_base(cases: DataFrame, registrations: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per case with the company's registration attributes (NULL when unregistered)."""
    regs = registrations.select(
        "cnpj",
        F.col("nu_ie").alias("ie"),
        F.col("nm_razao_social").alias("nome_contribuinte"),
        F.col("nm_munic").alias("municipio"),
        F.col("nm_gerfe").alias("gerencia_regional"),
        activity_code("cd_cnae").alias("cd_cnae"),
    )
    out = cases.join(regs, "cnpj", "left")
    return out.select(
        "protocolo", "cnpj", "ie", "nome_contribuinte", "municipio", "gerencia_regional", "cd_cnae", "tipo_evento",
        "parecer", "cod_usuario_inicio", "nome_fiscal", "cod_motivo", "data_inicio_protocolo",
        F.datediff(F.lit(cfg.as_of), F.col("data_inicio_protocolo")).cast("int").alias("dias_desde_cancelamento"),
        "flag_cancelamento_automatico", "flag_ainda_cancelada", "flag_reativada",
    )


def latest_case_flag(cases: DataFrame) -> DataFrame:
    """Per key, flag_ainda_cancelada of the latest case (latest opening, then largest protocol), NULL as 0."""
    latest = pick_max(cases, ["cnpj"], [F.col("data_inicio_protocolo"), F.col("protocolo")], ["flag_ainda_cancelada"])
    return latest.select("cnpj", F.coalesce("flag_ainda_cancelada", F.lit(0)).cast("int").alias("flag_atualmente_cancelada"))


def company_metrics(cases: DataFrame) -> DataFrame:
    """Per company: case counts, permanence and reactivation rates, repeat and current-cancellation flags."""
    latest = F.max(F.struct("data_inicio_protocolo", "protocolo", "flag_ainda_cancelada"))
    agg = cases.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("total_protocolos"),
        F.count_if(F.col("flag_cancelamento_automatico") == 1).alias("qtde_automaticos"),
        F.count_if(F.col("flag_massivo") == 1).alias("qtde_massivos"),
        F.count_if(F.col("flag_ainda_cancelada") == 1).alias("qtde_ainda_cancelada"),
        F.count_if(F.col("flag_reativada") == 1).alias("qtde_reativada"),
        latest.alias("_latest"),
        F.min("data_inicio_protocolo").alias("data_primeiro_cancelamento"),
        F.max("data_inicio_protocolo").alias("data_ultimo_cancelamento"),
        F.count_distinct("cod_usuario_inicio").alias("qtde_usuarios_distintos"),
    )
    return agg.select(
        "cnpj",
        "total_protocolos",
        "qtde_automaticos",
        (F.col("total_protocolos") - F.col("qtde_automaticos")).alias("qtde_manuais"),
        "qtde_massivos",
        "qtde_ainda_cancelada",
        "qtde_reativada",
        pct("qtde_ainda_cancelada", "total_protocolos").alias("taxa_permanencia_cancelamento_perc"),
        pct("qtde_reativada", "total_protocolos").alias("taxa_reativacao_perc"),
        flag(F.col("total_protocolos") > 1).alias("flag_empresa_reincidente"),
        F.coalesce(F.col("_latest.flag_ainda_cancelada"), F.lit(0)).cast("int").alias("flag_atualmente_cancelada"),
        "data_primeiro_cancelamento",
        "data_ultimo_cancelamento",
        "qtde_usuarios_distintos",
    )


def monthly_summary(cases: DataFrame) -> DataFrame:
    """Per calendar month of opening: cases, companies, users, automatic/manual, permanence and reactivation."""
    days_to_reactivation = F.when(
        (F.col("flag_reativada") == 1) & F.col("data_reativacao").isNotNull(),
        F.datediff("data_reativacao", "data_inicio_protocolo"),
    )
    agg = cases.groupBy(
        F.year("data_inicio_protocolo").alias("ano_cancelamento"),
        F.month("data_inicio_protocolo").alias("mes_cancelamento"),
    ).agg(
        F.count(F.lit(1)).alias("qtde_protocolos"),
        F.count_distinct("cnpj").alias("qtde_empresas_distintas"),
        F.count_distinct("cod_usuario_inicio").alias("qtde_usuarios_distintos"),
        F.count_if(F.col("flag_cancelamento_automatico") == 1).alias("qtde_automaticos"),
        F.count_if(F.col("flag_ainda_cancelada") == 1).alias("qtde_ainda_canceladas"),
        F.count_if(F.col("flag_reativada") == 1).alias("qtde_reativadas"),
        F.avg(days_to_reactivation.cast("double")).alias("_dias"),
    )
    return agg.select(
        F.format_string("%04d-%02d", "ano_cancelamento", "mes_cancelamento").alias("periodo_cancelamento"),
        F.col("ano_cancelamento").cast("int").alias("ano_cancelamento"),
        F.col("mes_cancelamento").cast("int").alias("mes_cancelamento"),
        "qtde_protocolos",
        "qtde_empresas_distintas",
        "qtde_usuarios_distintos",
        "qtde_automaticos",
        (F.col("qtde_protocolos") - F.col("qtde_automaticos")).alias("qtde_manuais"),
        "qtde_ainda_canceladas",
        "qtde_reativadas",
        pct("qtde_ainda_canceladas", "qtde_protocolos").alias("taxa_permanencia_perc"),
        pct("qtde_reativadas", "qtde_protocolos").alias("taxa_reativacao_perc"),
        F.col("_dias").cast("double").alias("media_dias_ate_reativacao"),
    )


def auditor_summary(cases: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per auditor, over manual cases: volume, companies, effectiveness, processing days, repeats, span."""
    manual = cases.where((F.col("flag_cancelamento_automatico") == 0) & F.col("cod_usuario_inicio").isNotNull())
    repeat = metrics.select("cnpj", (F.col("total_protocolos") > 1).alias("_repeat"))
    manual = manual.join(repeat, "cnpj", "left")
    processing = F.when(
        F.col("data_fim_protocolo").isNotNull() & F.col("data_inicio_protocolo").isNotNull(),
        F.datediff("data_fim_protocolo", "data_inicio_protocolo"),
    )
    agg = manual.groupBy(F.col("cod_usuario_inicio").alias("matricula_fiscal")).agg(
        F.max("nome_fiscal").alias("nome_fiscal"),
        F.count(F.lit(1)).alias("qtde_protocolos_fiscal"),
        F.count_distinct("cnpj").alias("qtde_empresas_distintas"),
        F.count_if(F.coalesce(F.col("flag_reativada"), F.lit(0)) == 0).alias("qtde_cancelamentos_efetivos"),
        F.count_if(F.col("flag_reativada") == 1).alias("_reativadas"),
        F.avg(processing.cast("double")).alias("_proc"),
        F.count_if(F.col("_repeat")).alias("qtde_casos_reincidentes"),
        F.count_if(F.col("flag_massivo") == 1).alias("qtde_massivos"),
        F.min("data_inicio_protocolo").alias("data_primeiro_protocolo"),
        F.max("data_inicio_protocolo").alias("data_ultimo_protocolo"),
        F.count_distinct(F.year("data_inicio_protocolo")).alias("anos_atuacao"),
    )
    return agg.select(
        "matricula_fiscal",
        "nome_fiscal",
        "qtde_protocolos_fiscal",
        "qtde_empresas_distintas",
        "qtde_cancelamentos_efetivos",
        pct("qtde_cancelamentos_efetivos", "qtde_protocolos_fiscal").alias("taxa_efetividade_perc"),
        pct("_reativadas", "qtde_protocolos_fiscal").alias("taxa_reativacao_perc"),
        F.col("_proc").cast("double").alias("media_dias_processamento"),
        "qtde_casos_reincidentes",
        (F.col("qtde_protocolos_fiscal") - F.col("qtde_massivos")).alias("qtde_individuais"),
        "qtde_massivos",
        "data_primeiro_protocolo",
        "data_ultimo_protocolo",
        F.col("anos_atuacao").cast("long").alias("anos_atuacao"),
    )

