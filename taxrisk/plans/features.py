"""Per-company feature blocks from each source, for the cancellation models.

Each block is one grouped aggregation per company key over the rows since the
feature start period. Distinct counts over skewed keys (one issuer may hold a
large share of all invoices) are done in two levels: first per (company,
value), which spreads a hot company over many tasks, then per company on the
already reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import activity_code, flag, normalize_tax_id
from taxrisk.plans.cases import chosen_registrations


def _keyed(df: DataFrame, id_col) -> DataFrame:
    return df.withColumn("cnpj", normalize_tax_id(id_col)).where(F.col("cnpj").isNotNull())


def _dbl_sum0(c) -> F.Column:
    """Exact decimal sum, 0 when there is no value, as double."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def _min_positive(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.min(F.when(col > 0, col)).cast("double")


def indication_features(indications: DataFrame) -> DataFrame:
    """Current indications per company: rows, score sum, distinct types, omission and severe-code flags."""
    rows = _keyed(indications.where(F.col("cd_atual") == 1), "nu_cpf_cnpj")
    score = F.when(F.isnan("nu_score") | F.col("nu_score").isNull(), F.lit(0.0)).otherwise(F.col("nu_score"))
    code = F.col("cd_indicio")
    return rows.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("qtd_indicios"),
        F.sum(score).cast("double").alias("soma_score_indicios"),
        F.count_distinct("cd_indicio").alias("qtd_tipos_indicios_distintos"),
        F.max(flag(code == 11)).alias("flag_omissao_dime"),
        F.max(flag(code == 12)).alias("flag_omissao_pgdas"),
        F.max(flag(code.between(1, 5))).alias("flag_indicios_graves"),
    )


def simplified_return_features(simplified_returns: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Revenue statistics from simplified-regime returns since the feature start period."""
    rows = _keyed(simplified_returns.where(F.col("nu_per_ref") >= cfg.feature_since), "nu_cnpj")
    v = F.col("vl_rec_bruta_estab")
    return rows.groupBy("cnpj").agg(
        _dbl_sum0(v).alias("receita_12m"),
        F.max(v).cast("double").alias("receita_maxima"),
        _min_positive(v).alias("receita_minima"),
        F.avg(v.cast("double")).alias("receita_media"),
        F.stddev_samp(v.cast("double")).alias("receita_desvio_padrao"),
        F.count_distinct("nu_per_ref").alias("qtd_meses_declarados"),
        F.count_if(v == 0).alias("meses_zerados_pgdas"),
        F.min("nu_per_ref").alias("primeiro_periodo_pgdas"),
        F.max("nu_per_ref").alias("ultimo_periodo_pgdas"),
    )


def normal_return_features(normal_returns: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sums and month counts from normal-regime returns since the feature start period."""
    rows = _keyed(normal_returns.where(F.col("nu_per_ref") >= cfg.feature_since), "nu_cnpj")
    sums = [
        ("vl_receita_bruta", "receita_bruta_dime"), ("vl_faturamento", "faturamento_dime"),
        ("vl_tot_cred", "total_creditos_dime"), ("vl_tot_deb", "total_debitos_dime"),
        ("vl_deb_recolher", "debito_recolher_dime"), ("vl_cred_mes_anterior", "cred_mes_anterior_dime"),
        ("vl_cred_mes_seguinte", "cred_mes_seguinte_dime"),
    ]
    return rows.groupBy("cnpj").agg(
        *[_dbl_sum0(src).alias(dst) for src, dst in sums],
        F.count_distinct("nu_per_ref").alias("qtd_meses_dime"),
        F.count_if(F.col("vl_faturamento") == 0).alias("meses_zerados_dime"),
        F.count_if((F.col("vl_tot_cred") == 0) & (F.col("vl_tot_deb") == 0)).alias("meses_sem_movimento_dime"),
        F.max("nu_per_ref").alias("ultimo_periodo_dime"),
    )


def payment_features(payments: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """ICMS payments under the listed revenue codes since the feature start period."""
    rows = _keyed(
        payments.where((F.col("nu_per_pagamento") >= cfg.feature_since) & F.col("cd_receita").isin(*cfg.revenue_codes)),
        "nu_cnpj",
    )
    v = F.col("vl_total")
    return rows.groupBy("cnpj").agg(
        F.count("nu_id_pagamento").alias("qtd_pagamentos_icms"),
        _dbl_sum0(v).alias("valor_total_pagamentos"),
        F.avg(v.cast("double")).alias("valor_medio_pagamento"),
        F.max(v).cast("double").alias("maior_pagamento"),
        F.count_distinct("nu_per_pagamento").alias("meses_com_pagamento"),
        F.max("nu_per_pagamento").alias("ultimo_periodo_pagamento"),
    )


def card_features(card_totals: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Card and instant-payment totals reported by payment institutions since the feature start period.

    The institutions report the company id trimmed but otherwise as is; ids
    that are not 14 characters (persons) are left out.
    """
    key = F.regexp_replace(F.col("ato_nu_cnpjmf"), r"^\s+|\s+$", "")
    rows = card_totals.where(F.col("ato_dt_referencia") >= cfg.feature_since).withColumn("cnpj", key)
    rows = rows.where(F.length("cnpj") == 14)
    parts = [F.col("ato_vl_credito"), F.col("ato_vl_debito"), F.col("ato_vl_pix")]
    all_three = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return rows.groupBy("cnpj").agg(
        _dbl_sum0(parts[0]).alias("total_credito_cartao"),
        _dbl_sum0(parts[1]).alias("total_debito_cartao"),
        _dbl_sum0(parts[2]).alias("total_pix"),
        _dbl_sum0(F.when(all_three, parts[0] + parts[1] + parts[2])).alias("total_meios_pagamento"),
        F.count_distinct("ato_dt_referencia").alias("meses_com_meios_pagamento"),
    )


def _invoices_since(invoices: DataFrame, cfg: RiskConfig) -> DataFrame:
    doc = "procnfe.nfe.infnfe"
    since = F.col("ano_emissao") * 100 + F.col("mes_emissao") >= cfg.feature_since
    # Implied by `since` and pushable to the scan: prunes earlier years (row groups or year partitions).
    implied = (F.col("ano_emissao") >= cfg.feature_since // 100) | (F.col("mes_emissao") > 12)
    return invoices.where(implied & since).select(
        "chave",
        F.col(f"{doc}.ide.tpnf").alias("tpnf"),
        F.col(f"{doc}.emit.cnpj").alias("emit_cnpj"),
        F.col(f"{doc}.dest.cnpj").alias("dest_cnpj"),
        F.col(f"{doc}.total.icmstot.vnf").alias("vnf"),
        F.col(f"{doc}.total.icmstot.vicms").alias("vicms"),
    )


def invoice_partials_by_issuer(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First-level aggregates of outgoing invoices: per (issuer key, invoice) and per (issuer key, recipient).

    Both are small relative to the invoice rows, and their shuffles are keyed
    on the pair, so a dominant issuer is spread over many tasks.
    """
    per_invoice = rows.groupBy("cnpj", "chave").agg(
        F.sum("vnf").alias("vnf_sum"), F.sum("vicms").alias("vicms_sum"), F.count("vnf").alias("vnf_n"),
    )
    per_recipient = rows.where(F.col("dest_cnpj").isNotNull()).select("cnpj", "dest_cnpj").distinct()
    return per_invoice, per_recipient


def combine_issuer_partials(per_invoice: DataFrame, per_recipient: DataFrame) -> DataFrame:
    """Second level: per issuer key, from the first-level aggregates."""
    inv = per_invoice.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("qtd_nfes_emitidas"),
        F.sum("vnf_sum").alias("_vnf"),
        F.sum("vicms_sum").alias("_vicms"),
        F.sum("vnf_n").alias("_n"),
    )
    dest = per_recipient.groupBy("cnpj").agg(F.count(F.lit(1)).alias("qtd_destinatarios_distintos"))
    out = inv.join(dest, "cnpj", "left")
    return out.select(
        "cnpj",
        "qtd_nfes_emitidas",
        F.coalesce("_vnf", F.lit(0)).cast("double").alias("valor_total_nfes"),
        F.coalesce("_vicms", F.lit(0)).cast("double").alias("icms_total_nfes"),
        F.coalesce("qtd_destinatarios_distintos", F.lit(0)).cast("long").alias("qtd_destinatarios_distintos"),
        (F.col("_vnf").cast("double") / F.when(F.col("_n") > 0, F.col("_n"))).alias("valor_medio_nfe"),
    )


def issued_rows(invoices: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outgoing invoices (tpnf 1) since the feature start period, keyed by the issuer."""
    rows = _invoices_since(invoices, cfg).where(F.col("tpnf") == 1)
    return rows.withColumn("cnpj", normalize_tax_id("emit_cnpj")).where(F.col("cnpj").isNotNull())


def invoice_sides(invoices: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Totals of e-invoices per company and side, from one pass over the invoices.

    An outgoing invoice (tpnf 1) counts for its issuer, and every invoice for its recipient. Rows of one invoice are
    brought together first, so that its repeats are told there and only counterparts are left to be counted as distinct
    values. Both steps spread a dominant company over many tasks.
    """
    rows = _invoices_since(invoices, cfg).repartition("chave")

    def side(issued: bool, key: str, other: str) -> F.Column:
        return F.struct(F.lit(issued).alias("emitida"), normalize_tax_id(key).alias("cnpj"), F.col(other).alias("outro"))

    outgoing = F.when(F.col("tpnf") == 1, side(True, "emit_cnpj", "dest_cnpj"))
    rows = rows.select("chave", "vnf", "vicms", F.explode(F.array(outgoing, side(False, "dest_cnpj", "emit_cnpj"))).alias("lado"))
    rows = rows.select("chave", "vnf", "vicms", "lado.*").where(F.col("cnpj").isNotNull())
    # Keys of invoices begin alike, so they are sorted by their hash first, which is faster.
    rows = rows.withColumn("ordem", F.xxhash64("chave"))
    place = F.row_number().over(Window.partitionBy("ordem", "chave", "cnpj", "emitida").orderBy("ordem"))
    rows = rows.withColumn("nova", F.col("chave").isNotNull() & (place == 1))
    return rows.groupBy("cnpj", "emitida").agg(
        F.count_if("nova").alias("notas"), F.count_distinct("outro").alias("outros"),
        F.coalesce(F.sum("vnf"), F.lit(0)).cast("double").alias("valor"), F.coalesce(F.sum("vicms"), F.lit(0)).cast("double").alias("icms"),
        (F.sum("vnf").cast("double") / F.when(F.count("vnf") > 0, F.count("vnf"))).alias("medio"),
    )


def issued_invoice_features(sides: DataFrame) -> DataFrame:
    """Outgoing e-invoices per issuer: distinct invoices, value, tax, distinct recipients, mean value."""
    return sides.where("emitida").select(
        "cnpj", F.col("notas").alias("qtd_nfes_emitidas"), F.col("valor").alias("valor_total_nfes"), F.col("icms").alias("icms_total_nfes"),
        F.col("outros").alias("qtd_destinatarios_distintos"), F.col("medio").alias("valor_medio_nfe"),
    )


def received_invoice_features(sides: DataFrame) -> DataFrame:
    """Incoming e-invoices of any direction per recipient: distinct invoices, value, distinct suppliers."""
    return sides.where("NOT emitida").select(
        "cnpj", F.col("notas").alias("qtd_nfes_recebidas"), F.col("valor").alias("valor_total_nfes_recebidas"),
        F.col("outros").alias("qtd_fornecedores_distintos"),
    )


def ownership_features(ownership_links: DataFrame) -> DataFrame:
    """Partners and capital structure per company (accountant links and unknown relations excluded)."""
    rows = ownership_links.where(F.col("nm_relacao").isNotNull() & (F.col("nm_relacao") != "CONTABILISTA"))
    rows = _keyed(rows, "nu_cnpj_princ").withColumn("partner", F.coalesce("nu_cnpj_secund", "nu_cpf_secund"))
    share = F.col("pe_capital_empresa")
    return rows.groupBy("cnpj").agg(
        F.count_distinct("partner").alias("qtd_socios"),
        F.count_distinct(F.when(F.col("sn_relacao_ativa") == 1, F.col("partner"))).alias("qtd_socios_ativos_vinculo"),
        F.count_distinct("nu_cpf_secund").alias("qtd_socios_pf"),
        F.count_distinct("nu_cnpj_secund").alias("qtd_socios_pj"),
        F.count_if(F.col("nm_relacao").isin("SOCIO", "SÓCIO")).alias("qtd_tipo_socio"),
        F.count_if(F.col("nm_relacao") == "REPRESENTANTE").alias("qtd_representantes"),
        F.max(share).alias("maior_participacao"),
        _min_positive(share).alias("menor_participacao"),
        F.avg(share).alias("media_participacao"),
    )


def employment_features(employment: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Employees active on 31 December from the start year on, and their pay."""
    rows = employment.where((F.col("vinculo_ativo_31_12") == 1) & (F.col("ano_arquivo") >= cfg.employment_since_year))
    rows = _keyed(rows, "cnpj_cei")
    pay = F.col("vl_remun_media_nom")
    return rows.groupBy("cnpj").agg(
        F.count_distinct("cpf").alias("qtd_funcionarios"),
        F.avg(pay.cast("double")).alias("salario_medio"),
        _dbl_sum0(pay).alias("folha_total"),
        F.max(pay).cast("double").alias("maior_salario"),
        _min_positive(pay).alias("menor_salario"),
    )


def bank_account_features(bank_accounts: DataFrame) -> DataFrame:
    """Valid bank accounts per company: count, banks, responsible persons, open and closed."""
    rows = _keyed(bank_accounts.where(F.col("valido").isNull() | (F.col("valido") == 1)), "nr_cnpj")
    return rows.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("qtd_contas_bancarias"),
        F.count_distinct("nm_banco").alias("qtd_bancos_distintos"),
        F.count_distinct("nr_cpf").alias("qtd_responsaveis_contas"),
        F.count_if(F.col("dt_encerramento").isNull()).alias("qtd_contas_ativas"),
        F.count_if(F.col("dt_encerramento").isNotNull()).alias("qtd_contas_encerradas"),
    )


def registry_features(registry: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Registration attributes of each company's chosen registration."""
    return registration_features(chosen_registrations(registry), cfg)


def registration_features(registrations: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Model attributes from chosen registrations (one row per company key)."""
    as_of = F.lit(cfg.as_of)
    regime = F.col("nm_reg_apuracao")
    return registrations.select(
        "cnpj",
        activity_code("cd_cnae").alias("cd_cnae"),
        "nm_reg_apuracao",
        "cd_uf",
        "qt_socios_ativos",
        "qt_vinculos_ativos",
        F.datediff(as_of, "dt_inicio_icms").cast("int").alias("dias_desde_inicio_icms"),
        F.datediff(as_of, "dt_constituicao_empresa").cast("int").alias("dias_desde_constituicao"),
        flag(regime == "NORMAL").alias("flag_regime_normal"),
        flag(regime.isin("SIMPLES NACIONAL", "SIMEI", "SIMPLES SC")).alias("flag_simples"),
        flag(F.col("cd_uf") == cfg.home_state).alias("flag_uf_sc"),
    )


# Base numeric columns of each block, in block order. Missing companies get 0.
BLOCK_COLUMNS: dict[str, list[str]] = {
    "indications": ["qtd_indicios", "soma_score_indicios", "qtd_tipos_indicios_distintos", "flag_omissao_dime",
                    "flag_omissao_pgdas", "flag_indicios_graves"],
    "simplified": ["receita_12m", "receita_maxima", "receita_minima", "receita_media", "receita_desvio_padrao",
                   "qtd_meses_declarados", "meses_zerados_pgdas", "primeiro_periodo_pgdas", "ultimo_periodo_pgdas"],
    "normal": ["receita_bruta_dime", "faturamento_dime", "total_creditos_dime", "total_debitos_dime",
               "debito_recolher_dime", "cred_mes_anterior_dime", "cred_mes_seguinte_dime", "qtd_meses_dime",
               "meses_zerados_dime", "meses_sem_movimento_dime", "ultimo_periodo_dime"],
    "payments": ["qtd_pagamentos_icms", "valor_total_pagamentos", "valor_medio_pagamento", "maior_pagamento",
                 "meses_com_pagamento", "ultimo_periodo_pagamento"],
    "cards": ["total_credito_cartao", "total_debito_cartao", "total_pix", "total_meios_pagamento",
              "meses_com_meios_pagamento"],
    "issued": ["qtd_nfes_emitidas", "valor_total_nfes", "icms_total_nfes", "qtd_destinatarios_distintos",
               "valor_medio_nfe"],
    "received": ["qtd_nfes_recebidas", "valor_total_nfes_recebidas", "qtd_fornecedores_distintos"],
    "ownership": ["qtd_socios", "qtd_socios_ativos_vinculo", "qtd_socios_pf", "qtd_socios_pj", "qtd_tipo_socio",
                  "qtd_representantes", "maior_participacao", "menor_participacao", "media_participacao"],
    "employment": ["qtd_funcionarios", "salario_medio", "folha_total", "maior_salario", "menor_salario"],
    "banking": ["qtd_contas_bancarias", "qtd_bancos_distintos", "qtd_responsaveis_contas", "qtd_contas_ativas",
                "qtd_contas_encerradas"],
    "registry": ["qt_socios_ativos", "qt_vinculos_ativos", "dias_desde_inicio_icms", "dias_desde_constituicao",
                 "flag_regime_normal", "flag_simples", "flag_uf_sc"],
}
CATEGORICAL_COLUMNS = ["cd_cnae", "nm_reg_apuracao", "cd_uf"]
