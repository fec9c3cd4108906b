"""Derived ratios, flags and rule scores over the assembled feature blocks.

Every function takes a frame holding the base columns it needs (missing values
already 0) and adds its columns. ``a ÷ b`` below is ``ratio``: a zero divisor
is replaced by 1, so the result is ``a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import clip, flag, ratio

REV = "receita_total_consolidada"
CARD = "total_meios_pagamento"


def _c(name: str) -> F.Column:
    return F.col(name).cast("double")


def derive_revenue(df: DataFrame) -> DataFrame:
    """Combined revenue, revenue per month, variation and the revenue presence flags."""
    df = df.withColumn(REV, _c("receita_12m") + _c("receita_bruta_dime"))
    return df.withColumns({
        "tem_receita_pgdas": flag(_c("receita_12m") > 0),
        "tem_receita_dime": flag(_c("receita_bruta_dime") > 0),
        "tem_receita": flag((_c("receita_12m") > 0) | (_c("receita_bruta_dime") > 0)),
        "receita_por_mes_pgdas": ratio("receita_12m", "qtd_meses_declarados"),
        "receita_por_mes_dime": ratio("receita_bruta_dime", "qtd_meses_dime"),
        "coef_variacao_receita": ratio("receita_desvio_padrao", "receita_media"),
    })


def derive_zero_month_rates(df: DataFrame) -> DataFrame:
    """Share of declared months with zero revenue, zero turnover, or no credit or debit movement."""
    return df.withColumns({
        "taxa_meses_zerados_pgdas": ratio("meses_zerados_pgdas", "qtd_meses_declarados"),
        "taxa_meses_zerados_dime": ratio("meses_zerados_dime", "qtd_meses_dime"),
        "taxa_meses_sem_movimento_dime": ratio("meses_sem_movimento_dime", "qtd_meses_dime"),
    })


def derive_omission(df: DataFrame) -> DataFrame:
    """Zero-month and idle-month rates, and the filing-omission flags."""
    return derive_zero_month_rates(df).withColumns({
        "omissao_pgdas": F.col("flag_omissao_pgdas").cast("int"),
        "omissao_dime": F.col("flag_omissao_dime").cast("int"),
    })


def derive_payment(df: DataFrame) -> DataFrame:
    """Payment intensity and payment-to-revenue ratios."""
    return df.withColumns({
        "tem_pagamentos_icms": flag(_c("qtd_pagamentos_icms") > 0),
        "pagamento_por_mes": ratio("valor_total_pagamentos", "meses_com_pagamento"),
        "ratio_receita_pagamento": ratio(REV, "valor_total_pagamentos"),
        "ratio_pagamento_receita": ratio("valor_total_pagamentos", REV),
        "tem_debito_recolher": flag(_c("debito_recolher_dime") > 0),
        "ratio_debito_credito_dime": ratio("total_debitos_dime", "total_creditos_dime"),
    })


def derive_card(df: DataFrame) -> DataFrame:
    """Card and instant-payment shares and their divergence from declared revenue."""
    return df.withColumns({
        "tem_meios_pagamento": flag(_c(CARD) > 0),
        "proporcao_pix": ratio("total_pix", CARD),
        "proporcao_cartao_credito": ratio("total_credito_cartao", CARD),
        "proporcao_cartao_debito": ratio("total_debito_cartao", CARD),
        "divergencia_dimp_receita": _c(CARD) - _c(REV),
        "ratio_dimp_receita": ratio(CARD, REV),
        "flag_dimp_maior_receita": flag(_c(CARD) > F.lit(1.1) * _c(REV)),
    })


def derive_invoice(df: DataFrame) -> DataFrame:
    """Invoice presence, issued/received balance and invoice-to-revenue divergence."""
    return df.withColumns({
        "tem_nfes_emitidas": flag(_c("qtd_nfes_emitidas") > 0),
        "tem_nfes_recebidas": flag(_c("qtd_nfes_recebidas") > 0),
        "ratio_nfes_emit_receb": ratio("qtd_nfes_emitidas", "qtd_nfes_recebidas"),
        "divergencia_nfe_receita": _c("valor_total_nfes") - _c(REV),
        "ratio_nfe_receita": ratio("valor_total_nfes", REV),
        "taxa_icms_nfe": ratio("icms_total_nfes", "valor_total_nfes"),
        "nfe_por_destinatario": ratio("qtd_nfes_emitidas", "qtd_destinatarios_distintos"),
        "nfe_por_fornecedor": ratio("qtd_nfes_recebidas", "qtd_fornecedores_distintos"),
    })


def derive_ownership(df: DataFrame) -> DataFrame:
    """Partner presence, ownership concentration and partner mix."""
    return df.withColumns({
        "tem_socios": flag(_c("qtd_socios") > 0),
        "tem_vinculos": flag(_c("qt_vinculos_ativos") > 0),
        "ratio_vinculos_socios": ratio("qt_vinculos_ativos", "qtd_socios"),
        "concentracao_societaria": _c("maior_participacao"),
        "sociedade_muito_concentrada": flag(_c("maior_participacao") >= 90),
        "proporcao_socios_pf": ratio("qtd_socios_pf", "qtd_socios"),
        "tem_socios_pj": flag(_c("qtd_socios_pj") > 0),
    })


def derive_employment(df: DataFrame) -> DataFrame:
    """Workforce presence and revenue, payroll and card totals per worker."""
    return df.withColumns({
        "tem_funcionarios": flag(_c("qtd_funcionarios") > 0),
        "receita_por_funcionario": ratio(REV, "qtd_funcionarios"),
        "folha_sobre_receita": ratio("folha_total", REV),
        "dimp_por_funcionario": ratio(CARD, "qtd_funcionarios"),
    })


def derive_banking(df: DataFrame) -> DataFrame:
    """Bank account presence, open share, accounts per holder and bank diversity."""
    n = "qtd_contas_bancarias"
    return df.withColumns({
        "tem_contas_bancarias": flag(_c(n) > 0),
        "proporcao_contas_ativas": ratio("qtd_contas_ativas", n),
        "contas_por_responsavel": ratio(n, "qtd_responsaveis_contas"),
        "diversificacao_bancaria": ratio("qtd_bancos_distintos", n),
    })


def derive_indication(df: DataFrame) -> DataFrame:
    """Indication presence, mean score and indications per type."""
    return df.withColumns({
        "tem_indicios": flag(_c("qtd_indicios") > 0),
        "score_medio_indicio": ratio("soma_score_indicios", "qtd_indicios"),
        "indicios_por_tipo": ratio("qtd_indicios", "qtd_tipos_indicios_distintos"),
        "indicios_graves": F.col("flag_indicios_graves").cast("int"),
    })


def derive_age(df: DataFrame) -> DataFrame:
    """Company age in years; a missing start date counts as 0 years, so as a new company."""
    start = F.coalesce(F.col("dias_desde_inicio_icms"), F.lit(0)).cast("double") / F.lit(365.25)
    founded = F.coalesce(F.col("dias_desde_constituicao"), F.lit(0)).cast("double") / F.lit(365.25)
    return df.withColumns({
        "anos_desde_inicio": start,
        "anos_desde_constituicao": founded,
        "empresa_nova": flag(start < 2),
        "empresa_antiga": flag(start > 10),
    })


def derive_scores(df: DataFrame) -> DataFrame:
    """Basic rule scores: omission, card-versus-revenue divergence, thin structure, and combined."""
    df = df.withColumns({
        "score_omissao": 30 * _c("omissao_pgdas") + 30 * _c("omissao_dime") + 20 * _c("taxa_meses_zerados_pgdas")
        + 20 * _c("taxa_meses_zerados_dime"),
        "score_divergencia": 50 * _c("flag_dimp_maior_receita") + 50 * clip(_c("ratio_dimp_receita") - 1, 0.0, 1.0),
        "score_estrutura": 25 * (1 - _c("tem_funcionarios")) + 25 * (1 - _c("tem_contas_bancarias"))
        + 25 * _c("sociedade_muito_concentrada") + 25 * _c("empresa_nova"),
    })
    return df.withColumn(
        "score_basico",
        40 * _c("tem_indicios") + 20 * _c("indicios_graves") + F.lit(0.2) * _c("score_omissao")
        + F.lit(0.2) * _c("score_divergencia"),
    )


def derive_interactions(df: DataFrame) -> DataFrame:
    """Revenue, omission and divergence scores switched on by the presence of indications."""
    return df.withColumns({
        "receita_x_indicios": _c(REV) * _c("tem_indicios"),
        "omissao_x_indicios": _c("score_omissao") * _c("tem_indicios"),
        "divergencia_x_indicios": _c("score_divergencia") * _c("tem_indicios"),
    })


def derive_all(df: DataFrame) -> DataFrame:
    """All 63 derived columns, in a fixed order."""
    for step in (derive_revenue, derive_omission, derive_payment, derive_card, derive_invoice, derive_ownership,
                 derive_employment, derive_banking, derive_indication, derive_age, derive_scores,
                 derive_interactions):
        df = step(df)
    return df


REVENUE_COLUMNS = [REV, "tem_receita_pgdas", "tem_receita_dime", "tem_receita", "receita_por_mes_pgdas",
                   "receita_por_mes_dime", "coef_variacao_receita"]
OMISSION_COLUMNS = ["taxa_meses_zerados_pgdas", "taxa_meses_zerados_dime", "taxa_meses_sem_movimento_dime",
                    "omissao_pgdas", "omissao_dime"]
PAYMENT_COLUMNS = ["tem_pagamentos_icms", "pagamento_por_mes", "ratio_receita_pagamento", "ratio_pagamento_receita",
                   "tem_debito_recolher", "ratio_debito_credito_dime"]
CARD_COLUMNS = ["tem_meios_pagamento", "proporcao_pix", "proporcao_cartao_credito", "proporcao_cartao_debito",
                "divergencia_dimp_receita", "ratio_dimp_receita", "flag_dimp_maior_receita"]
INVOICE_COLUMNS = ["tem_nfes_emitidas", "tem_nfes_recebidas", "ratio_nfes_emit_receb", "divergencia_nfe_receita",
                   "ratio_nfe_receita", "taxa_icms_nfe", "nfe_por_destinatario", "nfe_por_fornecedor"]
OWNERSHIP_COLUMNS = ["tem_socios", "tem_vinculos", "ratio_vinculos_socios", "concentracao_societaria",
                     "sociedade_muito_concentrada", "proporcao_socios_pf", "tem_socios_pj"]
EMPLOYMENT_COLUMNS = ["tem_funcionarios", "receita_por_funcionario", "folha_sobre_receita", "dimp_por_funcionario"]
BANKING_COLUMNS = ["tem_contas_bancarias", "proporcao_contas_ativas", "contas_por_responsavel",
                   "diversificacao_bancaria"]
INDICATION_COLUMNS = ["tem_indicios", "score_medio_indicio", "indicios_por_tipo", "indicios_graves"]
AGE_COLUMNS = ["anos_desde_inicio", "anos_desde_constituicao", "empresa_nova", "empresa_antiga"]
SCORE_COLUMNS = ["score_omissao", "score_divergencia", "score_estrutura", "score_basico"]
INTERACTION_COLUMNS = ["receita_x_indicios", "omissao_x_indicios", "divergencia_x_indicios"]
DERIVED_COLUMNS = (REVENUE_COLUMNS + OMISSION_COLUMNS + PAYMENT_COLUMNS + CARD_COLUMNS + INVOICE_COLUMNS
                   + OWNERSHIP_COLUMNS + EMPLOYMENT_COLUMNS + BANKING_COLUMNS + INDICATION_COLUMNS + AGE_COLUMNS
                   + SCORE_COLUMNS + INTERACTION_COLUMNS)
