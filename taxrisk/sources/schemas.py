"""Declared schemas of the twelve raw source tables.

Every job reads its inputs under these schemas, so a renamed or retyped column
fails at the boundary instead of silently producing wrong features.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


REGISTRY = _s(
    ("nu_ie", StringType()), ("nu_cnpj", StringType()), ("nm_razao_social", StringType()),
    ("cd_sit_cadastral", IntegerType()), ("nm_sit_cadastral", StringType()), ("cd_cnae", IntegerType()),
    ("de_cnae", StringType()), ("cd_munic", IntegerType()), ("nm_munic", StringType()), ("nm_gerfe", StringType()),
    ("cd_uf", StringType()), ("nm_tipo_contribuinte", StringType()), ("nm_reg_apuracao", StringType()),
    ("nu_cnpj_grupo", StringType()), ("qt_socios_ativos", IntegerType()), ("qt_vinculos_ativos", IntegerType()),
    ("dt_inicio_icms", DateType()), ("dt_constituicao_empresa", DateType()), ("cpf_cnpj_contador", StringType()),
    ("nm_contador", StringType()), ("nu_crc_contador", StringType()), ("dt_atualizacao", TimestampNTZType()),
)

PROTOCOLS = _s(
    ("protocolo", LongType()), ("cnpj", StringType()), ("tipo_evento", StringType()), ("parecer", StringType()),
    ("cod_usuario_inicio", StringType()), ("nome_fiscal", StringType()), ("cod_motivo", IntegerType()),
    ("de_motivo", StringType()), ("data_inicio_protocolo", DateType()), ("data_fim_protocolo", DateType()),
    ("data_reativacao", DateType()), ("flag_cancelamento_automatico", IntegerType()), ("flag_massivo", IntegerType()),
    ("flag_ainda_cancelada", IntegerType()), ("flag_reativada", IntegerType()), ("dt_carga", TimestampNTZType()),
)

INDICATIONS = _s(
    ("id_indicio", LongType()), ("nu_cpf_cnpj", StringType()), ("cd_indicio", IntegerType()),
    ("de_indicio", StringType()), ("nu_score", DoubleType()), ("cd_atual", IntegerType()), ("dt_geracao", DateType()),
)

SIMPLIFIED_RETURNS = _s(
    ("id_declaracao", LongType()), ("nu_cnpj", StringType()), ("nu_per_ref", IntegerType()),
    ("vl_rec_bruta_estab", MONEY), ("dh_transmissao", TimestampNTZType()),
)

NORMAL_RETURNS = _s(
    ("id_declaracao", LongType()), ("nu_cnpj", StringType()), ("nu_per_ref", IntegerType()),
    ("tp_declaracao", StringType()), ("vl_receita_bruta", MONEY), ("vl_faturamento", MONEY), ("vl_tot_cred", MONEY),
    ("vl_tot_deb", MONEY), ("vl_deb_recolher", MONEY), ("vl_cred_mes_anterior", MONEY),
    ("vl_cred_mes_seguinte", MONEY), ("dh_entrega", TimestampNTZType()),
)

PRESUMED_CREDITS = _s(("nu_cnpj", StringType()), ("nu_per_ref", IntegerType()), ("vl_credito_presumido", MONEY))

PAYMENTS = _s(
    ("nu_cnpj", StringType()), ("nu_id_pagamento", LongType()), ("nu_per_pagamento", IntegerType()),
    ("cd_receita", IntegerType()), ("vl_total", MONEY), ("dt_pagamento", DateType()),
)

CARD_TOTALS = _s(
    ("ato_nu_cnpjmf", StringType()), ("ato_dt_referencia", IntegerType()), ("ato_nu_cnpj_instituicao", StringType()),
    ("ato_vl_credito", MONEY), ("ato_vl_debito", MONEY), ("ato_vl_pix", MONEY),
)

_INVOICE_DOC = StructType([
    StructField("nfe", StructType([
        StructField("infnfe", StructType([
            StructField("ide", _s(("tpnf", IntegerType()), ("dhemi", TimestampNTZType()))),
            StructField("emit", _s(("cnpj", StringType()), ("uf", StringType()))),
            StructField("dest", _s(("cnpj", StringType()), ("cpf", StringType()))),
            StructField("total", StructType([
                StructField("icmstot", _s(("vnf", MONEY), ("vicms", MONEY))),
            ])),
        ])),
    ])),
])

INVOICES = StructType([
    StructField("chave", StringType()), StructField("ano_emissao", IntegerType()),
    StructField("mes_emissao", IntegerType()), StructField("procnfe", _INVOICE_DOC),
    StructField("dh_recebimento", TimestampNTZType()),
])

OWNERSHIP_LINKS = _s(
    ("nu_cnpj_princ", StringType()), ("nu_cnpj_secund", StringType()), ("nu_cpf_secund", StringType()),
    ("nm_relacao", StringType()), ("sn_relacao_ativa", IntegerType()), ("pe_capital_empresa", DoubleType()),
    ("dt_inicio_relacao", DateType()),
)

EMPLOYMENT = _s(
    ("cnpj_cei", StringType()), ("cpf", StringType()), ("vl_remun_media_nom", MONEY),
    ("vinculo_ativo_31_12", IntegerType()), ("ano_arquivo", IntegerType()),
)

BANK_ACCOUNTS = _s(
    ("nr_cnpj", StringType()), ("nm_banco", StringType()), ("nr_agencia", StringType()), ("nr_conta", StringType()),
    ("nr_cpf", StringType()), ("dt_abertura", DateType()), ("dt_encerramento", DateType()), ("valido", IntegerType()),
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "registry": REGISTRY,
    "protocols": PROTOCOLS,
    "indications": INDICATIONS,
    "simplified_returns": SIMPLIFIED_RETURNS,
    "normal_returns": NORMAL_RETURNS,
    "presumed_credits": PRESUMED_CREDITS,
    "payments": PAYMENTS,
    "card_totals": CARD_TOTALS,
    "invoices": INVOICES,
    "ownership_links": OWNERSHIP_LINKS,
    "employment": EMPLOYMENT,
    "bank_accounts": BANK_ACCOUNTS,
}

# Column that carries the company id of each source, as a column path.
COMPANY_ID_COLUMN: dict[str, str] = {
    "registry": "nu_cnpj",
    "protocols": "cnpj",
    "indications": "nu_cpf_cnpj",
    "simplified_returns": "nu_cnpj",
    "normal_returns": "nu_cnpj",
    "presumed_credits": "nu_cnpj",
    "payments": "nu_cnpj",
    "card_totals": "ato_nu_cnpjmf",
    "invoices": "procnfe.nfe.infnfe.emit.cnpj",
    "ownership_links": "nu_cnpj_princ",
    "employment": "cnpj_cei",
    "bank_accounts": "nr_cnpj",
}

# Column that carries the yyyymm period of each monthly source.
PERIOD_COLUMN: dict[str, str] = {
    "simplified_returns": "nu_per_ref",
    "normal_returns": "nu_per_ref",
    "presumed_credits": "nu_per_ref",
    "payments": "nu_per_pagamento",
    "card_totals": "ato_dt_referencia",
}
