"""Reference SQL (DuckDB dialect) for the queries whose result is fully determined.

Each constant is one self-contained query over the raw tables registered as
views under their own names. They restate the business rules independently of
the Spark plans, and the tests compare the two on small data. Shared pieces
(key cleaning, the case window, the chosen registration) are written once as
CTE fragments.
"""

from __future__ import annotations


def _key(expr: str) -> str:
    """The 14-digit company key of a raw id: trimmed, trailing .0 removed, digits only, left-padded."""
    digits = (f"regexp_replace(regexp_replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), "
              f"'\\.0$', ''), '[^0-9]', '', 'g')")
    return f"(CASE WHEN length({digits}) BETWEEN 1 AND 14 THEN lpad({digits}, 14, '0') END)"


def _pct(num: str, den: str, places: int = 2) -> str:
    return f"round(CAST({num} AS DECIMAL(20,0)) * 100 / NULLIF({den}, 0), {places})"


def _mean(expr: str, places: int = 2) -> str:
    return f"round(avg(CAST({expr} AS DECIMAL(30,6))), {places})"


CASES_CTE = f"""
cases AS (
  SELECT * EXCLUDE (cnpj, rn), {_key('cnpj')} AS cnpj
  FROM (SELECT *, row_number() OVER (PARTITION BY protocolo) AS rn FROM protocols
        WHERE data_inicio_protocolo BETWEEN DATE '2021-01-01' AND DATE '2025-12-31')
  WHERE rn = 1 AND {_key('cnpj')} IS NOT NULL
)"""

REGS_CTE = f"""
regs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, {_key('nu_cnpj')} AS cnpj,
           row_number() OVER (PARTITION BY {_key('nu_cnpj')}
                              ORDER BY (cd_sit_cadastral = 1) DESC, dt_atualizacao DESC, nu_ie DESC) AS rn
    FROM registry)
  WHERE rn = 1 AND cnpj IS NOT NULL
)"""

METRICS_CTE = f"""
latest AS (
  SELECT cnpj, flag_ainda_cancelada FROM (
    SELECT cnpj, flag_ainda_cancelada,
           row_number() OVER (PARTITION BY cnpj ORDER BY data_inicio_protocolo DESC, protocolo DESC) AS rn
    FROM cases) WHERE rn = 1
),
metrics AS (
  SELECT c.cnpj,
         count(*) AS total_protocolos,
         count(*) FILTER (WHERE flag_cancelamento_automatico = 1) AS qtde_automaticos,
         count(*) FILTER (WHERE flag_cancelamento_automatico IS DISTINCT FROM 1) AS qtde_manuais,
         count(*) FILTER (WHERE flag_massivo = 1) AS qtde_massivos,
         count(*) FILTER (WHERE c.flag_ainda_cancelada = 1) AS qtde_ainda_cancelada,
         count(*) FILTER (WHERE flag_reativada = 1) AS qtde_reativada,
         CAST({_pct('count(*) FILTER (WHERE c.flag_ainda_cancelada = 1)', 'count(*)')} AS DOUBLE)
           AS taxa_permanencia_cancelamento_perc,
         CAST({_pct('count(*) FILTER (WHERE flag_reativada = 1)', 'count(*)')} AS DOUBLE) AS taxa_reativacao_perc,
         CAST(CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS INTEGER) AS flag_empresa_reincidente,
         CAST(coalesce(any_value(l.flag_ainda_cancelada), 0) AS INTEGER) AS flag_atualmente_cancelada,
         min(data_inicio_protocolo) AS data_primeiro_cancelamento,
         max(data_inicio_protocolo) AS data_ultimo_cancelamento,
         count(DISTINCT cod_usuario_inicio) AS qtde_usuarios_distintos
  FROM cases c LEFT JOIN latest l USING (cnpj)
  GROUP BY c.cnpj
)"""

BALANCE_CTE = f"""
standing AS (
  SELECT * FROM (
    SELECT {_key('nu_cnpj')} AS cnpj, nu_per_ref, vl_cred_mes_seguinte, vl_tot_cred,
           row_number() OVER (PARTITION BY {_key('nu_cnpj')}, nu_per_ref
                              ORDER BY dh_entrega DESC, id_declaracao DESC) AS rn
    FROM normal_returns WHERE nu_per_ref <= 202512)
  WHERE rn = 1 AND cnpj IS NOT NULL
),
last_month AS (
  SELECT cnpj, nu_per_ref AS periodo_saldo, vl_cred_mes_seguinte AS saldo_credor_atual FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY nu_per_ref DESC) AS r2 FROM standing) WHERE r2 = 1
),
balance AS (
  SELECT s.cnpj, any_value(l.periodo_saldo) AS periodo_saldo,
         CAST(any_value(l.saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_credor_atual,
         CAST(coalesce(sum(vl_tot_cred) FILTER (WHERE nu_per_ref BETWEEN 202501 AND 202512), 0) AS DECIMAL(18,2))
           AS vl_credito_12m,
         CAST(coalesce(sum(vl_tot_cred) FILTER (WHERE nu_per_ref BETWEEN 202101 AND 202512), 0) AS DECIMAL(18,2))
           AS vl_credito_60m
  FROM standing s JOIN last_month l USING (cnpj)
  GROUP BY s.cnpj
)"""

INDICATION_SUMMARY_CTE = f"""
ind_rows AS (
  SELECT {_key('nu_cpf_cnpj')} AS cnpj, cd_indicio, de_indicio,
         CASE WHEN isnan(nu_score) THEN NULL ELSE nu_score END AS score
  FROM indications WHERE cd_atual = 1
),
ind_agg AS (
  SELECT cnpj, count(*) AS n, count(DISTINCT cd_indicio) AS tipos,
         count(*) FILTER (WHERE score >= 50) AS graves, count(*) FILTER (WHERE score >= 80) AS criticos,
         sum(coalesce(score, 0)) AS soma,
         list_sort(list_distinct(list(de_indicio) FILTER (WHERE de_indicio IS NOT NULL))) AS lista
  FROM ind_rows WHERE cnpj IS NOT NULL GROUP BY cnpj
),
ind_summary AS (
  SELECT m.cnpj,
         coalesce(n, 0) AS qtde_indicios, coalesce(tipos, 0) AS qtde_tipos_indicios_distintos,
         coalesce(graves, 0) AS qtde_indicios_graves, coalesce(criticos, 0) AS qtde_indicios_criticos,
         CAST(coalesce(soma, 0) AS DOUBLE) AS soma_scores_indicios,
         CAST(CASE WHEN coalesce(n, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS flag_tem_indicios,
         CAST(CASE WHEN coalesce(graves, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS flag_tem_indicios_graves,
         CASE WHEN coalesce(n, 0) = 0 THEN 'SEM_INDICIOS' WHEN soma >= 200 THEN 'CRÍTICO' WHEN soma >= 100 THEN 'ALTO'
              WHEN soma >= 50 THEN 'MÉDIO' ELSE 'BAIXO' END AS classificacao_risco_indicios,
         coalesce(lista, []) AS lista_indicios_detalhada
  FROM (SELECT DISTINCT cnpj FROM cases) m LEFT JOIN ind_agg USING (cnpj)
)"""

SCORES_CTE = """
scored AS (
  SELECT m.cnpj, m.total_protocolos, m.flag_atualmente_cancelada, m.flag_empresa_reincidente,
         b.saldo_credor_atual, i.qtde_indicios, i.qtde_indicios_graves,
         10 * least(m.total_protocolos, 5) + 20 * m.flag_empresa_reincidente
           + CAST('0.3' AS DECIMAL(4,1)) * CAST(m.taxa_permanencia_cancelamento_perc AS DECIMAL(10,2)) AS comp,
         CASE WHEN b.saldo_credor_atual > 1000000 THEN 50 WHEN b.saldo_credor_atual > 500000 THEN 40
              WHEN b.saldo_credor_atual > 100000 THEN 30 WHEN b.saldo_credor_atual > 10000 THEN 15
              WHEN b.saldo_credor_atual > 0 THEN 5 ELSE 0 END AS cred,
         8 * least(i.qtde_indicios, 5) + 15 * least(i.qtde_indicios_graves, 3)
           + 5 * least(i.qtde_tipos_indicios_distintos, 3) AS ind
  FROM metrics m LEFT JOIN balance b USING (cnpj) LEFT JOIN ind_summary i USING (cnpj)
),
scores AS (
  SELECT cnpj,
         CAST(round(comp, 2) AS DOUBLE) AS score_comportamento,
         CAST(round(CAST(cred AS DECIMAL(10,2)), 2) AS DOUBLE) AS score_credito,
         CAST(round(CAST(ind AS DECIMAL(10,2)), 2) AS DOUBLE) AS score_indicios,
         CAST(round(CAST('0.25' AS DECIMAL(4,2)) * comp + CAST('0.35' AS DECIMAL(4,2)) * cred
                    + CAST('0.40' AS DECIMAL(4,2)) * ind, 2) AS DOUBLE) AS score_total,
         total_protocolos, flag_atualmente_cancelada, flag_empresa_reincidente, saldo_credor_atual,
         qtde_indicios, qtde_indicios_graves
  FROM scored
),
ranked_scores AS (
  SELECT *,
         CASE WHEN score_total >= 70 THEN 'CRÍTICO' WHEN score_total >= 50 THEN 'ALTO'
              WHEN score_total >= 30 THEN 'MÉDIO' ELSE 'BAIXO' END AS classificacao_risco_final,
         row_number() OVER (ORDER BY score_total DESC, saldo_credor_atual DESC NULLS LAST, cnpj ASC)
           AS ranking_fiscalizacao
  FROM scores
)"""

MARTS = f"WITH {CASES_CTE}, {METRICS_CTE}, {BALANCE_CTE}, {INDICATION_SUMMARY_CTE}, {SCORES_CTE}"

RECALIBRATED_CTE = """
cut AS (
  SELECT round(quantile_disc(score_total, 0.95), 2) AS limiar_critico,
         round(quantile_disc(score_total, 0.90), 2) AS limiar_alto,
         round(quantile_disc(score_total, 0.75), 2) AS limiar_medio
  FROM ranked_scores
),
recal AS (
  SELECT s.cnpj, s.score_total, s.classificacao_risco_final,
         CASE WHEN s.score_total >= (SELECT limiar_critico FROM cut) THEN 'CRÍTICO'
              WHEN s.score_total >= (SELECT limiar_alto FROM cut) THEN 'ALTO'
              WHEN s.score_total >= (SELECT limiar_medio FROM cut) THEN 'MÉDIO' ELSE 'BAIXO' END AS classificacao_nova,
         row_number() OVER (ORDER BY s.score_total DESC, s.cnpj ASC) AS ranking_risco,
         (SELECT limiar_critico FROM cut) AS limiar_critico, (SELECT limiar_alto FROM cut) AS limiar_alto,
         (SELECT limiar_medio FROM cut) AS limiar_medio
  FROM ranked_scores s
),
alerts AS (
  SELECT r.cnpj, r.classificacao_nova, r.score_total, s.saldo_credor_atual, s.flag_atualmente_cancelada,
         CAST(CASE
           WHEN r.classificacao_nova = 'CRÍTICO' AND (s.qtde_indicios_graves >= 1 OR coalesce(s.saldo_credor_atual, 0) > 50000) THEN 1
           WHEN r.classificacao_nova = 'CRÍTICO' OR (r.classificacao_nova = 'ALTO' AND (s.qtde_indicios_graves >= 1 OR s.flag_empresa_reincidente = 1)) THEN 2
           WHEN r.classificacao_nova = 'ALTO' OR (r.classificacao_nova = 'MÉDIO' AND (s.total_protocolos >= 3 OR coalesce(s.saldo_credor_atual, 0) > 10000)) THEN 3
           WHEN r.classificacao_nova = 'MÉDIO' THEN 4 ELSE 5 END AS INTEGER) AS prioridade_num
  FROM recal r JOIN ranked_scores s USING (cnpj)
),
alerts_named AS (
  SELECT *, ['AÇÃO IMEDIATA', 'MUITO URGENTE', 'URGENTE', 'PRIORIDADE ALTA', 'MONITORAR'][prioridade_num] AS nivel_alerta
  FROM alerts
)"""

MONTHLY_CTE = f"""
monthly AS (
  SELECT strftime(data_inicio_protocolo, '%Y-%m') AS periodo_cancelamento,
         CAST(year(data_inicio_protocolo) AS INTEGER) AS ano_cancelamento,
         CAST(month(data_inicio_protocolo) AS INTEGER) AS mes_cancelamento,
         count(*) AS qtde_protocolos, count(DISTINCT cnpj) AS qtde_empresas_distintas,
         count(DISTINCT cod_usuario_inicio) AS qtde_usuarios_distintos,
         count(*) FILTER (WHERE flag_cancelamento_automatico = 1) AS qtde_automaticos,
         count(*) FILTER (WHERE flag_cancelamento_automatico IS DISTINCT FROM 1) AS qtde_manuais,
         count(*) FILTER (WHERE flag_ainda_cancelada = 1) AS qtde_ainda_canceladas,
         count(*) FILTER (WHERE flag_reativada = 1) AS qtde_reativadas,
         CAST({_pct('count(*) FILTER (WHERE flag_ainda_cancelada = 1)', 'count(*)')} AS DOUBLE) AS taxa_permanencia_perc,
         CAST({_pct('count(*) FILTER (WHERE flag_reativada = 1)', 'count(*)')} AS DOUBLE) AS taxa_reativacao_perc,
         avg(date_diff('day', data_inicio_protocolo, data_reativacao))
           FILTER (WHERE flag_reativada = 1 AND data_reativacao IS NOT NULL) AS media_dias_ate_reativacao
  FROM cases GROUP BY ALL
)"""

AUDITORS_CTE = f"""
auditors AS (
  SELECT cod_usuario_inicio AS matricula_fiscal, max(nome_fiscal) AS nome_fiscal,
         count(*) AS qtde_protocolos_fiscal, count(DISTINCT c.cnpj) AS qtde_empresas_distintas,
         count(*) FILTER (WHERE coalesce(flag_reativada, 0) = 0) AS qtde_cancelamentos_efetivos,
         CAST({_pct('count(*) FILTER (WHERE coalesce(flag_reativada, 0) = 0)', 'count(*)')} AS DOUBLE)
           AS taxa_efetividade_perc,
         CAST({_pct('count(*) FILTER (WHERE flag_reativada = 1)', 'count(*)')} AS DOUBLE) AS taxa_reativacao_perc,
         avg(date_diff('day', data_inicio_protocolo, data_fim_protocolo)) AS media_dias_processamento,
         count(*) FILTER (WHERE m.total_protocolos > 1) AS qtde_casos_reincidentes,
         count(*) FILTER (WHERE flag_massivo IS DISTINCT FROM 1) AS qtde_individuais,
         count(*) FILTER (WHERE flag_massivo = 1) AS qtde_massivos,
         min(data_inicio_protocolo) AS data_primeiro_protocolo, max(data_inicio_protocolo) AS data_ultimo_protocolo,
         count(DISTINCT year(data_inicio_protocolo)) AS anos_atuacao
  FROM cases c LEFT JOIN (SELECT cnpj, count(*) AS total_protocolos FROM cases GROUP BY cnpj) m USING (cnpj)
  WHERE flag_cancelamento_automatico = 0 AND cod_usuario_inicio IS NOT NULL
  GROUP BY cod_usuario_inicio
)"""

CASE_BASE_CTE = f"""
case_base AS (
  SELECT c.protocolo, c.cnpj, r.nu_ie AS ie, r.nm_razao_social AS nome_contribuinte, r.nm_munic AS municipio,
         r.nm_gerfe AS gerencia_regional, lpad(CAST(r.cd_cnae AS VARCHAR), 7, '0') AS cd_cnae, c.tipo_evento,
         c.parecer, c.cod_usuario_inicio, c.nome_fiscal, c.cod_motivo, c.data_inicio_protocolo,
         CAST(date_diff('day', c.data_inicio_protocolo, DATE '2025-12-31') AS INTEGER) AS dias_desde_cancelamento,
         c.flag_cancelamento_automatico, c.flag_ainda_cancelada, c.flag_reativada
  FROM cases c LEFT JOIN regs r USING (cnpj)
)"""

# --- Marts -------------------------------------------------------------------------------------
NORMALIZE_TAX_IDS_SQL = f"""
SELECT cnpj AS cnpj_bruto, {_key('cnpj')} AS cnpj,
       CASE WHEN {_key('cnpj')} IS NOT NULL THEN
         substr({_key('cnpj')}, 1, 2) || '.' || substr({_key('cnpj')}, 3, 3) || '.' || substr({_key('cnpj')}, 6, 3)
         || '/' || substr({_key('cnpj')}, 9, 4) || '-' || substr({_key('cnpj')}, 13, 2) END AS cnpj_formatado,
       CAST(CASE WHEN {_key('cnpj')} IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS valido
FROM (SELECT DISTINCT cnpj FROM protocols WHERE cnpj IS NOT NULL)
"""

CASE_BASE_SQL = f"WITH {CASES_CTE}, {REGS_CTE}, {CASE_BASE_CTE} SELECT * FROM case_base"

COMPANY_METRICS_SQL = f"WITH {CASES_CTE}, {METRICS_CTE} SELECT * FROM metrics"

CREDIT_BALANCE_SQL = f"WITH {BALANCE_CTE} SELECT * FROM balance"

INDICATION_SUMMARY_SQL = f"WITH {CASES_CTE}, {INDICATION_SUMMARY_CTE} SELECT * FROM ind_summary"

COMPANY_SCORES_SQL = f"""{MARTS}
SELECT cnpj, score_comportamento, score_credito, score_indicios, score_total, classificacao_risco_final,
       ranking_fiscalizacao, total_protocolos, flag_atualmente_cancelada, flag_empresa_reincidente,
       saldo_credor_atual, qtde_indicios, qtde_indicios_graves
FROM ranked_scores"""

MONTHLY_SUMMARY_SQL = f"WITH {CASES_CTE}, {MONTHLY_CTE} SELECT * FROM monthly"

AUDITOR_SUMMARY_SQL = f"WITH {CASES_CTE}, {AUDITORS_CTE} SELECT * FROM auditors"

RECALIBRATED_TIERS_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT cnpj, score_total, classificacao_risco_final, classificacao_nova, ranking_risco, limiar_critico, limiar_alto,
       limiar_medio FROM recal"""

ALERTS_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT cnpj, nivel_alerta, prioridade_num, classificacao_nova, score_total, saldo_credor_atual,
       flag_atualmente_cancelada FROM alerts_named"""

COMPANY_CURRENT_STATUS_SQL = f"""WITH {CASES_CTE}, {REGS_CTE}
SELECT k.cnpj, r.cd_sit_cadastral, r.nm_sit_cadastral,
       CAST(CASE WHEN r.cd_sit_cadastral = 1 THEN 1 ELSE 0 END AS INTEGER) AS esta_ativa_agora
FROM (SELECT DISTINCT cnpj FROM cases) k LEFT JOIN regs r USING (cnpj)"""

REFRESHED_CANCELLED_FLAG_SQL = f"""WITH {CASES_CTE}, {METRICS_CTE},
active AS (SELECT DISTINCT {_key('nu_cnpj')} AS cnpj FROM registry WHERE cd_sit_cadastral = 1)
SELECT m.cnpj, m.flag_atualmente_cancelada AS flag_anterior,
       CAST(CASE WHEN a.cnpj IS NOT NULL THEN 0 ELSE 1 END AS INTEGER) AS flag_atualmente_cancelada,
       CAST(CASE WHEN m.flag_atualmente_cancelada <> (CASE WHEN a.cnpj IS NOT NULL THEN 0 ELSE 1 END) THEN 1 ELSE 0 END
            AS INTEGER) AS alterada
FROM metrics m LEFT JOIN active a USING (cnpj)"""

EXECUTIVE_SUMMARY_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT count(*) AS total_empresas, sum(s.total_protocolos) AS total_protocolos,
       count(*) FILTER (WHERE classificacao_risco_final = 'CRÍTICO') AS empresas_risco_critico,
       count(*) FILTER (WHERE classificacao_risco_final = 'ALTO') AS empresas_risco_alto,
       count(*) FILTER (WHERE s.flag_atualmente_cancelada = 1) AS empresas_ainda_canceladas,
       count(*) FILTER (WHERE s.flag_empresa_reincidente = 1) AS empresas_reincidentes,
       count(*) FILTER (WHERE s.qtde_indicios > 0) AS empresas_com_indicios,
       count(*) FILTER (WHERE s.qtde_indicios_graves > 0) AS empresas_indicios_graves,
       count(*) FILTER (WHERE prioridade_num = 1) AS alertas_acao_imediata,
       count(*) FILTER (WHERE prioridade_num = 2) AS alertas_muito_urgente,
       count(*) FILTER (WHERE prioridade_num = 3) AS alertas_urgente,
       count(*) FILTER (WHERE prioridade_num = 4) AS alertas_prioridade_alta,
       count(*) FILTER (WHERE prioridade_num = 5) AS alertas_monitorar,
       CAST({_pct("count(*) FILTER (WHERE classificacao_risco_final = 'CRÍTICO')", 'count(*)')} AS DOUBLE)
         AS perc_risco_critico,
       CAST({_pct('count(*) FILTER (WHERE s.flag_atualmente_cancelada = 1)', 'count(*)')} AS DOUBLE)
         AS perc_ainda_canceladas,
       CAST({_mean('s.score_total')} AS DOUBLE) AS score_medio_total,
       CAST({_mean('m.taxa_permanencia_cancelamento_perc')} AS DOUBLE) AS taxa_media_permanencia,
       CAST(coalesce(sum(s.saldo_credor_atual), 0) AS DECIMAL(18,2)) AS saldo_credor_total,
       CAST(coalesce(sum(s.saldo_credor_atual) FILTER (WHERE prioridade_num = 1), 0) AS DECIMAL(18,2))
         AS saldo_acao_imediata,
       CAST(coalesce(sum(s.saldo_credor_atual) FILTER (WHERE prioridade_num <= 3), 0) AS DECIMAL(18,2))
         AS saldo_alertas_urgentes
FROM alerts a JOIN ranked_scores s USING (cnpj) JOIN metrics m USING (cnpj)"""

# --- Feature blocks ----------------------------------------------------------------------------
INDICATION_FEATURES_SQL = f"""
SELECT {_key('nu_cpf_cnpj')} AS cnpj, count(*) AS qtd_indicios,
       sum(CASE WHEN nu_score IS NULL OR isnan(nu_score) THEN 0 ELSE nu_score END) AS soma_score_indicios,
       count(DISTINCT cd_indicio) AS qtd_tipos_indicios_distintos,
       CAST(max(CASE WHEN cd_indicio = 11 THEN 1 ELSE 0 END) AS INTEGER) AS flag_omissao_dime,
       CAST(max(CASE WHEN cd_indicio = 12 THEN 1 ELSE 0 END) AS INTEGER) AS flag_omissao_pgdas,
       CAST(max(CASE WHEN cd_indicio BETWEEN 1 AND 5 THEN 1 ELSE 0 END) AS INTEGER) AS flag_indicios_graves
FROM indications WHERE cd_atual = 1 AND {_key('nu_cpf_cnpj')} IS NOT NULL GROUP BY 1"""

SIMPLIFIED_RETURN_FEATURES_SQL = f"""
SELECT {_key('nu_cnpj')} AS cnpj,
       CAST(coalesce(sum(vl_rec_bruta_estab), 0) AS DOUBLE) AS receita_12m,
       CAST(max(vl_rec_bruta_estab) AS DOUBLE) AS receita_maxima,
       CAST(min(vl_rec_bruta_estab) FILTER (WHERE vl_rec_bruta_estab > 0) AS DOUBLE) AS receita_minima,
       avg(CAST(vl_rec_bruta_estab AS DOUBLE)) AS receita_media,
       stddev_samp(CAST(vl_rec_bruta_estab AS DOUBLE)) AS receita_desvio_padrao,
       count(DISTINCT nu_per_ref) AS qtd_meses_declarados,
       count(*) FILTER (WHERE vl_rec_bruta_estab = 0) AS meses_zerados_pgdas,
       min(nu_per_ref) AS primeiro_periodo_pgdas, max(nu_per_ref) AS ultimo_periodo_pgdas
FROM simplified_returns WHERE nu_per_ref >= 202301 AND {_key('nu_cnpj')} IS NOT NULL GROUP BY 1"""

NORMAL_RETURN_FEATURES_SQL = f"""
SELECT {_key('nu_cnpj')} AS cnpj,
       CAST(coalesce(sum(vl_receita_bruta), 0) AS DOUBLE) AS receita_bruta_dime,
       CAST(coalesce(sum(vl_faturamento), 0) AS DOUBLE) AS faturamento_dime,
       CAST(coalesce(sum(vl_tot_cred), 0) AS DOUBLE) AS total_creditos_dime,
       CAST(coalesce(sum(vl_tot_deb), 0) AS DOUBLE) AS total_debitos_dime,
       CAST(coalesce(sum(vl_deb_recolher), 0) AS DOUBLE) AS debito_recolher_dime,
       CAST(coalesce(sum(vl_cred_mes_anterior), 0) AS DOUBLE) AS cred_mes_anterior_dime,
       CAST(coalesce(sum(vl_cred_mes_seguinte), 0) AS DOUBLE) AS cred_mes_seguinte_dime,
       count(DISTINCT nu_per_ref) AS qtd_meses_dime,
       count(*) FILTER (WHERE vl_faturamento = 0) AS meses_zerados_dime,
       count(*) FILTER (WHERE vl_tot_cred = 0 AND vl_tot_deb = 0) AS meses_sem_movimento_dime,
       max(nu_per_ref) AS ultimo_periodo_dime
FROM normal_returns WHERE nu_per_ref >= 202301 AND {_key('nu_cnpj')} IS NOT NULL GROUP BY 1"""

PAYMENT_FEATURES_SQL = f"""
SELECT {_key('nu_cnpj')} AS cnpj, count(nu_id_pagamento) AS qtd_pagamentos_icms,
       CAST(coalesce(sum(vl_total), 0) AS DOUBLE) AS valor_total_pagamentos,
       avg(CAST(vl_total AS DOUBLE)) AS valor_medio_pagamento, CAST(max(vl_total) AS DOUBLE) AS maior_pagamento,
       count(DISTINCT nu_per_pagamento) AS meses_com_pagamento, max(nu_per_pagamento) AS ultimo_periodo_pagamento
FROM payments
WHERE nu_per_pagamento >= 202301 AND {_key('nu_cnpj')} IS NOT NULL
  AND cd_receita IN (1449, 1465, 1473, 1554, 1570, 1589, 1597, 1600, 1643, 1651, 1716, 1724, 1732, 1740, 1759, 1767,
                     1783, 1791, 2140, 2496, 2526, 2534, 3000, 3050, 3662, 4383, 7110, 7137, 9687, 9784)
GROUP BY 1"""

CARD_FEATURES_SQL = """
SELECT cnpj,
       CAST(coalesce(sum(ato_vl_credito), 0) AS DOUBLE) AS total_credito_cartao,
       CAST(coalesce(sum(ato_vl_debito), 0) AS DOUBLE) AS total_debito_cartao,
       CAST(coalesce(sum(ato_vl_pix), 0) AS DOUBLE) AS total_pix,
       CAST(coalesce(sum(ato_vl_credito + ato_vl_debito + ato_vl_pix), 0) AS DOUBLE) AS total_meios_pagamento,
       count(DISTINCT ato_dt_referencia) AS meses_com_meios_pagamento
FROM (SELECT *, regexp_replace(ato_nu_cnpjmf, '^\\s+|\\s+$', '', 'g') AS cnpj FROM card_totals
      WHERE ato_dt_referencia >= 202301)
WHERE length(cnpj) = 14 GROUP BY cnpj"""

ISSUED_INVOICE_FEATURES_SQL = f"""
SELECT cnpj, count(DISTINCT chave) AS qtd_nfes_emitidas,
       CAST(coalesce(sum(vnf), 0) AS DOUBLE) AS valor_total_nfes, CAST(coalesce(sum(vicms), 0) AS DOUBLE) AS icms_total_nfes,
       count(DISTINCT dest) AS qtd_destinatarios_distintos, avg(CAST(vnf AS DOUBLE)) AS valor_medio_nfe
FROM (SELECT chave, {_key('procnfe.nfe.infnfe.emit.cnpj')} AS cnpj, procnfe.nfe.infnfe.dest.cnpj AS dest,
             procnfe.nfe.infnfe.total.icmstot.vnf AS vnf, procnfe.nfe.infnfe.total.icmstot.vicms AS vicms
      FROM invoices WHERE ano_emissao * 100 + mes_emissao >= 202301 AND procnfe.nfe.infnfe.ide.tpnf = 1)
WHERE cnpj IS NOT NULL GROUP BY cnpj"""

RECEIVED_INVOICE_FEATURES_SQL = f"""
SELECT cnpj, count(DISTINCT chave) AS qtd_nfes_recebidas,
       CAST(coalesce(sum(vnf), 0) AS DOUBLE) AS valor_total_nfes_recebidas,
       count(DISTINCT emit) AS qtd_fornecedores_distintos
FROM (SELECT chave, {_key('procnfe.nfe.infnfe.dest.cnpj')} AS cnpj, procnfe.nfe.infnfe.emit.cnpj AS emit,
             procnfe.nfe.infnfe.total.icmstot.vnf AS vnf
      FROM invoices WHERE ano_emissao * 100 + mes_emissao >= 202301)
WHERE cnpj IS NOT NULL GROUP BY cnpj"""

OWNERSHIP_FEATURES_SQL = f"""
SELECT cnpj, count(DISTINCT partner) AS qtd_socios,
       count(DISTINCT partner) FILTER (WHERE sn_relacao_ativa = 1) AS qtd_socios_ativos_vinculo,
       count(DISTINCT nu_cpf_secund) AS qtd_socios_pf, count(DISTINCT nu_cnpj_secund) AS qtd_socios_pj,
       count(*) FILTER (WHERE nm_relacao IN ('SOCIO', 'SÓCIO')) AS qtd_tipo_socio,
       count(*) FILTER (WHERE nm_relacao = 'REPRESENTANTE') AS qtd_representantes,
       max(pe_capital_empresa) AS maior_participacao,
       min(pe_capital_empresa) FILTER (WHERE pe_capital_empresa > 0) AS menor_participacao,
       avg(pe_capital_empresa) AS media_participacao
FROM (SELECT *, {_key('nu_cnpj_princ')} AS cnpj, coalesce(nu_cnpj_secund, nu_cpf_secund) AS partner
      FROM ownership_links WHERE nm_relacao IS NOT NULL AND nm_relacao <> 'CONTABILISTA')
WHERE cnpj IS NOT NULL GROUP BY cnpj"""

EMPLOYMENT_FEATURES_SQL = f"""
SELECT {_key('cnpj_cei')} AS cnpj, count(DISTINCT cpf) AS qtd_funcionarios,
       avg(CAST(vl_remun_media_nom AS DOUBLE)) AS salario_medio,
       CAST(coalesce(sum(vl_remun_media_nom), 0) AS DOUBLE) AS folha_total,
       CAST(max(vl_remun_media_nom) AS DOUBLE) AS maior_salario,
       CAST(min(vl_remun_media_nom) FILTER (WHERE vl_remun_media_nom > 0) AS DOUBLE) AS menor_salario
FROM employment WHERE vinculo_ativo_31_12 = 1 AND ano_arquivo >= 2023 AND {_key('cnpj_cei')} IS NOT NULL GROUP BY 1"""

BANK_ACCOUNT_FEATURES_SQL = f"""
SELECT {_key('nr_cnpj')} AS cnpj, count(*) AS qtd_contas_bancarias, count(DISTINCT nm_banco) AS qtd_bancos_distintos,
       count(DISTINCT nr_cpf) AS qtd_responsaveis_contas,
       count(*) FILTER (WHERE dt_encerramento IS NULL) AS qtd_contas_ativas,
       count(*) FILTER (WHERE dt_encerramento IS NOT NULL) AS qtd_contas_encerradas
FROM bank_accounts WHERE (valido IS NULL OR valido = 1) AND {_key('nr_cnpj')} IS NOT NULL GROUP BY 1"""

REGISTRY_FEATURES_SQL = f"""WITH {REGS_CTE}
SELECT cnpj, CASE WHEN cd_cnae IS NOT NULL THEN lpad(CAST(cd_cnae AS VARCHAR), 7, '0') END AS cd_cnae,
       nm_reg_apuracao, cd_uf, qt_socios_ativos, qt_vinculos_ativos,
       CAST(date_diff('day', dt_inicio_icms, DATE '2025-12-31') AS INTEGER) AS dias_desde_inicio_icms,
       CAST(date_diff('day', dt_constituicao_empresa, DATE '2025-12-31') AS INTEGER) AS dias_desde_constituicao,
       CAST(CASE WHEN nm_reg_apuracao = 'NORMAL' THEN 1 ELSE 0 END AS INTEGER) AS flag_regime_normal,
       CAST(CASE WHEN nm_reg_apuracao IN ('SIMPLES NACIONAL', 'SIMEI', 'SIMPLES SC') THEN 1 ELSE 0 END AS INTEGER)
         AS flag_simples,
       CAST(CASE WHEN cd_uf = 'SC' THEN 1 ELSE 0 END AS INTEGER) AS flag_uf_sc
FROM regs"""

SCORING_COHORT_SQL = f"""
SELECT DISTINCT {_key('nu_cnpj')} AS cnpj FROM registry
WHERE nm_sit_cadastral = 'ATIVO' AND cd_uf = 'SC' AND {_key('nu_cnpj')} IS NOT NULL"""

DERIVED_AGE_FEATURES_SQL = f"""WITH {REGS_CTE},
days AS (SELECT cnpj, coalesce(date_diff('day', dt_inicio_icms, DATE '2025-12-31'), 0) / 365.25 AS a,
                coalesce(date_diff('day', dt_constituicao_empresa, DATE '2025-12-31'), 0) / 365.25 AS c FROM regs)
SELECT cnpj, a AS anos_desde_inicio, c AS anos_desde_constituicao,
       CAST(CASE WHEN a < 2 THEN 1 ELSE 0 END AS INTEGER) AS empresa_nova,
       CAST(CASE WHEN a > 10 THEN 1 ELSE 0 END AS INTEGER) AS empresa_antiga
FROM days"""

DERIVED_REVENUE_FEATURES_SQL = f"""WITH
s AS ({SIMPLIFIED_RETURN_FEATURES_SQL}),
n AS ({NORMAL_RETURN_FEATURES_SQL}),
k AS (SELECT cnpj FROM s UNION SELECT cnpj FROM n),
j AS (SELECT k.cnpj,
             coalesce(receita_12m, 0) AS r12, coalesce(receita_bruta_dime, 0) AS rd,
             coalesce(qtd_meses_declarados, 0) AS mp, coalesce(qtd_meses_dime, 0) AS md,
             coalesce(receita_desvio_padrao, 0) AS sd, coalesce(receita_media, 0) AS mean,
             coalesce(meses_zerados_pgdas, 0) AS zp, coalesce(meses_zerados_dime, 0) AS zd,
             coalesce(meses_sem_movimento_dime, 0) AS idle
      FROM k LEFT JOIN s USING (cnpj) LEFT JOIN n USING (cnpj))
SELECT cnpj, r12 + rd AS receita_total_consolidada,
       CAST(r12 > 0 AS INTEGER) AS tem_receita_pgdas, CAST(rd > 0 AS INTEGER) AS tem_receita_dime,
       CAST(r12 > 0 OR rd > 0 AS INTEGER) AS tem_receita,
       r12 / CASE WHEN mp = 0 THEN 1 ELSE mp END AS receita_por_mes_pgdas,
       rd / CASE WHEN md = 0 THEN 1 ELSE md END AS receita_por_mes_dime,
       sd / CASE WHEN mean = 0 THEN 1 ELSE mean END AS coef_variacao_receita,
       zp / CASE WHEN mp = 0 THEN 1 ELSE mp END AS taxa_meses_zerados_pgdas,
       zd / CASE WHEN md = 0 THEN 1 ELSE md END AS taxa_meses_zerados_dime,
       idle / CASE WHEN md = 0 THEN 1 ELSE md END AS taxa_meses_sem_movimento_dime
FROM j"""

DERIVED_PAYMENT_CARD_FEATURES_SQL = f"""WITH
s AS ({SIMPLIFIED_RETURN_FEATURES_SQL}),
n AS ({NORMAL_RETURN_FEATURES_SQL}),
p AS ({PAYMENT_FEATURES_SQL}),
c AS ({CARD_FEATURES_SQL}),
k AS (SELECT cnpj FROM s UNION SELECT cnpj FROM n UNION SELECT cnpj FROM p UNION SELECT cnpj FROM c),
j AS (SELECT k.cnpj, coalesce(receita_12m, 0) + coalesce(receita_bruta_dime, 0) AS rev,
             coalesce(total_meios_pagamento, 0) AS card, coalesce(total_pix, 0) AS pix,
             coalesce(qtd_pagamentos_icms, 0) AS npay, coalesce(valor_total_pagamentos, 0) AS pay,
             coalesce(meses_com_pagamento, 0) AS mpay, coalesce(debito_recolher_dime, 0) AS due,
             coalesce(total_debitos_dime, 0) AS deb, coalesce(total_creditos_dime, 0) AS cred
      FROM k LEFT JOIN s USING (cnpj) LEFT JOIN n USING (cnpj) LEFT JOIN p USING (cnpj) LEFT JOIN c USING (cnpj))
SELECT cnpj, CAST(npay > 0 AS INTEGER) AS tem_pagamentos_icms,
       pay / CASE WHEN mpay = 0 THEN 1 ELSE mpay END AS pagamento_por_mes,
       pay / CASE WHEN rev = 0 THEN 1 ELSE rev END AS ratio_pagamento_receita,
       CAST(due > 0 AS INTEGER) AS tem_debito_recolher,
       deb / CASE WHEN cred = 0 THEN 1 ELSE cred END AS ratio_debito_credito_dime,
       CAST(card > 0 AS INTEGER) AS tem_meios_pagamento,
       pix / CASE WHEN card = 0 THEN 1 ELSE card END AS proporcao_pix,
       card - rev AS divergencia_dimp_receita,
       card / CASE WHEN rev = 0 THEN 1 ELSE rev END AS ratio_dimp_receita,
       CAST(card > 1.1 * rev AS INTEGER) AS flag_dimp_maior_receita
FROM j"""

TRAINING_COHORT_SQL = f"""WITH {CASES_CTE}, {REGS_CTE}, {METRICS_CTE},
neg AS (
  SELECT r.cnpj, row_number() OVER (ORDER BY md5('42:' || r.cnpj), r.cnpj) AS pick
  FROM regs r WHERE r.nm_sit_cadastral = 'ATIVO' AND r.cnpj NOT IN (SELECT cnpj FROM metrics)
)
SELECT cnpj, flag_atualmente_cancelada AS target_deve_cancelar, 'HISTORICO' AS origem FROM metrics
UNION ALL
SELECT cnpj, 0 AS target_deve_cancelar, 'SEM_HISTORICO' AS origem FROM neg WHERE pick <= 50000"""


def _ingest_counts(table: str, id_expr: str, period: str | None) -> str:
    bad_period = (f" OR {period} IS NULL OR {period} % 100 NOT BETWEEN 1 AND 12 "
                  f"OR {period} // 100 NOT BETWEEN 1900 AND 2999") if period else ""
    bad = f"{_key(id_expr)} IS NULL{bad_period}"
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({bad})) AS rows_valid, "
            f"count(*) FILTER (WHERE {bad}) AS rows_quarantined FROM {table}")


INGEST_COUNTS_SQL = "\nUNION ALL\n".join([
    _ingest_counts("registry", "nu_cnpj", None),
    _ingest_counts("protocols", "cnpj", None),
    _ingest_counts("indications", "nu_cpf_cnpj", None),
    _ingest_counts("simplified_returns", "nu_cnpj", "nu_per_ref"),
    _ingest_counts("normal_returns", "nu_cnpj", "nu_per_ref"),
    _ingest_counts("presumed_credits", "nu_cnpj", "nu_per_ref"),
    _ingest_counts("payments", "nu_cnpj", "nu_per_pagamento"),
    _ingest_counts("card_totals", "ato_nu_cnpjmf", "ato_dt_referencia"),
    _ingest_counts("invoices", "procnfe.nfe.infnfe.emit.cnpj", None),
    _ingest_counts("ownership_links", "nu_cnpj_princ", None),
    _ingest_counts("employment", "cnpj_cei", None),
    _ingest_counts("bank_accounts", "nr_cnpj", None),
])

# --- Reports over the marts --------------------------------------------------------------------
S_CTE = """
s AS (SELECT r.*, m.taxa_permanencia_cancelamento_perc, m.taxa_reativacao_perc, m.qtde_reativada,
             m.qtde_automaticos, m.qtde_manuais
      FROM ranked_scores r JOIN metrics m USING (cnpj))"""

TIER_ORDER = ("CASE classificacao_risco_final WHEN 'CRÍTICO' THEN 1 WHEN 'ALTO' THEN 2 WHEN 'MÉDIO' THEN 3 "
              "WHEN 'BAIXO' THEN 4 END")

GENERAL_STATISTICS_SQL = f"""{MARTS}, {S_CTE}
SELECT count(*) AS total_empresas, sum(total_protocolos) AS total_protocolos,
       CAST({_mean('total_protocolos')} AS DOUBLE) AS media_protocolos, max(total_protocolos) AS max_protocolos,
       count(*) FILTER (WHERE classificacao_risco_final = 'CRÍTICO') AS criticos,
       count(*) FILTER (WHERE classificacao_risco_final = 'ALTO') AS altos,
       count(*) FILTER (WHERE classificacao_risco_final = 'MÉDIO') AS medios,
       count(*) FILTER (WHERE classificacao_risco_final = 'BAIXO') AS baixos,
       CAST({_mean('score_total')} AS DOUBLE) AS score_medio,
       round(stddev_samp(score_total), 2) AS score_desvio, round(min(score_total), 2) AS score_min,
       round(max(score_total), 2) AS score_max,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS ainda_canceladas,
       CAST({_pct('count(*) FILTER (WHERE flag_atualmente_cancelada = 1)', 'count(*)')} AS DOUBLE) AS perc_ainda_canceladas,
       count(*) FILTER (WHERE qtde_reativada > 0) AS reativadas,
       count(*) FILTER (WHERE flag_empresa_reincidente = 1) AS reincidentes,
       CAST({_pct('count(*) FILTER (WHERE flag_empresa_reincidente = 1)', 'count(*)')} AS DOUBLE) AS perc_reincidentes,
       CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio,
       count(*) FILTER (WHERE saldo_credor_atual > 1000000) AS saldo_acima_1mi,
       count(*) FILTER (WHERE saldo_credor_atual > 10000000) AS saldo_acima_10mi,
       count(*) FILTER (WHERE qtde_indicios > 0) AS com_indicios,
       count(*) FILTER (WHERE qtde_indicios_graves > 0) AS com_graves,
       sum(qtde_indicios) AS total_indicios,
       CAST(round(avg(CAST(qtde_indicios AS DECIMAL(30,6))) FILTER (WHERE qtde_indicios > 0), 2) AS DOUBLE)
         AS media_indicios_quando_ha
FROM s"""

BY_RISK_TIER_SQL = f"""{MARTS}, {S_CTE}
SELECT classificacao_risco_final, {TIER_ORDER} AS ordem, count(*) AS qtd_empresas,
       CAST({_pct('count(*)', 'sum(count(*)) OVER ()')} AS DOUBLE) AS percentual,
       CAST({_mean('score_total')} AS DOUBLE) AS score_total_medio,
       CAST({_mean('score_comportamento')} AS DOUBLE) AS score_comportamento_medio,
       CAST({_mean('score_credito')} AS DOUBLE) AS score_credito_medio,
       CAST({_mean('score_indicios')} AS DOUBLE) AS score_indicios_medio,
       sum(total_protocolos) AS total_protocolos, CAST({_mean('total_protocolos')} AS DOUBLE) AS media_protocolos,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS ainda_canceladas,
       CAST({_mean('taxa_permanencia_cancelamento_perc')} AS DOUBLE) AS media_permanencia,
       CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio,
       CAST(max(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_maximo,
       sum(qtde_indicios) AS total_indicios, CAST({_mean('qtde_indicios')} AS DOUBLE) AS media_indicios,
       sum(qtde_indicios_graves) AS total_graves, sum(flag_empresa_reincidente) AS reincidentes,
       count(*) FILTER (WHERE qtde_indicios > 0) AS com_indicios
FROM s GROUP BY classificacao_risco_final"""

MONTHLY_TREND_SQL = f"""WITH {CASES_CTE}, {MONTHLY_CTE}
SELECT CAST(row_number() OVER (ORDER BY ano_cancelamento DESC, mes_cancelamento DESC) AS INTEGER) AS posicao,
       periodo_cancelamento, ano_cancelamento, mes_cancelamento, qtde_protocolos, qtde_empresas_distintas,
       qtde_automaticos, qtde_manuais, CAST({_pct('qtde_automaticos', 'qtde_protocolos')} AS DOUBLE) AS perc_automaticos,
       qtde_ainda_canceladas, qtde_reativadas, taxa_permanencia_perc, taxa_reativacao_perc,
       CAST(round(CAST(media_dias_ate_reativacao AS DECIMAL(30,10)), 0) AS BIGINT) AS dias_medios_reativacao
FROM monthly ORDER BY ano_cancelamento DESC, mes_cancelamento DESC LIMIT 24"""

ANNUAL_TREND_SQL = f"""WITH {CASES_CTE}, {MONTHLY_CTE}
SELECT ano_cancelamento, sum(qtde_protocolos) AS total_protocolos, sum(qtde_empresas_distintas) AS empresas_distintas,
       sum(qtde_automaticos) AS total_automaticos, sum(qtde_manuais) AS total_manuais,
       CAST({_pct('sum(qtde_automaticos)', 'sum(qtde_protocolos)')} AS DOUBLE) AS perc_automaticos,
       sum(qtde_ainda_canceladas) AS total_ainda_canceladas, sum(qtde_reativadas) AS total_reativadas,
       CAST({_pct('sum(qtde_ainda_canceladas)', 'sum(qtde_protocolos)')} AS DOUBLE) AS taxa_permanencia_anual,
       count(*) AS meses_com_atividade, CAST({_mean('qtde_protocolos')} AS DOUBLE) AS media_mensal_protocolos,
       max(qtde_protocolos) AS pico_mensal
FROM monthly GROUP BY ano_cancelamento"""

TEMPORAL_OVERVIEW_SQL = f"""WITH {CASES_CTE}, {MONTHLY_CTE}
SELECT ano_cancelamento, sum(qtde_protocolos) AS qtde_protocolos, sum(qtde_empresas_distintas) AS qtde_empresas_distintas,
       sum(qtde_ainda_canceladas) AS qtde_ainda_canceladas, sum(qtde_reativadas) AS qtde_reativadas,
       CAST({_mean('taxa_permanencia_perc')} AS DOUBLE) AS taxa_permanencia_media, count(*) AS meses
FROM monthly GROUP BY ano_cancelamento"""

AUDITOR_PERFORMANCE_SQL = f"""WITH {CASES_CTE}, {AUDITORS_CTE}
SELECT row_number() OVER (ORDER BY qtde_protocolos_fiscal DESC, matricula_fiscal ASC) AS posicao,
       matricula_fiscal, nome_fiscal, qtde_protocolos_fiscal, qtde_empresas_distintas, anos_atuacao,
       qtde_cancelamentos_efetivos, taxa_efetividade_perc, taxa_reativacao_perc,
       CAST(round(CAST(media_dias_processamento AS DECIMAL(38,10)), 1) AS DOUBLE) AS dias_processamento_medio,
       CAST(round(CAST(qtde_protocolos_fiscal AS DECIMAL(20,0)) / qtde_empresas_distintas, 2) AS DOUBLE)
         AS media_protocolos_empresa,
       qtde_casos_reincidentes, qtde_individuais, qtde_massivos,
       CAST(date_diff('day', data_primeiro_protocolo, data_ultimo_protocolo) AS INTEGER) AS dias_atuacao
FROM auditors"""

AUDITOR_RANKING_SQL = f"""WITH {CASES_CTE}, {AUDITORS_CTE}
SELECT CAST(row_number() OVER (ORDER BY taxa_efetividade_perc DESC, qtde_protocolos_fiscal DESC, matricula_fiscal)
            AS INTEGER) AS ranking,
       matricula_fiscal, nome_fiscal, qtde_protocolos_fiscal, qtde_cancelamentos_efetivos, taxa_efetividade_perc,
       taxa_reativacao_perc,
       CAST(round(CAST(media_dias_processamento AS DECIMAL(38,10)), 1) AS DOUBLE) AS dias_processamento,
       qtde_casos_reincidentes
FROM auditors WHERE qtde_protocolos_fiscal >= 10
ORDER BY ranking LIMIT 15"""

AUTOMATIC_VS_MANUAL_SQL = f"""WITH {CASES_CTE}, {REGS_CTE}, {CASE_BASE_CTE},
t AS (SELECT * FROM (VALUES ('AUTOMÁTICO'), ('MANUAL')) v(tipo)),
g AS (SELECT CASE WHEN flag_cancelamento_automatico = 1 THEN 'AUTOMÁTICO' ELSE 'MANUAL' END AS tipo,
             count(DISTINCT cnpj) AS e, count(*) AS n, count(*) FILTER (WHERE flag_ainda_cancelada = 1) AS a,
             count(*) FILTER (WHERE flag_reativada = 1) AS r, avg(CAST(dias_desde_cancelamento AS DECIMAL(30,6))) AS d
      FROM case_base GROUP BY 1)
SELECT tipo, coalesce(e, 0) AS empresas_distintas, coalesce(n, 0) AS qtde_eventos, coalesce(a, 0) AS ainda_canceladas,
       CAST({_pct('a', 'n')} AS DOUBLE) AS taxa_permanencia, coalesce(r, 0) AS reativadas,
       CAST(round(d, 0) AS BIGINT) AS media_dias_desde_cancelamento
FROM t LEFT JOIN g USING (tipo)"""

REASON_BREAKDOWN_SQL = f"""WITH {CASES_CTE}, {REGS_CTE}, {CASE_BASE_CTE}
SELECT cod_motivo, tipo_evento, count(DISTINCT protocolo) AS qtde_protocolos, count(DISTINCT cnpj) AS qtde_empresas,
       count(*) FILTER (WHERE flag_ainda_cancelada = 1) AS qtde_ainda_canceladas,
       count(*) FILTER (WHERE flag_reativada = 1) AS qtde_reativadas,
       CAST({_pct('count(*) FILTER (WHERE flag_ainda_cancelada = 1)', 'count(*)')} AS DOUBLE) AS taxa_permanencia,
       CAST({_pct('count(*) FILTER (WHERE flag_reativada = 1)', 'count(*)')} AS DOUBLE) AS taxa_reativacao,
       min(data_inicio_protocolo) AS primeira_data, max(data_inicio_protocolo) AS ultima_data
FROM case_base WHERE cod_motivo IS NOT NULL GROUP BY cod_motivo, tipo_evento"""

REASON_CASES_SQL = f"""WITH {CASES_CTE}, {REGS_CTE}, {CASE_BASE_CTE}
SELECT CAST(row_number() OVER (ORDER BY data_inicio_protocolo DESC, protocolo DESC) AS INTEGER) AS posicao,
       protocolo, cnpj, nome_contribuinte, data_inicio_protocolo, tipo_evento, parecer, nome_fiscal,
       flag_ainda_cancelada, flag_reativada
FROM case_base WHERE cod_motivo = 2 ORDER BY posicao LIMIT 100"""


def _registry_report(group_cols: str, where: str, having: str, select: str, order_limit: str = "") -> str:
    return f"""{MARTS}, {S_CTE}, {REGS_CTE},
sr AS (SELECT s.*, r.nm_munic, r.cd_uf, r.nm_gerfe, r.cd_cnae AS cnae, r.de_cnae, r.nm_tipo_contribuinte
       FROM s LEFT JOIN regs r USING (cnpj))
{select} FROM sr WHERE {where} GROUP BY {group_cols} {having} {order_limit}"""


BY_MUNICIPALITY_SQL = _registry_report(
    "nm_munic, cd_uf, nm_gerfe", "nm_munic IS NOT NULL", "HAVING count(*) >= 5",
    f"""SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, nm_munic ASC NULLS LAST, cd_uf ASC NULLS LAST,
                                        nm_gerfe ASC NULLS LAST) AS INTEGER) AS posicao,
       nm_munic, cd_uf, nm_gerfe, count(*) AS qtd_empresas, sum(total_protocolos) AS total_protocolos,
       CAST({_mean('total_protocolos')} AS DOUBLE) AS media_protocolos,
       count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO')) AS alto_risco,
       CAST({_pct("count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO'))", 'count(*)')} AS DOUBLE)
         AS perc_alto_risco,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS ainda_canceladas,
       CAST({_mean('taxa_permanencia_cancelamento_perc')} AS DOUBLE) AS media_permanencia,
       sum(flag_empresa_reincidente) AS reincidentes, count(DISTINCT cnae) AS atividades_distintas""",
    "ORDER BY posicao LIMIT 20")

BY_REGIONAL_OFFICE_SQL = _registry_report(
    "nm_gerfe", "nm_gerfe IS NOT NULL", "",
    f"""SELECT nm_gerfe, count(*) AS qtd_empresas, sum(total_protocolos) AS total_protocolos,
       CAST({_mean('total_protocolos')} AS DOUBLE) AS media_protocolos,
       count(DISTINCT nm_munic) AS municipios_distintos, count(DISTINCT cnae) AS atividades_distintas,
       count(*) FILTER (WHERE classificacao_risco_final = 'CRÍTICO') AS criticos,
       count(*) FILTER (WHERE classificacao_risco_final = 'ALTO') AS altos,
       CAST({_pct("count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO'))", 'count(*)')} AS DOUBLE)
         AS perc_alto_risco,
       CAST({_mean('score_total')} AS DOUBLE) AS score_medio,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS ainda_canceladas,
       CAST({_mean('taxa_permanencia_cancelamento_perc')} AS DOUBLE) AS media_permanencia,
       CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio,
       sum(qtde_indicios) AS total_indicios, CAST({_mean('qtde_indicios')} AS DOUBLE) AS media_indicios""")

BY_ACTIVITY_SQL = _registry_report(
    "cnae", "cnae IS NOT NULL", "HAVING count(*) >= 10",
    f"""SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cnae ASC) AS INTEGER) AS posicao,
       cnae AS cd_cnae, max(de_cnae) AS descricao, count(*) AS qtd_empresas, sum(total_protocolos) AS total_protocolos,
       CAST({_mean('total_protocolos')} AS DOUBLE) AS media_protocolos,
       count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO')) AS alto_risco,
       CAST({_pct("count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO'))", 'count(*)')} AS DOUBLE)
         AS perc_alto_risco,
       CAST({_mean('score_total')} AS DOUBLE) AS score_total_medio,
       CAST({_mean('score_comportamento')} AS DOUBLE) AS score_comportamento_medio,
       CAST({_mean('score_credito')} AS DOUBLE) AS score_credito_medio,
       CAST({_mean('score_indicios')} AS DOUBLE) AS score_indicios_medio,
       CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio,
       sum(qtde_indicios) AS total_indicios, sum(qtde_indicios_graves) AS total_graves,
       sum(flag_empresa_reincidente) AS reincidentes,
       CAST({_pct('sum(flag_empresa_reincidente)', 'count(*)')} AS DOUBLE) AS perc_reincidentes""",
    "ORDER BY posicao LIMIT 15")

BY_TAXPAYER_TYPE_SQL = _registry_report(
    "nm_tipo_contribuinte", "nm_tipo_contribuinte IS NOT NULL", "",
    f"""SELECT nm_tipo_contribuinte, count(*) AS qtd_empresas, sum(total_protocolos) AS total_protocolos,
       CAST({_mean('total_protocolos')} AS DOUBLE) AS media_protocolos,
       count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO')) AS alto_risco,
       CAST({_pct("count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO'))", 'count(*)')} AS DOUBLE)
         AS perc_alto_risco,
       CAST({_mean('score_total')} AS DOUBLE) AS score_medio,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS ainda_canceladas,
       CAST({_mean('taxa_permanencia_cancelamento_perc')} AS DOUBLE) AS media_permanencia,
       CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio""")

BY_INDICATION_TIER_SQL = f"""WITH {CASES_CTE}, {INDICATION_SUMMARY_CTE}
SELECT classificacao_risco_indicios,
       CASE classificacao_risco_indicios WHEN 'CRÍTICO' THEN 1 WHEN 'ALTO' THEN 2 WHEN 'MÉDIO' THEN 3 WHEN 'BAIXO' THEN 4
            WHEN 'SEM_INDICIOS' THEN 5 END AS ordem,
       count(*) AS qtd_empresas, CAST({_pct('count(*)', 'sum(count(*)) OVER ()')} AS DOUBLE) AS percentual,
       sum(qtde_indicios) AS total_indicios, CAST({_mean('qtde_indicios')} AS DOUBLE) AS media_indicios,
       max(qtde_indicios) AS max_indicios, sum(qtde_indicios_graves) AS total_graves,
       CAST({_mean('qtde_indicios_graves')} AS DOUBLE) AS media_graves,
       CAST(round(CAST(sum(soma_scores_indicios) AS DECIMAL(38,10)), 2) AS DOUBLE) AS soma_total_scores,
       CAST({_mean('soma_scores_indicios')} AS DOUBLE) AS media_scores,
       sum(flag_tem_indicios) AS com_indicios, sum(flag_tem_indicios_graves) AS com_indicios_graves
FROM ind_summary GROUP BY classificacao_risco_indicios"""

TOP_INDICATIONS_SQL = f"""{MARTS}
SELECT CAST(row_number() OVER (ORDER BY i.soma_scores_indicios DESC, i.qtde_indicios DESC, i.cnpj) AS INTEGER) AS posicao,
       i.cnpj, i.qtde_indicios, i.qtde_tipos_indicios_distintos, i.qtde_indicios_graves, i.soma_scores_indicios,
       i.classificacao_risco_indicios, r.score_total, r.classificacao_risco_final, r.total_protocolos
FROM ind_summary i JOIN ranked_scores r USING (cnpj) WHERE i.qtde_indicios > 0
ORDER BY posicao LIMIT 20"""

RISK_CREDIT_MATRIX_SQL = f"""{MARTS}, {S_CTE}
SELECT classificacao_risco_final, {TIER_ORDER} AS ordem,
       count(*) FILTER (WHERE saldo_credor_atual <= 0) AS ate_zero,
       count(*) FILTER (WHERE saldo_credor_atual > 0 AND saldo_credor_atual <= 100000) AS ate_100k,
       count(*) FILTER (WHERE saldo_credor_atual > 100000 AND saldo_credor_atual <= 1000000) AS ate_1mi,
       count(*) FILTER (WHERE saldo_credor_atual > 1000000) AS acima_1mi,
       count(*) AS total, CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio
FROM s GROUP BY classificacao_risco_final"""

BY_RECURRENCE_SQL = f"""{MARTS}, {S_CTE},
b AS (SELECT *, CASE WHEN total_protocolos = 1 THEN '1' WHEN total_protocolos = 2 THEN '2'
                     WHEN total_protocolos <= 5 THEN '3-5' WHEN total_protocolos <= 10 THEN '6-10' ELSE '>10' END AS faixa
      FROM s)
SELECT faixa, CASE faixa WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN '3-5' THEN 3 WHEN '6-10' THEN 4 ELSE 5 END AS ordem,
       count(*) AS qtd_empresas, CAST({_pct('count(*)', 'sum(count(*)) OVER ()')} AS DOUBLE) AS percentual,
       sum(total_protocolos) AS total_protocolos,
       CAST({_mean('taxa_permanencia_cancelamento_perc')} AS DOUBLE) AS media_permanencia,
       CAST({_mean('taxa_reativacao_perc')} AS DOUBLE) AS media_reativacao,
       count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO')) AS alto_risco,
       CAST({_pct("count(*) FILTER (WHERE classificacao_risco_final IN ('CRÍTICO', 'ALTO'))", 'count(*)')} AS DOUBLE)
         AS perc_alto_risco,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS ainda_canceladas,
       CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('saldo_credor_atual')} AS DOUBLE) AS saldo_medio
FROM b GROUP BY faixa"""

ACTIVE_RISK_DISTRIBUTION_SQL = f"""{MARTS}, {S_CTE}
SELECT classificacao_risco_final, count(*) AS qtde, CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('score_total')} AS DOUBLE) AS score_medio, CAST({_mean('qtde_indicios')} AS DOUBLE) AS indicios_medio
FROM s WHERE flag_atualmente_cancelada = 0 GROUP BY classificacao_risco_final"""

COMPONENT_DISTRIBUTION_SQL = f"""{MARTS},
c AS (SELECT 'comportamento' AS componente, 1 AS ordem, score_comportamento AS v FROM ranked_scores
      UNION ALL SELECT 'credito', 2, score_credito FROM ranked_scores
      UNION ALL SELECT 'indicios', 3, score_indicios FROM ranked_scores)
SELECT componente, ordem, CAST({_mean('v')} AS DOUBLE) AS media, round(max(v), 2) AS maximo,
       round(quantile_disc(v, 0.95), 2) AS p95
FROM c GROUP BY componente, ordem"""

TIER_DISTRIBUTION_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT classificacao_nova,
       CASE classificacao_nova WHEN 'CRÍTICO' THEN 1 WHEN 'ALTO' THEN 2 WHEN 'MÉDIO' THEN 3 WHEN 'BAIXO' THEN 4 END AS ordem,
       count(*) AS qtd_empresas, CAST({_pct('count(*)', 'sum(count(*)) OVER ()')} AS DOUBLE) AS percentual,
       CAST(coalesce(sum(s.saldo_credor_atual), 0) AS DECIMAL(18,2)) AS saldo_total,
       CAST({_mean('r.score_total')} AS DOUBLE) AS score_medio
FROM recal r JOIN ranked_scores s USING (cnpj) GROUP BY classificacao_nova"""

TIER_MIGRATION_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT classificacao_risco_final, classificacao_nova, count(*) AS qtd_empresas FROM recal GROUP BY ALL"""

ALERT_INDICATOR_COUNTS_SQL = f"""{MARTS}
SELECT count(*) FILTER (WHERE qtde_indicios_graves >= 3) AS graves_3_mais,
       count(*) FILTER (WHERE qtde_indicios_graves = 2) AS graves_2,
       count(*) FILTER (WHERE qtde_indicios_graves = 1) AS graves_1,
       count(*) FILTER (WHERE saldo_credor_atual > 100000) AS saldo_acima_100k,
       count(*) FILTER (WHERE saldo_credor_atual > 50000) AS saldo_acima_50k,
       count(*) FILTER (WHERE saldo_credor_atual > 10000) AS saldo_acima_10k,
       count(*) FILTER (WHERE flag_empresa_reincidente = 1) AS reincidentes,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) AS canceladas,
       count(*) FILTER (WHERE total_protocolos >= 5) AS protocolos_5_mais,
       count(*) FILTER (WHERE total_protocolos >= 3) AS protocolos_3_mais
FROM ranked_scores"""

ALERT_DISTRIBUTION_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT nivel_alerta, prioridade_num, count(*) AS qtd_empresas,
       CAST({_pct('count(*)', 'sum(count(*)) OVER ()')} AS DOUBLE) AS percentual,
       CAST(coalesce(sum(saldo_credor_atual), 0) AS DECIMAL(18,2)) AS saldo_total
FROM alerts_named GROUP BY nivel_alerta, prioridade_num"""

TOP_BY_ALERT_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT prioridade_num, nivel_alerta, posicao, cnpj, score_total, classificacao_nova, saldo_credor_atual FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY prioridade_num ORDER BY score_total DESC, cnpj) AS INTEGER) AS posicao
  FROM alerts_named WHERE prioridade_num <= 3)
WHERE posicao <= 20"""

RECALIBRATION_SUMMARY_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT count(*) AS total_empresas,
       count(*) FILTER (WHERE classificacao_nova = 'CRÍTICO') AS criticos,
       count(*) FILTER (WHERE classificacao_nova = 'ALTO') AS altos,
       count(*) FILTER (WHERE classificacao_nova = 'MÉDIO') AS medios,
       count(*) FILTER (WHERE classificacao_nova = 'BAIXO') AS baixos,
       count(*) FILTER (WHERE prioridade_num = 1) AS acao_imediata,
       count(*) FILTER (WHERE prioridade_num = 2) AS muito_urgente,
       count(*) FILTER (WHERE prioridade_num = 3) AS urgente,
       count(*) FILTER (WHERE prioridade_num = 4) AS prioridade_alta,
       count(*) FILTER (WHERE prioridade_num = 5) AS monitorar,
       CAST({_mean('score_total')} AS DOUBLE) AS score_medio, round(max(score_total), 2) AS score_maximo,
       CAST(coalesce(sum(saldo_credor_atual), 0) AS DECIMAL(18,2)) AS saldo_total,
       CAST(coalesce(sum(saldo_credor_atual) FILTER (WHERE prioridade_num <= 2), 0) AS DECIMAL(18,2)) AS saldo_niveis_1_2
FROM alerts_named"""

PRIORITY_LIST_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT s.ranking_fiscalizacao, s.cnpj, s.score_total, s.classificacao_risco_final, a.nivel_alerta, a.prioridade_num,
       s.saldo_credor_atual, s.total_protocolos, s.qtde_indicios_graves, s.flag_atualmente_cancelada
FROM ranked_scores s JOIN alerts_named a USING (cnpj) WHERE s.ranking_fiscalizacao <= 100"""

ALERT_QUEUE_SQL = f"""{MARTS}, {RECALIBRATED_CTE}
SELECT row_number() OVER (ORDER BY prioridade_num, score_total DESC, cnpj) AS posicao, cnpj, nivel_alerta,
       prioridade_num, classificacao_nova, score_total, saldo_credor_atual
FROM alerts_named WHERE flag_atualmente_cancelada = 0 AND prioridade_num IN (1, 2, 3)"""

COMPANY_RANKING_SQL = f"""{MARTS}, {S_CTE}, {REGS_CTE},
f AS (SELECT s.*, r.nm_munic FROM s LEFT JOIN regs r USING (cnpj)
      WHERE flag_atualmente_cancelada = 0 AND score_total >= 0 AND total_protocolos >= 1),
t AS (SELECT count(*) AS qtd_filtradas, CAST(sum(saldo_credor_atual) AS DECIMAL(18,2)) AS saldo_filtrado,
             CAST({_mean('score_total')} AS DOUBLE) AS score_medio_filtrado, sum(qtde_indicios) AS indicios_filtrados
      FROM f)
SELECT CAST(row_number() OVER (ORDER BY score_total DESC NULLS LAST, cnpj) AS INTEGER) AS posicao, cnpj, nm_munic,
       score_total, classificacao_risco_final, saldo_credor_atual, total_protocolos, qtde_indicios,
       (SELECT qtd_filtradas FROM t) AS qtd_filtradas, (SELECT saldo_filtrado FROM t) AS saldo_filtrado,
       (SELECT score_medio_filtrado FROM t) AS score_medio_filtrado,
       (SELECT indicios_filtrados FROM t) AS indicios_filtrados
FROM f ORDER BY posicao LIMIT 50"""

_AUDITOR_MARTS = f"""{MARTS}, {REGS_CTE}, {CASE_BASE_CTE}, {AUDITORS_CTE},
chosen AS (SELECT matricula_fiscal FROM auditors ORDER BY qtde_protocolos_fiscal DESC, matricula_fiscal LIMIT 1),
acases AS (
  SELECT b.protocolo, b.cnpj, b.nome_contribuinte, b.municipio, b.cod_motivo, b.data_inicio_protocolo,
         b.flag_ainda_cancelada, b.flag_reativada, s.score_comportamento, s.score_credito, s.score_indicios,
         s.score_total, s.classificacao_risco_final, s.saldo_credor_atual, i.qtde_indicios, i.qtde_indicios_graves,
         i.classificacao_risco_indicios
  FROM case_base b JOIN chosen c ON b.cod_usuario_inicio = c.matricula_fiscal
  LEFT JOIN ranked_scores s USING (cnpj) LEFT JOIN ind_summary i USING (cnpj)
  WHERE b.flag_cancelamento_automatico = 0)"""

AUDITOR_CASES_SQL = f"{_AUDITOR_MARTS} SELECT * FROM acases"

AUDITOR_CASE_SUMMARY_SQL = f"""{_AUDITOR_MARTS}
SELECT count(*) AS qtde_casos, count(DISTINCT cnpj) AS empresas_distintas,
       count(*) FILTER (WHERE flag_ainda_cancelada = 1) AS ainda_canceladas,
       CAST({_pct('count(*) FILTER (WHERE flag_ainda_cancelada = 1)', 'count(*)')} AS DOUBLE) AS perc_ainda_canceladas,
       count(*) FILTER (WHERE flag_reativada = 1) AS reativadas,
       CAST(coalesce(sum(saldo_credor_atual), 0) AS DECIMAL(18,2)) AS saldo_total,
       coalesce(sum(qtde_indicios), 0) AS total_indicios, coalesce(sum(qtde_indicios_graves), 0) AS total_graves,
       CAST({_mean('score_total')} AS DOUBLE) AS score_medio
FROM acases"""

AUDITOR_PRIORITIES_SQL = f"""{_AUDITOR_MARTS}
SELECT CAST(row_number() OVER (ORDER BY score_total DESC NULLS LAST, protocolo) AS INTEGER) AS posicao,
       protocolo, cnpj, nome_contribuinte, score_total, classificacao_risco_final, saldo_credor_atual,
       qtde_indicios_graves
FROM acases ORDER BY posicao LIMIT 20"""

INDICATION_TYPE_BREAKDOWN_SQL = f"""
SELECT cd_indicio, max(de_indicio) AS de_indicio, count(*) AS qtde_indicios, count(DISTINCT cnpj) AS qtde_empresas,
       CAST({_mean('score')} AS DOUBLE) AS score_medio,
       count(*) FILTER (WHERE score >= 50) AS qtde_graves, count(*) FILTER (WHERE score >= 80) AS qtde_criticos
FROM (SELECT cd_indicio, de_indicio, {_key('nu_cpf_cnpj')} AS cnpj,
             CASE WHEN isnan(nu_score) THEN NULL ELSE nu_score END AS score
      FROM indications WHERE cd_atual = 1)
WHERE cnpj IS NOT NULL GROUP BY cd_indicio"""

# Query name -> reference SQL, for every query it states fully.
SUCCESSOR_COMPANIES_SQL = f"""WITH {CASES_CTE}, {METRICS_CTE}, {REGS_CTE},
socios AS (
  SELECT DISTINCT {_key('nu_cnpj_princ')} AS cnpj, coalesce(nu_cnpj_secund, nu_cpf_secund) AS socio
  FROM ownership_links WHERE nm_relacao IN ('SOCIO', 'SÓCIO')
)
SELECT m.cnpj AS cnpj_cancelada, n.cnpj AS cnpj_sucessora, count(DISTINCT a.socio) AS socios_em_comum,
       CAST(any_value(n.dt_inicio_icms - m.data_ultimo_cancelamento) AS INTEGER) AS dias_ate_abertura,
       CAST(coalesce(any_value(o.cd_cnae) = any_value(n.cd_cnae), false) AS INTEGER) AS mesma_atividade,
       CAST(coalesce(any_value(o.cd_munic) = any_value(n.cd_munic), false) AS INTEGER) AS mesmo_municipio
FROM metrics m JOIN socios a USING (cnpj) JOIN socios b ON a.socio = b.socio AND a.cnpj <> b.cnpj
JOIN regs n ON n.cnpj = b.cnpj LEFT JOIN regs o ON o.cnpj = m.cnpj
WHERE m.flag_atualmente_cancelada = 1 AND n.cd_sit_cadastral = 1
  AND n.dt_inicio_icms - m.data_ultimo_cancelamento BETWEEN 1 AND 730
GROUP BY m.cnpj, n.cnpj"""


def _standing_month(table: str, amount: str, delivered: str) -> str:
    return f"""SELECT cnpj, periodo, valor FROM (
  SELECT {_key('nu_cnpj')} AS cnpj, nu_per_ref AS periodo, coalesce({amount}, 0) AS valor,
         row_number() OVER (PARTITION BY {_key('nu_cnpj')}, nu_per_ref ORDER BY {delivered} DESC, id_declaracao DESC) AS rn
  FROM {table} WHERE nu_per_ref BETWEEN 202301 AND 202512 AND nu_per_ref % 100 BETWEEN 1 AND 12)
WHERE rn = 1 AND cnpj IS NOT NULL"""


MONTHLY_REVENUE_CROSSCHECK_SQL = f"""WITH
declarada AS (
  SELECT cnpj, periodo, sum(valor) AS valor FROM (
    {_standing_month('normal_returns', 'vl_faturamento', 'dh_entrega')}
    UNION ALL {_standing_month('simplified_returns', 'vl_rec_bruta_estab', 'dh_transmissao')})
  GROUP BY 1, 2),
nfe AS (
  SELECT cnpj, periodo, coalesce(sum(valor), 0) AS valor FROM (
    SELECT DISTINCT chave, {_key('procnfe.nfe.infnfe.emit.cnpj')} AS cnpj, ano_emissao * 100 + mes_emissao AS periodo,
           procnfe.nfe.infnfe.total.icmstot.vnf AS valor
    FROM invoices WHERE procnfe.nfe.infnfe.ide.tpnf = 1)
  WHERE cnpj IS NOT NULL AND periodo BETWEEN 202301 AND 202512 GROUP BY 1, 2),
cartao AS (
  SELECT regexp_replace(ato_nu_cnpjmf, '^\\s+|\\s+$', '', 'g') AS cnpj, ato_dt_referencia AS periodo,
         sum(coalesce(ato_vl_credito, 0) + coalesce(ato_vl_debito, 0) + coalesce(ato_vl_pix, 0)) AS valor
  FROM card_totals WHERE ato_dt_referencia BETWEEN 202301 AND 202512 GROUP BY 1, 2 HAVING length(cnpj) = 14),
meses AS (
  SELECT cnpj, periodo, d.valor AS declarada, coalesce(n.valor, 0) AS nfe, coalesce(c.valor, 0) AS cartao
  FROM (SELECT cnpj, periodo FROM declarada UNION SELECT cnpj, periodo FROM nfe UNION SELECT cnpj, periodo FROM cartao)
  LEFT JOIN declarada d USING (cnpj, periodo) LEFT JOIN nfe n USING (cnpj, periodo) LEFT JOIN cartao c USING (cnpj, periodo))
SELECT cnpj, CAST(periodo AS INTEGER) AS periodo, CAST(declarada AS DECIMAL(18,2)) AS receita_declarada,
       CAST(nfe AS DECIMAL(18,2)) AS valor_nfe, CAST(cartao AS DECIMAL(18,2)) AS valor_cartao,
       CAST(greatest(nfe, cartao) - coalesce(declarada, 0) AS DECIMAL(18,2)) AS diferenca,
       CASE WHEN greatest(nfe, cartao) <= coalesce(declarada, 0) THEN 'COERENTE'
            WHEN declarada IS NULL THEN 'SEM_DECLARACAO' ELSE 'SUBDECLARADA' END AS situacao
FROM meses"""

INDICATION_CATEGORIES_SQL = f"""WITH {CASES_CTE}, {INDICATION_SUMMARY_CTE},
categorias AS (
  SELECT {_key('nu_cpf_cnpj')} AS cnpj,
         count(*) FILTER (WHERE cd_indicio IN (1, 4, 8, 17)) AS docs_fiscais,
         count(*) FILTER (WHERE cd_indicio IN (2, 9, 13, 14)) AS relacionamentos,
         count(*) FILTER (WHERE cd_indicio IN (3, 6, 7, 10, 11, 12, 15, 18)) AS declaracoes,
         count(*) FILTER (WHERE cd_indicio IN (5, 16)) AS cadastro
  FROM indications WHERE cd_atual = 1 GROUP BY 1)
SELECT s.cnpj, classificacao_risco_indicios, qtde_indicios, coalesce(docs_fiscais, 0) AS qtde_indicios_docs_fiscais,
       coalesce(relacionamentos, 0) AS qtde_indicios_relacionamentos,
       coalesce(declaracoes, 0) AS qtde_indicios_declaracoes, coalesce(cadastro, 0) AS qtde_indicios_cadastro
FROM ind_summary s LEFT JOIN categorias c USING (cnpj)"""

FILING_GAPS_SQL = f"""WITH {REGS_CTE},
meses AS (SELECT CAST(m AS DATE) AS mes FROM range(DATE '2021-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)),
entregues AS (
  SELECT DISTINCT {_key('nu_cnpj')} AS cnpj, nu_per_ref AS periodo
  FROM (SELECT nu_cnpj, nu_per_ref FROM simplified_returns UNION ALL SELECT nu_cnpj, nu_per_ref FROM normal_returns)),
omissos AS (
  SELECT r.cnpj, mes, mes - to_months(CAST(row_number() OVER (PARTITION BY r.cnpj ORDER BY mes) AS INTEGER)) AS grupo
  FROM regs r JOIN meses ON mes >= coalesce(date_trunc('month', dt_inicio_icms), DATE '2021-01-01')
  WHERE cd_sit_cadastral = 1 AND NOT EXISTS (
    SELECT 1 FROM entregues e WHERE e.cnpj = r.cnpj AND e.periodo = year(mes) * 100 + month(mes))),
vendas AS (
  SELECT cnpj, mes, sum(vnf) AS valor FROM (
    SELECT DISTINCT chave, {_key('procnfe.nfe.infnfe.emit.cnpj')} AS cnpj, make_date(ano_emissao, mes_emissao, 1) AS mes,
           procnfe.nfe.infnfe.total.icmstot.vnf AS vnf
    FROM invoices WHERE procnfe.nfe.infnfe.ide.tpnf = 1)
  GROUP BY 1, 2)
SELECT cnpj, CAST(year(min(mes)) * 100 + month(min(mes)) AS INTEGER) AS periodo_inicio,
       CAST(year(max(mes)) * 100 + month(max(mes)) AS INTEGER) AS periodo_fim, CAST(count(*) AS INTEGER) AS meses_omissos,
       CAST(max(mes) = DATE '2025-12-01' AS INTEGER) AS em_aberto, CAST(coalesce(sum(valor), 0) AS DECIMAL(18,2)) AS valor_nfe
FROM omissos LEFT JOIN vendas USING (cnpj, mes) GROUP BY cnpj, grupo"""

COMPANY_SALES_CTE = f"""
vendas AS (
  SELECT DISTINCT chave, ano_emissao AS ano, CAST(procnfe.nfe.infnfe.ide.dhemi AS DATE) AS dia,
         {_key('procnfe.nfe.infnfe.emit.cnpj')} AS vendedor, {_key('procnfe.nfe.infnfe.dest.cnpj')} AS comprador,
         procnfe.nfe.infnfe.total.icmstot.vnf AS vnf, procnfe.nfe.infnfe.total.icmstot.vicms AS vicms
  FROM invoices WHERE procnfe.nfe.infnfe.ide.tpnf = 1)"""

PURCHASES_FROM_CANCELLED_SQL = f"""WITH {COMPANY_SALES_CTE},
canceladas AS (
  SELECT {_key('cnpj')} AS cnpj, data_inicio_protocolo AS de, data_reativacao AS ate FROM protocols
  WHERE data_reativacao IS NOT NULL OR flag_reativada = 0)
SELECT comprador AS cnpj_comprador, vendedor AS cnpj_fornecedor, count(*) AS qtd_nfes,
       CAST(coalesce(sum(vnf), 0) AS DECIMAL(18,2)) AS valor_total, CAST(coalesce(sum(vicms), 0) AS DECIMAL(18,2)) AS icms_total,
       min(dia) AS primeira_emissao, max(dia) AS ultima_emissao
FROM vendas v WHERE vendedor <> comprador AND EXISTS (
  SELECT 1 FROM canceladas c WHERE c.cnpj = v.vendedor AND v.dia >= de AND (ate IS NULL OR v.dia < ate))
GROUP BY 1, 2"""

CIRCULAR_TRADE_SQL = f"""WITH {COMPANY_SALES_CTE},
anuais AS (
  SELECT ano, vendedor, comprador, CAST(sum(vnf) AS DECIMAL(18,2)) AS valor
  FROM vendas WHERE vnf > 0 AND vendedor <> comprador GROUP BY 1, 2, 3)
SELECT x.ano, x.vendedor AS cnpj_a, y.vendedor AS cnpj_b, z.vendedor AS cnpj_c, x.valor AS valor_ab, y.valor AS valor_bc,
       z.valor AS valor_ca, least(x.valor, y.valor, z.valor) AS valor_circular
FROM anuais x JOIN anuais y ON y.ano = x.ano AND y.vendedor = x.comprador
JOIN anuais z ON z.ano = x.ano AND z.vendedor = y.comprador AND z.comprador = x.vendedor
WHERE x.vendedor < y.vendedor AND x.vendedor < z.vendedor"""

CONTROL_GROUPS_SQL = f"""WITH RECURSIVE {CASES_CTE}, {METRICS_CTE}, {BALANCE_CTE},
controle AS (
  SELECT DISTINCT {_key('nu_cnpj_princ')} AS empresa, coalesce({_key('nu_cnpj_secund')}, 'p' || nu_cpf_secund) AS socio
  FROM ownership_links
  WHERE nm_relacao IN ('SOCIO', 'SÓCIO') AND sn_relacao_ativa = 1 AND pe_capital_empresa > 50 AND NOT isnan(pe_capital_empresa)),
lacos AS (
  SELECT empresa AS a, socio AS b FROM controle WHERE empresa IS NOT NULL AND socio IS NOT NULL
  UNION SELECT socio, empresa FROM controle WHERE empresa IS NOT NULL AND socio IS NOT NULL),
alcance AS (
  SELECT a AS origem, a AS no FROM lacos
  UNION SELECT origem, b FROM alcance JOIN lacos ON a = no),
membros AS (SELECT origem AS cnpj, min(no) AS grupo FROM alcance WHERE origem NOT LIKE 'p%' AND no NOT LIKE 'p%' GROUP BY 1)
SELECT cnpj, grupo, count(*) OVER g AS empresas_no_grupo,
       count(*) FILTER (WHERE flag_atualmente_cancelada = 1) OVER g AS canceladas_no_grupo,
       CAST(coalesce(sum(saldo_credor_atual) OVER g, 0) AS DECIMAL(18,2)) AS saldo_do_grupo
FROM membros LEFT JOIN metrics USING (cnpj) LEFT JOIN balance USING (cnpj)
WINDOW g AS (PARTITION BY grupo) QUALIFY empresas_no_grupo > 1"""

REFERENCE_SQL: dict[str, str] = {
    "normalize_tax_ids": NORMALIZE_TAX_IDS_SQL,
    "build_case_base": CASE_BASE_SQL,
    "build_company_metrics": COMPANY_METRICS_SQL,
    "current_credit_balance": CREDIT_BALANCE_SQL,
    "build_indication_summary": INDICATION_SUMMARY_SQL,
    "build_company_scores": COMPANY_SCORES_SQL,
    "build_monthly_summary": MONTHLY_SUMMARY_SQL,
    "build_auditor_summary": AUDITOR_SUMMARY_SQL,
    "recalibrate_score_tiers": RECALIBRATED_TIERS_SQL,
    "assign_alerts": ALERTS_SQL,
    "company_current_status": COMPANY_CURRENT_STATUS_SQL,
    "refresh_cancelled_flag": REFRESHED_CANCELLED_FLAG_SQL,
    "build_executive_summary": EXECUTIVE_SUMMARY_SQL,
    "indication_features": INDICATION_FEATURES_SQL,
    "simplified_return_features": SIMPLIFIED_RETURN_FEATURES_SQL,
    "normal_return_features": NORMAL_RETURN_FEATURES_SQL,
    "payment_features": PAYMENT_FEATURES_SQL,
    "card_features": CARD_FEATURES_SQL,
    "issued_invoice_features": ISSUED_INVOICE_FEATURES_SQL,
    "invoice_features_incremental": ISSUED_INVOICE_FEATURES_SQL,
    "received_invoice_features": RECEIVED_INVOICE_FEATURES_SQL,
    "ownership_features": OWNERSHIP_FEATURES_SQL,
    "employment_features": EMPLOYMENT_FEATURES_SQL,
    "bank_account_features": BANK_ACCOUNT_FEATURES_SQL,
    "registry_features": REGISTRY_FEATURES_SQL,
    "scoring_cohort": SCORING_COHORT_SQL,
    "derived_age_features": DERIVED_AGE_FEATURES_SQL,
    "derived_revenue_features": DERIVED_REVENUE_FEATURES_SQL,
    "general_statistics": GENERAL_STATISTICS_SQL,
    "by_risk_tier": BY_RISK_TIER_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "annual_trend": ANNUAL_TREND_SQL,
    "temporal_overview": TEMPORAL_OVERVIEW_SQL,
    "auditor_performance": AUDITOR_PERFORMANCE_SQL,
    "auditor_ranking": AUDITOR_RANKING_SQL,
    "automatic_vs_manual": AUTOMATIC_VS_MANUAL_SQL,
    "reason_breakdown": REASON_BREAKDOWN_SQL,
    "reason_cases": REASON_CASES_SQL,
    "by_municipality": BY_MUNICIPALITY_SQL,
    "by_regional_office": BY_REGIONAL_OFFICE_SQL,
    "by_activity": BY_ACTIVITY_SQL,
    "by_taxpayer_type": BY_TAXPAYER_TYPE_SQL,
    "by_indication_tier": BY_INDICATION_TIER_SQL,
    "top_indications": TOP_INDICATIONS_SQL,
    "risk_credit_matrix": RISK_CREDIT_MATRIX_SQL,
    "by_recurrence": BY_RECURRENCE_SQL,
    "active_risk_distribution": ACTIVE_RISK_DISTRIBUTION_SQL,
    "component_distribution": COMPONENT_DISTRIBUTION_SQL,
    "tier_distribution": TIER_DISTRIBUTION_SQL,
    "tier_migration": TIER_MIGRATION_SQL,
    "alert_indicator_counts": ALERT_INDICATOR_COUNTS_SQL,
    "alert_distribution": ALERT_DISTRIBUTION_SQL,
    "top_by_alert": TOP_BY_ALERT_SQL,
    "recalibration_summary": RECALIBRATION_SUMMARY_SQL,
    "priority_list": PRIORITY_LIST_SQL,
    "alert_queue": ALERT_QUEUE_SQL,
    "company_ranking": COMPANY_RANKING_SQL,
    "auditor_cases": AUDITOR_CASES_SQL,
    "auditor_case_summary": AUDITOR_CASE_SUMMARY_SQL,
    "auditor_priorities": AUDITOR_PRIORITIES_SQL,
    "indication_type_breakdown": INDICATION_TYPE_BREAKDOWN_SQL,
    "derived_payment_card_features": DERIVED_PAYMENT_CARD_FEATURES_SQL,
    "training_cohort": TRAINING_COHORT_SQL,
    "ingest_validated_sources": INGEST_COUNTS_SQL,
    "successor_companies": SUCCESSOR_COMPANIES_SQL,
    "monthly_revenue_crosscheck": MONTHLY_REVENUE_CROSSCHECK_SQL,
    "company_indication_categories": INDICATION_CATEGORIES_SQL,
    "filing_gaps": FILING_GAPS_SQL,
    "purchases_from_cancelled": PURCHASES_FROM_CANCELLED_SQL,
    "circular_trade": CIRCULAR_TRADE_SQL,
    "control_groups": CONTROL_GROUPS_SQL,
}
