"""Declared revenue against invoiced sales and card receipts, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.functions import normalize_tax_id

_MONEY = "decimal(18,2)"


def _months(rows: DataFrame, key: F.Column, period: F.Column, cfg: RiskConfig, **columns: F.Column) -> DataFrame:
    """Keyed rows of the calendar months from the feature start to the reference date."""
    inside = period.between(cfg.feature_since, cfg.period_end) & (period % 100).between(1, 12)
    rows = rows.where(inside).select(key.alias("cnpj"), period.cast("int").alias("periodo"), *(c.alias(n) for n, c in columns.items()))
    return rows.where(F.col("cnpj").isNotNull())


def _standing(returns: DataFrame, amount: str, delivered: str, cfg: RiskConfig) -> DataFrame:
    """The amount of each month's standing return: the one delivered last, ties by the larger declaration id."""
    order = F.struct(F.col(delivered), F.col("id_declaracao"), F.coalesce(F.col(amount), F.lit(0)).cast(_MONEY).alias("valor"))
    rows = _months(returns, normalize_tax_id("nu_cnpj"), F.col("nu_per_ref"), cfg, retorno=order)
    return rows.groupBy("cnpj", "periodo").agg(F.max("retorno").alias("r")).select("cnpj", "periodo", F.col("r.valor").alias("declarada"))


def monthly_revenue_crosscheck(
    normal_returns: DataFrame, simplified_returns: DataFrame, invoices: DataFrame, card_totals: DataFrame, cfg: RiskConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per company and month with a return, an outgoing invoice or a card row, and how the three agree.

    A month is SUBDECLARADA when invoices or cards exceed what was declared, and SEM_DECLARACAO when nothing was.
    Each feed is first brought to one row per company and month by its own rule for repeated rows: returns to the
    standing one, invoices to one per access key, card rows to their sum. The small results are then added up in
    one grouping. A very large issuer is spread over many tasks, as its invoices are first grouped by access key.
    """
    nfe = "procnfe.nfe.infnfe"
    issued = invoices.where(F.col(f"{nfe}.ide.tpnf") == 1)
    month = F.col("ano_emissao") * 100 + F.col("mes_emissao")
    issued = _months(issued, normalize_tax_id(f"{nfe}.emit.cnpj"), month, cfg, chave=F.col("chave"), valor=F.col(f"{nfe}.total.icmstot.vnf"))
    issued = issued.groupBy("chave", "cnpj", "periodo").agg(F.max("valor").alias("valor"))
    issued = issued.groupBy("cnpj", "periodo").agg(F.coalesce(F.sum("valor"), F.lit(0)).cast(_MONEY).alias("nfe"))

    # Institutions report the id of a company as 14 characters, other ids are persons.
    holder = F.regexp_replace("ato_nu_cnpjmf", r"^\s+|\s+$", "")
    received = sum((F.coalesce(F.col(f"ato_vl_{kind}"), F.lit(0)) for kind in ("credito", "debito", "pix")), F.lit(0))
    cards = _months(card_totals, F.when(F.length(holder) == 14, holder), F.col("ato_dt_referencia"), cfg, valor=received)
    cards = cards.groupBy("cnpj", "periodo").agg(F.sum("valor").cast(_MONEY).alias("cartao"))

    feeds = _standing(normal_returns, "vl_faturamento", "dh_entrega", cfg)
    feeds = feeds.unionByName(_standing(simplified_returns, "vl_rec_bruta_estab", "dh_transmissao", cfg))
    feeds = feeds.unionByName(issued, allowMissingColumns=True).unionByName(cards, allowMissingColumns=True)
    total = lambda name: F.sum(name).cast(_MONEY)
    months = feeds.groupBy("cnpj", "periodo").agg(
        total("declarada").alias("receita_declarada"),
        F.coalesce(total("nfe"), F.lit(0)).cast(_MONEY).alias("valor_nfe"),
        F.coalesce(total("cartao"), F.lit(0)).cast(_MONEY).alias("valor_cartao"),
    )
    gap = F.greatest("valor_nfe", "valor_cartao") - F.coalesce("receita_declarada", F.lit(0))
    state = F.when(F.col("diferenca") <= 0, "COERENTE").when(F.col("receita_declarada").isNull(), "SEM_DECLARACAO").otherwise("SUBDECLARADA")
    return months.withColumn("diferenca", gap.cast(_MONEY)).withColumn("situacao", state)
