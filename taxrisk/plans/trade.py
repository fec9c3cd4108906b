"""Sales between companies: purchases from cancelled suppliers, and goods that go round in circles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.functions import normalize_tax_id

_MONEY = "decimal(18,2)"
_SHARES = 16  # parts into which the invoices of every issuer are dealt by their buyer


def company_sales(invoices: DataFrame) -> DataFrame:
    """Outgoing invoices from one company to another. Invoices that arrived twice are still in it twice."""
    nfe = "procnfe.nfe.infnfe"
    rows = invoices.where(F.col(f"{nfe}.ide.tpnf") == 1).select(
        "chave", F.col("ano_emissao").alias("ano"), F.to_date(f"{nfe}.ide.dhemi").alias("dia"),
        normalize_tax_id(f"{nfe}.emit.cnpj").alias("vendedor"), normalize_tax_id(f"{nfe}.dest.cnpj").alias("comprador"),
        F.col(f"{nfe}.total.icmstot.vnf").alias("vnf"), F.col(f"{nfe}.total.icmstot.vicms").alias("vicms"),
    )
    return rows.where("vendedor <> comprador")


def cancelled_periods(protocols: DataFrame) -> DataFrame:
    """The days (de, up to but not ate) on which each company was cancelled, overlapping cases joined into one period.

    A case without a date of reactivation has no end, unless it is marked as reactivated: then it is left out.
    """
    never = F.lit("9999-12-31").cast("date")
    end = F.coalesce("data_reativacao", F.when(F.col("flag_reativada") == 0, never))
    cases = protocols.select(normalize_tax_id("cnpj").alias("cnpj"), F.col("data_inicio_protocolo").alias("de"), end.alias("ate"))
    # At most one row a day is left of a company, however many cases it has.
    days = cases.where("cnpj IS NOT NULL AND de < ate").groupBy("cnpj", "de").agg(F.max("ate").alias("ate"))
    by_day = Window.partitionBy("cnpj").orderBy("de")
    reached = F.max("ate").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("novo", F.when(F.col("de") <= reached, 0).otherwise(1)).withColumn("n", F.sum("novo").over(by_day))
    return days.groupBy("cnpj", "n").agg(F.min("de").alias("de"), F.max("ate").alias("ate")).drop("n")


def purchases_from_cancelled(invoices: DataFrame, protocols: DataFrame) -> DataFrame:
    """Purchases from suppliers that were cancelled on the day of the invoice, per buyer and supplier.

    The invoices meet the cancelled periods first, so only those found are shuffled to be told apart. The periods
    are repeated for each share of an issuer's buyers, which keeps a very large issuer from landing in one task.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1)))
    periods = cancelled_periods(protocols).withColumnRenamed("cnpj", "vendedor").withColumn("parte", shares)
    sales = company_sales(invoices).withColumn("parte", F.pmod(F.hash("comprador"), F.lit(_SHARES)))
    found = sales.join(periods, ["vendedor", "parte"]).where("dia >= de AND dia < ate")
    found = found.select("chave", "comprador", "vendedor", "dia", "vnf", "vicms").distinct()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(_MONEY)
    return found.groupBy(F.col("comprador").alias("cnpj_comprador"), F.col("vendedor").alias("cnpj_fornecedor")).agg(
        F.count(F.lit(1)).alias("qtd_nfes"), total("vnf").alias("valor_total"), total("vicms").alias("icms_total"),
        F.min("dia").alias("primeira_emissao"), F.max("dia").alias("ultima_emissao"),
    )


def yearly_sales(invoices: DataFrame) -> DataFrame:
    """What each company sold to each other one in a year (ano, vendedor, comprador, valor), every invoice once."""
    sales = company_sales(invoices).where("vnf > 0").select("chave", "ano", "vendedor", "comprador", "vnf").distinct()
    return sales.groupBy("ano", "vendedor", "comprador").agg(F.sum("vnf").cast(_MONEY).alias("valor"))


def circular_trade(sales: DataFrame) -> DataFrame:
    """Circles of three companies that sold to one another within a year, from ``yearly_sales``.

    A circle is looked for only from its company with the fewest partners, towards companies with more. So the number
    of paths stays small even where a company trades with everybody. Companies that only sell or only buy are in no
    circle and drop out first.
    """
    sides = F.explode(F.array(
        F.struct(F.col("vendedor").alias("cnpj"), F.lit(1).alias("vende"), F.lit(0).alias("compra")),
        F.struct(F.col("comprador").alias("cnpj"), F.lit(0).alias("vende"), F.lit(1).alias("compra")),
    ))
    partners = sales.select("ano", sides.alias("s")).select("ano", "s.*").groupBy("ano", "cnpj").agg(F.sum("vende").alias("v"), F.sum("compra").alias("c"))
    place = partners.where("v > 0 AND c > 0").select("ano", "cnpj", F.struct((F.col("v") + F.col("c")).alias("n"), "cnpj").alias("lugar"))
    for side in ("vendedor", "comprador"):
        sales = sales.join(place.select("ano", F.col("cnpj").alias(side), F.col("lugar").alias(f"lugar_{side}")), ["ano", side])

    out = sales.where("lugar_vendedor < lugar_comprador").select("ano", F.col("vendedor").alias("x"), F.col("comprador").alias("y"), F.col("valor").alias("xy"))
    back = sales.where("lugar_vendedor > lugar_comprador").select("ano", F.col("comprador").alias("x"), F.col("vendedor").alias("z"), F.col("valor").alias("zx"))
    between = sales.select("ano", F.col("vendedor").alias("y"), F.col("comprador").alias("z"), F.col("valor").alias("yz"))
    circles = out.join(back, ["ano", "x"]).where("y <> z").join(between, ["ano", "y", "z"])

    def starting(a: str, b: str, c: str) -> F.Column:
        names = {"cnpj_a": a, "cnpj_b": b, "cnpj_c": c, "valor_ab": a + b, "valor_bc": b + c, "valor_ca": c + a}
        return F.struct(*(F.col(column).alias(name) for name, column in names.items()))

    # Of the three ways to write a circle, the one that starts with the smallest key.
    circles = circles.select("ano", F.array_min(F.array(starting("x", "y", "z"), starting("y", "z", "x"), starting("z", "x", "y"))).alias("c"))
    return circles.select("ano", "c.*", F.least("c.valor_ab", "c.valor_bc", "c.valor_ca").alias("valor_circular"))
