"""Distribution helpers: percentiles, histograms and metric/value tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def discrete_percentile(col: str, p: float) -> Column:
    """Least value v with at least p of the rows at or below v (an aggregate).

    The aggregation buffer holds one count per distinct value, so use it on
    values of bounded cardinality (scores kept at two decimals, codes...).
    """
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")


def interpolated_percentiles_by_rank(
    ranked: DataFrame, value: str, rank_desc: str, ps: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` from a dense 1..N descending rank.

    The percentile p sits at ascending position h = (N-1)p (0-based), between
    the rows ranked N-floor(h) and N-ceil(h) in descending order. Only those
    rows are read, so the values are exact without gathering the column.
    Returns one (metrica, valor) row per percentile.
    """
    n = ranked.agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for p, name in zip(ps, names):
        h = (F.col("n") - 1) * F.lit(p)
        wanted.append(F.struct(
            F.lit(name).alias("metrica"), F.lit(p).alias("p"),
            (F.col("n") - F.floor(h)).cast("long").alias("r_lo"),
            (F.col("n") - F.ceil(h)).cast("long").alias("r_hi"),
            (h - F.floor(h)).alias("frac"),
        ))
    targets = n.where(F.col("n") > 0).select(F.explode(F.array(*wanted)).alias("t")).select("t.*")
    vals = ranked.select(F.col(rank_desc).alias("_r"), F.col(value).cast("double").alias("_v"))
    lo = vals.withColumnRenamed("_r", "r_lo").withColumnRenamed("_v", "v_lo")
    hi = vals.withColumnRenamed("_r", "r_hi").withColumnRenamed("_v", "v_hi")
    joined = F.broadcast(targets).join(lo, "r_lo").join(hi, "r_hi")
    return joined.select(
        "metrica", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("valor")
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int, lo: float, hi: float) -> DataFrame:
    """Counts in ``bins`` equal bins over [lo, hi]; every bin present, the top edge in the last bin."""
    width = (hi - lo) / bins
    spark = df.sparkSession
    # Decimal arithmetic on the shortest decimal form of the value, so 0.06 falls in [0.06, 0.08).
    dec = "decimal(38,18)"
    scaled = (F.col(value).cast(dec) - F.lit(repr(lo)).cast(dec)) * F.lit(bins) / F.lit(repr(hi - lo)).cast(dec)
    b = F.least(F.floor(scaled).cast("int") + 1, F.lit(bins))
    counts = df.where(F.col(value).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("qtd_empresas"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        F.round(F.lit(lo) + (F.col("id") - 1) * F.lit(width), 10).alias("limite_inferior"),
        F.round(F.lit(lo) + F.col("id") * F.lit(width), 10).alias("limite_superior"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "limite_inferior", "limite_superior", F.coalesce("qtd_empresas", F.lit(0)).cast("long").alias("qtd_empresas")
    )


def metric_rows(one_row: DataFrame, metrics: Sequence[str], name_col: str = "metrica", value_col: str = "valor") -> DataFrame:
    """Turn the columns of a one-row aggregate into (metric, value) rows."""
    return one_row.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias(name_col), F.col(m).cast("double").alias(value_col)) for m in metrics
        ])).alias("_kv")
    ).select("_kv.*")
