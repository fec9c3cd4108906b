"""Small relational helpers used by reports and by callers building their own views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.functions import finite_or_zero, pct
from taxrisk.operators.ranking import global_rank
from taxrisk.operators.split import seeded_hash


def select_existing(df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the requested columns that exist, in the requested order, optionally renamed."""
    present = [c for c in columns if c in df.columns]
    out = df.select(*present)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add the absent columns with a default value, so readers of older tables see every column."""
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decimal or text to double; unparsable, NULL, NaN or infinite values become 0."""
    cols = {c: finite_or_zero(F.col(c).cast("string").try_cast("double")) for c in columns if c in df.columns}
    return df.withColumns(cols)


def split_by_status(df: DataFrame, flag_col: str = "flag_atualmente_cancelada") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(active rows, cancelled rows, one-row counts of each) by the current-cancellation flag."""
    counts = df.agg(F.count_if(F.col(flag_col) == 0).alias("ativas"), F.count_if(F.col(flag_col) == 1).alias("canceladas"))
    return df.where(F.col(flag_col) == 0), df.where(F.col(flag_col) == 1), counts


def lookup(df: DataFrame, column: str, value: str, digits_only: bool = False) -> DataFrame:
    """Rows whose column equals the value, optionally comparing digits only on both sides."""
    if digits_only:
        left = F.regexp_replace(F.col(column), r"[^0-9]", "")
        return df.where(left == F.regexp_replace(F.lit(value), r"[^0-9]", ""))
    return df.where(F.col(column) == F.lit(value))


def explode_list(df: DataFrame, column: str, separator: str = " | ") -> DataFrame:
    """One row per item of a delimited text list, with its position (pos) and value (item)."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in separator)
    return df.select("*", F.posexplode(F.split(F.col(column), pattern)).alias("pos", "item"))


def value_counts(df: DataFrame, column: str, top: int | None = None) -> DataFrame:
    """Frequency and percentage of each value (NULL included), most frequent first."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("qtd"))
    total = counts.agg(F.sum("qtd").alias("t"))
    out = counts.withColumn("percentual", pct(F.col("qtd"), total.select("t").scalar()))
    out = out.orderBy(F.col("qtd").desc(), F.col(column).asc_nulls_last())
    return out.limit(top) if top else out


def describe(df: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = (0.25, 0.5, 0.75),
             accuracy: int = 10000) -> DataFrame:
    """Per column: count of positives, mean, max and quantiles, as one row per column.

    Quantiles come from a mergeable sketch (relative rank error 1/accuracy), so
    the gathered state stays bounded on any number of rows.
    """
    aggs = []
    for c in columns:
        aggs += [F.count_if(F.col(c) > 0).alias(f"{c}__pos"), F.avg(c).alias(f"{c}__mean"), F.max(c).alias(f"{c}__max")]
        aggs += [F.percentile_approx(F.col(c), q, accuracy).alias(f"{c}__q{int(q * 100)}") for q in quantiles]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("coluna"), F.col(f"{c}__pos").cast("long").alias("positivos"),
                     F.col(f"{c}__mean").cast("double").alias("media"), F.col(f"{c}__max").cast("double").alias("maximo"),
                     *[F.col(f"{c}__q{int(q * 100)}").cast("double").alias(f"q{int(q * 100)}") for q in quantiles])
            for c in columns]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def crosstab(df: DataFrame, row: str, column: str, values: Sequence[str]) -> DataFrame:
    """Two-way counts in wide form: one row per ``row`` value, one column per listed ``column`` value."""
    return df.groupBy(row).pivot(column, list(values)).count().fillna(0, subset=list(values))


def seeded_cap(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """At most n rows, those with the lowest seeded hashes of their keys (a reproducible sample, not a prefix).

    Hashes are spread evenly, so a bound on them leaves little more than n rows to be ranked.
    """
    total, hashed = df.count(), seeded_hash(key, seed)
    if total <= n:
        return df
    near, share = df, (n + 10 * n**0.5) / total
    while share < 1:
        near = df.where(hashed < f"{int(share * 16**8):08x}")
        if near.count() >= n:
            break
        near, share = df, share * 2
    return global_rank(near, [hashed.asc(), F.col(key).asc()], "_cap_pos").where(F.col("_cap_pos") <= n).drop("_cap_pos")


def overlay(df: DataFrame, other: DataFrame, key: str, columns: Sequence[str], default: object = 0) -> DataFrame:
    """Replace ``columns`` of df by those of ``other`` matched on key; unmatched rows get the default."""
    base = df.drop(*[c for c in columns if c in df.columns])
    return base.join(other.select(key, *columns), key, "left").fillna(default, subset=list(columns))

