"""How far the companies being scored have moved away from those a model learned from."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.operators.materialize import Workspace

_LEAST_SHARE = 0.0001  # share given to a class without companies, so that its logarithm exists
_RANGES = 64  # ranges of values for each factor of e


def feature_drift(companies: DataFrame, features: Sequence[str]) -> DataFrame:
    """Population stability index and means of each feature; ``companies`` are marked by flags treino and atual (0/1).

    The classes of a feature end at its deciles among the training companies. Companies are first counted per feature
    and value. The counts are then added up in the order of the values, inside ranges of similar size and over the
    totals of the ranges before, so that no task has to sort all values of a feature.
    """
    value = lambda name: F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)) + F.lit(0.0)
    pairs = F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), value(name).alias("valor")) for name in features)))
    rows = companies.select("treino", "atual", pairs.alias("f")).select("treino", "atual", "f.*")
    counts = rows.groupBy("feature", "valor").agg(F.sum("treino").alias("treino"), F.sum("atual").alias("atual"))
    counts = counts.withColumn("faixa", F.floor(F.signum("valor") * F.log1p(F.abs("valor")) * _RANGES))
    # Read twice below, so they are written once instead of counted twice.
    counts = Workspace(companies.sparkSession).write(counts, f"drift/{uuid.uuid4().hex}")

    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("feature", "faixa").agg(F.sum("treino").alias("n"))
    ranges = ranges.select(
        "feature", "faixa", F.coalesce(F.sum("n").over(earlier("feature").orderBy("faixa")), F.lit(0)).alias("antes"),
        F.sum("n").over(Window.partitionBy("feature")).alias("total"),
    )
    inside = F.coalesce(F.sum("treino").over(earlier("feature", "faixa").orderBy("valor")), F.lit(0))
    placed = counts.withColumn("abaixo", inside).join(ranges, ["feature", "faixa"])
    # The number of deciles that lie below a value tells its class.
    decile = F.least(F.expr("(abaixo + antes) * 10 div nullif(total, 0)"), F.lit(9))
    weighted = lambda side: F.sum(F.col("valor") * F.col(side)).alias(f"soma_{side}")
    classes = placed.groupBy("feature", decile.alias("classe")).agg(
        F.sum("treino").alias("treino"), F.sum("atual").alias("atual"), weighted("treino"), weighted("atual")
    )
    whole = Window.partitionBy("feature")  # ten classes at most
    share = lambda side: F.greatest(F.try_divide(F.col(side), F.sum(side).over(whole)), F.lit(_LEAST_SHARE))
    classes = classes.withColumn("p", share("treino")).withColumn("q", share("atual"))
    mean = lambda side: F.try_divide(F.sum(f"soma_{side}"), F.sum(side))
    return classes.groupBy("feature").agg(
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"),
        mean("treino").alias("media_treino"), mean("atual").alias("media_atual"),
    )
