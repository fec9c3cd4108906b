"""How well the cancellations of a year are foretold from what was known before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.operators.ranking import global_rank
from taxrisk.plans import backtest as B
from taxrisk.plans import model as M
from taxrisk.plans.marts import Marts


def backtest_cancellation_model(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Train on the companies at risk a year earlier, test on those at risk when ``year`` begins.

    The result has the usual measures and captura_10, the part of all cancelled companies among the tenth with the
    highest probability. The test predictions are written beside it. A year with a single class is an error.
    """
    m = Marts.of(spark, root)
    cases = B.all_cases(m.sources.protocols)
    facts = B.dated_facts(m.sources, cases)

    def rows(day: dt.date) -> DataFrame:
        found = B.features_before(B.at_risk(m.sources.registry, cases, day), facts, day)
        # A fixed place for every company: the forest draws its samples by place, so equal rows give equal trees.
        placed = found.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "cnpj").sortWithinPartitions("cnpj")
        found = m.extra(f"backtest_{day.year}", lambda: placed)
        M.check_trainable(found, "label")
        return found

    train, test = rows(dt.date(year - 1, 1, 1)), rows(dt.date(year, 1, 1))
    cancelled, others = train.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    # Whole numbers as weights keep the sums in the trees exact, whatever the order in which tasks finish.
    weighted = train.withColumn("peso", F.when(F.col("label") == 1, float(max(1, round(others / cancelled)))).otherwise(1.0))
    model = B.forest(B.feature_names(facts), m.cfg.seed).fit(weighted)
    scored = M.probability_of_one(model.transform(test)).select("cnpj", F.col("label").cast("double").alias("label"), "probability_1")
    scored = m.extra("backtest_predictions", lambda: scored)

    ranked = global_rank(scored, [F.desc("probability_1"), F.col("cnpj")], "posicao")
    tenth = scored.select(F.ceil(F.count(F.lit(1)) / 10)).scalar()
    in_tenth = F.sum(F.when(F.col("posicao") <= tenth, F.col("label")).otherwise(0.0))
    captured = ranked.agg((in_tenth / F.sum("label")).alias("valor"))
    captured = captured.select(F.lit("captura_10").alias("metrica"), F.lit("all").alias("classe"), "valor")
    measures = M.evaluation_rows(scored, M.roc_auc(scored))
    return measures.where(F.col("classe").isin("0", "1") | F.col("metrica").isin("tn", "fp", "fn", "tp", "roc_auc")).unionByName(captured)
