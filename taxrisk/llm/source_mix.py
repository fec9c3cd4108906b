"""Mixing sources to target weights by weighted fair queueing.

Each source sends its documents in a shuffled order, again and again up to a number of passes, in packets of
words. A packet's virtual finish time is the number of words its source has sent by then, divided by the
source's target. All packets of all sources are sorted by that time, and the mix ends when it holds its budget
of words. So every source ends within about a packet of its target, however long its documents are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.llm.steps import Steps, running_total
from taxrisk.llm.text import word_count


def source_targets(sources: DataFrame, passes: int) -> DataFrame:
    """Add ``target`` to ``sources`` (weight, source_size): shares of all words by weight.

    No target exceeds ``passes`` times the size of its source; what is cut off goes to the other sources by
    weight until none is above its limit. Each round looks only at sums over the sources.
    """
    limit = F.col("source_size") * float(passes)
    share = None
    while True:
        open_ = F.lit(True) if share is None else F.col("weight") * share < limit
        total, weights, closed = sources.agg(
            F.sum("source_size"), F.sum(F.when(open_, F.col("weight"))), F.sum(F.when(~open_, limit))
        ).first()
        if not weights:
            return sources.withColumn("target", limit)
        new = (total - (closed or 0)) / weights
        if share is not None and new <= share * (1 + 1e-12):
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(share), limit))
        share = new


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), passes: int = 3, packet: int = 128) -> DataFrame:
    """How many words a mix as large as the corpus takes from each document of ``docs`` (doc_id, text, source).

    Sources sorted by code point, null last, get ``weights`` in turn. A document's size is its number of
    words; empty and null texts have size 0 and are never taken. A document is taken at most ``passes`` times;
    the last time, the mix may end within it, after a ``packet`` of words. The order within a source depends on doc_id alone, so reruns agree; rows that repeat a
    doc_id share one result. An empty table gives an empty result.
    """
    steps = Steps(docs.sparkSession, "source-mix")
    sizes = steps.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).dropDuplicates(["doc_id"]), "sizes")
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row a source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(order) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    sources = steps.save(source_targets(sources.withColumn("weight", weight), passes), "sources")
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sources.withColumn("start", F.coalesce(F.sum("source_size").over(earlier), F.lit(0)))
    queue = sizes.join(starts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    queue = queue.select("doc_id", "size", "source_size", "target", "number", "start")
    sent = running_total(steps, queue, [F.col("number"), F.xxhash64("doc_id"), F.col("doc_id")], "size", "sent")
    sent = steps.save(sent.withColumn("sent", F.col("sent") - F.col("start")), "sent")

    packets = sent.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    packets = packets.withColumn("first", F.explode(F.expr(f"sequence(0L, size - 1, {packet}L)")))
    packets = packets.withColumn("words", F.least(F.lit(packet), F.col("size") - F.col("first")))
    finish = F.col("copy") * F.col("source_size") + F.col("sent") - F.col("size") + F.col("first") + F.col("words")
    packets = packets.select("doc_id", "copy", "first", "words", (finish / F.col("target")).alias("finish"))
    order = [F.col("finish"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("copy"), F.col("first")]
    mixed = running_total(steps, packets, order, "words", "total")
    budget = sent.agg(F.sum("size").alias("budget"))
    taken = mixed.join(F.broadcast(budget), F.col("total") <= F.col("budget")).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (
        sent.join(taken.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``taken_words`` (repeats counted) beside their columns.

    A column of that name is replaced. Rows are told apart by doc_id and text; equal ones share one result.
    """
    rows = docs.drop("taken_words").withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    taken = mix_sources(rows.select(F.col("_row").alias("doc_id"), "text", "source")).where("taken > 0")
    return rows.join(taken.select(F.col("doc_id").alias("_row"), F.col("taken").alias("taken_words")), "_row").drop("_row")
