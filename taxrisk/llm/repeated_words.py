"""Removal of long word passages that an earlier document has, by compacting a de Bruijn graph.

The edges of the graph are windows of consecutive words, each running from its first words to its last ones. An
edge that is always followed by one edge, which always follows it, forms a path with it. Paths are found where
each edge occurs first, as edges side by side there, so no chain has to be walked. Only the first edge of each
path is then looked up in the other documents: the rest of the path follows it everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.llm.hashing import hash_runs, hash_words, mix
from taxrisk.llm.repeats import contains, covered, in_seeds, later_copies, seeded_windows, texts_of, with_repeated_seeds
from taxrisk.llm.steps import Steps


def _edges(length: int, seed: int):
    """The windows of each document that may be repeated, with the word after them.

    That word tells which edge comes next. It is 0 where the next edge is not among the windows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hash_words(texts_of(batch))
            repeated, open_ = in_seeds(batch), np.zeros(len(words) + 1, np.int64)
            for firsts, lasts, _, hashes in seeded_windows(words, bounds, length, seed):
                hit = contains(repeated, hashes)
                open_[firsts[hit]] += 1
                open_[lasts[hit] + 1] -= 1
            places = np.flatnonzero(np.cumsum(open_)[:-1])
            edges, checks = hash_runs(words, length)[places], hash_runs(mix(words), length)[places]
            owners = np.searchsorted(bounds, places, "right") - 1
            joined = (np.diff(places) == 1) & (owners[1:] == owners[:-1])
            after = np.zeros_like(edges)
            after[:-1][joined] = words[places[1:][joined] + length - 1]
            yield pa.record_batch(
                [edges.view(np.int64), after.view(np.int64), (checks >> np.uint64(33)).astype(np.int32), batch["doc_id"].to_numpy()[owners], (places - bounds[owners]).astype(np.int32)],
                ["edge", "after", "check", "doc_id", "place"],
            )

    return run


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(texts_of(batch), batch["spans"].to_pylist()):
                words, gone = text.split(), 0
                if spans and len(words) >= length:
                    starts = np.array([s["place"] for s in spans])
                    drop = covered(starts, starts + np.array([s["edges"] for s in spans]) + length - 1, len(words))
                    gone = int(drop.sum())
                    words_left = [w for w, d in zip(words, drop.tolist()) if not d]
                else:
                    words_left = words
                rows.append((len(words), gone, b" ".join(words_left).decode()))
            count, gone, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(count, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for each row of ``docs`` (doc_id, text).

    Words are runs of characters other than ASCII white space. A word goes when a window of ``length`` words
    around it also starts in a document with a smaller doc_id; all windows are judged on the texts as given. The
    words that stay are joined by one space. Null texts count as empty. Rows that repeat a doc_id are one
    document for this purpose, and a row with a null doc_id keeps all its words and removes none elsewhere.
    """
    steps, seed = Steps(docs.sparkSession, "repeated-words"), max(1, length * 2 // 3)
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id IS NOT NULL")
    copies = later_copies(steps, named)
    candidates = with_repeated_seeds(steps, named, copies, hash_words, length, seed)
    schema = "edge bigint, after bigint, check int, doc_id bigint, place int"
    edges = steps.save(candidates.mapInArrow(_edges(length, seed), schema), "edges")

    graph = edges.groupBy("edge", "check").agg(
        F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last_doc"),
        F.count(F.lit(1)).alias("n"),
        ((F.min("after") == F.max("after")) & (F.min("after") != 0)).alias("one_after"),
    ).where("source.doc_id < last_doc")
    graph = steps.save(graph, "graph")
    # An edge follows only the one behind it if that one is always followed by it and occurs just as often.
    along = Window.partitionBy("source.doc_id").orderBy("source.place")
    graph = graph.withColumn("behind", F.lag(F.struct("one_after", "n", "source.place")).over(along))
    goes_on = F.col("behind.one_after") & (F.col("behind.n") == F.col("n")) & (F.col("behind.place") + 1 == F.col("source.place"))
    graph = graph.withColumn("path", F.sum(F.when(goes_on, 0).otherwise(1)).over(along))
    first = F.struct("source.place", "edge", "check")
    paths = graph.groupBy("source.doc_id", "path").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("edges"))
    paths = steps.save(paths.select("first.edge", "first.check", F.col("doc_id").alias("source_id"), "edges"), "paths")

    found = edges.select("edge", "check", "doc_id", "place").join(paths, ["edge", "check"]).where("source_id < doc_id")
    found = found.select("doc_id", F.struct(F.col("place").cast("long").alias("place"), "edges").alias("span"))
    whole = copies.select("doc_id", F.struct(F.lit(0).cast("long").alias("place"), F.lit(1 << 40).alias("edges")).alias("span"))
    spans = steps.save(found.union(whole).groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "spans")
    steps.drop("edges", "graph", "repeated-seeds")
    return texts.join(spans, "doc_id", "left").mapInArrow(_without(length), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
