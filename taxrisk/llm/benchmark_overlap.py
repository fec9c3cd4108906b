"""Benchmark passages in training documents, found by spaced seeds and checked word by word.

A seed is a fixed mask over consecutive words that ignores some of them, so a passage is still found when
words in it were replaced. Seeds of the benchmark and of the documents are joined by hash; every hit fixes how
an item lies over a document, and the words of both are then compared at that position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.steps import Steps, numbered
from taxrisk.llm.text import WORD, lower_ascii

#: Masks by the number of words of an item, from and to: the word positions that each mask looks at.
#: From 12 words on, whichever 3 words of a passage of 15, or 4 words of one of 20, are replaced, at least one mask
#: still matches somewhere in it. Shorter items may have one word replaced in 5, so each of their masks skips another
#: word of 5. Under 5 words nothing may be replaced, and the mask is the whole item.
MASKS = (
    (12, None, ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5))),
    (5, 11, ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))),
    (4, 4, ((0, 1, 2, 3),)),
    (3, 3, ((0, 1, 2),)),
    (2, 2, ((0, 1),)),
    (1, 1, ((0,),)),
)
Masks = Sequence[tuple[int, int | None, Sequence[Sequence[int]]]]
_BROADCAST_SEEDS = 1_000_000  # at most about 50 MB on each executor


def _words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(text), F.lit(f"({WORD})"), 1)


def _seeds(table: DataFrame, masks: Sequence[Sequence[int]]) -> DataFrame:
    """``table`` (key, words) to one row for each position and mask: key, place, seed."""
    span = max(m[-1] for m in masks) + 1
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    rows = table.select("key", hashes.alias("h"))
    # The same array shifted by 0, 1, 2, ... words, side by side: a row has the words that start at its place.
    shifted = [F.slice("h", i + 1, F.greatest(F.size("h"), F.lit(1))).alias(f"w{i}") for i in range(span)]
    rows = rows.select("key", F.posexplode(F.arrays_zip(*shifted)).alias("place", "w"))
    found = []
    for mask in masks:
        seed = F.xxhash64(F.lit(sum(1 << i for i in mask)), *[F.col(f"w.w{i}") for i in mask])
        found.append(F.when(F.col(f"w.w{mask[-1]}").isNotNull(), seed))
    return rows.select("key", "place", F.explode(F.array(*found)).alias("seed")).where("seed IS NOT NULL")


def _item_seeds(items: DataFrame, masks: Masks) -> tuple[DataFrame, list[Sequence[int]]]:
    """The seeds of each item by the masks for its length, and all masks in use: documents need no others.

    ``once`` marks items without replaced words, of which one place in a document says all.
    """
    size = F.size("item_words")
    fits = [size >= least if most is None else size.between(least, most) for least, most, _ in masks]
    there = items.agg(*(F.count_if(fit).alias(str(i)) for i, fit in enumerate(fits))).first()
    groups = [i for i, count in enumerate(there) if count] or [0]
    rows = items.select(F.col("item_id").alias("key"), F.col("item_words").alias("words"), "item_words")
    seeds = [_seeds(rows.where(fits[i]), masks[i][2]).withColumn("once", F.lit(masks[i][0] == masks[i][1])) for i in groups]
    return reduce(DataFrame.unionByName, seeds), sorted({mask for i in groups for mask in masks[i][2]})


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, stretch: int = 20, share: float = 0.8, masks: Masks = MASKS
) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    A document contains an item when, laid over it at some position, at least ``share`` of the words agree in
    a stretch of ``stretch`` words of the item, or in the whole item if it is shorter. Case of A-Z is ignored.
    Returns doc_id, item_id, start (first word of the document under the item, 0-based; negative when the
    item begins before it) and matched_words of the best position. Null and empty texts are in no pair; rows with
    a null doc_id or item_id are left out; repeated rows count once.
    """
    steps = Steps(docs.sparkSession, "benchmark-overlap")
    items = benchmark.where("item_id IS NOT NULL").select("item_id", _words(F.col("text")).alias("item_words"))
    items = steps.save(items.dropDuplicates(["item_id"]), "items")
    wanted, used = _item_seeds(items, masks)
    wanted = steps.save(wanted.select(F.col("key").alias("item_id"), F.col("place").alias("item_place"), "seed", "once"), "item-seeds")
    if wanted.count() <= _BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    seeds = _seeds(texts.select(F.col("doc_id").alias("key"), _words(F.col("text")).alias("words")), used)
    hits = seeds.join(wanted, "seed").select(F.col("key").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("start"), "once")
    hits = hits.groupBy("doc_id", "item_id", F.when(~F.col("once"), F.col("start")).alias("at")).agg(F.min("start").alias("start")).drop("at")
    hits = steps.save(hits, "hits").join(items, "item_id")
    hits = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "start", "item_words")).alias("hits"))

    placed = texts.join(hits, "doc_id").select("doc_id", _words(F.col("text")).alias("words"), "hits")
    agreed = F.transform("hits", lambda h: F.struct(h.item_id.alias("item_id"), h.start.alias("start"), _agreement(F.col("words"), h).alias("agree")))
    pairs = placed.select("doc_id", F.explode(agreed).alias("p")).select("doc_id", "p.*")
    length = F.least(F.size("agree"), F.lit(stretch))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("agree") - length + 1), lambda i: _total(F.slice("agree", i, length))))
    pairs = pairs.where(best >= F.ceil(length * F.lit(share)))
    return (
        pairs.select("doc_id", "item_id", "start", _total(F.col("agree")).alias("matched_words"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched_words", (-F.col("start")).alias("back"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.matched_words")
    )


def _total(flags: Column) -> Column:
    return F.aggregate(flags, F.lit(0), lambda total, x: total + x)


def _agreement(words: Column, hit: Column) -> Column:
    """For each word of the item, 1 where the document has the same word under it, else 0."""
    place = lambda i: hit.start + i + 1
    inside = lambda i: (place(i) >= 1) & (place(i) <= F.size(words))
    return F.transform(
        hit.item_words, lambda w, i: F.when(inside(i) & (F.get(words, place(i) - 1) == w), 1).otherwise(0)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, whatever their ids.

    Items of fewer than ``least_words`` words, such as one-word answers, are in many clean texts and drop none.
    """
    rows, items = numbered(docs), benchmark.where(F.size(_words(F.col("text"))) >= least_words)
    found = benchmark_overlaps(rows.select(F.col("_row").alias("doc_id"), "text"), items)
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")
