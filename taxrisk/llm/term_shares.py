"""How far the sources of each language differ in the words they use, priced over hash-consed segment trees.

Each source of a language has a segment tree over the language's terms, with the source's counts as leaves. Equal
subtrees, wherever they stand and whichever source they belong to, are one node. Two trees are walked together from
their roots: at each level, equal pairs of nodes are merged into one pair with the number of its places, so each is
opened and priced once. The terms are dealt out over blocks, and one task builds the trees of one block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.llm.hashing import pieces
from taxrisk.llm.steps import Steps
from taxrisk.operators.ranking import top_n_per_group

_SCALE = 10**9
_ADDED = 5  # to every count, so that no share is 0
_BLOCK_TERMS = 512
_MOST_COUNTERS = 200_000  # in a task's memory before they are sent on
#: Only ASCII letters and characters beyond ASCII make terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source, combined over many documents."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (terms, docs) in counts.items() for term, n in terms.items()]
        lang, source, term, n, docs = zip(*found) if found else ((),) * 5
        names = pa.array(term, pa.binary()).cast(pa.string())
        return pa.record_batch(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), names, pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
            ["lang", "source", "term", "n", "docs"],
        )

    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            terms, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            seen = set()
            for piece in pieces(text.translate(_LETTERS)):
                words = piece.split()
                terms.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(terms) for terms, _ in counts.values()) > _MOST_COUNTERS:
            yield rows()
            counts.clear()
    yield rows()


def shared_tree(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Segment trees over the rows of ``counts``, whose width is a power of two.

    Returns the root of each row, for each level from the top the left and right child of every node, and the
    count of every leaf. Equal subtrees of one height are one node.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes, levels, size = nodes.reshape(counts.shape), [], len(leaves)
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // size, pairs % size))
        nodes, size = above.reshape(len(nodes), -1), len(pairs)
    return nodes[:, 0], levels[::-1], leaves


def tree_differences(prices: np.ndarray, roots: np.ndarray, levels: list, first: int) -> np.ndarray:
    """Sum of absolute price differences between tree ``first`` and each later one.

    ``prices`` has a row for each tree and a column for each leaf. All walks go down together.
    """
    others = np.arange(first + 1, len(roots))
    tree, a, b, places = others, np.full(len(others), roots[first]), roots[others], np.ones(len(others), np.int64)
    for left, right in levels:
        tree, a, b = np.tile(tree, 2), np.concatenate((left[a], right[a])), np.concatenate((left[b], right[b]))
        size = int(np.maximum(a, b).max(initial=0)) + 1
        pairs, which = np.unique((tree * size + a) * size + b, return_inverse=True)
        places = np.bincount(which, np.tile(places, 2)).astype(np.int64)
        tree, a, b = pairs // size // size, pairs // size % size, pairs % size
    totals = np.zeros(len(roots), np.int64)
    np.add.at(totals, tree, places * np.abs(prices[first, a] - prices[tree, b]))
    return totals[others]


def _block_differences(block: pa.Table) -> pa.Table:
    """Differences of all pairs of sources over the terms of one block.

    Rows without a term name the sources and the totals that their shares are taken of.
    """
    named = pc.is_null(block["term"])
    heads, rows = block.filter(named), block.filter(pc.invert(named))
    sources, terms = heads["source"].combine_chunks(), rows["term"].combine_chunks().dictionary_encode()
    counts = np.full((len(sources), 1 << max(len(terms.dictionary) - 1, 0).bit_length()), -1)  # -1 fills up and has no price
    counts[:, : len(terms.dictionary)] = 0
    counts[pc.index_in(rows["source"], value_set=sources).to_numpy(), terms.indices.to_numpy()] = rows["n"].to_numpy()
    roots, levels, leaves = shared_tree(counts)
    # Python's integers keep the shares exact for counts of any size.
    prices = np.array([[0 if n < 0 else 1 + _SCALE * (n + _ADDED) // total for n in leaves.tolist()] for total in heads["total"].to_pylist()])
    found = [tree_differences(prices, roots, levels, first) for first in range(len(sources))]
    first = np.repeat(np.arange(len(sources)), [len(f) for f in found])
    second = np.concatenate([np.arange(k + 1, len(sources)) for k in range(len(sources))])
    lang = pa.array([block["lang"][0].as_py()] * len(first), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(first)), "item": sources.take(pa.array(second)), "value": np.concatenate(found)})


def _share(count: str, total: str) -> Column:
    """Smoothed share of ``count`` in ``total`` in billionths, rounded down, plus one."""
    scaled = (F.col(count) + _ADDED).cast("decimal(20,0)") * F.lit(_SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.col(total).cast("decimal(20,0)")) + 1


def source_differences(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How each source of ``docs`` (text, lang, source) differs from the others of its language, and by which terms.

    Null texts, languages and sources count as empty. Terms are runs of ASCII letters, with A-Z in lower case, and
    of characters beyond ASCII; a language keeps those that at least ``least_docs`` of its rows have. Every count is
    raised by 5 and taken as a share in billionths. A row has lang, source, part, item, value and rank. In part
    ``pair`` the item is another source and the value the sum of differences over all terms kept; in part ``term``
    it is one of the ``top_terms`` terms with most excess over the whole language. Ties go by item. Repeated rows
    count again, and other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "term-shares")
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = texts.mapInArrow(_counted, _COUNTS).repartition("lang", "term").groupBy("lang", "source", "term")
    whole = Window.partitionBy("lang", "term")
    terms = terms.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).select(
        "lang", "source", "term", "n", F.sum("n").over(whole).alias("lang_n"), F.sum("docs").over(whole).alias("docs")
    )
    terms = steps.save(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")

    langs = terms.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang")
    langs = langs.agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_n"))
    groups = texts.select("lang", "source").distinct().join(terms.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    groups = groups.join(langs, "lang", "left").fillna(0, ["n", "lang_n", "vocabulary"]).select(
        "lang", "source", "vocabulary", *((F.col(n) + _ADDED * F.col("vocabulary")).alias(total) for n, total in (("n", "total"), ("lang_n", "lang_total")))
    )
    groups = steps.save(groups, "groups")

    excess = terms.join(groups, ["lang", "source"]).withColumn("value", _share("n", "total") - _share("lang_n", "lang_total"))
    excess = top_n_per_group(excess.where("value > 0"), ["lang", "source"], [F.desc("value"), F.col("term")], top_terms, "rank")

    # Blocks have at least as many terms as there are sources, so the differences never outgrow the counts.
    blocks = groups.groupBy("lang").agg(F.ceil(F.max("vocabulary") / F.greatest(F.lit(_BLOCK_TERMS), F.count(F.lit(1)))).alias("blocks"))
    blocks = blocks.withColumn("blocks", F.greatest("blocks", F.lit(1)))
    heads = groups.join(blocks, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = terms.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    rows = rows.select("lang", "block", "source", "term", "n").unionByName(heads.select("lang", "block", "source", "total"), allowMissingColumns=True)
    pairs = rows.groupBy("lang", "block").applyInArrow(_block_differences, "lang string, source string, item string, value bigint")
    pairs = steps.save(pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pairs")
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))
    return (
        pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
        .unionByName(excess.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
    )
