"""Near-duplicate documents by the Jaccard similarity of their word shingles, joined with prefix trees.

Every document is its set of shingles in one global order, rare ones first. Two sets can only be similar enough
if they share a shingle near the front, so only those fronts are joined. Candidates are then compared in blocks:
a prefix tree holds the sets of a block, a document walks it once, overlaps that sets have in common are counted
once, and a branch is left as soon as what remains of its sets cannot bring the overlap needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.components import connected_components
from taxrisk.llm.hashing import hash_runs, hash_words, mix
from taxrisk.llm.steps import Steps, numbered
from taxrisk.operators.ranking import top_n_per_group

_SLOT_BITS = 18  # shingles are counted in so many slots, whatever the size of the corpus
_BLOCK_SETS = 128
_PARITY_WORDS = 8
_PARITIES = pa.list_(pa.int64())
_DESCRIBED = "doc_id bigint, set_id bigint, n bigint, slot int, outline binary, parities array<bigint>"


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text with fewer words is one shingle."""
    hashes, bounds = hash_words(texts, lower=True)
    runs = hash_runs(hashes, words)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(runs[first : last - words + 1])
        elif last > first:
            yield hash_runs(hashes[first:last], last - first) ^ np.uint64(last - first)
        else:
            yield np.zeros(0, np.uint64)


def outline(s: np.ndarray) -> bytes:
    """How many shingles of a set fall into each of equal ranges of hashes, about two into each."""
    bits = max(3, int(len(s)).bit_length() - 1)
    return np.minimum(np.bincount((s >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def parities(s: np.ndarray) -> np.ndarray:
    """One bit for each of equal classes of hashes: whether a set has an odd number of shingles in it.

    Two sets differ in at least as many shingles as in bits.
    """
    odd = np.bincount((s % np.uint64(64 * _PARITY_WORDS)).astype(np.int64), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def most_overlap(a: bytes, b: bytes) -> int:
    """The most shingles that two sets with these outlines can share."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b))
    ranges = min(len(a), len(b))
    return int(np.minimum(a.reshape(ranges, -1).sum(axis=1), b.reshape(ranges, -1).sum(axis=1)).sum())


def _promising(percent: int):
    """The pairs whose outlines allow the overlap needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes = ((b["hub_n"].to_numpy() + b["other_n"].to_numpy()) * percent).tolist()
            outlines = zip(b["hub_outline"].to_pylist(), b["other_outline"].to_pylist(), sizes)
            yield b.select(["hub", "other"]).filter(pa.array([most_overlap(x, y) * (100 + percent) >= n for x, y, n in outlines], pa.bool_()))

    return run


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def _describe(words: int):
    """Rows of two kinds: a document with the size and digest of its set, or a slot with its number of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, counts = ["doc_id", "set_id", "n", "slot", "outline", "parities"], np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            sizes, digests, outlines, odd = [], [], [], []
            for s in shingle_sets(_texts(batch), words):
                np.add.at(counts, (s >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), 1)
                outlines.append(outline(s))
                odd.append(parities(s))
                sizes.append(len(s))
                digests.append(np.add.reduce(mix(s + np.uint64(len(s)))))
            none = pa.nulls(len(sizes), pa.int32())
            digests, sizes = pa.array(np.array(digests, np.uint64).view(np.int64)), pa.array(sizes, pa.int64())
            yield pa.record_batch([batch["doc_id"], digests, sizes, none, pa.array(outlines, pa.binary()), pa.array(odd, _PARITIES)], names)
        used = np.flatnonzero(counts)
        none = pa.nulls(len(used), pa.int64())
        yield pa.record_batch([none, none, pa.array(counts[used]), pa.array(used.astype(np.int32)), pa.nulls(len(used), pa.binary()), pa.nulls(len(used), _PARITIES)], names)

    return run


def _ordered(s: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """A set in the global order: by how often the shingles of its slot occur, then by hash."""
    return np.sort((levels[s >> np.uint64(64 - _SLOT_BITS)] << np.uint64(56)) | (s >> np.uint64(8)))


def _fronts(words: int, percent: int, levels: np.ndarray):
    """For each set, the shingles at its front, one of which any similar set shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["set_id"].to_numpy()
            fronts, sizes = [], []
            for s in shingle_sets(_texts(batch), words):
                fronts.append(_ordered(s, levels)[: len(s) - -(-percent * len(s) // 100) + 1])
                sizes.append(len(s))
            long = np.array([len(f) for f in fronts], np.int64)
            places = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
            yield pa.record_batch(
                [np.concatenate(fronts).view(np.int64), np.repeat(ids, long), np.repeat(np.array(sizes, np.int32), long), places.astype(np.int32)],
                ["shingle", "set_id", "n", "place"],
            )

    return run


def _whole_sets(words: int, levels: np.ndarray):
    """Each set as bytes, most frequent shingles first, so that similar sets begin alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_ordered(s, levels)[::-1].astype(">u8").tobytes() for s in shingle_sets(_texts(batch), words)]
            yield pa.record_batch([batch["set_id"], pa.array(sets, pa.binary())], ["set_id", "shingles"])

    return run


def walk_tree(probe: np.ndarray, sets: list[np.ndarray], percent: int) -> list[bool]:
    """Which of ``sets`` are similar to ``probe``; all in descending order.

    Sorted one after the other, the sets are the prefix tree: what a set shares with the one before is the path
    to their branch. Overlaps along that path are kept, and only the new branch is counted, in steps.
    """
    rising, similar = probe[::-1], [False] * len(sets)
    path, overlaps = np.zeros(0, np.uint64), np.zeros(1, np.int64)
    dead, dead_size = None, 0  # no set of at most that size can be similar below that depth
    for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
        s, size = sets[i], len(sets[i])
        needed = -(-percent * (len(probe) + size) // (100 + percent))
        same = s[: len(path)] == path[:size]
        depth = len(same) if same.all() else int(np.argmin(same))
        if dead is not None and depth >= dead and size <= dead_size:
            continue
        known = min(depth, len(overlaps) - 1)
        parts, count, depth = [overlaps[: known + 1]], int(overlaps[known]), known
        dead = None
        while depth < size:
            if count + size - depth < needed:
                dead, dead_size = depth, size
                break
            step = s[depth : depth + 64]
            at = np.minimum(np.searchsorted(rising, step), len(rising) - 1)
            parts.append(count + np.cumsum(rising[at] == step))
            count, depth = int(parts[-1][-1]), depth + len(step)
        path, overlaps = s, np.concatenate(parts)
        similar[i] = dead is None and count >= needed
    return similar


def _compare(percent: int):
    """Links between the first document of a block and the others in it."""

    def run(block: pa.Table) -> pa.Table:
        ids, first = block["other"].to_numpy(), block["hub"][0].as_py()
        sets = [np.frombuffer(b, ">u8").astype(np.uint64) for b in block["shingles"].to_pylist()]
        at = int(np.flatnonzero(ids == first)[0])
        linked = ids[np.array(walk_tree(sets[at], sets, percent))]
        return pa.table({"a": np.full(len(linked), first), "b": linked})

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, other) that are similar. A hub's partners are dealt out over blocks of bounded size."""
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_SETS).alias("blocks"))
    members = pairs.join(blocks, "hub").select("hub", "other", F.pmod(F.xxhash64("other"), "blocks").alias("block"))
    hubs = members.select("hub", "block").distinct().select("hub", F.col("hub").alias("other"), "block")
    rows = members.unionByName(hubs).join(sets.withColumnRenamed("set_id", "other"), "other")
    return rows.groupBy("hub", "block").applyInArrow(_compare(percent), "a bigint, b bigint").where("a <> b")


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word shingles, with A-Z in
    lower case, is at least ``percent`` / 100. A text with fewer words is one shingle; null and empty texts have
    none and are linked with nothing. The component is the smallest doc_id reachable over links. Documents with
    equal sets are compared as one. A row with a null doc_id gets the component of its text; rows that repeat a
    doc_id should have the same text, as only one of them is compared. Two different sets
    are taken for one only if their 64-bit digests agree.
    """
    steps = Steps(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")
    described = steps.save(texts.mapInArrow(_describe(words), _DESCRIBED), "sets")
    members = described.where("slot IS NULL").drop("slot")
    slots = described.where("slot IS NOT NULL").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(1 << _SLOT_BITS)
    counts[slots["slot"].to_numpy()] = slots["n"].to_numpy()
    levels = np.clip(128 + 16 * np.log2(counts / counts.mean()), 0, 255).astype(np.uint64)

    chosen = members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    chosen = members.join(chosen, ["set_id", "doc_id"]).dropDuplicates(["doc_id"])
    chosen = steps.save(chosen.select("doc_id", "set_id", "n", "outline", "parities"), "chosen")
    one_each = texts.join(chosen.select("doc_id", "set_id"), "doc_id")
    fronts = steps.save(one_each.mapInArrow(_fronts(words, percent, levels), "shingle bigint, set_id bigint, n int, place int"), "fronts")
    met = fronts.groupBy("shingle").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    shared = steps.save(fronts.join(met.select("shingle"), "shingle", "left_semi"), "shared")
    steps.drop("fronts")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of the pairs (hub, other); only documents in pairs have their sets written."""
        for side in ("hub", "other"):
            sizes = chosen.select(F.col("set_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("outline").alias(f"{side}_outline"))
            pairs = (pairs.distinct() if side == "hub" else pairs).join(sizes, side)
        pairs = steps.save(pairs.mapInArrow(_promising(percent), "hub bigint, other bigint"), f"{name}-pairs")
        wanted = pairs.select(F.col("hub").alias("set_id")).union(pairs.select("other")).distinct()
        sets = texts.join(chosen.select("doc_id", "set_id").join(wanted, "set_id"), "doc_id").mapInArrow(_whole_sets(words, levels), "set_id bigint, shingles binary")
        links = steps.save(_linked(pairs, steps.save(sets, f"{name}-sets"), percent), f"{name}-links")
        steps.drop(f"{name}-sets")
        return links

    def still_apart(groups: DataFrame, name: str) -> DataFrame:
        """The rows of shingles that are shared by sets of different groups, with the group of each."""
        rows = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return steps.save(rows.join(mixed.select("shingle"), "shingle", "left_semi"), name)

    # Twice, every set is compared with a few others for each shingle: with the smallest, then with some picked
    # by hash, which differ from shingle to shingle. That joins all but a few sets of large groups.
    links, open_ = None, shared.withColumn("component", F.col("set_id"))
    for name, pick, count in (("smallest", F.col("n"), 1), ("picked", F.xxhash64("shingle", "set_id"), 4)):
        row = F.struct("set_id", "n", "place", "component")
        hubs = top_n_per_group(open_, ["shingle"], [pick, F.col("set_id")], count, "rank").select("shingle", row.alias("a"))
        pairs = open_.withColumn("b", row).select("shingle", "b").join(hubs, "shingle").where(_possible(percent))
        found = linked(pairs.select(F.col("a.set_id").alias("hub"), F.col("b.set_id").alias("other")), name)
        links = found if links is None else links.unionByName(found)
        open_ = still_apart(connected_components(steps, links, f"{name}-groups"), f"after-{name}")

    # Then all pairs that share a shingle, are still in different groups and do not differ in too many parities.
    open_ = open_.join(chosen.select("set_id", "parities"), "set_id")
    a, b = open_.where(F.col("place") < F.col("n") - _ceil(F.col("n") * (2 * percent), 100 + percent) + 1).alias("a"), open_.alias("b")
    smaller = F.struct("a.n", "a.set_id") < F.struct("b.n", "b.set_id")
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & smaller & _possible(percent) & _near(percent))
    rest = linked(rest.select(F.col("a.set_id").alias("hub"), F.col("b.set_id").alias("other")), "rest")
    groups = connected_components(steps, links.unionByName(rest), "groups")

    labelled = members.drop("outline", "parities").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("component", F.when(F.col("n") > 0, F.coalesce("component", "set_id")))
    lowest = labelled.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(lowest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _possible(percent: int) -> Column:
    """Whether sets a and b of different groups can be similar if this shingle is the first that they share."""
    needed = _ceil((F.col("a.n") + F.col("b.n")) * percent, 100 + percent)
    return (
        (F.col("a.component") != F.col("b.component"))
        & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
        & (F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place")) >= needed)
    )


def _near(percent: int) -> Column:
    """Whether the parities of sets a and b allow the overlap needed."""
    differ = sum(F.bit_count(F.col("a.parities")[i].bitwiseXOR(F.col("b.parities")[i])) for i in range(_PARITY_WORDS))
    both = F.col("a.n") + F.col("b.n")
    return differ <= both - 2 * _ceil(both * percent, 100 + percent)


def _ceil(value: Column, by: int) -> Column:
    return F.floor((value + (by - 1)) / by)


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest doc_id, with all its columns.

    Texts without words are in no group, so their rows all stay. A null doc_id comes last.
    """
    rows = numbered(docs)
    groups = near_duplicate_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    named = rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").drop("_row")
