"""Where documents repeat long stretches of one another: the parts that byte and word removal share.

Both look for windows of a fixed length that occur in several documents. Every window picks one seed, the run
inside it with the lowest hash, so equal windows pick equal seeds. Only seeds that several documents have can
belong to a repeated window, and all else is left aside before anything large is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.hashing import hash_runs
from taxrisk.llm.steps import Steps

_STEP = 1 << 19  # windows looked at together, which bounds the memory whatever the length of a text

#: The units of some texts, one text after the other, and the bounds of each text among them.
Units = tuple[np.ndarray, np.ndarray]


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def lowest_in_windows(values: np.ndarray, window: int) -> np.ndarray:
    """For each ``window`` consecutive values, the index of the lowest (the first of equal ones)."""
    index, size = np.arange(len(values)), 1
    while size < window:
        shift = min(size, window - size)
        left, right = index[:-shift], index[shift:]
        index = np.where(values[left] <= values[right], left, right)
        size += shift
    return index


def seeded_windows(
    units: np.ndarray, bounds: np.ndarray, length: int, seed: int, coded: Callable = lambda x: x
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of consecutive windows with one seed: first and last start, place of the seed and its hash.

    Yields (firsts, lasts, places, hashes) for some windows at a time. No window crosses the end of a text.
    """
    whole = np.ones(len(units), bool)
    for start, end in zip(bounds[:-1], bounds[1:]):
        whole[max(start, end - length + 1) : end] = False
    for at in range(0, len(units) - length + 1, _STEP):
        hashes = hash_runs(coded(units[at : at + _STEP + length - 1]), seed)
        picked = lowest_in_windows(hashes, length - seed + 1)
        starts = np.flatnonzero(whole[at : at + len(picked)])
        if not len(starts):
            continue
        picked = picked[starts]
        new = np.flatnonzero(np.concatenate(([True], (picked[1:] != picked[:-1]) | (np.diff(starts) != 1))))
        last = np.append(new[1:], len(starts)) - 1
        yield starts[new] + at, starts[last] + at, picked[new] + at, hashes[picked[new]]


def _sampled(units: Callable[[list[bytes]], Units], length: int, seed: int, coded: Callable, buckets: int):
    """Seeds with their documents, packed by bucket.

    A seed that several documents of a batch have is repeated for sure. Its documents are marked at once, and it
    goes on as a single entry without a document, so a very common seed makes no large bucket.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, bounds = units(texts_of(batch))
            hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, _, place, found in seeded_windows(values, bounds, length, seed, coded):
                hashes.append(found)
                places.append(place)
            hashes, owners = np.concatenate(hashes), np.searchsorted(bounds, np.concatenate(places), "right") - 1
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            hashes, owners = hashes[new], owners[new]
            first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, np.int64)
            count = np.diff(np.append(first, len(hashes)))
            several = np.repeat(count > 1, count)
            ids = batch["doc_id"].to_numpy()[owners]
            once, common = ~several, first[count > 1]
            # kind 0: seed of one document here; 1: seed of several; 2: a document already marked
            kinds = np.concatenate([np.zeros(once.sum(), np.int8), np.ones(len(common), np.int8), np.full(several.sum(), 2, np.int8)])
            seeds = np.concatenate([hashes[once], hashes[common], hashes[several]])
            docs = np.concatenate([ids[once], np.zeros(len(common), np.int64), ids[several]])
            bucket = np.where(kinds < 2, seeds, docs.view(np.uint64)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.int32), kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts))
            parts = [order[cuts[b] : cuts[b + 1]] for b in full]
            yield pa.record_batch(
                [pa.array(full.astype(np.int32)), *(pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (kinds, seeds, docs))],
                ["bucket", "kinds", "seeds", "docs"],
            )

    return run


def _met(bucket: pa.Table) -> pa.Table:
    """The seeds of a bucket that several documents have, with these documents."""
    kinds, seeds, docs = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), kind) for name, kind in (("kinds", np.int8), ("seeds", np.uint64), ("docs", np.int64))
    )
    asked = kinds < 2
    order = np.argsort(seeds[asked], kind="stable")
    sorted_, single = seeds[asked][order], (kinds[asked] == 0)[order]
    same = np.concatenate(([False], sorted_[1:] == sorted_[:-1], [False]))
    hit = (same[1:] | same[:-1]) & single
    return pa.table({
        "doc_id": np.concatenate([docs[asked][order][hit], docs[~asked]]),
        "seed": np.concatenate([sorted_[hit], seeds[~asked]]).view(np.int64),
    })


def later_copies(steps: Steps, texts: DataFrame) -> DataFrame:
    """The doc_id of each document whose whole text an earlier document has."""
    digests = texts.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return steps.save(digests.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), "copies")


def with_repeated_seeds(
    steps: Steps, texts: DataFrame, copies: DataFrame, units: Callable[[list[bytes]], Units], length: int, seed: int, coded: Callable = lambda x: x
) -> DataFrame:
    """The documents (doc_id, text) that share a seed with another one, with these ``seeds``.

    ``copies`` are left out: the document that they repeat stands for them.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(_sampled(units, length, seed, coded, buckets), "bucket int, kinds binary, seeds binary, docs binary")
    met = packed.groupBy("bucket").applyInArrow(_met, "doc_id bigint, seed bigint")
    met = steps.save(met, "repeated-seeds").join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("seed").alias("seeds"))
    return texts.join(met, "doc_id")


def in_seeds(batch: pa.RecordBatch) -> np.ndarray:
    """All repeated seeds of a batch, sorted. A seed is repeated or not whichever document has it."""
    return np.unique(batch["seeds"].flatten().to_numpy().view(np.uint64))


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` units lie in one of the spans [start, end); a span may reach beyond the last unit."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(ends, size), -1)
    return np.cumsum(change[:-1]) > 0
