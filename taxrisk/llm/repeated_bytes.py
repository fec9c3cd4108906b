"""Removal of long byte strings that an earlier document has, by sorting suffixes one bucket at a time.

A suffix is put into the bucket of its seed: of the sampled positions close behind it, the one that any equal
suffix picks as well. In a bucket, the text after the sampled positions is sorted once, and so is the text before
them, backwards. From these two orders every suffix gets a rank for the part on either side of its sampled
position, however long the ties are, and two suffixes are equal when both ranks are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.hashing import byte_codes
from taxrisk.llm.repeats import contains, covered, in_seeds, later_copies, seeded_windows, texts_of, with_repeated_seeds
from taxrisk.llm.steps import Steps


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))


def _pieces(length: int, seed: int):
    """The text around each repeated seed, as far as suffixes of ``length`` bytes with this seed reach.

    ``back`` and ``near`` say how far before the seed the first and the last of these suffixes start.
    """
    reach = length - seed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, bounds = _bytes(texts_of(batch))
            repeated = in_seeds(batch)
            for firsts, lasts, places, hashes in seeded_windows(buffer, bounds, length, seed, byte_codes):
                hit = contains(repeated, hashes)
                firsts, lasts, places, hashes = firsts[hit], lasts[hit], places[hit], hashes[hit]
                at = places[:, None] + np.arange(-reach, length)
                inside = (at >= firsts[:, None]) & (at < lasts[:, None] + length)
                around = np.where(inside, buffer[np.clip(at, 0, len(buffer) - 1)], 0).astype(np.uint8)
                owners = np.searchsorted(bounds, firsts, "right") - 1
                yield pa.record_batch(
                    [
                        hashes.view(np.int64), pa.array([r.tobytes() for r in around], pa.binary()), (places - firsts).astype(np.int32),
                        (places - lasts).astype(np.int32), batch["doc_id"].to_numpy()[owners], firsts - bounds[owners],
                    ],
                    ["seed", "around", "back", "near", "doc_id", "place"],
                )

    return run


def _ranks(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of some byte strings, and how many bytes each has in common with the one before it."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), kind="stable")
    differs = rows[order[1:]] != rows[order[:-1]]
    return order, np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])


def _rank_to(order: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """A rank for each string that is the same for strings with the same first ``length`` bytes."""
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(common < length)
    return ranks


def _earliest(length: int, seed: int):
    """For the suffixes of each piece, the smallest document that has an equal one, as runs of suffixes."""
    reach = length - seed

    def run(bucket: pa.Table) -> pa.Table:
        around = np.frombuffer(b"".join(bucket["around"].to_pylist()), np.uint8).reshape(-1, reach + length)
        back, near, low, high = (bucket[c].to_numpy() for c in ("back", "near", "low", "high"))
        after, before = _ranks(around[:, reach:]), _ranks(around[:, reach - 1 :: -1]) if reach else None
        pieces, starts, sources = [], [], []
        for offset in range(reach + 1):
            rows = np.flatnonzero((near <= offset) & (offset <= back))
            if not len(rows):
                continue
            rank = _rank_to(*after, length - offset)[rows]
            if offset:
                rank = rank * len(back) + _rank_to(*before, offset)[rows]
            order = np.lexsort((low[rows], rank))
            rank, rows = rank[order], rows[order]
            new = np.concatenate(([True], rank[1:] != rank[:-1]))
            source = low[rows[new]][np.cumsum(new) - 1]
            later = source < high[rows]
            pieces.append(rows[later])
            starts.append(back[rows[later]] - offset)
            sources.append(source[later])
        piece, start, source = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (pieces, starts, sources))
        order = np.lexsort((start, piece))
        piece, start, source = piece[order], start[order], source[order]
        new = np.ones(len(piece), bool)
        new[1:] = (piece[1:] != piece[:-1]) | (np.diff(start) != 1) | (source[1:] != source[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(piece))[: len(first)] - 1
        owner = pa.array(piece[first])
        return pa.table({
            "seed": bucket["seed"].take(owner), "piece": bucket["piece"].take(owner), "source_id": source[first].astype(np.int64),
            "first": start[first].astype(np.int64), "last": start[last].astype(np.int64),
        })

    return run


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = texts_of(batch), batch["spans"].to_pylist()
            gone, runs, kept = [], [], []
            for text, found in zip(texts, spans):
                if found and len(text) >= length:
                    drop = covered(np.array([s["first"] for s in found]), np.array([s["last"] for s in found]) + length, len(text))
                    gone.append(int(drop.sum()))
                    runs.append(int(np.count_nonzero(np.diff(drop.astype(np.int8), prepend=0) == 1)))
                    text = np.frombuffer(text, np.uint8)[~drop].tobytes()
                else:
                    gone.append(0)
                    runs.append(0)
                kept.append(text)
            yield pa.record_batch(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in ([len(t) for t in texts], gone, runs)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
            )

    return run


def without_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_bytes for each row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes; null counts as empty. A byte goes when a string of ``length`` bytes around it also
    starts in a document with a smaller doc_id; all strings are judged on the texts as given. ``n_spans`` counts
    the runs of removed bytes, and ``kept_bytes`` may cut a character in two. Rows that repeat a doc_id are one
    document for this purpose, and a row with a null doc_id keeps all its bytes and removes none elsewhere.
    """
    steps, seed = Steps(docs.sparkSession, "repeated-bytes"), max(1, length * 2 // 5)
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id IS NOT NULL")
    copies = later_copies(steps, named)
    candidates = with_repeated_seeds(steps, named, copies, _bytes, length, seed, byte_codes)
    schema = "seed bigint, around binary, back int, near int, doc_id bigint, place bigint"
    pieces = candidates.mapInArrow(_pieces(length, seed), schema).withColumn("piece", F.xxhash64("around", "back", "near"))
    pieces = steps.save(pieces, "pieces")
    steps.drop("repeated-seeds")

    # Equal pieces are looked at once, so a passage in very many documents is a few rows of its bucket.
    distinct = pieces.groupBy("seed", "piece", "around", "back", "near").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    distinct = steps.save(distinct, "distinct")
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "seed bigint, piece bigint, source_id bigint, first bigint, last bigint"
    earliest = distinct.groupBy(F.pmod("seed", F.lit(buckets)).alias("bucket")).applyInArrow(_earliest(length, seed), schema)
    earliest = steps.save(earliest, "earliest")
    found = pieces.select("seed", "piece", "doc_id", "place").join(earliest, ["seed", "piece"]).where("source_id < doc_id")
    span = F.struct((F.col("place") + F.col("first")).alias("first"), (F.col("place") + F.col("last")).alias("last"))
    whole = copies.select("doc_id", F.struct(F.lit(0).cast("long").alias("first"), F.lit(1 << 40).alias("last")).alias("span"))
    spans = found.select("doc_id", span.alias("span")).union(whole).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    spans = steps.save(spans, "spans")
    steps.drop("pieces", "distinct", "earliest")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_without(length), schema)
