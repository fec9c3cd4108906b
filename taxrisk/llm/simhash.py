"""Near-duplicate documents by SimHash fingerprints, matched through the codewords of a Golay code.

A fingerprint is cut into five blocks. Two fingerprints that differ in at most four bits agree in at least one
block. If they agree in two, the values of these two are a key that both have. If they agree in one only, every
other block has exactly one changed bit. Then 23 bits of the next two blocks differ in at most two bits, and two
such words always have a codeword of the perfect Golay code in common within four bits of each. So a fingerprint
has one key for each pair of blocks, and one for each block with each codeword near the two blocks after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taxrisk.llm.components import connected_components
from taxrisk.llm.hashing import pieces
from taxrisk.llm.steps import Steps

MOST_BITS = 4  # fingerprints are linked up to this difference; the keys are made for it
_SEED = 42
_WIDTH = 13  # bits in a block; the last one has 12
_BLOCKS = 5
_GENERATOR = 0b110001110101  # of the Golay code with 12 information bits in 23


def fingerprint(text: bytes, words: int) -> int:
    """The bits that more than half of the shingles' hashes have; 0 without words."""
    ones, count, found = np.zeros(64, np.int64), 0, []
    for piece in pieces(text.lower()):
        found = found[max(len(found) - words + 1, 0) :] + piece.split()  # shingles run on from piece to piece
        joined = b" ".join(found)
        ends = np.cumsum([len(w) + 1 for w in found], dtype=np.int64) - 1
        starts = np.append(0, ends[:-1] + 1)
        if len(found) >= words:
            ones += _ones([joined[a:b] for a, b in zip(starts.tolist(), ends[words - 1 :].tolist())])
            count += len(found) - words + 1
    if found and not count:
        ones, count = _ones([b" ".join(found)]), 1
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _ones(shingles: list[bytes]) -> np.ndarray:
    """For each bit, the number of shingles whose hash has it."""
    hashes = np.array([xxh64_intdigest(s, _SEED) for s in shingles], "<u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", words) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return run


def syndromes(values: np.ndarray) -> np.ndarray:
    """What division by the code's generator leaves of each 23-bit value; 0 for codewords."""
    for bit in range(22, 10, -1):
        values = values ^ (values >> bit & 1) * (_GENERATOR << (bit - 11))
    return values


def changes_to_codewords() -> np.ndarray:
    """For each syndrome, the changes of at most four bits that lead to a codeword: one or six, filled up with -1."""
    changes = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found = syndromes(changes)
    order = np.argsort(found, kind="stable")
    found, changes = found[order], changes[order]
    place = np.arange(len(found)) - np.searchsorted(found, found)
    table = np.full((1 << 11, 6), -1)
    table[found, place] = changes
    return table


def shared_keys(bits: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of many fingerprints, and for each key the index of its fingerprint.

    Any two fingerprints that differ in at most ``MOST_BITS`` bits have a key in common.
    """
    blocks = [(bits >> np.uint64(_WIDTH * k) & np.uint64((1 << _WIDTH) - 1)).astype(np.int64) for k in range(_BLOCKS)]
    odd = [np.bitwise_count(b).astype(np.int64) & 1 for b in blocks]
    every, keys, owners = np.arange(len(bits)), [], []
    for kind, (i, j) in enumerate(combinations(range(_BLOCKS), 2)):
        keys.append(kind << 40 | blocks[i] << _WIDTH | blocks[j])
        owners.append(every)
    for i in range(_BLOCKS):
        a, b, c, d = ((i + k) % _BLOCKS for k in range(1, _BLOCKS))
        word = blocks[a] << 10 | blocks[b] & 0x3FF
        near = changes[syndromes(word)]
        owner, column = np.nonzero(near >= 0)
        codeword = (word[owner] ^ near[owner, column]) >> 11
        # One changed bit in each of these blocks turns all four parities, so whether two are equal stays.
        turned = (odd[a] ^ odd[b]) << 2 | (odd[b] ^ odd[c]) << 1 | odd[c] ^ odd[d]
        keys.append((16 + i) << 40 | (turned << _WIDTH | blocks[i])[owner] << 12 | codeword)
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(changes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy()
            keys, owners = shared_keys(bits.view(np.uint64), changes)
            yield pa.record_batch([pa.array(keys), pa.array(bits[owners])], ["key", "bits"])

    return run


def _links(steps: Steps, prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints which a chain of small differences joins.

    Fingerprints with a key in common are first compared with the smallest of them. Only where that leaves
    several groups under one key are the members of different groups compared with each other.
    """
    keyed = steps.save(prints.mapInArrow(_keyed(changes_to_codewords()), "key bigint, bits bigint"), "keys")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MOST_BITS
    shared = keyed.groupBy("key").agg(F.min("bits").alias("a"), F.max("bits").alias("last")).where("a < last").drop("last")
    shared = steps.save(keyed.withColumnRenamed("bits", "b").join(shared, "key"), "shared")
    steps.drop("keys")
    first = steps.save(shared.where(near & (F.col("a") != F.col("b"))).select("a", "b").distinct(), "first-links")
    groups = connected_components(steps, first, "first-groups")
    rows = shared.select("key", F.col("b").alias("node")).join(groups, "node", "left")
    rows = rows.select("key", "node", F.coalesce("component", "node").alias("component"))
    apart = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = steps.save(rows.join(apart.select("key"), "key", "left_semi"), "apart")
    left = rows.select("key", F.col("node").alias("a"), F.col("component").alias("group_a"))
    right = rows.select("key", F.col("node").alias("b"), F.col("component").alias("group_b"))
    rest = left.join(right, "key").where((F.col("group_a") < F.col("group_b")) & near).select("a", "b").distinct()
    return first.unionByName(rest)


def simhash_components(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    A fingerprint has 64 bits, written as 16 hexadecimal digits. It is made of all runs of ``words`` words, with
    A-Z in lower case; a text with fewer words is one run. Null texts and texts without words have fingerprint 0
    and are linked like any other. Documents are linked when their fingerprints differ in at most ``MOST_BITS``
    bits, and the component is the smallest doc_id reachable over links. Rows that repeat a doc_id are handled
    one by one; a row with a null doc_id gets the component of its fingerprint. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "simhash")
    marked = steps.save(docs.select("doc_id", "text").mapInArrow(_fingerprints(words), "doc_id bigint, bits bigint"), "fingerprints")
    prints = steps.save(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct")
    groups = connected_components(steps, _links(steps, prints.select("bits")), "groups").withColumnRenamed("node", "bits")
    grouped = prints.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = steps.save(grouped.join(lowest, "component").select("bits", "component_id"), "components")
    return marked.join(found, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
