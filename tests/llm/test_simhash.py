"""Groups of near duplicates by SimHash. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from taxrisk.llm import simhash


def _plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_word_has_one_or_six_codewords_near():
    changes = simhash.changes_to_codewords()
    values = np.arange(1 << 16) * 127
    near = changes[simhash.syndromes(values)]
    assert set((near >= 0).sum(axis=1)) == {1, 6}
    assert not simhash.syndromes((values[:, None] ^ near)[near >= 0]).any()


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    rng, changes = random.Random(2), simhash.changes_to_codewords()
    for bits in range(5):
        one = np.array([rng.getrandbits(64) for _ in range(500)], np.uint64)
        other = np.array([int(x) ^ sum(1 << b for b in rng.sample(range(64), bits)) for x in one], np.uint64)
        keys, owners = simhash.shared_keys(one, changes)
        other_keys, other_owners = simhash.shared_keys(other, changes)
        assert {i for i, _ in set(zip(owners, keys)) & set(zip(other_owners, other_keys))} == set(range(500))


def test_long_texts_are_cut_between_shingles(monkeypatch):
    text = " ".join(f"w{k % 97}" for k in range(4000))
    monkeypatch.setattr("taxrisk.llm.hashing._BLOCK", 50)
    assert simhash.fingerprint(text.encode(), 4) == _plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    base = [rng.choice("abcdefgh") * 3 + str(rng.randrange(40)) for _ in range(400)]
    texts = [None, "", " \n", "one", "One Two", "one two", "Été É", " ".join(base), " ".join(base).upper()]
    for k in range(40):  # a chain of small changes, and texts of their own
        base[rng.randrange(400)] = f"new{k}"
        texts += [" ".join(base), " ".join(rng.choices(base, k=rng.randrange(1, 60)))]
    ids = [i if i != 5 else None for i in range(len(texts))]
    prints, groups = [_plain_fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    docs = spark.createDataFrame([(i, t, 1) for i, t in zip(ids, texts)] * 2, "doc_id long, text string, bits int").repartition(3)
    got = simhash.simhash_components(docs).collect()
    lowest = {g: min(i for i, h in zip(ids, groups) if h == g and i is not None) for g in groups}
    assert sorted(map(str, got)) == sorted(
        f"Row(doc_id={i}, fingerprint='{p:016x}', component_id={lowest[g]})" for i, p, g in zip(ids, prints, groups) for _ in range(2)
    )
    assert len(set(groups)) < len(set(prints))
    assert simhash.simhash_components(docs.where("false")).count() == 0
