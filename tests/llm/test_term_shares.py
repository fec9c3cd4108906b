"""Differences between sources against plain Python. All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from taxrisk.llm import term_shares

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _expected(rows: list[tuple], least_docs: int, top: int) -> list[tuple]:
    counts, docs, found = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}
        own = shares(counts[lang, source])
        others = {s: shares(c) for (l, s), c in counts.items() if l == lang and s != source}
        whole = shares(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        pairs = [(-sum(abs(own[t] - p[t]) for t in kept), s) for s, p in others.items()]
        terms = [(whole[t] - own[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_terms", [512, 3])
def test_differences_match_plain_counts(spark, monkeypatch, block_terms):
    monkeypatch.setattr(term_shares, "_BLOCK_TERMS", block_terms)
    monkeypatch.setattr(term_shares, "_MOST_COUNTERS", 20)
    rng = random.Random(3)
    vocabulary = ["the", "The", "été", "ÉTÉ", "naïve", "x1y", "don't", "漢字", "a_b", "word", "rare", " "]
    text = lambda k: " ".join(rng.choices(vocabulary, weights=[1 + (j * k) % 7 for j in range(12)], k=rng.randrange(80)))
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]), text(i)) for i in range(150)]
    rows += [("en", "empty", None), ("xx", "alone", "once"), ("yy", "a", "one"), ("yy", "b", ""), ("en", "long", "the " * 5000)] + rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, n int").repartition(3)
    got = term_shares.source_differences(docs, least_docs=10, top_terms=3)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 10, 3)
    assert term_shares.source_differences(docs.where("false")).count() == 0


def test_equal_subtrees_are_one_node():
    roots, levels, leaves = term_shares.shared_tree(np.array([[0, 1, 0, 1], [0, 1, 0, 1], [5, 5, 0, 1]]))
    assert roots[0] == roots[1] != roots[2]
    assert [len(left) for left, _ in levels] == [2, 2] and leaves.tolist() == [0, 1, 5]
