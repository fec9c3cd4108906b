"""Alignment of two tokenizers against whole texts. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from taxrisk.llm import token_alignment
from taxrisk.llm.token_alignment import piece_bytes, token_bytes

PARTS = ["a  b", "The house.\nIt is", " x", "x ", "a  b", "a ̈b", "▁x y", "a\tb c", "don't 's", "été", "　 a", "a\x00b", "\x85 b",
         "<s> </s>", "<|endoftext|>", "<0x41> b", "漢字 かな", "👩‍👧", "ﬁ", "\r\n  ", "\n", "reading 1234567"]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(6)
    return PARTS + ["".join(rng.choices(PARTS, k=6)) for _ in range(80)] + [" ".join(rng.choices(PARTS, k=300)).replace("▁", "")]


@pytest.fixture(scope="module")
def aligner(paths) -> token_alignment.Aligner:
    return token_alignment.Aligner(*(open(p, "rb").read() for p in paths))


def test_fragments_join_in_any_order(aligner, texts):
    rng = random.Random(7)
    for text in texts:
        i, j = sorted(rng.choices(range(len(text) + 1), k=2))
        a, b, c = map(aligner.fragment, (text[:i], text[i:j], text[j:]))
        left, right = aligner.whole(aligner.join(aligner.join(a, b), c)), aligner.whole(aligner.join(a, aligner.join(b, c)))
        assert left == right == aligner.whole(aligner.fragment(text))


def _expected(paths, rows: list[tuple]) -> list[tuple]:
    """Both tokenizers run over whole texts."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    found, total = [], Counter()
    for doc_id, text in rows:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a, bytes_b = [token_bytes(a.id_to_token(i)) for i in ids_a], [piece_bytes(b.id_to_piece(i)) for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            ids_a = ids_b = bytes_a = bytes_b = []
        ends_a, ends_b = ([len(b"".join(x[: k + 1])) for k in range(len(x))] for x in (bytes_a, bytes_b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:to_i])) + "|" + ",".join(map(str, ids_b[j:to_j])))
            links.append((ids_a[to_i - 1], ids_b[to_j - 1]))
            i, j = to_i, to_j
        total.update(links)
        found.append((doc_id, len(ids_a), len(ids_b), links, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {y: max(n for (_, z), n in total.items() if z == y) for _, y in total}
    return [
        (doc_id, n_a, n_b, len(links), len(links), sum(total[x] == best[x[1]] for x in links), sum(total[x] for x in links), digest)
        for doc_id, n_a, n_b, links, digest in found
    ]


@pytest.mark.parametrize("piece", [1 << 16, 60])
def test_alignments_match_whole_texts(spark, monkeypatch, paths, texts, piece):
    monkeypatch.setattr(token_alignment, "_PIECE", piece)
    rows = [*enumerate(texts), (1, "one"), (1, "one"), (None, "no id"), (900, None), (901, ""), (902, "x" * 500)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(3)
    got = token_alignment.token_alignments(docs, *paths)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, _expected(paths, rows)))


def test_an_empty_table_has_no_alignments(spark, paths):
    assert token_alignment.token_alignments(spark.createDataFrame([], "doc_id long, text string"), *paths).count() == 0
