"""How the tokens of two tokenizers line up in every document, also in documents too long for one task.

A single space between two visible characters always starts a new token in both tokenizers, so the parts between
such spaces can be aligned one by one. A piece of a text cut at any byte gives a fragment: the open part before its
first such space, everything between the first and the last one already aligned, and the open part after it.
Joining two fragments closes what was open between them. The order in which neighbours are joined does not matter,
so the pieces of a long text are spread over tasks and their fragments joined in a tree.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from taxrisk.llm.steps import Steps

_PIECE = 1 << 16  # characters of a text that one task aligns
_JOINED = 8  # neighbouring fragments that are joined at a time
_MOST_KNOWN = 200_000  # aligned parts that a task remembers
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level tokenizer cuts a text before it merges bytes.
_CUT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = pa.schema([(c, pa.int64()) for c in ("row", "doc_id", "place", "n_a", "n_b")] + [("groups", pa.string())]
                     + [(c, pa.list_(pa.int64())) for c in ("links", "counts")] + [("exact", pa.bool_()), ("before", pa.string()), ("after", pa.string())])
_SCHEMA = ("row bigint, doc_id bigint, place bigint, n_a bigint, n_b bigint, groups string, links array<bigint>, counts array<bigint>, "
           "exact boolean, before string, after string")


class Aligned(NamedTuple):
    """The aligned tokens of some consecutive parts of a text."""

    n_a: int = 0
    n_b: int = 0
    groups: str = ""  # ids of both tokenizers, cut wherever tokens of both end
    links: tuple | Counter = ()  # pairs of tokens that end together, each as one number
    exact: bool = True  # whether both tokenizers give the text back


class Fragment(NamedTuple):
    """A piece of a text. Without a space to cut at, all of it is in ``before`` and the rest is None."""

    before: str
    closed: Aligned | None = None
    after: str | None = None


def combined(parts: Iterable[Aligned]) -> Aligned:
    """Consecutive parts as one."""
    n_a, n_b, groups, links, exact = zip(*parts) if (parts := list(parts)) else ((),) * 5
    counts = Counter(chain.from_iterable(x for x in links if type(x) is tuple))
    for more in links:
        if type(more) is Counter:
            counts.update(more)
    return Aligned(sum(n_a), sum(n_b), ";".join(filter(None, groups)), counts, all(exact))


class Aligner:
    """Two tokenizers, with the bytes of their tokens and the parts of texts that they have aligned already."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        model = json.loads(byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {token_bytes(token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.a = Encoding("byte level", pat_str=_CUT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = {i: token for token, i in ranks.items()}
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.names = list(map(str, range(max(len(self.bytes_b), *self.bytes_a) + 1)))  # ids as text
        self.known: dict[str, Aligned] = {}

    def learn(self, parts: Iterable[str]) -> None:
        """Align the parts that are not known yet, all at once."""
        if len(self.known) > _MOST_KNOWN:
            self.known.clear()
        new = [p for p in set(parts) if p not in self.known]
        for part, b in zip(new, self.b.encode(new, num_threads=1)):
            self.known[part] = self.align(part, self.a.encode_ordinary(f" {part}"), b)

    def align(self, part: str, a: list[int], b: list[int]) -> Aligned:
        text = f" {part}".encode()
        if b"".join([self.bytes_a[i] for i in a]) != text or b"".join([self.bytes_b[i] for i in b]) != text:
            return Aligned(exact=False)
        groups, links, left, right, ahead, rest = [], [], [], [], 0, iter(b)
        for i in a:
            left.append(self.names[i])
            ahead += len(self.bytes_a[i])
            while ahead > 0:
                j = next(rest)
                right.append(self.names[j])
                ahead -= len(self.bytes_b[j])
            if ahead == 0:
                groups.append(f"{','.join(left)}|{','.join(right)}")
                links.append(i << 32 | j)
                left, right = [], []
        return Aligned(len(a), len(b), ";".join(groups), tuple(links))

    def parts(self, parts: list[str]) -> Aligned:
        """Consecutive whole parts of a text."""
        if not all(map(self.known.__contains__, parts)):
            self.learn(parts)
        return combined(map(self.known.__getitem__, parts))

    def fragment(self, text: str) -> Fragment:
        parts = _BETWEEN.split(text)
        return Fragment(text) if len(parts) == 1 else Fragment(parts[0], self.parts(parts[1:-1]), parts[-1])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """Two neighbouring fragments as one."""
        if left.closed is None and right.closed is None:
            return self.fragment(left.before + right.before)
        middle = _BETWEEN.split((left.before if left.closed is None else left.after) + right.before)
        if left.closed is None:
            return Fragment(middle[0], combined([self.parts(middle[1:]), right.closed]), right.after)
        if right.closed is None:
            return Fragment(left.before, combined([left.closed, self.parts(middle[:-1])]), middle[-1])
        return Fragment(left.before, combined([left.closed, self.parts(middle), right.closed]), right.after)

    def whole(self, text: Fragment) -> Aligned:
        """A fragment that has nothing before or after it."""
        if text.closed is None:
            return self.parts([text.before]) if text.before else Aligned()
        return combined([self.parts([text.before]), text.closed, self.parts([text.after])])


def token_bytes(token: str) -> bytes:
    """The bytes behind a token of a byte-level vocabulary, which writes unprintable ones as letters from U+0100 on."""
    return bytes(_BYTE_OF[c] for c in token)


_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _PRINTED} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def piece_bytes(piece: str) -> bytes:
    """The bytes behind a piece, which writes spaces as U+2581 and single bytes as <0xHH>."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()


def _fields(aligned: Aligned) -> dict:
    return {"n_a": aligned.n_a, "n_b": aligned.n_b, "groups": aligned.groups, "links": list(aligned.links), "counts": list(aligned.links.values()), "exact": aligned.exact}


def _document(row: int, doc_id: int | None, aligned: Aligned) -> dict:
    """The result for a whole document; one that a tokenizer changes has no tokens."""
    kept = aligned if aligned.exact else Aligned()
    digest = sha256(kept.groups.encode()).hexdigest() if kept.groups else ""
    return {"row": row, "doc_id": doc_id} | _fields(kept._replace(groups=digest, links=Counter(kept.links)))


def _piece(row: dict, fragment: Fragment) -> dict:
    """A fragment as a row; ``groups`` is null if it has no closed part."""
    closed = {} if fragment.closed is None else _fields(fragment.closed)
    return {"row": row["row"], "doc_id": row["doc_id"], "before": fragment.before, "after": fragment.after} | closed


def _fragment(row: dict) -> Fragment:
    if row["groups"] is None:
        return Fragment(row["before"])
    links = Counter(dict(zip(row["links"], row["counts"])))
    return Fragment(row["before"], Aligned(row["n_a"], row["n_b"], row["groups"], links, row["exact"]), row["after"])


def _table(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ALIGNED)


class _Tasks:
    """What runs in Python workers. A task makes its tokenizers once, when it first needs them."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.models, self.made = (byte_level, pieces), []

    def aligner(self) -> Aligner:
        if not self.made:
            self.made.append(Aligner(*self.models))
        return self.made[0]

    def documents(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document aligned, or its pieces in order where it is long."""
        for batch in batches:
            rows, short = batch.to_pylist(), []
            for row in rows:
                text = row["text"] or ""
                if len(text) <= _PIECE:
                    short.append((row, _BETWEEN.split(text) if text else []))
                    continue
                for at in range(0, len(text), _PIECE):
                    yield _table([{"row": row["row"], "doc_id": row["doc_id"], "place": at // _PIECE, "before": text[at : at + _PIECE]}])
            self.aligner().learn(chain.from_iterable(parts for _, parts in short))
            yield _table([_document(row["row"], row["doc_id"], self.aligner().parts(parts)) for row, parts in short])

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The fragment of each piece."""
        for batch in batches:
            yield _table([_piece(row, self.aligner().fragment(row["before"])) | {"place": row["place"]} for row in batch.to_pylist()])

    def neighbours(self, group: pa.Table) -> pa.Table:
        """Neighbouring fragments as one."""
        rows = group.sort_by("place").to_pylist()
        joined = reduce(self.aligner().join, map(_fragment, rows))
        return pa.Table.from_batches([_table([_piece(rows[0], joined) | {"place": rows[0]["place"] // _JOINED}])])

    def wholes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _table([_document(row["row"], row["doc_id"], self.aligner().whole(_fragment(row))) for row in batch.to_pylist()])


def token_alignments(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of tokenizers A and B line up in each row of ``docs`` (doc_id, text).

    ``byte_level`` is the path of A, a byte-level vocabulary in JSON whose ids follow the order of merges, and
    ``pieces`` that of B, a sentencepiece model. Both read the text with a space before it; the names of special
    tokens are ordinary text. Tokens are cut into groups wherever tokens of both end, and the two tokens that end
    there are linked. Returned are doc_id, the numbers of tokens (n_a, n_b), groups and links, n_best (links to the
    token of A that the token of B is most often linked with in all documents, ties included), count_sum (over
    links, how often the pair is linked in all documents) and groups_sha256, the digest of all ids, written as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts that a tokenizer does not give back byte for byte, have
    no tokens: all numbers are 0 and the digest is empty. Every row counts, also those that repeat a doc_id or have
    none. Other columns are ignored.
    """
    steps = Steps(docs.sparkSession, "token-alignment")
    tasks = _Tasks(*(open(path, "rb").read() for path in (byte_level, pieces)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = steps.save(rows.mapInArrow(tasks.documents, _SCHEMA), "documents")
    last = rows.agg(F.max("place")).first()[0]
    if last is not None:
        long = rows.where("place IS NOT NULL").repartition("row", "place").mapInArrow(tasks.pieces, _SCHEMA)
        while last:
            long = long.groupBy("row", F.floor(F.col("place") / _JOINED)).applyInArrow(lambda group: tasks.neighbours(group), _SCHEMA)
            last //= _JOINED
        rows = rows.where("place IS NULL").unionByName(steps.save(long.mapInArrow(tasks.wholes, _SCHEMA), "long-documents"))

    links = rows.select("row", F.inline(F.arrays_zip(F.col("links").alias("link"), F.col("counts").alias("n"))))
    totals = links.groupBy("link").agg(F.sum("n").alias("total")).withColumn("b", F.col("link").bitwiseAND((1 << 32) - 1))
    totals = steps.save(totals, "links")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    totals = steps.save(totals.join(highest, "b").select("link", "total", (F.col("total") == F.col("highest")).alias("best")), "totals")
    scores = links.join(totals, "link").groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")
    )
    rows = rows.select("row", "doc_id", "n_a", "n_b", F.col("groups").alias("groups_sha256")).join(scores, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return rows.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
