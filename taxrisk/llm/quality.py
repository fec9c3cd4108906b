"""Document quality learned from preference pairs (Bradley-Terry).

A pair holds a document labelled good and one labelled bad. Logistic loss on the difference of their features
gives each feature a weight, and the weighted sum is a document's score. The share of bad documents among the
labelled ones sets the quantile of the scores at which documents are turned down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.steps import Steps, running_total

ACCEPT = 0.3  # scores from here on are accepted
_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90),  # capital letters
    (_BYTES >= 97) & (_BYTES <= 122),  # small letters
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    _BYTES >= 128,  # letters beyond ASCII
    np.isin(_BYTES, list(b".,;:'\"()-")),  # ordinary punctuation
    np.isin(_BYTES, list(b"!?")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),  # symbols
    _BYTES == 10,
]).T.astype(np.float64)


def features(text: bytes) -> np.ndarray:
    """Shares of character classes and measures of repetition over the whole text, each with its square root."""
    words = text.split()
    n = max(len(words), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / max(len(text), 1)
    repeated = sum(map(bytes.__eq__, words[1:], words)) / n
    bare = sum(len(w) == 1 for w in words) / n
    base = np.append(shares, [repeated, bare, len(set(words)) / n, min(len(text) / n, 40) / 40, np.log1p(n) / 12, not words])
    return np.concatenate([base, np.sqrt(base)])


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = [features(t or b"") for t in b["text"].cast(pa.binary()).to_pylist()]
        yield pa.record_batch([b["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])


def learn_weights(steps: Steps, docs: DataFrame, labels: DataFrame, pairs_each: int) -> tuple[np.ndarray, float]:
    """Feature weights and the score below which documents are turned down, from every labelled document.

    Each bad document is paired with ``pairs_each`` good ones, or with more where some good ones would else be in no pair.
    """
    count = lambda value: F.sum((F.col("quality") == value).cast("int"))
    marked = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int"))
    # The features are joined to the labels, as they are smaller than the texts.
    rows = docs.select("doc_id", "text").mapInArrow(_with_features, "doc_id bigint, features array<double>")
    rows = steps.save(rows.join(marked.dropDuplicates(["doc_id"]), "doc_id"), "labelled")
    bad, good = rows.agg(count(0), count(1)).first()
    width = 2 * (_CLASSES.shape[1] + 6)
    if not bad or not good:
        return np.zeros(width), -np.inf
    order = [F.col("quality"), F.xxhash64("doc_id"), F.col("doc_id"), F.col("features")]
    numbered = running_total(steps, rows.withColumn("one", F.lit(1)), order, "one", "place")
    worse = numbered.where("quality = 0").select(F.col("features").alias("worse"), (F.col("place") - 1).alias("n"))
    better = numbered.where("quality = 1").select("features", (F.col("place") - 1 - bad).alias("n"))
    if bad * pairs_each >= good:
        worse = worse.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(pairs_each - 1))))
        worse = worse.withColumn("n", (F.col("n") * pairs_each + F.col("k")) % good)
    else:
        better = better.select("features", (F.col("n") % bad).alias("n"), F.floor(F.col("n") / bad).alias("k"))
    pairs = better.join(worse, "n")
    # Half of the pairs are turned round, so that the loss sees both outcomes.
    sign = F.when(F.col("k") % 2 == 0, 1.0).otherwise(-1.0)
    gap = F.zip_with("features", "worse", lambda a, b: (a - b) * sign)
    pairs = pairs.select(array_to_vector(gap).alias("features"), (sign > 0).cast("double").alias("label"))
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=200).fit(steps.save(pairs, "pairs"))
    weights = model.coefficients.toArray()
    scores = rows.select(_score(F.col("features"), weights).alias("s"))
    return weights, scores.approxQuantile("s", [bad / (bad + good)], 0.001)[0]


def _score(values: Column, weights: np.ndarray) -> Column:
    weighted = F.zip_with(values, F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b)
    return F.aggregate(weighted, F.lit(0.0), lambda total, x: total + x)


def quality_scores(docs: DataFrame, labels: DataFrame, pairs_each: int = 8) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs`` (doc_id, text); higher is better.

    All ``labels`` (doc_id, quality 0 or 1) are learned from.
    Scores of at least ``ACCEPT`` lie above the quantile that the share of bad labels sets. Only the text
    counts for a score. Null texts count as empty. Without labels of both kinds every score is 1.
    """
    scored = _scorer(docs, labels, pairs_each)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["doc_id"], pa.array(scored(b["text"]), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def _scorer(docs: DataFrame, labels: DataFrame, pairs_each: int) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores texts, learned from the labelled documents."""
    weights, cut = learn_weights(Steps(docs.sparkSession, "quality"), docs, labels, pairs_each)

    def scored(texts: pa.Array) -> np.ndarray:
        raw = np.array([features(t or b"") @ weights for t in texts.cast(pa.binary()).to_pylist()])
        return 1 / (1 + np.exp(-np.clip(raw - cut, -500, 500)) * (1 - ACCEPT) / ACCEPT) if np.isfinite(cut) else np.ones(len(raw))

    return scored


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept back from learning: one in five, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def drop_low_quality(docs: DataFrame, labels: DataFrame, pairs_each: int = 8) -> DataFrame:
    """The rows of ``docs`` whose text has an accepted score, whatever their ids; see ``quality_scores``."""
    scored = _scorer(docs, labels.where(~held_out(F.col("doc_id"))), pairs_each)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(scored(b["text"]) >= ACCEPT, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
