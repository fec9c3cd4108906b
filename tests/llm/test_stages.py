"""The stages of the corpus pipeline, and code that runs on executors. All texts here are made up for the tests."""

from __future__ import annotations

import random
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from taxrisk.llm import benchmark_overlap, exact_copies, near_duplicates, page_text, quality, repeated_words, simhash, source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _docs(spark, rows: list[tuple]):
    """A table of documents with repeated and missing ids, told apart by their texts alone."""
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).repartition(3).cache()


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(500)}" for _ in range(n))


def _kept(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_each_text_stays_once_whatever_its_id(spark):
    rows = [(1, "A b", "s"), (1, "c", "s"), (2, "a B", "s"), (None, "d", "s"), (None, "e", "s"), (None, "c", "s"), (3, "f", "s"), (3, "f", "s"), (4, None, "s"), (5, "", "s")]
    assert _kept(exact_copies.drop_copies(_docs(spark, rows))) == sorted([(2, "a B"), (1, "c"), (None, "d"), (None, "e"), (3, "f"), (5, "")], key=str)


def test_one_of_each_near_group_stays_whatever_its_id(spark):
    text = _words(1, 200)
    rows = [(7, text, "s"), (7, _words(2, 50), "s"), (3, f"{text} end", "s"), (None, f"start {text}", "s"), (None, _words(3, 50), "s"), (9, "", "s"), (9, None, "s")]
    assert _kept(near_duplicates.keep_one_each(_docs(spark, rows))) == sorted([(r[0], r[1]) for r in rows[1:3] + rows[4:]], key=str)


def test_only_texts_with_benchmark_items_go(spark):
    item = _words(4, 30)
    rows = [(1, f"x {item} y", "s"), (1, _words(5, 60), "s"), (None, item, "s"), (None, "clean", "s"), (2, None, "s")]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert _kept(benchmark_overlap.drop_contaminated(_docs(spark, rows), items)) == sorted([(1, rows[1][1]), (None, "clean"), (2, None)], key=str)


def test_quality_judges_every_row_by_its_text(spark):
    good = [(i, _words(i, 80) + ".", "s") for i in range(100)]
    bad = [(100 + i, f"$$ %{i}% ## " * (5 + i), "s") for i in range(100)]
    docs = _docs(spark, [*good, *bad, (None, good[0][1], "s"), (None, bad[0][1], "s"), (5, bad[0][1], "s")])
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(200)], "doc_id long, quality int")
    kept = quality.drop_low_quality(docs, labels)
    assert kept.schema == docs.schema
    rows = _kept(kept)
    texts = {t for _, t in rows}
    assert len(texts & {t for _, t, _ in good}) >= 95 and len(texts & {t for _, t, _ in bad}) <= 5
    assert rows == sorted([(r.doc_id, r.text) for r in docs.collect() if r.text in texts], key=str)


def test_quality_learns_from_every_label(spark):
    """The only bad documents are the last of 20,010 in the order in which labels are read."""
    last = [r.id for r in spark.range(20_010).orderBy(F.xxhash64("id").desc()).limit(10).collect()]
    bad = F.col("id").isin(last)
    docs = spark.range(20_010).select(F.col("id").alias("doc_id"), F.when(bad, "$$ ## $$ ##").otherwise(F.concat(F.lit("plain words number "), "id")).alias("text"))
    labels = spark.range(20_010).select(F.col("id").alias("doc_id"), (~bad).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels).collect()}
    assert len(scores) == 20_010 and max(scores[i] for i in last) < min(s for i, s in scores.items() if i not in last)


def test_the_mix_keeps_texts_that_share_an_id(spark):
    rows = [(1, _words(k, 300), "s") for k in range(3)] + [(None, _words(k, 300), "t") for k in range(3, 6)]
    taken = source_mix.take_mix(_docs(spark, rows)).collect()
    assert {t for _, t, _ in rows} >= {r.text for r in taken} and len(taken) == len({r.text for r in taken}) >= 5
    assert all(0 < r.taken_words <= 900 for r in taken)


def test_all_stages_in_turn(spark, data_root, scratch_dir):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality", "exact copies", "near duplicates", "benchmark passages", "source mix"]
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    mixed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert mixed.columns == [*given.columns, "taken_words"]
    texts = [r.text.lower() for r in mixed.collect()]
    assert len(texts) == len(set(texts)) > given.count() // 3


@pytest.mark.parametrize("function", [
    near_duplicates._describe(5), repeated_words._edges(50, 33), simhash._fingerprints(4), page_text._extracted, page_text._occurrences, quality._with_features,
])
def test_functions_run_on_executors_without_the_package(function, tmp_path):
    file = tmp_path / "function"
    file.write_bytes(cloudpickle.dumps(function))
    code = """
import sys, pickle, pyarrow as pa
sys.modules["taxrisk"] = None
run = pickle.load(open(sys.argv[1], "rb"))
columns = {"doc_id": pa.array([1]), "text": pa.array(["one two three"]), "quality": pa.array([1], pa.int32()), "seeds": pa.array([[5]]), "host": pa.array(["h"]),
           "page_id": pa.array([1]), "url": pa.array(["u"]), "html": pa.array(["<p>x</p>"]), "template": pa.array([None], pa.list_(pa.int64()))}
print(sum(b.num_rows for b in run(iter([pa.record_batch(list(columns.values()), list(columns))]))))
"""
    done = subprocess.run([sys.executable, "-c", code, str(file)], capture_output=True, text=True, cwd=tmp_path, env={"PATH": ""})
    assert done.returncode == 0, done.stderr
