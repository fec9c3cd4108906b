"""The corpus operators applied to the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.llm import (
    benchmark_overlap,
    exact_copies,
    licenses,
    near_duplicates,
    page_text,
    quality,
    repeated_bytes,
    repeated_words,
    simhash,
    source_mix,
    term_shares,
    token_alignment,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_copies.copy_groups(_table(spark, sf_dir, "documents"))


def source_mix_by_weight(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words that a mix by source weights takes from it."""
    return source_mix.mix_sources(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    labels = _table(spark, sf_dir, "labels").where(~quality.held_out(F.col("doc_id")))
    scores = quality.quality_scores(_table(spark, sf_dir, "documents"), labels)
    return scores.select(
        "doc_id",
        quality.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return benchmark_overlap.benchmark_overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicate_components(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words that an earlier document already has in a long passage."""
    kept = repeated_words.without_repeated_passages(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its bytes that an earlier document already has in a long string."""
    kept = repeated_bytes.without_repeated_strings(_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a license whose notice it has."""
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    return licenses.license_notices(_table(spark, sf_dir, "documents"), templates)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page with its main text."""
    return page_text.main_texts(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each has in excess."""
    return term_shares.source_differences(_table(spark, sf_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document with how the tokens of a byte-level and of a sentencepiece tokenizer line up in it.

    ``tokenizers`` is the folder with both vocabularies, by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.token_alignments(
        _table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.simhash_components(_table(spark, sf_dir, "documents"))
