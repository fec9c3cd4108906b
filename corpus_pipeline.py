"""From raw documents to a training mix: quality, copies, near duplicates, benchmark passages, source weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxrisk.llm import benchmark_overlap, exact_copies, near_duplicates, quality, source_mix
from taxrisk.llm.steps import Steps


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose learned quality score is accepted."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return exact_copies.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the words that it takes from each."""
    return source_mix.take_mix(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each reads what the one before has written."""
    steps = Steps(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = steps.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
