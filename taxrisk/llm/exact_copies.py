"""Groups of documents with the same text, found without bringing a large group into one task.

Equal texts are combined three times: inside each input partition, then per digest and salt, then across
salts. The text itself is part of the grouping key each time, so two texts with one digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.steps import numbered
from taxrisk.llm.text import lower_ascii


def copy_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the document that stays for its text.

    Texts are equal when identical after lower-casing A-Z. The largest doc_id of a group stays. Null texts
    count as empty and form one group with empty ones. A null doc_id never stays unless its whole group has
    none. Rows that repeat a doc_id count one by one in ``group_size``. Other columns are ignored.
    """
    texts = docs.select("doc_id", lower_ascii(F.col("text")).alias("body"))
    texts = texts.withColumn("text_sha256", F.sha2("body", 256))
    salted = (
        texts.groupBy("text_sha256", "body", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    )
    groups = salted.groupBy("text_sha256", "body").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    # A second, unrelated hash stands for the text from here on, so that texts need not travel again.
    groups = groups.select("text_sha256", F.xxhash64("body").alias("check"), "keep_id", "group_size")
    return (
        texts.select("doc_id", "text_sha256", F.xxhash64("body").alias("check"))
        .join(groups, ["text_sha256", "check"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, that with the largest doc_id, with all its columns.

    Of rows that also share the doc_id one stays. Rows with different texts all stay, whatever their ids.
    """
    rows = numbered(docs)
    kept = copy_groups(rows.select(F.struct("doc_id", "_row").alias("doc_id"), "text")).where("kept")
    return rows.join(kept.select("doc_id._row"), "_row", "left_semi").drop("_row")
