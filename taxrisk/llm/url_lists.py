"""URL lists applied as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]*)(?::[0-9]*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """entry, valid_from and valid_to (null: still valid) of dated list changes (entry, listed, changed_at).

    A change holds until the next one of the same entry; of changes at one time, a listing wins. Rows with a
    null entry, flag or time are ignored, repeated ones make no difference.
    """
    known = entries.where("entry IS NOT NULL AND listed IS NOT NULL AND changed_at IS NOT NULL")
    changes = known.groupBy(F.lower("entry").alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return changes.withColumn("valid_to", later).where("listed").select("entry", F.col("changed_at").alias("valid_from"), "valid_to")


def url_keys(url: Column) -> Column:
    """The entries that would cover a URL: its host, the domains above it, and the host with each leading folder."""
    host = F.lower(F.regexp_extract(url, _PARTS, 1))
    labels, folders = F.split(host, r"\."), F.split(F.regexp_extract(url, _PARTS, 2), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.lower(F.array_join(F.slice(folders, 1, i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """page_id, url, fetched_at, and the ``entry`` that covered each capture when it was fetched, with its start.

    ``captures`` has page_id (unique), url and fetched_at. Of several entries the longest is given; ``entry`` is
    null where none was valid, where the URL has no host and where it or the time is null. A capture at the very
    time of a change sees the list after it.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    keys = captures.select("page_id", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry"))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = keys.join(validity_intervals(entries), "entry").where(valid)
    best = found.groupBy("page_id").agg(F.max(F.struct(F.length("entry").alias("size"), "entry", "valid_from")).alias("best"))
    return captures.join(best, "page_id", "left").select("page_id", "url", "fetched_at", "best.entry", F.col("best.valid_from").alias("listed_since"))
