"""License notices in documents: MinHash finds likely ones, shared shingles confirm them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrisk.llm.steps import Steps

#: Usual notices of common licenses.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("LGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2."),
    ("All rights reserved", "All rights reserved."),
)
_SHINGLE = 5


def _words(text: Column) -> Column:
    """Hashes of the words of a text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"), 1)
    return F.transform(words, lambda word: F.xxhash64(word))


def _runs(words: Column, length: int = _SHINGLE) -> Column:
    """The runs of five words, or of another length, by their place."""
    count = F.greatest(F.size(words) - length + 1, F.lit(0))
    return F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(length)])


def _shingles(words: Column) -> Column:
    """Hashes of the runs of five words, by their place."""
    return F.transform(_runs(words), lambda run: F.xxhash64(run))


def _numbered(words: Column) -> Column:
    """Hashes of the runs of five words that have a number under 100, such as a license's version."""
    numbers = F.array(*[F.xxhash64(F.lit(str(n))) for n in range(100)])
    return F.transform(F.filter(_runs(words), lambda run: F.arrays_overlap(F.array(*[run[f"w{i}"] for i in range(_SHINGLE)]), numbers)), lambda run: F.xxhash64(run))


def _lowest(shingles: Column, band: int) -> Column:
    """The shingle with the lowest hash under one of the hash functions."""
    ranked = F.transform(shingles, lambda s: F.struct(F.xxhash64(F.lit(band), s).alias("rank"), s.alias("shingle")))
    return F.array_min(ranked).getField("shingle")


def license_notices(docs: DataFrame, templates: DataFrame, share: float = 0.8, bands: int = 16) -> DataFrame:
    """Pairs of a document (doc_id, text) and a license whose notice it has (templates: license, text).

    Around every place a window of twice a template's length is compared with it by ``bands`` MinHash bands of
    one row. A window with a whole notice resembles it to about a half at least, so one of 16 bands agrees with
    probability 0.99998. A band can only agree where the document has the template's lowest shingle, so only
    windows around such shingles are looked at. A notice counts when ``share`` of its five-word shingles are in
    the window, and among them all with a number, as versions of a license differ in nothing else. Where notices
    of several licenses begin at one place, those with the highest share and the fewest words between count. A notice of under five words is one shingle of its own length. Letters' case and punctuation are
    ignored.

    Returns doc_id, license, start (word, 0-based) and containment, of the best match. Null and empty texts
    and rows with a null doc_id match nothing; repeated rows count once.
    """
    steps = Steps(docs.sparkSession, "licenses")
    notices = steps.save(templates.select("license", _words(F.col("text")).alias("words")), "words")
    known = notices.select("license", _shingles(F.col("words")).alias("notice"), _numbered(F.col("words")).alias("numbered")).where(F.size("notice") > 0)
    known = steps.save(known, "notices")
    lowest = F.array(*[_lowest(F.col("notice"), b) for b in range(bands)])
    known = steps.save(known.withColumn("lowest", lowest), "templates")
    wanted = known.select("license", "notice", "numbered", "lowest", F.explode(F.array_distinct("lowest")).alias("shingle"))

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    places = texts.select("doc_id", _words(F.col("text")).alias("words"))
    places = places.select("doc_id", F.posexplode(_runs(F.col("words"))).alias("place", "run"))
    places = places.select("doc_id", "place", F.xxhash64("run").alias("shingle"))
    hits = places.join(F.broadcast(wanted.select("shingle").distinct()), "shingle")  # a few for each template
    hits = steps.save(hits.groupBy("doc_id").agg(F.collect_list(F.struct("place", "shingle")).alias("hits")), "hits")

    # Only documents with such places are cut into shingles as a whole.
    around = texts.join(hits, "doc_id").select("doc_id", "hits", _words(F.col("text")).alias("words"))
    around = around.select("doc_id", "hits", _shingles(F.col("words")).alias("shingles"))
    around = around.select("doc_id", "shingles", F.explode("hits").alias("hit")).select("doc_id", "shingles", "hit.*")
    around = around.join(F.broadcast(wanted), "shingle")
    first = F.greatest(F.col("place") - F.size("notice") + 1, F.lit(0))
    around = around.select("doc_id", "license", "notice", "numbered", "lowest", first.alias("start"), F.slice("shingles", first + 1, F.size("notice") * 2 - 1).alias("window"))
    around = steps.save(around, "windows")
    agree = F.lit(False)
    for band in range(bands):
        agree = agree | (_lowest(F.col("window"), band) == F.col("lowest")[band])
    inside = F.size(F.array_intersect("window", "notice")) / F.size(F.array_distinct("notice"))
    matches = around.where(agree).withColumn("containment", inside).where(F.col("containment") >= share)
    matches = matches.where(F.size(F.array_except("numbered", "window")) == 0)
    shared = F.array_intersect("window", "notice")
    first, last = (F.array_position("window", F.element_at(shared, end)) for end in (1, -1))
    between = F.greatest(last - first + 1 - F.size("notice"), F.lit(0))
    fit = F.struct("containment", (-between).cast("long").alias("tight")).alias("fit")
    matches = matches.select("doc_id", "license", (F.col("start") + first - 1).cast("long").alias("start"), fit)
    closest = F.max("fit").over(Window.partitionBy("doc_id", "start"))
    matches = matches.withColumn("closest", closest).where("fit = closest").select("doc_id", "license", "start", "fit.*")
    for length in range(1, _SHINGLE):
        short = notices.where(F.size("words") == length).select("license", F.xxhash64(_runs(F.col("words"), length)[0]).alias("shingle"))
        if not short.isEmpty():
            matches = matches.unionByName(_whole_notices(texts, short, length))
    best = F.max(F.struct("containment", "tight", (-F.col("start")).alias("back"))).alias("best")
    return matches.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", (-F.col("best.back")).cast("long").alias("start"), "best.containment"
    )


def _whole_notices(texts: DataFrame, notices: DataFrame, length: int) -> DataFrame:
    """All places of notices (license, shingle) that are one run of ``length`` words."""
    runs = texts.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.posexplode(_runs(F.col("words"), length)).alias("start", "run"))
    found = runs.select("doc_id", "start", F.xxhash64("run").alias("shingle")).join(F.broadcast(notices), "shingle")
    return found.select("doc_id", "license", F.col("start").cast("long").alias("start"), F.lit(1.0).alias("containment"), F.lit(0).cast("long").alias("tight"))
