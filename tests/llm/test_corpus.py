"""Corpus operators against plain Python over small rows. All texts here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from taxrisk.llm import (
    benchmark_overlap,
    exact_copies,
    licenses,
    near_duplicates,
    page_text,
    quality,
    repeated_bytes,
    repeated_words,
    source_mix,
    url_lists,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _corpus() -> list[tuple]:
    """Documents with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = lambda n: [rng.choice(["the", "of", "Été", "red", "house", "runs"]) + str(rng.randrange(60)) for _ in range(n)]
    base, passage = words(120), words(60)
    texts = [" ".join(words(rng.randrange(1, 150))) for _ in range(20)] + [None, "", " \n\t ", "one", "One two", "ha " * 200]
    texts += [" ".join(base), " ".join(base).upper(), " ".join(base[:117] + ["changed"] + base[118:]), " ".join(base[3:])]
    texts += [" ".join(words(20) + passage + words(10)) for _ in range(4)] + [" ".join(words(3) + passage[:50])]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # ``n`` and ``size`` clash with names that the operators use inside.
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, n string, size int").repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_keep_the_largest_id(docs, rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(_lower(t), []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.copy_groups(docs).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_copies.drop_copies(docs).count() == len(groups)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall(_lower(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def _without_windows(units: list[tuple[int, list]], length: int) -> dict[int, list[bool]]:
    first, gone = {}, {}
    for i, u in units:
        gone[i] = [False] * len(u)
        for k in range(len(u) - length + 1):
            if first.setdefault(tuple(u[k : k + length]), i) < i:
                gone[i][k : k + length] = [True] * length
    return gone


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for shared, own in ((0, 0), (0, 1), (40, 0), (40, 9), (700, 90), (3, 2000)):
        both, left, right = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (shared, own, own // 2))
        a, b = (near_duplicates.parities(np.unique(np.concatenate((both, x)))) for x in (left, right))
        assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= own + own // 2


def test_repeated_words_match_every_window(docs, rows):
    words = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    gone = _without_windows(words, 50)
    got = {r.doc_id: r.kept_text for r in repeated_words.without_repeated_passages(docs).collect()}
    assert got == {i: " ".join(w for w, g in zip(u, gone[i]) if not g) for i, u in words}
    assert any(map(any, gone.values()))


def test_repeated_bytes_match_every_window(docs, rows):
    texts = [(i, list((t or "").encode())) for i, t, *_ in rows]
    gone = _without_windows(texts, 50)
    got = {r.doc_id: (bytes(r.kept_bytes), r.n_removed) for r in repeated_bytes.without_repeated_strings(docs).collect()}
    assert got == {i: (bytes(b for b, g in zip(u, gone[i]) if not g), sum(gone[i])) for i, u in texts}


def test_mix_comes_near_its_targets(docs, rows):
    got = source_mix.mix_sources(docs, packet=4).collect()
    size = {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    source = {i: s for i, _, s, _ in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= 12 for s, t in target.items())


def test_benchmark_items_are_found_with_replaced_words(spark):
    item = [f"w{k}" for k in range(20)]
    changed = [w if k not in (4, 9, 14, 19) else "other" for k, w in enumerate(item)]
    texts = [" ".join(["a"] * 7 + changed + ["b"] * 3), " ".join(item[:10]), None, "", " ".join(item).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "short"), (None, "x")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start, r.matched_words) for r in benchmark_overlap.benchmark_overlaps(docs, items).collect()}
    assert got == {(0, 1, 7, 16), (4, 1, 0, 20)}


def test_short_benchmark_items_are_found_with_every_allowed_replacement(spark):
    # An item of n words may have a fifth of them replaced, rounded down.
    items, texts, expected = [], [], set()
    for n in range(1, 15):
        words = [f"{n}w{k}" for k in range(n)]
        items.append((n, " ".join(words)))
        for gone in itertools.combinations(range(n), n // 5):
            expected.add((len(texts), n, 2, n - n // 5))
            texts.append(" ".join(["a", "b", *("x" if k in gone else w for k, w in enumerate(words)), "c"]))
        texts.append(" ".join(w if k > n // 5 else "x" for k, w in enumerate(words)))
    texts.append("so 1w0 1w0 2w0 2w1 2w1 2w0 2w1")
    expected |= {(len(texts) - 1, 1, 1, 1), (len(texts) - 1, 2, 3, 2)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_overlap.benchmark_overlaps(docs, benchmark).collect()
    assert len(rows) == len(expected) and {(r.doc_id, r.item_id, r.start, r.matched_words) for r in rows} == expected
    assert benchmark_overlap.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    kept = benchmark_overlap.drop_contaminated(docs, benchmark)
    assert kept.count() == len(texts) - len({d for d, n, *_ in expected if n >= 5})


def test_quality_separates_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = quality.quality_scores(spark.read.parquet(f"{folder}/documents.parquet"), labels.where(~quality.held_out(labels.doc_id)))
    held = labels.where(quality.held_out(labels.doc_id)).join(scores, "doc_id").collect()
    assert sum((r.score >= quality.ACCEPT) == (r.quality == 1) for r in held) >= 0.9 * len(held)


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = [("bad.example", True, day(2)), ("bad.example", False, day(5)), ("ok.example/x", True, day(1)), (None, True, day(1))]
    fetched = [("http://www.bad.example/a", 1), ("http://www.bad.example/a", 2), ("http://BAD.example", 5), ("https://ok.example/x/y?q", 3), ("https://ok.example/xy", 3), (None, 3), ("junk", 3)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d) in enumerate(fetched)], "page_id long, url string, fetched_at timestamp")
    got = url_lists.listed_captures(captures, spark.createDataFrame(changes, "entry string, listed boolean, changed_at timestamp")).collect()
    assert {r.page_id: r.entry for r in got} == {0: None, 1: "bad.example", 2: None, 3: "ok.example/x", 4: None, 5: None, 6: None}


def test_license_notices_are_found_in_context(spark):
    texts = ["some words before. Licensed under the Apache License, Version 2.0. and after", "Licensed under the sun", None, "", "RELEASED under the MIT license"]
    found = licenses.license_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(licenses.NOTICES, "license string, text string")
    )
    assert {(r.doc_id, r.license, r.start) for r in found.collect()} == {(0, "Apache-2.0", 3), (4, "MIT", 0)}


def _licenses(spark, texts: list[str]) -> set[tuple]:
    """Document, license and start of all usual notices in the texts."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_notices(docs, spark.createDataFrame(licenses.NOTICES, "license string, text string"))
    return {(r.doc_id, r.license, r.start) for r in found.collect()}


def test_short_license_notices_are_found(spark):
    texts = ["(c) A. Writer. ALL RIGHTS reserved", "All rights reserved.", "all rights are reserved", "rights reserved"]
    assert _licenses(spark, texts) == {(0, "All rights reserved", 3), (1, "All rights reserved", 0)}


def test_licenses_are_told_from_their_sisters(spark):
    gnu = "This work is licensed under the GNU General Public License, version {}."
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. {}."
    texts = [gnu.format(2), gnu.format(3), gnu.format(1), program.format("Affero "), program.format(""), mozilla.format("1.1"), mozilla.format("2.0")]
    texts += [f"{gnu.format(2)} {gnu.format(3)}", gnu.format(3).replace("This", "The")]
    assert _licenses(spark, texts) == {
        (0, "GPL-2.0", 0), (1, "GPL-3.0", 0), (3, "AGPL", 0), (4, "GPL", 0), (6, "MPL-2.0", 0), (7, "GPL-2.0", 0), (7, "GPL-3.0", 12), (8, "GPL-3.0", 1),
    }


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>one\n <b>two</b>"
        "<script>x='</p>'</script> three<p>four<div class='comments'>reply</div></article><footer>end</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "http://a.example/1", page), (2, "http://a.example/2", page[:-30]), (3, None, None), (4, "x", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert got == {1: "A & B\none two three\nfour", 2: "A & B\none two three\nfour", 3: "", 4: ""}


def _page_texts(spark, bodies: list[str]) -> list[str]:
    """The main texts of pages of one host."""
    rows = [(i, f"http://a.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    found = page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_page_text_keeps_title_and_lead_around_the_longest_part(spark):
    page = "<article><h1>Title {0}</h1><p>Lead {0}</p><div class='entry-content'><p>{1}</p></div></article>"
    assert _page_texts(spark, [page.format(i, f"long text {i} " * 40) for i in range(4)]) == [
        f"Title {i}\nLead {i}\n" + " ".join([f"long text {i}"] * 40) for i in range(4)
    ]


@pytest.mark.parametrize("wrapper", [
    "div class='layout has-sidebar'", "main class='with-sidebar'", "article class='post comments-open'", "div class='layout--sidebar'",
    "div class='sidebar-left'", "div id='header'", "body class='menu'",
])
def test_page_text_is_kept_in_wrappers_named_after_side_parts(wrapper):
    side = "<div class='{}'>side</div>"
    sides = "".join(map(side.format, ("ad", "box site-header", "comment-list", "left-sidebar", "page__menu--open", "ad-slot-2", "cookie-notice")))
    page = f"<{wrapper}>{sides}<h1>Title</h1><p>{'text ' * 30}</p></{wrapper.split()[0]}><div class='x'>end</div>"
    assert [text for _, text in page_text.text_blocks(page)[0]] == ["Title", " ".join(["text"] * 30), "end"]


def test_page_text_leaves_out_the_texts_of_templates(spark):
    menu = "<div id='c7'><ul><li>Home<li>News</ul></div>"
    record = "<table><tr><td><b>answer {0}.{1}</b><p>Was this useful?</td></tr></table>"
    bodies = [
        f"{menu}<article id='post-{i}'><p>Text {i}</p><p>All texts may be quoted.</p>{''.join(record.format(i, k) for k in range(1 + i % 3))}</article>"
        for i in range(6)
    ]
    answers = ["\n".join([f"Text {i}", *(f"answer {i}.{k}" for k in range(1 + i % 3))]) for i in range(6)]
    # A page without the template, and one page under three addresses.
    assert _page_texts(spark, bodies + ["<p>Not found</p>"]) == answers + ["Not found"]
    assert _page_texts(spark, bodies[:1] * 3) == ["Home\nNews\nText 0\nAll texts may be quoted.\nanswer 0.0\nWas this useful?"] * 3


def test_page_text_keeps_headings_that_articles_share(spark):
    recipe = "<article><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><h3>First</h3><p>Stir {0} times.</p><h2>Rights</h2><p>Free.</p></article>"
    pages = [f"<div id='c1'><h4>Sections</h4></div>{recipe.format(i)}" for i in range(6)]
    assert _page_texts(spark, pages) == [f"Cake {i}\nIngredients\n{i} eggs\nMethod\nFirst\nStir {i} times." for i in range(6)]


@pytest.mark.parametrize("body", [
    "<article><header><h1>Title</h1></header><p>Text.</p></article>",
    "<article><div class='entry-header'><h1>Title</h1></div><p>Text.</p></article>",
    "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Text.</p></article>",
    "<header>Site</header><header><h1>Title</h1></header><p>Text.</p>",
    "<form action='/'><h2>Title</h2><p>Text.</p></form>",
    "<h1>Title</h1><p class=\"x\"\">Text.</p><form><input>Send</form>",
    "<h1 title='a > b'>Title</h1><p data-x=\"it's\">Text.</p>",
])
def test_page_text_has_the_article_with_its_own_title(body):
    assert [text for _, text in page_text.text_blocks(f"<html><body>{body}</body></html>")[0]] == ["Title", "Text."]


def test_operators_take_empty_tables(docs):
    none = docs.where("false")
    assert exact_copies.copy_groups(none).count() == 0
    assert near_duplicates.near_duplicate_components(none).count() == 0
    assert repeated_words.without_repeated_passages(none).count() == 0
    assert repeated_bytes.without_repeated_strings(none).count() == 0
    assert source_mix.mix_sources(none).count() == 0
