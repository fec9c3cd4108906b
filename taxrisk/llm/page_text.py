"""The main text of web pages, by deducing the template that pages of one host share.

Parts that occur equally often on every page of a host form an equivalence class: they are the template, and what
lies between them are its slots. Parts that occur equally often on some pages, or several times on a page, form
further classes: templates of sections and of repeated records inside those slots. A text that occurs just as often
as some element belongs to the template of that class and is left out; the texts in all slots are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrisk.llm.steps import Steps

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?P<close>>|$)"
    r"|<[!?/][^>]*(?:>|$)",
    re.I | re.S,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ASIDE = {"head", "nav", "footer", "aside", "menu", "dialog", "button", "select"}
_MAYBE_ASIDE = {"header", "form"}  # a header may be that of the article, and a form may enclose the page
_HEADING = re.compile("h[1-6]")
_SIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|banner|promo\w*|cookies?|consent|notice|popup|modal|sidebar|menu|nav\w*|breadcrumbs?"
    r"|header|footer|comments?|replies|share|social|related|newsletter|subscribe"
)
#: Words that leave a side part what it is: "site-header", "comment-list", "ad-slot-2", but not "has-sidebar" or "comments-open".
_PLAIN_WORD = re.compile(
    r"\d*|area|articles?|bar|block|bottom|box|buttons?|container|entry|global|group|inner|items?|left|links?|list|main|page|posts?|primary"
    r"|reader|right|secondary|section|site|slot|top|user|widget|wrap|wrapper"
)
_PLACES = {"left", "right", "top", "bottom"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_HOLDERS = {"body", "main", "article", "section", "div", "td", "center"}
#: A template is deduced from so many different pages at least, and its parts are on one in so many pages of the host.
#: The second also bounds the template texts of a host, by its texts a page.
_LEAST_PAGES, _ONE_IN = 3, 10
_BROADCAST_ROWS = 2_000_000


class _Side:
    """An element that is a side part by its name, unless the page's main part turns out to be in it.

    It holds the main part if ``main`` is in it, or if most of the text is and the name is no proof: the main
    heading is in it, too, or the name also tells a place, as that of a page with its "sidebar-left" does. A header
    is the article's own if it has the heading and lies in the article, or if no other heading is outside of headers.
    """

    def __init__(self, doubtful: bool, header: bool = False, in_article: bool = False):
        self.doubtful, self.header, self.in_article = doubtful, header, in_article
        self.has_main, self.has_heading, self.size = False, False, 0

    def stands(self, page_size: int, other_heading: bool) -> bool:
        if self.header and self.has_heading and (self.in_article or not other_heading):
            return False
        return not self.has_main and not (self.doubtful and self.size * 2 > page_size)


def _side(tag: str, names: str, in_article: bool) -> _Side | None:
    """The side part that the tag or one of the class names, ids and roles stands for as a whole."""
    if tag in ("body", "main"):
        return None
    if tag in _MAYBE_ASIDE:
        return _Side(tag == "form", tag == "header", in_article)
    for name in names.lower().split():
        # In block__element--modifier, the element says what it is.
        words = re.split("[-_]", name.split("--")[0].rsplit("__", 1)[-1])
        sides = [bool(_SIDE_WORD.fullmatch(word)) for word in words]
        if any(sides) and all(side or _PLAIN_WORD.fullmatch(word) for side, word in zip(sides, words)):
            return _Side(not _PLACES.isdisjoint(words), "header" in words, in_article)
    return None


def text_blocks(page: str) -> tuple[list[tuple[str, str]], Counter]:
    """The blocks of text outside of menus and the like, each with the path of holders around it, and all elements' counts.

    The path of a heading ends in its tag.
    White space in a block is one space. Closing tags that match nothing are ignored, and a holder's end closes
    what was left open in it. A tag cut off at the end of the page is markup, too.
    """
    blocks, elements, open_, words, at, heading, other_heading = [], [], [], [], 0, "", False

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text and not any(tag in _ASIDE for tag, _, _ in open_):
            sides = [side for _, _, side in open_ if side]
            for side in sides:
                side.size += len(text)
            blocks.append(((open_[-1][1] if open_ else "") + heading, text, sides))

    for token in _TOKEN.finditer(page):
        words.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        names = " ".join("".join(n) for n in _NAMES.findall(token["attributes"])) if "=" in token["attributes"] else ""
        if not token["end"] and not any(around in _ASIDE for around, _, _ in open_):
            elements.append((open_[-1][1] if open_ else "", f"<{tag} {names}>", [side for _, _, side in open_ if side]))
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            continue
        flush()
        heading = f"/{tag}" if _HEADING.fullmatch(tag) and not token["end"] else ""
        if tag in ("main", "h1") and not token["end"]:
            around = [side for _, _, side in open_ if side]
            for side in around:
                side.has_main |= tag == "main"
                side.has_heading |= tag == "h1"
                side.doubtful = True
            other_heading |= tag == "h1" and not any(side.header and not side.in_article for side in around)
        if token["end"]:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    break
                if open_[depth][0] in _HOLDERS and tag not in _HOLDERS | _ASIDE | _MAYBE_ASIDE:
                    break
        elif tag not in _VOID and (tag in _HOLDERS | _ASIDE | _MAYBE_ASIDE or "=" in token["attributes"]):
            path = open_[-1][1] if open_ else ""
            in_article = any(outer in ("article", "main") for outer, _, _ in open_)
            open_.append((tag, f"{path}/{tag}" if tag in _HOLDERS else path, _side(tag, names, in_article)))
    words.append(page[at:])
    flush()
    size = sum(len(text) for _, text, _ in blocks)
    texts, found = ([(path, part) for path, part, sides in parts if not any(side.stands(size, other_heading) for side in sides)] for parts in (blocks, elements))
    return texts, Counter(found)


def _key(*parts: str) -> int:
    return int.from_bytes(blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page with text: how often each text and each element occurs at its path. The page itself has no key.

    Pages with the same texts, such as one page under several addresses, have the same ``version``.
    """
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            blocks, elements = text_blocks(page or "")
            texts = Counter(_key(*block) for block in blocks)
            if texts:
                version = _key(*map(str, sorted(texts.elements())))
                rows.append((host, version, None, False, 1))
                rows += [(host, version, key, True, n) for key, n in texts.items()]
                rows += [(host, version, _key(*element), False, n) for element, n in elements.items()]
        names = ["host", "version", "key", "is_text", "n"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)


def without_template(blocks: list[tuple[str, str]], template: set[int]) -> list[str]:
    """The texts that are not the template's, and the template's headings that stand right over one of them."""
    texts, below = [], None
    for path, text in reversed(blocks):
        holder, _, last = path.rpartition("/")
        is_heading, fixed = bool(_HEADING.fullmatch(last)), _key(path, text) in template
        if not fixed or is_heading and below is not None and f"{below}/".startswith(f"{holder}/"):
            texts.append(text)
            below = holder if is_heading else path
        else:
            below = None
    return texts[::-1]


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
            texts.append("\n".join(without_template(text_blocks(page or "")[0], set(template or ()))))
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text (blocks joined by line ends) for each row of ``pages`` (page_id, url, html).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left
    out wherever they stand, and so are texts of the host's template, but for headings over other text. A template takes three different pages
    of a host; with fewer, a repeated text may as well be the article. A page without other text, or with null
    html, has an empty text. URLs without a host share one template. All rows are kept, repeated ones too.
    """
    steps = Steps(pages.sparkSession, "page-text")
    hosted = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/:?#]*)", 1)).alias("host"))
    parts = hosted.select("host", "html").mapInArrow(_occurrences, "host string, version bigint, key bigint, is_text boolean, n bigint")
    parts = parts.groupBy("host", "key", "is_text", "version").agg(F.max("n").alias("n"))
    # Parts with equal sums here occur equally often on each page.
    vector = F.sum(F.xxhash64("version", "n").cast("decimal(38,0)")).alias("vector")
    parts = parts.groupBy("host", "key", "is_text").agg(vector, F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= _LEAST_PAGES)
    parts = steps.save(parts, "parts")
    whole = _small(parts.where("key IS NULL").select("host", F.col("pages").alias("all_pages")))
    frequent = parts.join(whole, "host").where(F.col("pages") * _ONE_IN >= F.col("all_pages"))
    classes = frequent.where("NOT is_text").select("host", "vector").distinct()
    texts = steps.save(frequent.where("is_text").join(classes, ["host", "vector"], "left_semi").select("host", "key"), "template-texts")
    few = texts.count() <= _BROADCAST_ROWS
    templates = texts.groupBy("host").agg(F.collect_list("key").alias("template"))
    hosted = hosted.join(F.broadcast(templates) if few else templates, "host", "left")
    return hosted.select("page_id", "url", "html", "template").mapInArrow(_extracted, "page_id bigint, url string, text string")


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= _BROADCAST_ROWS else table
