"""Main text of web pages.

What an ``article`` or ``main`` element holds is the article.  All other word sequences of a host's
pages form one suffix array, kept to the depth of REPEAT words: suffixes that agree so far and come
from different pages are boilerplate.  The words they cover are removed on every page, and the
unique runs stay.  Markup then checks these: what stands in menus, headers, footers, sidebars, notices,
adverts, forms, scripts and comments isn't part of the text, even if no other page has it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.storage import stored
from cabcast.llm.url_filter import host_of

#: Words that two pages of a host must have in common, in a row, to count as boilerplate.
REPEAT = 6

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)", re.S)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "math", "object"}
_DROPPED = _RAW | {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button"}
_MAIN = {"article", "main"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that stay on their line but part words.
_SPACING = {"br", "td", "th", "img"}
#: What the class, id or role of an element that is not part of the article calls it.
_CHROME = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
    "gdpr", "hidden", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that may follow: a "comment-list" holds comments.
_HOLDERS = {"area", "bar", "block", "box", "buttons", "container", "form", "inner", "item", "items", "links", "list",
            "posts", "section", "slot", "unit", "wrap", "wrapper"}
#: Words that make a name speak of the layout: a page that "has-sidebar" is no sidebar.
_LAYOUT = {"has", "no", "not", "with", "without"}
_ARTICLE = {"articlebody", "main"}


def _is_chrome(name: str) -> bool:
    """Whether a class name, id or role names something outside the article, as ``site-footer`` and
    ``ad-slot`` do, but ``share-price`` and ``no-sidebar`` don't."""
    words = [w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    while len(words) > 1 and words[-1] in _HOLDERS:
        words.pop()
    return bool(words) and words[-1] in _CHROME and _LAYOUT.isdisjoint(words)


def _zone(tag: str, attributes: str) -> str:
    """``drop``, ``main`` or nothing for an element that decides nothing."""
    if tag in _DROPPED:
        return "drop"
    found = ""
    for name, value in _NAMED.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return "drop"
        if tag not in ("html", "body") and name in ("class", "id", "role") and any(map(_is_chrome, value.split())):
            return "drop"
        if name in ("role", "itemprop") and value.lower() in _ARTICLE:
            found = "main"
    return "main" if tag in _MAIN else found


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """The page's visible blocks in order, each with its zone: ``main`` for the article,
    ``drop`` for what markup rules out, empty for what it leaves open."""
    html = html or ""
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    count = {"drop": 0, "main": 0, "": 0}
    opened: dict[str, int] = {}
    words: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append(("drop" if count["drop"] else "main" if count["main"] else "", text))

    def close(tag: str) -> None:
        while stack:
            name, zone = stack.pop()
            opened[name] -= 1
            count[zone] -= 1
            if name == tag:
                break

    position = 0
    while match := _MARKUP.search(html, position):
        words.append(html[position:match.start()])
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if tag in _SPACING:
            words.append(" ")
        elif tag not in _INLINE:
            flush()
        if match["end"]:
            if opened.get(tag):
                flush() if tag not in _INLINE or count["drop"] else None
                close(tag)
            continue
        if tag in _VOID:
            continue
        if tag in _RAW:
            # Their content is no markup: go on behind the end tag.
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)", re.I).search(html, position)
            if not match["attributes"].endswith("/"):
                position = end.start() if end else len(html)
            continue
        if tag in ("p", "li") and opened.get(tag) and next(n for n, _ in reversed(stack) if n not in _INLINE) == tag:
            close(tag)
        zone = _zone(tag, match["attributes"])
        if zone:
            flush()
        stack.append((tag, zone))
        opened[tag] = opened.get(tag, 0) + 1
        count[zone] += 1
    words.append(html[position:])
    flush()
    return blocks


def _parsed(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, the blocks ``outside`` the article and their digest ``page``, and the blocks that
    may be ``kept``: for each its text and -1, or nothing and its number among those outside."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers, outside = [], [], []
            for html in batch.column(3):
                texts, places, others = [], [], []
                for zone, text in page_blocks(html.as_py()):
                    if zone != "drop":
                        texts.append(text if zone == "main" else "")
                        places.append(-1 if zone == "main" else len(others))
                    if zone != "main":
                        others.append(text)
                kept.append(texts)
                numbers.append(places)
                outside.append(others)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(kept, pa.list_(pa.string())), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(outside, pa.list_(pa.string()))], names=["page_id", "url", "host", "kept", "numbers", "outside"])

    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host_of(F.col("url")).alias("host"),
                         F.col("html").cast("string").alias("html"))
            .mapInArrow(parse, "page_id long, url string, host string, kept array<string>, numbers array<int>, outside array<string>")
            .withColumn("page", F.xxhash64("outside")))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``, and ``n_repeated``, the
    words outside its article that other pages of the host have too.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds.  Null and empty pages, and pages that hold nothing
    of their own, have an empty text.  Repeated rows give repeated results and don't count as different
    pages, nor do copies of one page; other columns are ignored; an empty table gives no
    rows.  Pages with a null URL share the empty host.
    """
    # Articles are the larger part by far.  Reading them anew takes less room than storing them.
    parsed = _parsed(pages)
    outside = stored(parsed.where("size(outside) > 0").select("host", "page", "outside").dropDuplicates(["host", "page"]), "page_blocks")
    own = _unique_runs(outside).hint("shuffle_hash")
    # Markup has the last word: what it rules out isn't among the kept blocks.
    blocks = F.transform("kept", lambda block, i: F.when(F.get("numbers", i) < 0, block).otherwise(F.get("own", F.get("numbers", i))))
    text = F.array_join(F.filter(blocks, lambda block: block != ""), "\n")
    return (parsed.drop("outside").join(own, ["host", "page"], "left").select("page_id", "url", text.alias("text"), "n_repeated")
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"), F.coalesce("n_repeated", F.lit(0)).alias("n_repeated")))


def _repeated_runs(blocks: DataFrame) -> DataFrame:
    """The suffix array of each host: its ``blocks`` with the ``starts`` of runs that other pages have too.

    Suffixes are sorted by their first REPEAT words, so that those which agree so far are neighbours; a block
    with fewer words is one suffix.  Equal blocks enter the array once, with the first and last of their pages.
    """
    words = F.split("block", " ")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - REPEAT + 1))
    suffixes = (blocks.groupBy("host", "block").agg(F.min("page").alias("first"), F.max("page").alias("last"))
                .withColumn("start", F.explode(starts))
                .withColumn("suffix", F.array_join(F.slice(words, F.col("start"), F.lit(REPEAT)), " ")))
    alike = Window.partitionBy("host", "suffix")
    return (suffixes.withColumn("repeated", F.min("first").over(alike) != F.max("last").over(alike)).where("repeated")
            .groupBy("host", "block").agg(F.collect_set("start").alias("starts")))


def _unique_runs(outside: DataFrame) -> DataFrame:
    """Per ``host`` and ``page`` its ``own`` words in each block, without the runs that other pages of the host
    have too, and the number of words in these."""
    blocks = outside.select("host", "page", F.posexplode("outside").alias("number", "block"))
    words = F.split("block", " ")
    left = F.filter(words, lambda word, i: ~F.exists("starts", lambda s: (i + 1 >= s) & (i + 1 < s + REPEAT)))
    shared = _repeated_runs(blocks).select("host", "block", F.array_join(left, " ").alias("left"),
                                           (F.size(words) - F.size(left)).cast("long").alias("n"))
    return (blocks.join(shared, ["host", "block"], "left")
            .groupBy("host", "page").agg(F.array_sort(F.collect_list(F.struct("number", F.coalesce("left", "block").alias("left")))).alias("found"),
                                         F.coalesce(F.sum("n"), F.lit(0)).alias("n_repeated"))
            .select("host", "page", F.col("found.left").alias("own"), "n_repeated"))
