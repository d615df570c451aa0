"""Main text of web pages by composite text density.

A page's markup becomes a tree of elements. Parts that announce themselves as
something else than the article (menus, footers, adverts, forms, ...) are left
out. Every other element has a density: its characters for each tag, lowered
where they are mostly link text. The element whose children's densities have
the largest sum holds the article. Parts of the article beside that element
are found by their density: it must reach the lowest one on the way from the
element to the page's body.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from math import e, log
from re import compile as pattern

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicstat.llm.storage import documents_only
from civicstat.session import ship_package

#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that start a new block of text and end an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu",
          "nav", "ol", "p", "pre", "section", "summary", "table", "tr", "ul"}
#: Elements that are never part of an article.
OTHER_PARTS = {"aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object", "script", "select",
               "style", "svg", "template", "textarea", "title"}
#: Words in the class, id or role of an element that tell the same.
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "menubar",
               "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "search",
               "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Which open elements a start tag ends, and the elements that it can't reach beyond.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

_NAME_PARTS = pattern(r"[A-Z]?[a-z]+|[A-Z]+")
SCHEMA = "page_id long, url string, text string"
ROWS = 200


class _Page(HTMLParser):
    """The elements of a page in order, each with its parent, and its pieces of text with the block they are in."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.tags, self.parents, self.other = ["body"], [0], [False]
        self.texts: list[tuple[int, int, str]] = []
        self.block = 0
        self.open = [0]
        self.counts: Counter[str] = Counter()
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self.block += 1
            self._end({"p"}, set())
        elif tag in ("br", "td", "th"):
            self.handle_data(" ")
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.other.append(tag in OTHER_PARTS or self._named_other(tag, attrs))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], self.block, data))

    def _end(self, tags: set[str], limits: set[str]) -> None:
        """Close the innermost open element of these kinds and all within it."""
        if not any(self.counts[tag] for tag in tags):
            return
        at = len(self.open) - 1
        while self.tags[self.open[at]] not in tags:
            if self.tags[self.open[at]] in limits:
                return
            at -= 1
        self.counts.subtract(self.tags[k] for k in self.open[at:])
        del self.open[at:]

    def _named_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "header" and not self.counts["article"]:
            return True
        if tag in ("article", "main"):
            names = [value for name, value in attrs if name == "class"]
            return any(word in ("comment", "comments") for value in names for word in _NAME_PARTS.findall(value or ""))
        return any(name == "hidden" or (name in ("class", "id", "role") and
                                        any(word.lower() in OTHER_NAMES for word in _NAME_PARTS.findall(value or "")))
                   for name, value in attrs)


def density(chars: int, tags: int, link_chars: int, links: int, page_links: float) -> float:
    """Characters for each tag, near 0 where most of them are link text.

    ``page_links`` is the share of link text in the whole page: on pages full of links, a few more weigh less.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    plain = log(chars / max(link_chars, 1) * tags / max(links, 1) + 1)
    linked = chars * link_chars / max(chars - link_chars, 1) + page_links * chars
    if link_chars >= chars:
        return 0.0
    return chars / tags * plain / log(log(linked + e) + e - 1)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block of text; empty where there is none."""
    page = _Page(html or "")
    size = len(page.tags)
    own = [0] * size
    for node, _, text in page.texts:
        own[node] += len(text.strip())
    _keep_page_forms(page, own)
    other = page.other
    for node in range(1, size):
        other[node] = other[node] or other[page.parents[node]]
    chars = [0 if other[k] else own[k] for k in range(size)]
    link_chars, tags, links = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        if other[node]:
            continue
        up = page.parents[node]
        is_link = page.tags[node] == "a"
        chars[up] += chars[node]
        link_chars[up] += chars[node] if is_link else link_chars[node]
        tags[up] += tags[node] + 1
        links[up] += links[node] + is_link
        if is_link:
            link_chars[node] = chars[node]
    page_links = link_chars[0] / max(chars[0], 1)
    dense = [density(chars[k], tags[k], link_chars[k], links[k], page_links) for k in range(size)]
    sums = [0.0 if other[k] or page.tags[k] == "a" else density(own[k], 1, 0, 0, page_links) for k in range(size)]
    for node in range(1, size):
        if not other[node]:
            sums[page.parents[node]] += dense[node]
    chosen = _article(page, dense, max(range(size), key=sums.__getitem__))
    inside = [False] * size
    for node in range(size):
        inside[node] = not other[node] and (node in chosen or inside[page.parents[node]])
    pieces = ((block, text) for node, block, text in page.texts if inside[node])
    blocks = (" ".join("".join(text for _, text in block).split()) for _, block in groupby(pieces, lambda piece: piece[0]))
    return "\n".join(block for block in blocks if block)


def _keep_page_forms(page: _Page, own: list[int]) -> None:
    """Leave out forms, but not one that is wrapped around the page and holds most of its text."""
    forms = [k for k, tag in enumerate(page.tags) if tag == "form"]
    if not forms:
        return
    total = own.copy()
    for node in range(len(own) - 1, 0, -1):
        if not page.tags[node] in OTHER_PARTS:
            total[page.parents[node]] += total[node]
    for node in forms:
        page.other[node] = 2 * total[node] < total[0] or page.other[node]


def _article(page: _Page, dense: list[float], best: int) -> set[int]:
    """The elements that make up the article around the one with the largest sum."""
    way = [best]
    while way[-1]:
        way.append(page.parents[way[-1]])
    declared = [node for node in way if page.tags[node] == "article"]
    if declared:
        return {declared[-1]}
    if best == 0:
        return {0}
    least, on_way = min(dense[node] for node in way), set(way)
    beside = {node for node in range(1, len(dense)) if page.parents[node] in on_way and node not in on_way and page.parents[node] != best
              and (dense[node] >= least or (node < best and page.tags[node] in ("h1", "h2")))}
    return {best} | beside


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            rows = batch.slice(start, ROWS)
            texts = pa.array([main_text(html.as_py()) for html in rows["html"]], pa.string())
            yield pa.record_batch({"page_id": rows["page_id"], "url": rows["url"], "text": texts})


def extract_articles(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The main text of every page: columns ``page_id``, ``url`` and ``text``.

    Pages without markup (null or empty), or with nothing but menus and the
    like, have an empty text. Repeated rows stay repeated, and null ids and
    addresses stay null. Other columns are ignored.
    """
    ship_package(spark)
    return documents_only(pages, "page_id", "url", "html").mapInArrow(_extract, SCHEMA)
