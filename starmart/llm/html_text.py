"""Main text of web pages.

The standard library's parser streams a page's events; text between block-level tags makes lines.
Menus, adverts and the like are left out by their tags, roles and class names.  Of the other lines,
the ratio of text to tags shows which are prose: it is smoothed over neighbouring lines with a
Gaussian, and lines above the page's own spread count as content.  The element that holds most of
them is the article, and all of its lines are kept, so its short paragraphs stay as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.words import slices
from starmart.sources.tables import read_table

LINE_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
CONTAINERS = frozenset("article body div form main section table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(["article", "main"])
SKIPPED_TAGS = frozenset(
    "aside audio button canvas dialog embed footer head iframe map menu nav noscript object script select style"
    " svg template textarea title video".split()
)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo promotion related"
    " replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# What such a name may be joined with in an id.  Any other word makes it a topic: "related-work" is part of an article.
_NAME_FILLERS = frozenset("area articles bar block box container content form links list main page posts section site top wrap wrapper".split())
# Whole class names and ids of page frames; their parts alone also name parts of articles.
FRAME_NAMES = frozenset("header page-header site-header side-bar site-info copyright".split())
# Elements that never hold an article: one that begins inside them shows that their end tag is missing.
_NEVER_AROUND = frozenset(["header", "menu", "nav"])
# Tags that never have an end tag, so they open nothing.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
_NAME_PARTS = re.compile(r"[^a-z]+")
SPREAD = 1.0


class _Lines(HTMLParser):
    """Collects (text, tags, open containers) for every line outside skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.opened: list[tuple[str, int]] = []
        self.kinds: list[str] = []
        self.skipping, self.depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in ARTICLES and self.skipping in _NEVER_AROUND:
            self.skipping = ""
        if self.skipping:
            self.depth += tag == self.skipping
            return
        if tag in LINE_TAGS:
            self.end_line()
        elif tag == "br" or tag in ("td", "th"):
            self.parts.append(" ")
        if tag not in VOID_TAGS and self._skipped(tag, attrs):
            self.skipping, self.depth = tag, 1
        elif tag in CONTAINERS:
            self.opened.append((tag, len(self.kinds)))
            self.kinds.append(tag)

    def _skipped(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED_TAGS or tag == "header" and not any(kind in ARTICLES for kind, _ in self.opened):
            return True
        if tag in ("html", "body") or tag in ARTICLES:
            return False
        for name, value in attrs:
            if name == "hidden" or name == "role" and value in SKIPPED_ROLES:
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
            if name in ("class", "id") and value and tag not in HEADINGS:
                value = value.lower()
                parts = set(filter(None, _NAME_PARTS.split(value)))
                named = parts & SKIPPED_NAMES and (name == "class" or parts <= SKIPPED_NAMES | _NAME_FILLERS)
                if named or not FRAME_NAMES.isdisjoint(value.split()):
                    return True
        return False

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.skipping:
            self.depth -= tag == self.skipping
            if not self.depth:
                self.skipping = ""
            return
        if tag in LINE_TAGS:
            self.end_line()
        if tag in CONTAINERS:
            for at in range(len(self.opened) - 1, -1, -1):
                if self.opened[at][0] == tag:
                    del self.opened[at:]
                    break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at the end of a start tag closes only void elements.
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.lines.append((text, self.tags, tuple(number for _, number in self.opened)))
                self.tags = 0
            self.parts.clear()


def main_text(html: str, spread: float = SPREAD) -> str:
    """The lines of a page's article, joined by line breaks; empty if the page has no text."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    # Some sites wrap a whole page in a form; any smaller form is none of the article.
    outside = [line for line in lines if all(parser.kinds[number] != "form" for number in line[2])]
    if 2 * sum(len(text) for text, *_ in outside) >= sum(len(text) for text, *_ in lines):
        lines = outside
    if not lines:
        return ""
    ratio = np.array([len(text) / (tags + 1) for text, tags, _ in lines])
    reach = 2
    kernel = np.exp(-0.5 * np.arange(-reach, reach + 1) ** 2)
    # Ends are repeated, so that lines at the page's edges are not taken for thin ones.
    smooth = np.convolve(np.pad(ratio, reach, "edge"), kernel / kernel.sum(), "valid")
    cutoff = min(spread * smooth.std(), smooth.max())
    # A link beside a paragraph is smoothed up, but has few characters for its tags itself.
    content = (smooth >= cutoff) & (2 * ratio >= min(cutoff, ratio.max()))
    mass: dict[int, int] = defaultdict(int)
    for (text, _, around), chosen in zip(lines, content):
        if chosen:
            for number in around:
                mass[number] += len(text)
    articles = [n for n in mass if parser.kinds[n] in ARTICLES]
    if articles:
        # The outermost of equally heavy articles has the smallest number.
        best = max(articles, key=lambda n: (mass[n], -n))
    else:
        # Without one, the innermost element around all content lines.
        whole = max(mass.values(), default=0)
        total = sum(len(text) for (text, _, _), chosen in zip(lines, content) if chosen)
        best = max((n for n, size in mass.items() if size == whole == total), default=None)
    return "\n".join(text for text, _, around in lines if best is None or best in around)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """Put each page's main text in the place of a ``text`` column, or after all columns.

    Every row is returned.  A null or empty page has an empty text.
    """
    rows = packed(pages, id_column, html_column)

    def run(batches):
        for batch in slices(batches, "body"):
            texts = [main_text(html) if html else "" for html in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("body"), pa.array(texts, pa.string())], ["row", "body", "found"])

    out = rows.select("row", "body").mapInArrow(run, row_and(rows, "body string, found string"))
    return unpacked(out, pages.columns, **({html_column: F.col("body")} | {"text": F.col("found")}))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its address, main text and the text's length in characters."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
