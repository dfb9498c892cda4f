"""The main text of web pages as their best-scoring contiguous region.

A page is read as a sequence of words and tags.  Words score by the part of the page they
stand in, tags cost something, and one linear scan finds the region with the largest sum.
The scores come from pages whose own markup names the main text (a single article or main
element): log-odds of standing inside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tokenizing import slices
from reelhouse.sources.tables import read_table

#: Pages with marked main text to learn from at most.
LABELLED_PAGES = 2000
#: Scores of words and tags that no labelled page shows, and the largest score of a word.
NEW_WORD, NEW_TAG, LARGEST = 1.0, -1.0, 5.0

MARKS = {"article", "main"}
#: Elements that hold no main text, unless they surround it.
ASIDE = {"nav", "header", "footer", "aside", "form", "title", "head", "button", "select", "menu", "dialog", "noscript", "template"}
#: Words in an element's class, id or role that say the same.
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|"
                         r"nav\w*|newsletter|notices?|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that surround the main text whatever their names say.
AROUND = {"html", "body", *MARKS}
#: Elements whose words don't tell where the main text is.
LABELS = {"a", "head", "title", "button", "select", "template"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<names>(?>"[^"]*"|'[^']*'|[^'">])*+)>|<[!?/][^>]*>?|<[a-z][^<>]*\Z|(?P<text>[^<]+|<)""",
                     re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


class Token(NamedTuple):
    """A tag, or a run of text: where it stands, how many words it has, and whether main text surrounds it."""

    kind: str
    words: int
    text: str
    inside: bool
    aside: bool


class Element:
    """An element of a page: its parent, what would make it an aside, and how many words tell that it is none."""

    __slots__ = ("name", "parent", "why", "words", "inside", "block")

    def __init__(self, name: str, parent: Element | None, why: str = ""):
        self.name, self.parent, self.why, self.words = name, parent, why, 0
        self.inside = name in MARKS or parent is not None and parent.inside
        self.block = name if parent is None or name not in INLINE else parent.block


def settle_asides(elements: list[Element]) -> None:
    """Leave ``why`` to asides and what they contain; ``elements`` are in page order, the page itself first.

    An element is no aside if it surrounds the marked main text or, on a page that marks
    none, most words."""
    for e in reversed(elements[1:]):
        if e.name in LABELS:
            e.words = 0
        e.parent.words += e.words
    marks = [e for e in elements if e.name == "main" and e.words][:1] or [e for e in elements if e.name == "article" and e.words]
    if len(marks) == 1:
        around = marks[0]
        while around := around.parent:
            around.why = ""
    for e in elements[1:]:
        if len(marks) != 1 and 2 * e.words > elements[0].words:
            e.why = ""
        e.why = e.parent.why or e.why


def page_tokens(html: str) -> Iterator[Token]:
    """Tags and text runs of a page in order; comments, scripts and styles are left out."""
    top = Element("body", None)
    elements, parts = [top], []  # parts: the element they stand in, a tag or "", and text with its number of words
    for found in _TOKENS.finditer(html):
        if text := found["text"]:
            text = unescape(text)
            words = len(text.split())
            top.words += words
            parts.append((top, "", text, words))
        elif tag := found["tag"]:
            tag = tag.lower()
            if found["close"]:
                closed = top
                while closed.parent and closed.name != tag:
                    closed = closed.parent
                top = closed.parent or top
            elif tag not in EMPTY:
                if tag == "p" and top.name == "p":
                    top = top.parent
                names = " ".join(x.strip("\"'") for x in _NAMES.findall(found["names"]))
                named = None if tag in AROUND else ASIDE_NAMES.search(names)
                why = f"in <{tag}>" if tag in ASIDE else f"in {named[0].strip().lower()}" if named else ""
                # A header inside the main text holds its headline, not the page's.
                top = Element(tag, top, "" if top.inside and "header" in why else why)
                elements.append(top)
            parts.append((top, found["close"] + tag, "" if tag in INLINE - {"br"} else " " if tag == "br" else "\n", 0))
    settle_asides(elements)
    for element, tag, text, words in parts:
        aside = bool(element.why)
        if tag:  # a mark's own tags bound the main text from outside
            yield Token("<aside>" if aside else f"<{tag}>", 0, text, tag.strip("/") not in MARKS and element.inside, aside)
        else:
            yield Token(element.why or f"in {element.block}", words, text, element.inside, aside)


def fit_scores(pages: Iterable[str]) -> dict[str, float]:
    """Scores of word places and tags from pages with marked main text; others are ignored."""
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for html in pages:
        tokens = list(page_tokens(html))
        if sum(t.kind[1:-1] in MARKS for t in tokens) == 1:
            for t in tokens:
                (inside if t.inside and not t.aside else outside)[t.kind] += t.words or t.kind.startswith("<")
    scores = {}
    for kind in inside.keys() | outside.keys():
        odds = math.log((inside[kind] + 0.5) / (outside[kind] + 0.5))
        # Tags only ever cost: little where main text is full of them, much where they bound it.
        scores[kind] = -math.log1p(math.exp(-odds)) if kind.startswith("<") else max(-LARGEST, min(LARGEST, odds))
    return scores


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The text of the best region, one line per block; empty if no region scores above zero."""
    tokens = list(page_tokens(html or ""))
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, t in enumerate(tokens):
        if t.aside and t.inside:
            continue  # left out in any case, so it must not cut off what stands before it
        if t.kind.startswith("<"):
            total += scores.get(t.kind, NEW_TAG)
        else:
            total += t.words * scores.get(t.kind, -LARGEST if t.aside else NEW_WORD)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    lines = "".join(t.text if t.kind.startswith("<") else re.sub(r"\s+", " ", t.text) for t in tokens[first:last] if not t.aside)
    return "\n".join(line for x in lines.split("\n") if (line := " ".join(x.split())))


def extract_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every page; a null or empty page has empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, stop in slices(batch.column("html")):
                part = batch.slice(at, stop - at)
                texts = [main_text(html, scores) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
            .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint"))


def labelled_pages(pages: DataFrame) -> list[str]:
    """At most ``LABELLED_PAGES`` pages that mark their main text, drawn by a digest of the id."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id")
    drawn = marked.orderBy(F.xxhash64("page_id"), "page_id").limit(LABELLED_PAGES)
    return [r["html"] for r in pages.join(F.broadcast(drawn), "page_id", "left_semi").select("html").toLocalIterator()]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_main_text(pages, fit_scores(labelled_pages(pages)))
