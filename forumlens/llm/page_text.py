"""Main text of web pages: flat text blocks, judged by a decision tree.

A page becomes a flat list of text blocks, cut at block-level tags. A block is
described by its word count and link density, those of the blocks before and
after it, and the kind of region it stands in. A decision tree, trained on the
small labelled table below, tells article text from everything else.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forumlens.llm.trees import Tree, fit_tree
from forumlens.sources.tables import read_table

# Tags, comments, and elements whose content is never text.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|textarea|select|svg|iframe|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
REGIONS = frozenset("html body div section article main nav header footer aside form ul ol dl table menu dialog figure fieldset details".split())
OUTSIDE = frozenset("nav footer aside form menu dialog".split())
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Parts of class names, ids and roles that tell what an element is for.
COMMENT_WORDS = frozenset("comment comments replies disqus".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal newsletter subscribe signup login"
    " nav navbar navigation menu breadcrumb breadcrumbs sidebar side widget related recommended share social tags footer masthead"
    " search form pagination pager contentinfo complementary".split()
)
# Parts that say nothing of their own: "post-comments-list" is a list of comments.
PLAIN_WORDS = frozenset("area bar block bottom box col container footer global header inner item items left links list main page panel post right row section site top wrap wrapper".split())

# word count and link density of the block, of the one before and of the one after;
# region (-1 menus, notices and the like, 0 unmarked, 1 article); 1 for article text
LABELLED = """
 1 1.0   0 0.0   1 1.0  -1 0
 2 1.0   1 1.0   3 1.0  -1 0
 9 0.0   2 1.0  60 0.0  -1 0
45 0.0  60 0.0  12 0.0  -1 0
12 0.1  80 0.0   0 0.0  -1 0
 5 0.0 120 0.0   0 0.0  -1 0
30 0.0  40 0.0  25 0.0  -1 0
90 0.0  70 0.0  85 0.0  -1 0
 1 0.0  55 0.0  40 0.0   1 1
 2 0.0   9 0.0   1 0.0   1 1
 8 0.0   5 0.0  70 0.0   1 1
75 0.0   8 0.0  90 0.0   1 1
60 0.1  30 0.0   1 0.0   1 1
 1 0.0   2 1.0   1 0.0   1 1
40 0.5  60 0.0  50 0.0   1 1
 3 1.0  50 0.0  45 0.0   1 1
 1 1.0   1 1.0   1 1.0   0 0
 3 1.0   2 1.0   4 1.0   0 0
 4 0.8   3 1.0   6 0.9   0 0
 2 0.0   1 1.0   2 1.0   0 0
 6 0.0   4 0.8   3 1.0   0 0
 9 0.6   0 0.0   5 0.7   0 0
 7 0.0  80 0.0   2 1.0   0 0
 5 0.0   0 0.0   3 1.0   0 0
25 0.7  10 0.8  12 0.9   0 0
45 0.0   7 0.0  60 0.0   0 1
80 0.0   6 0.0  75 0.0   0 1
35 0.1  70 0.0  40 0.0   0 1
60 0.2  45 0.0   3 1.0   0 1
30 0.0   3 1.0  55 0.1   0 1
 8 0.0  50 0.0  65 0.0   0 1
 7 0.0   2 1.0  70 0.0   0 1
 3 0.0  40 0.0  45 0.0   0 1
22 0.0  25 0.0  28 0.0   0 1
 70 0.0   3 1.0   2 1.0  -1 0
 95 0.0   4 0.0   0 0.0  -1 0
140 0.0   2 0.0   3 0.0  -1 0
260 0.0  90 0.0   4 1.0  -1 0
 64 0.1   0 0.0   1 1.0  -1 0
 55 0.0   1 0.0  58 0.0  -1 0
 82 0.0   3 0.0   2 0.0  -1 0
180 0.0  75 0.0   0 0.0  -1 0
 33 0.0   2 0.0   5 0.0  -1 0
 18 0.0  90 0.0  60 0.0  -1 0
  3 0.0  60 0.0  75 0.0  -1 0
 14 0.0   3 0.0   2 1.0  -1 0
 28 0.3 110 0.0  35 0.0  -1 0
  7 0.0   0 0.0  90 0.0  -1 0
 42 0.0  38 0.0  41 0.0  -1 0
110 0.2   6 0.5   9 0.8  -1 0
 13 0.0   4 0.0   3 1.0   1 1
 90 0.0  70 0.0   0 0.0   1 1
 24 0.2   2 0.0   2 0.0   1 1
  5 0.0  60 0.0   0 0.0   1 1
 30 0.0  60 0.0   0 0.0   0 1
 48 0.0  45 0.0   3 0.0   0 1
 19 0.0  52 0.0   2 1.0   0 1
 14 0.0  33 0.0   0 0.0   0 1
 12 0.0  90 0.0   4 0.0   0 1
 26 0.0   5 0.0   0 0.0   0 1
 40 0.0   4 0.0   6 0.0   0 1
 15 0.0   6 0.0  14 0.0   0 1
 13 0.0  20 0.0   5 0.0   0 1
 17 0.1   2 1.0  12 0.0   0 1
 36 0.0   0 0.0   0 0.0   0 1
 21 0.2  18 0.0   1 1.0   0 1
 50 0.1   3 1.0   4 1.0   0 1
 12 0.0   3 0.0  45 0.0   0 1
110 0.0  80 0.0   0 0.0   0 1
 65 0.0   5 0.0  11 0.3   0 1
 16 0.0  15 0.0  17 0.0   0 1
 28 0.3  35 0.0   8 0.0   0 1
  5 0.0   3 1.0  18 0.0   0 1
  4 0.0  16 0.0  22 0.0   0 1
  6 0.0   1 1.0  31 0.0   0 1
  2 0.0  27 0.0  15 0.0   0 1
  9 0.0  14 0.0  19 0.0   0 1
 14 0.9   3 1.0   2 1.0   0 0
 30 0.8  40 0.0  25 0.7   0 0
 18 0.7  60 0.0   0 0.0   0 0
 40 1.0   3 0.0   6 0.0   0 0
 12 1.0  20 0.0  45 0.0   0 0
  3 1.0   2 1.0  50 0.0   0 0
  1 1.0   0 0.0  33 0.0   0 0
  6 0.8   4 1.0  16 0.0   0 0
  4 0.0  45 0.0   0 0.0   0 0
  6 0.0  30 0.0   3 0.0   0 0
  3 0.0  22 0.0   2 1.0   0 0
  8 0.0   3 1.0   0 0.0   0 0
  5 0.0   6 0.0   4 0.0   0 0
"""
DEPTH = 6


@lru_cache(maxsize=1)
def block_tree() -> Tree:
    """The tree fitted on the labelled blocks."""
    table = np.array([line.split() for line in LABELLED.split("\n") if line], dtype=float)
    return fit_tree(table[:, :-1], table[:, -1], DEPTH)


def _purpose(attributes: str) -> str | None:
    """What an element's names say: ``comments``, ``outside`` (an advert, a menu and the like), ``unsure`` or nothing.

    A name that also holds other words, as ``job-search`` and ``no-sidebar``
    do, may mean anything.
    """
    found = set()
    for names in NAMES.findall(attributes):
        for name in " ".join(names).lower().split():
            parts = set(re.split("[_-]+", name)) - {""}
            telling = parts & (COMMENT_WORDS | OUTSIDE_WORDS)
            if telling or name == "site-header":
                sure = not parts - telling - PLAIN_WORDS
                found.add("unsure" if not sure else "comments" if parts & COMMENT_WORDS else "outside")
    return next((purpose for purpose in ("comments", "outside", "unsure") if purpose in found), None)


def _region(tag: str, attributes: str, around: tuple[int, int]) -> tuple[int, int]:
    """Kind of region that an element opens inside one of kind ``around``, and how many regions marked by name hold it.

    Kinds are -2 for menus, comments and the like, where nothing is article
    text, -1 for a region only marked by its class or id, which may still hold
    an article, 0 for unmarked ones and 1 for articles. A part of an article
    with an unsure name counts as unmarked, so that its words and links decide.
    """
    kind, marks = around
    if kind == -2 or tag in OUTSIDE or (tag == "header" and kind == 0):
        return -2, marks
    if "=" in attributes and tag not in ("html", "body", "main", "article"):
        purpose = _purpose(attributes)
        if purpose == "comments":
            return -2, marks
        if purpose == "outside":
            return -1, marks + 1
        if purpose == "unsure":
            return min(kind, 0), marks
    elif tag == "article" and kind != 0 and "comment" in attributes.lower():
        return -2, marks
    return (1 if tag in ("article", "main") else kind), marks


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """``(text, words, link density, region)`` of each non-empty block, in page order.

    Teasers in a sidebar are often articles too. So articles count down to the
    depth of marked regions at which most article words stand, and no deeper.
    """
    blocks: list[tuple[str, int, float, tuple[int, int]]] = []
    open_regions: list[tuple[str, tuple[int, int]]] = []
    pieces: list[str] = []
    linked: list[str] = []
    in_link, at = False, 0

    def close_block() -> None:
        words = html.unescape("".join(pieces)).split()
        if words:
            of_links = len(html.unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), len(words), min(1.0, of_links / len(words)), open_regions[-1][1] if open_regions else (0, 0)))
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            pieces.append(text)
            if in_link:
                linked.append(text)

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag, closing = m[3].lower(), bool(m[2])
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            add(" ")
        elif tag not in INLINE:
            close_block()
            if tag in REGIONS:
                if not closing:
                    open_regions.append((tag, _region(tag, m[4], open_regions[-1][1] if open_regions else (0, 0))))
                elif any(t == tag for t, _ in open_regions):
                    while open_regions.pop()[0] != tag:
                        pass
    add(page[at:])
    close_block()
    depths: Counter[int] = Counter()
    for _, n, _, (kind, marks) in blocks:
        if kind == 1:
            depths[marks] += n
    depth = max(depths, key=lambda d: (depths[d], -d), default=0)
    return [(text, n, share, -1 if kind < 0 or marks > depth else kind) for text, n, share, (kind, marks) in blocks]


def main_text(page: str | None) -> str:
    """The article of one page: its blocks joined by line breaks; empty for null or a page without one."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    own = np.array([b[1:3] for b in blocks], dtype=float)
    inside = own * np.array([[b[3] >= 0] for b in blocks])  # a notice or comment next to a block says nothing about it
    around = np.vstack([np.zeros((1, 2)), inside, np.zeros((1, 2))])
    features = np.hstack([own, around[:-2], around[2:], np.array([[b[3]] for b in blocks], dtype=float)])
    return "\n".join(b[0] for b, share in zip(blocks, block_tree().predict(features)) if share >= 0.5)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"]
            )

    pages = pages.selectExpr("CAST(page_id AS long) AS page_id", "CAST(url AS string) AS url", "html")
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
