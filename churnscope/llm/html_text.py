"""Extract the main text of web pages from flat text blocks.

A page is read as a list of text blocks. Each is described by its number of words and
the share of them in links, the same of the text before and after it, whether it is a heading,
and the kind of page part it stands in. A decision tree, trained on the small labelled table
below, tells text from menus, lists of links, notices and other surroundings. A form or a class word only marks a part: it is
taken for surroundings if most of the page's text stands in fewer marked parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.common import read_table, text_slices

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|select|textarea|button|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|</?[a-zA-Z][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Page parts by tag, and by the words in their class, id or role.
MAIN_TAGS, SIDE_TAGS = {"article", "main"}, {"nav", "header", "footer", "aside", "menu", "dialog"}
SIDE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo promoted related reply replies share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
AFTER_WORDS = set("comment comments disqus promoted related replies reply sponsored".split())  # surroundings wherever they follow text
VOID = set("area base br col embed hr img input link meta source track wbr p li td th tr dt dd option".split())  # no part of their own, or often left open
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NO_PART, MAIN, SIDE, AFTER = 0, 1, 2, 3

# Kinds of text before and after a block, as (words, link share); "none" where the page part begins or ends.
AROUND = {"none": [(0, 0.0)], "links": [(2, 1.0), (7, 0.9)], "short": [(2, 0.0), (5, 0.0)], "text": [(15, 0.0), (60, 0.2)]}
ANY = ",".join(AROUND)
# Labelled blocks: page part (0 none, 1 article, 2 surroundings); 1 for a heading; words; link share; the text before;
# the text after; 1 if the block is main text. A row stands for a block with each combination of its values.
LABELLED_BLOCKS = f"""
2 0,1 1,5,60   0,1     {ANY}            {ANY}            0
1 0   1,5,60   0,0.3   {ANY}            {ANY}            1
1 0   2,7,12   0.9,1   links            {ANY}            0
1 0   2,7,12   0.9,1   none,short,text  links            0
1 0   2,7,12   0.9,1   none,short,text  none,short,text  1
1 1   1,5,12   0       {ANY}            none,short,text  1
1 1   1,5,12   0       {ANY}            links            0
1 1   2,7,12   1       {ANY}            none,short,text  1
0 0   12,20,60 0,0.3   {ANY}            {ANY}            1
0 0   1,5,8    0       text             {ANY}            1
0 0   1,5,8    0       none,links       text             1
0 0   1,5,8    0       short            text             0
0 0   1,5,8    0       none,links,short none,links,short 0
0 0   2,7,20   0.7,1   links            {ANY}            0
0 0   2,7,20   0.7,1   none,short,text  none,links,short 0
0 0   2,7,20   0.7,1   text             text             1
0 1   1,5,12   0,1     {ANY}            text             1
0 1   1,5,12   0       text             short            1
0 1   1,5,12   0,1     {ANY}            links,none       0
0 1   1,5,12   0,1     none,links,short short            0
"""


def labelled_rows() -> tuple[np.ndarray, np.ndarray]:
    """The table of labelled blocks, all values combined: features as the tree reads them, and labels."""
    rows = []
    for line in LABELLED_BLOCKS.strip().split("\n"):
        *numbers, before, after, main = line.split()
        values = [[float(v) for v in cell.split(",")] for cell in numbers]
        around = [[pair for name in cell.split(",") for pair in AROUND[name]] for cell in (before, after)]
        rows += [(*own, *a, *b, float(main)) for *own, a, b in product(*values, *around)]
    table = np.array(rows)
    return table[:, :-1], table[:, -1]


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree by least Gini impurity: (feature, threshold, at or below, above), or a verdict."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= threshold
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[below], labels[~below]))
            best = min(best, (impurity, feature, threshold))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    below = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(rows[below], labels[below]), grow_tree(rows[~below], labels[~below])


def decide(tree: tuple | bool, row: tuple) -> bool:
    """The verdict of a tree on one block."""
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def text_blocks(html: str) -> list[tuple[int, int, int, float, str]]:
    """The text blocks of a page in order: page part, 1 for a heading, words, share of words in links, text."""
    blocks: list[tuple[int, int, int, float, str]] = []
    marked: list[int] = []  # of each block, the marked parts around it
    open_parts: list[tuple[str, int, int]] = []
    text_seen = False
    texts: list[str] = []
    linked, links, heading = [], 0, 0

    def close_block() -> None:
        nonlocal text_seen
        words = " ".join(unescape("".join(texts)).split())
        if words:
            n, own = words.count(" ") + 1, len(unescape(" ".join(linked)).split())
            part, marks = open_parts[-1][1:] if open_parts else (NO_PART, 0)
            blocks.append((part, heading, n, min(1.0, own / n), words))
            marked.append(marks)
            text_seen |= own < n / 2 and (part == MAIN or part == NO_PART and n >= (40 if marks else 20))
        texts.clear()
        linked.clear()

    def add(text: str) -> None:
        texts.append(text)
        if links:
            linked.append(text)

    at = 0
    for found in MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            texts.append(" ")
        if not tag or tag in INLINE:
            continue
        close_block()
        if tag in HEADINGS:
            heading = 0 if closing else 1
            continue
        heading = 0
        if tag in VOID:
            continue
        if closing:
            opened = next((k for k in range(len(open_parts) - 1, -1, -1) if open_parts[k][0] == tag), None)
            if opened is not None:
                del open_parts[opened:]
        elif not attributes.endswith("/"):
            outer, marks = open_parts[-1][1:] if open_parts else (NO_PART, 0)
            named = {word for groups in NAME.findall(attributes) for word in re.split(r"[^a-z]+", "".join(groups).lower())}
            if outer == MAIN:
                named.discard("header")  # an article's own heading
            own_header = tag == "header" and outer == MAIN
            if outer == AFTER or (text_seen and tag not in {"body", "html"} and named & AFTER_WORDS):
                outer = AFTER
            elif tag == "article" and outer == SIDE:
                outer, marks = NO_PART, 1  # a teaser, or the text after a part left open
            elif tag in MAIN_TAGS:
                outer, marks = MAIN, marks if outer == MAIN else 0
            elif tag in SIDE_TAGS and not own_header:
                outer = SIDE
            elif tag == "form" or (tag not in {"body", "html"} and named & SIDE_WORDS):
                marks += 1
            open_parts.append((tag, outer, marks))
    add(html[at:])
    close_block()
    unlinked = [0.0] * (max(marked, default=0) + 1)
    for (part, _, n, share, _), marks in zip(blocks, marked, strict=True):
        unlinked[marks] += n * (1 - share) if part < SIDE else 0
    usual = unlinked.index(max(unlinked))
    return [(SIDE if marks > usual else min(part, SIDE), *rest) for (part, *rest), marks in zip(blocks, marked, strict=True)]


def texts_before(blocks: list[tuple[int, int, int, float, str]]) -> list[tuple[int, float]]:
    """Words and link share of the text before each block, headings passed over; (0, 0.0) where another part begins."""
    found, last = [], (None, 0, 0.0)
    for part, heading, words, share, _ in blocks:
        found.append(last[1:] if last[0] == part else (0, 0.0))
        if not heading or last[0] != part:
            last = (part, 0, 0.0) if heading else (part, words, share)
    return found


def main_text(html: str, tree: tuple | bool) -> str:
    """The blocks that the tree takes for main text, one per line."""
    blocks = text_blocks(html)
    before, after = texts_before(blocks), texts_before(blocks[::-1])[::-1]
    return "\n".join(block[4] for block, a, b in zip(blocks, before, after, strict=True) if decide(tree, (*block[:4], *a, *b)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Pages with a column ``text`` of their main text in place of ``html``; a null or empty page has an empty one.

    White space within a block becomes one space and blocks are joined by line breaks.
    A column ``text`` that was there before is replaced; others are kept.
    """
    tree = grow_tree(*labelled_rows())

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(frames):
            yield part.assign(text=[main_text(html, tree) for html in part["text"]])

    raw = pages.drop("text").withColumnRenamed("html", "text")
    return raw.mapInPandas(extract, raw.schema)


def main_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
