"""Extract the main text of web pages.

A page is read as a flat list of text blocks.  A block is described by its
word count and link density, those of the blocks before and after it, and
whether its containers are named as the article or as something around it.  A
small decision tree, fitted on a labelled table, says which blocks are the
article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .workers import import_on_workers, table, text_or_empty

# Values may be quoted and of any length.  A quote that nothing closes is an ordinary character, so every tag ends at
# the page's last bracket at the latest, and no part of a page is read again for each tag.
VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
ATTRIBUTES = rf"(?:[^>=]++|{VALUE})*+"
# Comments, elements without readable text, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|title|textarea|template|iframe|noembed|xmp)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{ATTRIBUTES})>"
    r"|<[!?/][^<>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(rf"([^\s=/]++)\s*+({VALUE})?+")
NAMING = ("class", "id", "role", "aria-label")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
# Elements that stand around an article, not in it.
AROUND = frozenset("nav footer aside form dialog menu button select noscript svg head object".split())
# Words in class, id and role that name such parts.
AROUND_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies copyright "
    "disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice notification overlay pager "
    "pagination popup promo promotion recommended related share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments discussion disqus replies reply respond".split())

# Invented examples: words, link density, the same of the block before and after, container (1 article, -1 around
# it, 0 unnamed), and whether the block is the article's.
LABELLED = """
 1 0.0   0 0.0  60 0.0  1 1
 8 0.0   0 0.0  90 0.0  1 1
 1 0.0  40 0.0  12 0.0  1 1
60 0.0   8 0.0  75 0.0  1 1
25 0.3  60 0.1  30 0.0  1 1
 4 1.0  50 0.0  44 0.0  1 1
12 1.0  12 1.0  12 1.0  1 1
 2 0.0   1 0.0   0 0.0  1 1
 1 1.0   0 0.0   1 1.0 -1 0
 3 1.0   3 1.0   2 1.0 -1 0
 9 0.0   1 1.0   8 0.0 -1 0
70 0.0   5 0.0  80 0.0 -1 0
35 0.1  90 0.0   0 0.0 -1 0
 6 0.2  70 0.0   0 0.0 -1 0
18 0.0  20 0.0   0 0.0  1 1
 5 0.2   0 0.0   4 1.0  1 1
33 0.0   2 0.0   3 0.0  1 1
 6 0.9   3 0.0   0 0.0  1 1
80 0.0  90 0.1   6 0.0  1 1
20 0.0  15 0.0  18 0.0 -1 0
50 0.0  60 0.0  55 0.0 -1 0
12 0.4   0 0.0  70 0.0 -1 0
 4 0.0  30 0.0  25 0.0 -1 0
28 0.0   3 1.0   6 0.0 -1 0
15 1.0  15 1.0  15 1.0 -1 0
 3 1.0   2 1.0   4 1.0  1 1
 1 1.0   3 1.0  80 0.0  1 1
14 0.9  10 0.9   9 0.8  1 1
40 0.8  30 0.9  35 0.9  1 1
25 0.7  60 0.0   5 1.0  1 1
 4 0.0   3 1.0   2 1.0  1 1
 6 0.0   4 0.0   3 0.0  1 1
 5 0.3   6 0.0   0 0.0  1 1
 8 0.0   5 0.5   4 0.0  1 1
13 0.0   6 0.0   4 0.0  1 1
11 0.0   0 0.0  30 1.0  1 1
90 0.0   6 0.0  70 0.0  0 1
24 0.0  30 0.0   5 0.0  0 1
20 0.1  21 0.0   9 0.0  0 1
10 0.0  20 0.1   2 0.0  0 1
 2 0.0   0 0.0  22 0.0  0 1
 2 0.0   9 0.0   0 0.0  0 1
45 0.1  90 0.0  30 0.0  0 1
30 0.0  45 0.0   3 1.0  0 1
22 0.0   4 0.5  25 0.0  0 1
16 0.2  60 0.0  50 0.1  0 1
 7 0.0   2 1.0  80 0.0  0 1
 5 0.0  55 0.0  65 0.1  0 1
 9 0.0  40 0.0  35 0.0  0 1
 3 0.0  70 0.0  50 0.0  0 1
 2 1.0   0 0.0   2 1.0  0 0
 3 1.0   2 1.0   4 1.0  0 0
 1 1.0   3 1.0  80 0.0  0 0
14 0.9  10 0.9   9 0.8  0 0
40 0.8  30 0.9  35 0.9  0 0
25 0.7  60 0.0   5 1.0  0 0
 4 0.0   3 1.0   2 1.0  0 0
 6 0.0   4 0.0   3 0.0  0 0
 5 0.3   6 0.0   0 0.0  0 0
 8 0.0   5 0.5   4 0.0  0 0
"""
DEEPEST = 8


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = DEEPEST):
    """A decision tree as nested (feature, threshold, low, high), by Gini impurity; a leaf is a bool."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < threshold
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), low
    if best is None:
        return bool(share >= 0.5)
    _, feature, threshold, low = best
    return (feature, threshold, fit_tree(rows[low], labels[low], depth - 1),
            fit_tree(rows[~low], labels[~low], depth - 1))


def article_tree():
    """The tree fitted on the labelled table."""
    data = np.array([line.split() for line in LABELLED.strip().splitlines()], dtype=float)
    # The container comes first, so that it wins among equal splits.
    return fit_tree(data[:, [6, 0, 1, 2, 3, 4, 5]], data[:, 7])


def is_article(tree, features: tuple) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if features[feature] < threshold else high
    return tree


def container(tag: str, attributes: str) -> str:
    """What an element's name and attributes make of its content: article, header, around, comments or nothing."""
    if attributes:
        own: dict[str, str] = {}
        for name, value in ATTRIBUTE.findall(attributes):
            own.setdefault(name.lower(), value[1:].strip().strip("\"'"))
        if "hidden" in own or own.get("aria-hidden", "").lower() == "true" or INVISIBLE.search(own.get("style", "")):
            return "around"
        names = {part.lower() for name in NAMING if name in own for part in PARTS.findall(own[name])}
        if names & COMMENT_NAMES:
            return "comments"
        if names & AROUND_NAMES and tag not in ("html", "body", *ARTICLE):
            return "around"
    return "article" if tag in ARTICLE else "around" if tag in AROUND else "header" if tag == "header" else ""


def text_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """(text, words, link density, container) of every block, in page order."""
    out: list[tuple[str, int, float, int]] = []
    opened: list[tuple[str, str]] = []
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def place() -> int:
        kinds = [kind for _, kind in opened if kind]
        if "comments" in kinds:
            return -1
        if "article" not in kinds:
            return -1 if kinds else 0
        # What was left open before the article began doesn't hold it, and an article's own header is part of it.
        return -1 if "around" in kinds[len(kinds) - kinds[::-1].index("article"):] else 1

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            words = text.count(" ") + 1
            inside = len(unescape("".join(linked)).split())
            out.append((text, words, min(1.0, inside / words), place()))
        pieces.clear()
        linked.clear()

    def keep(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text + " ")

    at = 0
    for match in MARKUP.finditer(page, 0, page.rfind(">") + 1):  # no tag can end after the last bracket
        if match.start() > at:
            keep(page[at:match.start()])
        at = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        ends = match["end"] == "/"
        if tag == "a":
            in_link = not ends
        if tag == "br":
            keep(" ")
        elif ends:
            if tag in BLOCKS:
                flush()
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth][0] == tag:
                    if opened[depth][1]:
                        flush()
                    if tag in BLOCKS:
                        del opened[depth:]
                        in_link = False
                    else:
                        del opened[depth]
                    break
        else:
            kind = container(tag, match["attributes"])
            if kind or tag in BLOCKS:
                flush()
            if tag in BLOCKS:
                if opened and opened[-1][0] == "p" or tag == "p" and any(name == "p" for name, _ in opened):
                    while opened.pop()[0] != "p":  # a paragraph holds no blocks, so its end was left out
                        pass
            if tag not in VOID and not match["attributes"].endswith("/"):
                opened.append((tag, kind))
    if at < len(page):
        keep(page[at:])
    flush()
    return out


def main_text(page: str, tree) -> str:
    """The article's blocks, one per line."""
    blocks = text_blocks(page)
    around = [(0, 0.0), *((words, density) for _, words, density, _ in blocks), (0, 0.0)]
    return "\n".join(text for i, (text, words, density, kind) in enumerate(blocks)
                     if is_article(tree, (kind, words, density, *around[i], *around[i + 2])))


def extract(pages: DataFrame, html_column: str = "html", to: str = "text") -> DataFrame:
    """Replace a page's ``html`` by its main text, in column ``to``.

    Character references are decoded and white space in a block becomes one
    space.  A null or empty page, or one without an article, gives the empty
    text.  All other columns are kept, but for one already named ``to``.
    """
    import_on_workers(pages.sparkSession)
    tree = article_tree()
    kept = [c for c in pages.columns if c.lower() not in (html_column.lower(), to.lower())]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], text_or_empty(html_column).alias("_page"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py(), tree) for page in batch.columns[-1]], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], to])

    return rows.mapInArrow(run, StructType([*rows.drop("_page").schema.fields, StructField(to, StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = extract(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
