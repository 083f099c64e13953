"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page is a line. Sums of text
lengths over a sliding window of lines surge where the article begins and dive
to nothing where it ends; what lies between is kept.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchside.llm.text import text_slices
from pitchside.llm.workers import prepare_workers

#: Lines in a window, and characters in a window at which the article surges.
WINDOW = 3
SURGE = 86

#: Elements whose content is no text of the article.
DROPPED = frozenset("""head nav header footer aside form button select textarea iframe object svg canvas
    audio video dialog menu noscript template""".split())
#: Elements that open or close a block.
BLOCKS = frozenset("""address article blockquote br body center dd details div dl dt fieldset figcaption figure
    h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Blocks that can be the parent of an article's blocks; the others are part of its text.
PARENTS = frozenset("article body center div fieldset main section td".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Whole class names, ids and roles that mark boilerplate; wrappers of an article are often named after parts of these.
MARKS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus footer header menu modal nav navbar navigation
    newsletter notice notices pagination popup promo promotion related search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget
    ad-banner ad-container ad-slot adsbygoogle comment-form comment-list comments-area cookie-banner cookie-consent
    cookie-notice main-nav main-navigation nav-bar nav-menu newsletter-signup post-navigation related-articles
    related-links related-posts share-buttons site-footer site-header site-navigation social-links social-share
    top-nav""".split())

_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)(?:>|\Z)""")
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ARTICLE = re.compile(r"<article\b", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true""", re.I)


def _is_boilerplate(name: str, attributes: str) -> bool:
    if name in DROPPED:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    marks = {x for value in _NAMED.findall(attributes) for x in value.strip("\"'").lower().split()}
    return not MARKS.isdisjoint(marks) or bool(_HIDDEN.search(attributes))


def page_lines(page: str, spare_articles: bool = False) -> list[tuple[str, int, bool]]:
    """The page's blocks: text, characters of it outside links, and whether an article or main element holds it.

    Where boilerplate is left out, as many empty lines stand as a window has,
    unless it stood between blocks of one parent element.
    A main element is never left out with what holds it; with
    ``spare_articles``, neither is the page's first article element.
    """
    page = _RAW.sub("", page)
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    plain = depth = inside = links = at = 0
    dropped = ""  # the element that is being left out
    reached = False  # whether an article or main element has begun
    parents, opened, numbers = [("", 0)], Counter(), count(1)  # the open parents, each with its number
    bare = False  # whether text stands in the innermost parent itself, which is then a block of the next one
    gaps: set[int] = set()  # parents in which boilerplate was left out since the last line
    last: set[int] = set()  # parents of the last line

    def end_line() -> None:
        nonlocal plain, last
        if text := " ".join(html.unescape("".join(parts)).split()):
            own = {number for _, number in parents[-2 if bare else -1:]}
            if not gaps <= own & last:
                lines.extend([("", 0, inside > 0)] * WINDOW)
            gaps.clear()
            last = own
            lines.append((text, plain, inside > 0))
        parts.clear()
        plain = 0

    def add(text: str) -> None:
        nonlocal plain
        if text and not dropped:
            parts.append(text)
            if not links:
                plain += len(text.strip())

    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        closes, name = bool(tag[1]), tag[2].lower()
        if dropped in ("p", "li") and name in BLOCKS and not closes:
            dropped = ""  # these end where the next block begins
        if dropped != "template" and not closes and (name == "main" or name == "article" and spare_articles and not reached):
            dropped = ""
        if dropped:
            if name == dropped:
                depth += -1 if closes else 1
                if not depth:
                    dropped = ""
            continue
        if not closes and name not in VOID and not tag[3].endswith("/") and _is_boilerplate(name, tag[3]):
            end_line()
            gaps.add(parents[-1][1])
            dropped, depth = name, 1
            continue
        if name in BLOCKS:
            end_line()
            if name not in VOID:
                bare = name in PARENTS and not closes
            if name in PARENTS and not closes:
                parents.append((name, next(numbers)))
                opened[name] += 1
            elif opened[name]:
                ended = ""
                while ended != name:
                    ended = parents.pop()[0]
                    opened[ended] -= 1
        if name in ("article", "main"):
            reached = True
            inside = max(0, inside + (-1 if closes else 1))
        elif name == "a":
            links = 0 if closes else 1
    add(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none.

    Where an article or main element exists, only lines inside it are looked
    at. If all article elements stand in what looks like boilerplate, the first
    is taken where it is longer than the text found without it.
    """
    lines = page_lines(page or "")
    text = _surging_text(lines)
    if page and not any(line and held for line, _, held in lines) and _ARTICLE.search(page):
        text = max(text, _surging_text(page_lines(page, spare_articles=True)), key=len)
    return text


def stretches(lengths: np.ndarray, window: int = WINDOW, surge: int = SURGE) -> list[tuple[int, int]]:
    """Where lines of these lengths surge and where they dive.

    The sum over a window of lines leaves zero where a stretch begins and is
    zero again where it dives. A stretch surges if its highest sum reaches
    ``surge``; if none does, the highest of all are taken.
    """
    sums = np.convolve(lengths, np.ones(window, np.int64))[window - 1:]  # of the lines from each on
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    found = list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))
    tops = [int(sums[a:b].max()) for a, b in found]
    return [x for x, top in zip(found, tops, strict=True) if top >= min(surge, max(tops))]


def _surging_text(lines: list[tuple[str, int, bool]]) -> str:
    """Text of the stretches that surge; links count as length in an article only, as elsewhere they are menus."""
    marked = any(text and held for text, _, held in lines)
    if marked:
        lines = [(text, len(text), True) if held else ("", 0, False) for text, _, held in lines]
    lengths = np.array([plain for _, plain, _ in lines], np.int64)
    kept: list[str] = []
    for start, end in stretches(lengths) if len(lengths) else []:
        first = start + int(np.argmax(lengths[start:end] > 0))
        kept += [text for text, _, _ in lines[first:end] if text]
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page from its whole ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. A null page has an
    empty text. Rows are neither dropped nor joined, so repeated ones stay;
    other columns are ignored.
    """
    prepare_workers(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(x) for x in batch["html"].to_pylist()]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    return pages.selectExpr("CAST(page_id AS long) AS page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
