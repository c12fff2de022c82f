"""Main text of web pages.

A page is flattened to text blocks, as a reader sees them. Each is described by
its word count and link density, by those of its neighbours, and by whether the
page's own markup places it in an article or in something around it. A decision
tree grown on a small labelled table tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that end the text block before them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead title tr ul""".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template svg math iframe object head textarea select button canvas audio video".split())
#: Of these, elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand around an article.
AROUND = frozenset("nav header footer aside form dialog menu".split())
#: Words in a class, id or role that mark what stands around an article.
AROUND_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments
complementary consent contentinfo cookie cookies copyright disqus footer form header masthead menu modal nav navbar
navigation newsletter notice pager pagination popup promo promotion recommended related replies reply search share
sharing sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar widget""".split())
#: Of these elements and words, those that never name a wrapper of the whole page.
NEVER_WRAPS = frozenset("nav header footer aside dialog menu".split())
NEVER_WRAPS_NAMES = frozenset("comment comments disqus replies reply".split())
#: Elements, classes and roles that hold an article.
ARTICLE_NAMES = frozenset("article main articlebody".split())

#: Elements that stand in a page's head. Any other ends it, as </head> may be left out.
HEAD = frozenset("base link meta noscript script style template title".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
#: Elements that an id names by what they say.
NAMED_BY_CONTENT = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    words: int
    #: Part of the words that are link text.
    links: float
    in_article: bool
    around: bool
    #: Kinds of elements around it that stand around an article, or wrap a whole page.
    wrappers: frozenset[str] = frozenset()


def _values(attributes: str, ids: bool) -> list[str]:
    return ["".join(value).lower() for kind, *value in _NAMES.findall(attributes) if ids or kind.lower() != "id"]


def _names(element: str, attributes: str, in_article: bool) -> set[str]:
    """What an element is called. Outside an article the parts of a compound
    name count too, as in ``site-footer``. Inside, ``entry-header`` is no header."""
    values = _values(attributes, element not in NAMED_BY_CONTENT)
    names = {w for v in values for w in (v.split() if in_article else _WORDS.findall(v))}
    return names - AROUND_NAMES if not in_article and names & ARTICLE_NAMES else names


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, in order, with character references decoded
    and white space reduced to single spaces. Unclosed elements end with the
    element around them."""
    out: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    outside = ("", False, False, False, frozenset())
    open_: list[tuple[str, bool, bool, bool, frozenset[str]]] = []  # name, hidden, in article, around, wrappers
    names: Counter[str] = Counter()  # of the open elements
    _, hidden, article, around, wrappers = outside
    link = 0

    def end_block():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = len(text.split())
            inside = len(html.unescape(" ".join(linked)).split())
            out.append(Block(text, words, min(1.0, inside / words), article, around, wrappers))
        parts.clear()
        linked.clear()

    def close():
        names[open_.pop()[0]] -= 1

    at = 0
    while True:
        tag = _MARKUP.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        name = (tag[2] or "").lower() if tag else ""
        if open_ and open_[-1][0] == "head" and (text.strip() or name and not tag[1] and name not in HEAD):
            close()
            _, hidden, article, around, wrappers = open_[-1] if open_ else outside
        if text and not hidden:
            parts.append(text)
            if link:
                linked.append(text)
        if not tag:
            break
        at = tag.end()
        if name in BLOCKS:
            end_block()
        elif name == "br" and not hidden:
            parts.append(" ")
        if not name or name in EMPTY:
            continue
        if tag[1]:
            left = names[name] - 1
            while names[name] > left >= 0:
                close()
        else:
            if name in ("p", "li", "option", "td", "th", "tr", "dd", "dt") and open_ and open_[-1][0] == name:
                close()
            _, h, a, r, w = open_[-1] if open_ else outside
            marks = _names(name, tag[3], a) if "=" in tag[3] else set()
            here = name in ARTICLE_NAMES or bool(marks & ARTICLE_NAMES)
            # A header inside an article that holds its headline belongs to it.
            beside = (name in AROUND and not (name == "header" and a)) or (bool(marks & AROUND_NAMES) and name not in ("body", "html"))
            never = beside and (name in NEVER_WRAPS or bool(marks & NEVER_WRAPS_NAMES))
            kind = " ".join([name, *_values(tag[3], False)]) if beside else name
            open_.append((name, h or name in HIDDEN, a or here, r or never, w | {kind} if beside and not never and kind not in w else w))
            names[name] += 1
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                if name in HIDDEN:
                    at = end.start() if end else len(page)
        _, hidden, article, around, wrappers = open_[-1] if open_ else outside
        link = sum(e[0] == "a" for e in open_[-8:])
    end_block()
    _unwrap(out)
    return out


def _unwrap(found: list[Block]) -> None:
    """Mark what stands in a wrapper as around the article, unless wrappers of
    its kind hold most of the unlinked words that may be the article's, as a form
    or a layout with a sidebar around the whole page does."""
    may = [b for b in found if not b.around]
    may = [b for b in may if b.in_article] or may
    held: Counter[str] = Counter()
    for b in may:
        for w in b.wrappers:
            held[w] += b.words * (1 - b.links)
    half = sum(b.words * (1 - b.links) for b in may) / 2
    for b in found:
        b.around = b.around or any(held[w] <= half for w in b.wrappers)


#: Labelled blocks. Columns: in something around an article, in an article;
#: words and link density of the block, of the one before and of the one after;
#: main text.
LABELLED = """
0 1 62 0.00 40 0.00 55 0.00 1
0 1  3 0.00 62 0.00 48 0.00 1
0 1  1 0.00  9 0.00 30 0.00 1
0 1  9 0.00  7 0.00 58 0.00 1
0 1 10 0.00  1 1.00 12 0.00 1
0 1 45 0.08 50 0.00 12 0.00 1
0 1 28 0.00 33 0.02  8 0.00 1
0 1 12 0.40 60 0.00 44 0.00 1
0 1  6 0.00  1 1.00 70 0.00 1
0 1  4 0.00  0 0.00  0 0.00 1
0 1 80 0.00  5 0.00  9 0.00 1
0 1  2 0.00  2 0.00  2 0.00 1
0 1 15 0.00 90 0.00  5 1.00 1
0 1  7 0.30  5 1.00 80 0.00 1
0 1 70 0.02 12 0.00  0 0.00 1
0 1  5 0.00 14 0.00  6 0.00 1
0 1 25 0.00 40 0.00  1 0.00 1
0 1  5 0.00  0 0.00  3 1.00 1
0 1  8 0.00  0 0.00 12 1.00 1
0 1  9 0.00  0 0.00 35 0.00 1
0 1  5 0.00  2 1.00  0 0.00 1
0 1 10 0.00 60 0.00  0 0.00 1
0 1 41 0.00 30 0.00  3 1.00 1
0 1  6 0.00  8 0.00  2 1.00 1
0 1  3 0.00  4 1.00  6 1.00 1
0 1  8 1.00 60 0.00  8 1.00 0
0 1  5 1.00  5 1.00  5 1.00 0
0 1  3 1.00 45 0.00 70 0.00 0
1 1 10 0.00 41 0.00 30 0.00 0
1 1 55 0.00 14 0.00 20 0.00 0
1 1  2 1.00 40 0.00  6 0.00 0
1 1 30 0.00 70 0.00 60 0.00 0
1 1  4 0.00 12 0.00 90 0.00 0
0 0 90 0.05 30 0.00 80 0.00 1
0 0 48 0.00  9 0.00 61 0.00 1
0 0 30 0.10 52 0.00 47 0.00 1
0 0 24 0.00 80 0.00 33 0.00 1
0 0 40 0.00  0 0.00  0 0.00 1
0 0 35 0.00  1 1.00  4 0.00 1
0 0 12 0.00 64 0.00 70 0.00 1
0 0  8 0.00 45 0.00 52 0.00 1
0 0 60 0.00 45 0.00  8 1.00 1
0 0 34 0.00 50 0.00  2 1.00 1
0 0 75 0.03  1 1.00  5 1.00 1
0 0 20 0.00 38 0.00  1 1.00 1
0 0 28 0.00  3 1.00  6 0.90 1
0 0  7 0.00 14 0.00 12 0.00 1
0 0  5 0.00  0 0.00  0 0.00 1
0 0  2 0.00  6 0.00  0 0.00 1
0 0  4 0.00  0 0.00 11 0.00 1
0 0  6 0.00 12 0.00  3 1.00 1
0 0  3 0.00  4 0.00  9 1.00 1
0 0  5 0.00  4 1.00 10 0.00 1
0 0  2 0.00  9 1.00  5 0.00 1
0 0 30 0.00  0 0.00 40 0.00 1
0 0 22 0.00  0 0.00  3 1.00 1
0 0  8 0.00  0 0.00 45 0.00 1
0 0  9 0.00  2 1.00 40 0.00 1
0 0  6 0.00  3 1.00 62 0.00 1
0 0 12 0.00  1 1.00 25 0.00 1
0 0 11 0.00 40 0.00  3 1.00 1
0 0  7 0.00 55 0.00  2 1.00 1
0 0 26 0.00  4 1.00  0 0.00 1
0 0  2 0.00  3 1.00  6 1.00 0
0 0  4 0.00  8 1.00 12 1.00 0
0 0  3 0.00  2 1.00  9 1.00 0
0 0  6 0.00  5 1.00 20 0.90 0
0 0  1 1.00  1 1.00  1 1.00 0
0 0  2 1.00  1 1.00  3 1.00 0
0 0  4 0.50  2 1.00  9 0.00 0
0 0  7 0.00  1 1.00  2 1.00 0
0 0  5 0.00  0 0.00  3 1.00 0
0 0  9 0.00  4 1.00  0 0.00 0
0 0 25 0.80  6 1.00 18 0.90 0
0 0 40 0.75 12 0.00  9 1.00 0
1 0  1 1.00  1 1.00  1 1.00 0
1 0  9 0.00  5 1.00 10 0.00 0
1 0 16 0.00 58 0.00  0 0.00 0
1 0 60 0.00 50 0.00 40 0.00 0
1 0 85 0.00 12 0.00 66 0.00 0
1 0 22 0.00 48 0.00 35 0.00 0
1 0 44 0.05  9 0.00 30 0.00 0
1 0  6 0.00 33 0.00 52 0.00 0
1 0 12 0.00  2 1.00 71 0.00 0
1 0 33 0.00 80 0.00  8 0.00 0
1 0 70 0.00 62 0.00 75 0.00 0
1 0  3 0.00  0 0.00 15 0.00 0
"""


def grow(x: np.ndarray, y: np.ndarray):
    """A decision tree: ``(feature, threshold, below, above)`` or a label. Splits
    lower the Gini impurity most, until leaves are pure."""
    if len(set(y)) == 1:
        return bool(y[0])
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for t in (values[1:] + values[:-1]) / 2:
            low = x[:, f] < t
            impurity = sum(m.sum() * y[m].mean() * (1 - y[m].mean()) for m in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, float(t)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, f, t = best
    low = x[:, f] < t
    return f, t, grow(x[low], y[low]), grow(x[~low], y[~low])


@lru_cache(maxsize=1)
def _tree():
    table = np.array([[float(v) for v in row.split()] for row in LABELLED.strip().splitlines()])
    return grow(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """The blocks of main text, one per line; empty if there are none."""
    found = blocks(page or "")
    lines = []
    for i, b in enumerate(found):
        before = found[i - 1] if i else Block("", 0, 0.0, False, False)
        after = found[i + 1] if i + 1 < len(found) else Block("", 0, 0.0, False, False)
        features = (b.around, b.in_article, b.words, b.links, before.words, before.links, after.words, after.links)
        node = _tree()
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] < node[1] else node[3]
        if node:
            lines.append(b.text)
    return "\n".join(lines)


def extracted(page: str | Column) -> Column:
    """String column with the main text of HTML pages; empty for a null page."""
    return F.pandas_udf(lambda pages: pages.map(main_text), "string")(page)
