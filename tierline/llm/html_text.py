"""Main text of web pages.

A page is read as a flat list of text blocks. Each block is described by its
word count and link density, those of the blocks before and after it, and the
kind of region it stands in. A decision tree, grown here from a small table of
labelled blocks, tells article text from menus, adverts and the like.

Defined results: a null or empty page has no text. References are decoded, runs
of white space inside a block become one space, and blocks are joined by a
blank line. Unclosed tags, comments and scripts end with the page.
Repeated rows give equal texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.llm.shared import few

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "title", "noscript", "template", "textarea", "iframe", "object", "svg", "math", "select", "audio", "video", "canvas"}
#: Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr", "br",
}
#: Elements, and words in the class, id or role of others, that hold no article text.
ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "captcha", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words that say where an element stands or how it is built. A name of ASIDE_WORDS and these alone names the whole element,
#: as in "left-sidebar" or "related-posts"; any other word makes it a name of something else, as in "share-story".
PLACE_WORDS = {
    "area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "content", "fixed", "form", "global", "group", "icons",
    "inner", "item", "items", "left", "link", "links", "list", "main", "message", "outer", "overlay", "page", "panel", "posts", "primary", "right", "row",
    "secondary", "section", "site", "slot", "sticky", "stories", "thread", "top", "unit",
}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Last words of a name that put an element around others: it is an aside only if nothing else is named.
WRAPPERS = {"wrap", "wrapper", "container"}
ARTICLE = {"article", "main"}
#: What a form holds only if it goes around a whole page.
FORM_END = re.compile(r"</form\b", re.I)
PAGE_PARTS = re.compile(r"<(?:nav|header|footer|main|article|aside|h1)\b", re.I)

#: Kinds of region. An article inside one that is APART (hidden, or comments, teasers and the like) is no main text.
APART, BESIDE, UNKNOWN, INSIDE = -2, -1, 0, 1
APART_ELEMENTS = {"nav", "footer", "aside", "dialog"}
APART_WORDS = {"comment", "comments", "disqus", "replies", "related", "recommended", "promo", "promotion", "sponsored"}


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    region: int


def named_aside(attributes: str) -> set[str]:
    """The words by which a class, id or role names the whole element as no article text."""
    found = set()
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [w.lower() for w in WORD.findall(name)]
            own = ASIDE_WORDS.intersection(words)
            others = set(words) - own - (set() if words and words[-1] in WRAPPERS else PLACE_WORDS)
            if own and others <= WRAPPERS:
                found |= own
    return found


def region_of(name: str, attributes: str, around: int, in_article: bool, whole_page: bool) -> int:
    """The region that an element opens.

    Articles and the main element count by what they are, whatever their
    class, unless they are hidden; an article inside an article may be a
    comment. A form around a whole page is no form to fill in.
    """
    if around == APART or name in APART_ELEMENTS or attributes and HIDDEN.search(attributes):
        return APART
    if name in ARTICLE:
        return APART if in_article and named_aside(attributes) & APART_WORDS else INSIDE
    if name in ASIDE and not whole_page or name == "header" and around != INSIDE:
        return BESIDE
    if attributes and name not in ("body", "html") and not whole_page and (words := named_aside(attributes)):
        return APART if words & APART_WORDS else BESIDE
    return around


class Ahead:
    """Where a pattern occurs next, for positions that only grow."""

    def __init__(self, pattern: re.Pattern, html: str):
        self.pattern, self.html, self.found = pattern, html, -1

    def after(self, at: int) -> int:
        if self.found < at:
            match = self.pattern.search(self.html, at)
            self.found = match.start() if match else len(self.html)
        return self.found


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order."""
    found: list[Block] = []
    parts: list[str] = []
    linked, links = 0, 0
    around: list[tuple[str, int]] = [("", UNKNOWN)]
    articles = 0
    form_end, page_part = Ahead(FORM_END, html), Ahead(PAGE_PARTS, html)

    def close() -> None:
        nonlocal linked
        if parts:
            words = "".join(parts).split()
            if words:
                found.append(Block(" ".join(words), len(words), min(1.0, linked / len(words)), around[-1][1]))
            parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        tag = TAG.search(html, at)
        stop = tag.start() if tag else len(html)
        if stop > at:
            piece = unescape(html[at:stop])
            parts.append(piece)
            if links:
                linked += len(piece.split())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = 0 if closing else 1
        if name in SKIPPED and not closing:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name not in INLINE:
            close()
        if name in VOID:
            continue
        if closing:
            for depth in range(len(around) - 1, 0, -1):
                if around[depth][0] == name:
                    articles -= sum(n == "article" for n, _ in around[depth:])
                    del around[depth:]
                    break
        elif name not in INLINE or tag[3]:
            before = around[-1][1]
            if name in ("p", "li") and around[-1][0] == name:
                around.pop()  # the next paragraph or item ends the last
                before = around[-1][1]
            whole_page = name == "form" and page_part.after(at) < form_end.after(at)
            around.append((name, region_of(name, tag[3], before, articles > 0, whole_page)))
            articles += name == "article"
    close()
    return found


#: Blocks labelled by hand, made up for training: words, link density; the same of the block before and the block
#: after; region; and whether the block is article text.
LABELLED = [
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (2, 1.0, 1, 1.0, 2, 1.0, -1, 0), (14, 0.0, 2, 1.0, 6, 0.0, -1, 0), (60, 0.0, 3, 1.0, 8, 0.0, -1, 0),
    (35, 0.1, 90, 0.0, 12, 0.0, -1, 0), (9, 0.0, 70, 0.0, 0, 0.0, -1, 0), (3, 0.0, 40, 0.0, 25, 0.0, -1, 0), (120, 0.0, 80, 0.0, 60, 0.0, -1, 0),
    (6, 0.0, 12, 0.0, 80, 0.0, 1, 1), (1, 0.0, 60, 0.0, 50, 0.0, 1, 1), (90, 0.0, 7, 0.0, 2, 0.0, 1, 1), (40, 0.1, 60, 0.0, 9, 0.0, 1, 1),
    (25, 0.4, 50, 0.0, 45, 0.1, 1, 1), (2, 0.0, 3, 0.0, 2, 0.0, 1, 1), (300, 0.0, 5, 0.0, 20, 0.0, 1, 1), (3, 1.0, 50, 0.0, 60, 0.0, 1, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 1), (4, 1.0, 2, 1.0, 5, 1.0, 1, 1), (3, 1.0, 4, 1.0, 0, 0.0, 1, 1), (5, 1.0, 3, 1.0, 30, 0.0, 1, 1),
    (2, 1.0, 2, 1.0, 60, 0.0, -1, 0), (1, 1.0, 1, 1.0, 300, 0.0, -1, 0), (40, 1.0, 50, 0.0, 90, 0.0, -1, 0), (30, 0.6, 80, 0.0, 70, 0.0, -1, 0),
    (5, 1.0, 3, 1.0, 80, 0.0, 0, 0), (2, 1.0, 2, 1.0, 120, 0.0, 1, 1), (2, 1.0, 70, 0.0, 3, 1.0, 1, 1), (8, 1.0, 45, 0.0, 55, 0.0, 1, 1),
    (4, 1.0, 60, 0.0, 3, 1.0, -1, 0), (6, 1.0, 120, 0.0, 0, 0.0, -1, 0), (8, 1.0, 50, 0.0, 55, 0.0, -1, 0), (3, 1.0, 90, 0.0, 2, 1.0, 0, 0),
    (5, 1.0, 30, 0.0, 28, 0.0, -1, 0), (7, 0.8, 200, 0.0, 40, 0.2, -1, 0), (9, 1.0, 35, 0.1, 90, 0.0, -1, 0), (4, 1.0, 75, 0.0, 65, 0.0, 1, 1),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 2, 1.0, 0, 0), (4, 0.8, 3, 1.0, 7, 0.0, 0, 0), (20, 0.9, 5, 1.0, 15, 0.9, 0, 0),
    (5, 0.0, 2, 1.0, 3, 1.0, 0, 0), (4, 0.0, 3, 0.9, 2, 0.9, 0, 0), (7, 0.0, 1, 1.0, 1, 1.0, 0, 0), (12, 0.7, 60, 0.0, 4, 1.0, 0, 0),
    (70, 0.0, 6, 0.0, 40, 0.0, 0, 1), (45, 0.1, 70, 0.0, 5, 0.0, 0, 1), (6, 0.0, 3, 1.0, 55, 0.0, 0, 1), (8, 0.0, 50, 0.0, 65, 0.0, 0, 1),
    (60, 0.0, 55, 0.0, 0, 0.0, 0, 1), (45, 0.0, 0, 0.0, 60, 0.0, 0, 1), (25, 0.1, 40, 0.0, 0, 0.0, 0, 1), (50, 0.0, 0, 0.0, 0, 0.0, 0, 1),
    (30, 0.0, 2, 1.0, 3, 1.0, 0, 1), (18, 0.1, 22, 0.0, 30, 0.0, 0, 1), (3, 0.0, 35, 0.0, 28, 0.0, 0, 1), (150, 0.2, 4, 0.0, 3, 1.0, 0, 1),
]


def grown(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> tuple | bool:
    """A decision tree by lowest Gini impurity: (feature, threshold, tree up to it, tree above it), or a verdict."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= threshold
            cost = impurity(labels[low]) + impurity(labels[~low])
            if best is None or cost < best[0] - 1e-12:
                best = cost, feature, float(threshold), low
    if best is None:
        return bool(share >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grown(rows[low], labels[low], depth - 1), grown(rows[~low], labels[~low], depth - 1)


def trained_tree(labelled: list[tuple] = LABELLED) -> tuple | bool:
    table = np.array(labelled, dtype=float)
    return grown(table[:, :-1], table[:, -1])


def is_article(tree: tuple | bool, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(html: str | None, tree: tuple | bool) -> str:
    found = blocks(html or "")
    sizes = [(0, 0.0), *((b.words, b.link_density) for b in found), (0, 0.0)]
    return "\n\n".join(
        b.text for i, b in enumerate(found) if is_article(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], b.region))
    )


def extract_text(html: Column) -> Column:
    """Main text of an html column; empty where there is none."""
    tree = trained_tree()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in few(batches):
            yield pd.Series([main_text(page, tree) for page in pages], dtype=object)

    return extract(html)
