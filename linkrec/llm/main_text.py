"""Main text of web pages by composite text density.

A page becomes a tree. Parts that declare themselves to be something else (navigation, forms,
adverts, comments and the like, by element, role or class) are left out, unless they hold the article
or most of the page's text. Every other node gets a density: characters per tag, lowered by the share of
links. The node whose children's densities sum highest holds the article or a part of it. The lowest
density on the path from the body to that node is the threshold: the text begins at the highest node of
the path that has other children which reach it. Children that stay below and consist mostly of links are
dropped; outside the article, so is everything else below but headings. An ``article`` or, where the path has
none, a ``main`` element is kept whole, lists of links included.

Character references are decoded, white space within a block becomes one space, and blocks are
joined by line ends. Unclosed and misplaced tags are tolerated. A page without text, an empty
or a null one gives an empty string.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)([^<>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^<>\"']*+)*+)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = (r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu[a-z]*|breadcrumbs?|sidebar[a-z]*|footer[a-z]*"
         r"|comments?|disqus|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|social|related"
         r"|complementary|contentinfo|search|login|widget[a-z]*)")
#: A whole name of such words, also with a word for its place or shape: "site-footer", but not "has-sidebar".
_ASIDE = re.compile(
    rf"(?<!\S)(?:(?:site|page|main|top|bottom|left|right)[_-])?{_WORD}(?:[_-](?:{_WORD}|\d+|bar|box|list|links?|buttons?|area"
    r"|section|block|body|form|posts?))*(?!\S)", re.I)
_COMMENTS = re.compile(r"(?<!\S)(?:comments?|disqus)(?![a-z])", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
OTHER = frozenset("nav footer aside form button select dialog menu head".split())
#: Never the article; a form can be wrapped around the whole page.
ASIDES = OTHER - {"form"}
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that an opening tag of the same group closes.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Node:
    __slots__ = ("tag", "parent", "children", "chars", "linked", "tags", "links", "other", "block", "inner")

    def __init__(self, tag: str, parent: Node | None, other: bool = False) -> None:
        self.tag, self.parent, self.other = tag, parent, other
        self.block: Node = self if parent is None or tag in BLOCKS else parent.block  # the nearest block, itself included
        self.inner: bool = tag in ("article", "main") or parent is not None and parent.inner
        self.children: list[Node | str] = []
        self.chars = self.linked = self.tags = self.links = 0


def parse(html: str) -> Node:
    """The page as a tree, in time proportional to its length however its tags are nested."""
    root = node = Node("body", None)
    others: dict[int, bool] = {}  # parts to leave out, and whether they are comments
    n_open: Counter[str] = Counter()

    def close(last: Node) -> Node:
        """The node that is open once ``last`` and all within it are closed."""
        up = node
        while up is not last.parent:
            n_open[up.tag] -= 1
            up = up.parent
        return up

    for m in _TOKEN.finditer(html):
        if m[5]:
            node.children.append(m[5])
        elif m[3]:
            tag = m[3].lower()
            if tag in ("html", "body"):
                continue
            if m[2]:
                if n_open[tag]:
                    up = node
                    while up.tag != tag:
                        up = up.parent
                    node = close(up)
                continue
            if tag in BLOCKS and (node.block.tag == "p" or node.block.tag in SIBLINGS.get(tag, ())):
                node = close(node.block)
            names = [a or b or c for a, b, c in _NAMES.findall(m[4])] if m[4] else ()
            other = tag in OTHER or any(map(_ASIDE.search, names)) or tag == "header" and not node.inner
            child = Node(tag, node, other)
            if other:
                others[id(child)] = any(map(_COMMENTS.search, names))
            node.children.append(child)
            if tag not in VOID and not m[4].endswith("/"):
                node = child
                n_open[tag] += 1
    if others:
        _spare(root, others)
    return root


def _spare(root: Node, others: dict[int, bool]) -> None:
    """Keep parts that hold the article or most of the unlinked text; comments can be longer than an article."""
    order = [root]
    for node in order:
        order += [c for c in node.children if isinstance(c, Node)]
    plain, holds = dict.fromkeys(map(id, order), 0), set()
    for n in reversed(order):
        plain[id(n)] += sum(len(c.strip()) for c in n.children if isinstance(c, str))
        if n.tag in ("article", "main") and not n.other:
            holds.add(id(n))
        if n.parent is not None and n.tag != "a" and not others.get(id(n)):
            plain[id(n.parent)] += plain[id(n)]
            if id(n) in holds and n.tag not in ASIDES:  # asides and menus show other articles' openings
                holds.add(id(n.parent))
    for n in order:
        if n.other and not others[id(n)]:
            n.other = n.tag in ASIDES or not (2 * plain[id(n)] > plain[id(root)] or id(n) in holds)


def _walk(root: Node) -> list[Node]:
    """All nodes that are not left out, parents first."""
    order = [root]
    for node in order:
        order += [c for c in node.children if isinstance(c, Node) and not c.other]
    return order


def _density(n: Node, page: Node) -> float:
    """Characters per tag, adjusted for links by the page's own share of them."""
    if not n.chars:
        return 0.0
    plain, linked = max(n.chars - n.linked, 1), max(n.linked, 1)
    base = math.log(n.chars * n.linked / plain + page.linked * n.chars / max(page.chars, 1) + math.e)
    per_tag = n.chars / max(n.tags, 1)
    return per_tag * max(math.log(n.chars / linked * max(n.tags, 1) / max(n.links, 1)), 0.0) / max(math.log(base), 1.0)


def _blocks(node: Node, dropped: set[int]) -> list[str]:
    out: list[str] = []
    run: list[str] = []

    def end() -> None:
        if text := " ".join(unescape("".join(run)).split()):
            out.append(text)
        run.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            run.append(item)
        elif not item.other and id(item) not in dropped:
            if item.tag == "br":
                run.append(" ")
            if item.tag in BLOCKS:
                end()
                stack.append(None)
            stack += reversed(item.children)
    end()
    return out


def extract(html: str | None) -> str:
    """The main text of one page."""
    root = parse(html or "")
    order = _walk(root)
    for n in reversed(order):
        n.chars += sum(len(c.strip()) for c in n.children if isinstance(c, str))
        if n.tag == "a":
            n.linked, n.links = n.chars, n.links + 1
        if n.parent is not None:
            up = n.parent
            up.chars, up.linked = up.chars + n.chars, up.linked + n.linked
            up.tags, up.links = up.tags + n.tags + 1, up.links + n.links
    density = {id(n): _density(n, root) for n in order}
    sums = dict.fromkeys(density, 0.0)
    for n in order[1:]:
        if n.tag in BLOCKS:  # bold or linked words within a paragraph are not parts of a page
            sums[id(n.parent)] += density[id(n)]
    best = max(order, key=lambda n: sums[id(n)])
    while best.parent is not None and best.tag not in BLOCKS:
        best = best.parent
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(density[id(n)] for n in path)
    whole = [i for tag in ("main", "article") for i, n in enumerate(path) if n.tag == tag]
    if not whole and not sums[id(best)]:  # nothing but links: the first article or main element, if there is one
        path = next(([n] for tag in ("article", "main") for n in order if n.tag == tag), path)
        whole = [0] if path[0].inner else []
    dense = lambda n: isinstance(n, Node) and density.get(id(n), 0.0) >= max(threshold, 1e-9)
    top = kept = whole[-1] if whole else -1  # an article counts before a main element around it
    top = max(top, 0)
    for i, n in enumerate(path[1:], 1):
        if any(dense(c) and c.tag in BLOCKS and c is not path[i - 1] for c in n.children):
            top = max(top, i)
    dropped = set()
    for i, n in enumerate(path[kept + 1:top + 1], kept + 1):
        inside = i == 0 or n.inner
        parts = [n] if i == 0 else [n, *(c for c in n.children if dense(c) and c is not path[i - 1])]
        for part in parts:
            loose = inside or part is not n
            dropped |= {id(c) for c in part.children if isinstance(c, Node) and (i == 0 or c is not path[i - 1])
                        and density.get(id(c), 0.0) < threshold
                        and (2 * c.linked > c.chars or not loose and c.tag not in HEADINGS)}
    return "\n".join(_blocks(path[top], dropped))


def main_text(html: str | Column) -> Column:
    """Main text of an HTML column."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract(p) for p in pages], dtype=object)

    return text(html)
