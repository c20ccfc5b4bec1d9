"""Main text of web pages by composite text density.

Every DOM node gets its link-adjusted characters per tag. The density sum of a
node adds up its children's densities; the node with the largest sum holds the
main text, and so does the <article> around it. What stands beside it, on every
level up to the body, is taken only if it holds a density sum that is a fair share
of the largest, or if it is a paragraph, a heading of the text or lies between such
parts. Blocks of links beside the text are left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A quote belongs to an attribute's value only right after the equals sign, and only if it is closed. Nothing that has been
#: read is tried again in another way, so any page takes linear time.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|
    <(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]+|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noframes noembed".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
DROPPED = set("script style noscript template head title nav header footer aside button select textarea input "
              "iframe object svg canvas noframes noembed dialog menu xmp".split())
DROPPED_NAMES = set("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments "
                    "complementary contentinfo consent cookie cookies disqus footer login menu modal nav navbar "
                    "navigation newsletter notice notices popup promo related reply replies share sharing sidebar "
                    "social sponsor sponsored subscribe widget".split())
#: Words that mark what doesn't belong to an article whatever follows them.
CLEAR_NAMES = set("advert advertisement advertising adverts breadcrumb breadcrumbs comments cookies disqus navbar sidebar".split())
#: Words that only say what kind of part an element is, as in `comments-section` or `ad-slot-2`.
PART_WORDS = set("area articles bar block body box bottom button buttons container content form group icons inner item items "
                 "left link links list main panel post posts right section signup site slot text top unit wrap wrapper".split())
#: Words before a name that tell of a page's layout, not of what the element is.
LAYOUT_WORDS = set("has with without no not is show hide".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
PARAGRAPHS = set("p pre blockquote".split())
#: Least part of the largest density sum that text beside the main text must have to belong to it.
LEAST_SHARE = 1 / 3
#: Open elements that a new element of the given kind ends.
BLOCKS = set("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr main menu nav ol p pre section table ul".split())
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, **{b: {"p"} for b in BLOCKS}}
SCOPES = set("html body table ul ol dl article section div td th main nav aside header footer form".split())


class Node:
    """An element; `aside` ones are dropped beside the main text, `doubtful` ones also within it if they are mostly links.

    `inline` counts the open inline elements of each tag since the last block.
    """

    __slots__ = ("tag", "parent", "children", "dropped", "aside", "doubtful", "inline", "chars", "link_chars", "tags", "link_tags")

    def __init__(self, tag: str, parent: "Node | None", dropped: bool = False, aside: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.children = tag, parent, []
        self.dropped, self.aside, self.doubtful = dropped, aside, doubtful
        self.inline = parent.inline if parent and tag in INLINE else defaultdict(int)
        self.chars = self.link_chars = self.tags = self.link_tags = 0


def _judge_names(tag: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element is dropped, is dropped beside the main text (`left-sidebar`), or is doubtful (`related-work`).

    A listed word drops an element by itself or with words that only name a part of a page. Other words with it may well
    tell of the article's own matter.
    """
    if tag in DROPPED:
        return True, True, True
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False, False, False
    names = " ".join(filter(None, (x for m in ATTRIBUTE.findall(attributes) for x in m))).lower()
    parts = [name.replace("_", "-").split("-") for name in names.split()]
    plain = DROPPED_NAMES | PART_WORDS
    return (any(p[0] in CLEAR_NAMES or p[0] in DROPPED_NAMES and all(word in plain or not word.isalpha() for word in p)
                for p in parts),
            any(p[-1] in DROPPED_NAMES and LAYOUT_WORDS.isdisjoint(p) for p in parts),
            any(p[0] in DROPPED_NAMES for p in parts))


def parse(html: str) -> Node:
    """A tolerant DOM: text children are strings; left-out end tags are supplied, stray ones ignored."""
    root = node = Node("#root", None)
    blocks: dict[str, int] = defaultdict(int)
    at, end = 0, len(html)

    def leave(upto: Node) -> Node:
        """Close all open elements up to `upto`, itself included."""
        left = node
        while left is not upto.parent:
            (left.inline if left.tag in INLINE else blocks)[left.tag] -= 1
            left = left.parent
        return left

    while at < end:
        found = TOKEN.search(html, at)
        text = html[at:found.start() if found else end]
        if text:
            node.children.append(unescape(text))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            # An inline end tag closes nothing beyond its block; end tags of what isn't open are skipped.
            if (node.inline if tag in INLINE else blocks)[tag]:
                above = node
                while above.tag != tag:
                    above = above.parent
                node = leave(above)
            continue
        ended = ENDED_BY.get(tag, ())
        if any(blocks[t] for t in ended):
            above = node
            while above is not root and above.tag not in ended and above.tag not in SCOPES:
                above = above.parent
            if above.tag in ended:
                node = leave(above)
        dropped, *doubts = _judge_names(tag, attributes)
        child = Node(tag, node, node.dropped or dropped, *doubts)
        node.children.append(child)
        if tag in RAW:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>]|\Z)[^>]*>?", re.I).search(html, at)
            child.children.append(html[at:close.start() if close else end])
            at = close.end() if close else end
        elif tag not in VOID:
            node = child
            (node.inline if tag in INLINE else blocks)[tag] += 1
    return root


def _in_order(root: Node) -> list[Node]:
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        out.append(node)
        waiting.extend(c for c in reversed(node.children) if isinstance(c, Node) and not c.dropped)
    return out


def _measure(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.tags = node.link_chars = node.link_tags = 0
        node.chars = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        for c in node.children:
            if isinstance(c, Node) and not c.dropped:
                node.chars += c.chars
                node.tags += c.tags + 1
                node.link_chars += c.link_chars
                node.link_tags += c.link_tags + (c.tag == "a")
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags


def _without_forms(root: Node, nodes: list[Node]) -> list[Node]:
    """Drop the labels of forms, and whole forms but those with an article or most of the page's text in them."""
    in_forms, with_article = set(), set()
    for node in nodes:
        if node.tag == "form" or id(node.parent) in in_forms:
            in_forms.add(id(node))
            node.dropped = node.tag == "label"
        above = node if node.tag == "article" else None
        while above is not None and id(above) not in with_article:
            with_article.add(id(above))
            above = above.parent
    if in_forms:
        nodes = _in_order(root)
        _measure(nodes)
        for node in nodes:
            node.dropped = node.tag == "form" and id(node) not in with_article and 2 * node.chars <= root.chars
        nodes = _in_order(root)
    return nodes


def density(node: Node, body: Node) -> float:
    """Characters per tag, lowered for nodes whose text stands in links more than the page's does."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = log(node.chars / plain * links + body.link_chars / max(body.chars, 1) * node.chars + e)
    return node.chars / tags * log(max(node.chars / links * tags / link_tags, 1) + 1) / log(base + e - 1)


def text_of(root: Node) -> str:
    """Text in page order; white space is one space, and so is the border of a block."""
    parts, waiting = [], [root]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            parts.append(item)
        elif not item.dropped:
            border = [] if item.tag in INLINE else [" "]
            waiting.extend(border + item.children[::-1] + border)
    return " ".join("".join(parts).split())


def _items(node: Node) -> list[list[Node | str]]:
    """The children that hold text: each block by itself, running text with its inline elements together."""
    items, running = [], False
    for c in node.children:
        inline = isinstance(c, str) or c.tag in INLINE
        if c.strip() if isinstance(c, str) else c.chars and not c.dropped:
            if inline and running:
                items[-1].append(c)
            else:
                items.append([c])
            running = inline
        elif not inline:
            running = False
    return items


def _is_links(item: list[Node | str]) -> bool:
    """True for several links with little text besides."""
    nodes = [c for c in item if isinstance(c, Node)]
    chars = sum(c.chars if isinstance(c, Node) else len(c.strip()) for c in item)
    return sum(c.link_tags for c in nodes) > 1 and 2 * sum(c.link_chars for c in nodes) > chars


def _heading(node: Node | str) -> str | None:
    """Tag of the heading that the node is or that is all it holds."""
    while isinstance(node, Node) and node.tag not in HEADINGS:
        items = _items(node)
        node = items[0][0] if len(items) == 1 and len(items[0]) == 1 else ""
    return node.tag if isinstance(node, Node) else None


def _leave_out_surroundings(level: Node, inner: Node | None, weights: dict[int, float], least: float) -> None:
    """Drop the children of `level` that do not belong to the main text, which lies in `inner` or in several of them."""
    items = _items(level)
    outside = [i[0] is not inner and (_is_links(i) or isinstance(i[0], Node) and (i[0].aside or i[0].doubtful)) for i in items]
    headings = [_heading(i[0]) if len(i) == 1 and i[0] is not inner else None for i in items]
    belongs = [n for n, i in enumerate(items) if i[0] is inner or not outside[n] and not headings[n] and (
        isinstance(i[0], str) or i[0].tag in INLINE or i[0].tag in PARAGRAPHS or weights[id(i[0])] >= least)]
    if all(outside):
        return
    first, last = (belongs[0], belongs[-1]) if belongs else (0, len(items) - 1)
    # The text begins with its heading: the one right before it, or a page heading with a line or two in between.
    first = next((n for n in range(first - 1, -1, -1) if headings[n] == "h1" or headings[n] and n == first - 1), first)
    left_out = {id(c) for n, item in enumerate(items) if outside[n] or not first <= n <= last for c in item}
    level.children = [" " if id(c) in left_out else c for c in level.children]


def main_text(html: str | None) -> str:
    root = parse(html or "")
    nodes = _without_forms(root, _in_order(root))
    _measure(nodes)
    if links := [n for n in nodes if n.doubtful and 2 * n.link_chars > n.chars]:
        for node in links:
            node.dropped = True
        nodes = _in_order(root)
        _measure(nodes)
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    densities = {id(n): density(n, body) for n in nodes}
    sums = {id(n): sum(densities[id(c)] for c in n.children if isinstance(c, Node) and not c.dropped) for n in nodes}
    inside = _in_order(body)
    best = max(inside, key=lambda n: sums[id(n)])
    if not sums[id(best)]:
        return text_of(body)
    path = [best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    start = next((n for n, node in enumerate(path) if node.tag == "article"), 0)
    weights: dict[int, float] = {}
    for n in reversed(inside):
        parts = (weights[id(c)] for c in n.children if isinstance(c, Node) and not c.dropped)
        weights[id(n)] = max(densities[id(n)], sums[id(n)], *parts)
    least = LEAST_SHARE * sums[id(best)]
    whole = body
    while whole.tag != "article" and len(items := _items(whole)) == 1 and isinstance(items[0][0], Node) and len(items[0]) == 1:
        whole = items[0][0]
    if whole not in path[start:]:
        return text_of(body)
    if path[start] is whole and whole.tag != "article":
        _leave_out_surroundings(whole, None, weights, least)
    for inner, level in zip(path[start:], path[start + 1:]):
        _leave_out_surroundings(level, inner, weights, least)
    return text_of(body)


def extract_main_text(pages: DataFrame, html_col: str = "html", out: str = "main_text") -> DataFrame:
    """Add the main text of every page: '' for NULL or empty HTML and for pages without any text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return pages.withColumn(out, extract(F.col(html_col)))
