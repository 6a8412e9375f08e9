"""Main text of a web page by tree scoring.

Every block of text gives points for its length and its commas. The points go to its
parent in full and to farther ancestors in falling shares, discounted by the share of the text
that is link text. The container with the most points holds the article, with those of
its siblings that score well or are plain paragraphs.

Menus, advertisements and the like are left out by the names they bear, and so are forms.
Wrappers of a whole page match too ("has-sidebar"), so an element around the article or with
most of the page's paragraph text stays and only scores lower.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never part of an article.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea option svg math iframe object canvas "
    "audio video dialog menu".split()
)
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An open element of the key's kind ends where one of the listed kinds begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in class, id or role that mark what surrounds an article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|"
    r"sidebar|side|widget|related|recommend\w*|share|sharing|social|comments?|replies|disqus|discussion|menu|nav\w*|breadcrumbs?|"
    r"pagination|pager|footer|masthead|site-header|contentinfo|complementary|search|login|toolbar)(?:$|[\s_-])",
    re.IGNORECASE,
)


class Node:
    __slots__ = ("tag", "parent", "children", "skipped", "doubtful", "points", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False) -> None:
        self.tag, self.parent, self.skipped, self.doubtful = tag, parent, skipped, False
        self.children: list[Node | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None)

    def _close(self, tags: set[str] | frozenset[str], until: frozenset[str]) -> None:
        node = self.open
        while node.parent and node.tag not in until:
            if node.tag in tags:
                self.open = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, frozenset({"td", "th", "button", "table"}))
        for kind, enders in ENDED_BY.items():
            if tag in enders:
                self._close({kind}, frozenset({"table", "ul", "ol", "dl"}))
        if tag in VOID:
            self.open.children.append(" ")
            return
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        about = tag == "header" and not self._inside("article")
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        aside = bool(named) and tag not in ("html", "body", "article", "main") and bool(ASIDE.search(named))
        node = Node(tag, self.open, self.open.skipped or tag in SKIPPED or about or hidden)
        node.doubtful = aside or tag == "form"
        self.open.children.append(node)
        self.open = node

    def _inside(self, tag: str) -> bool:
        node: Node | None = self.open
        while node and node.tag != tag:
            node = node.parent
        return node is not None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.open.children.append(data)


def _skip_surroundings(top: Node) -> None:
    """Skip doubtful elements, but for those around the longest article and those with most of the paragraph text."""
    order, paragraphs = [top], set()
    for node in order:
        for child in node.children:
            if isinstance(child, Node) and not child.skipped:
                order.append(child)
                if node in paragraphs or child.tag in ("p", "pre", "blockquote"):
                    paragraphs.add(child)
    prose = dict.fromkeys(order, 0)
    for node in reversed(order):
        if node in paragraphs or not paragraphs:
            prose[node] += sum(len(c.strip()) for c in node.children if isinstance(c, str))
        if node.parent:
            prose[node.parent] += prose[node]
    articles = [n for n in order if n.tag == "article"] or [n for n in order if n.tag == "main"]
    heart = max(articles, key=prose.__getitem__, default=top)
    around, node = set(), heart.parent
    while node:
        around.add(node)
        node = node.parent
    inside = {heart}
    for node in order:
        if node.parent in inside:
            inside.add(node)
        if node.doubtful and node not in around:
            node.skipped = node not in inside or 2 * prose[node] <= prose[heart]


def _blocks(top: Node) -> Iterator[tuple[Node, str, int]]:
    """``(container, text, length of link text)`` for each block below ``top``, in page order."""
    text: list[str] = []
    linked, holder = 0, top

    def ended() -> Iterator[tuple[Node, str, int]]:
        nonlocal linked
        block = " ".join("".join(text).split())
        if block:
            yield holder, block, min(linked, len(block))
        text.clear()
        linked = 0

    stack: list[tuple[Node, Iterator, Node, bool]] = [(top, iter(top.children), top, top.tag == "a")]
    while stack:
        node, children, container, link = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if node.tag in BLOCKS:
                yield from ended()
                holder = stack[-1][2] if stack else top
        elif isinstance(child, str):
            text.append(child)
            linked += len(child.strip()) * link
        elif not child.skipped:
            if child.tag in BLOCKS:
                yield from ended()
                holder = child
            stack.append((child, iter(child.children), child if child.tag in BLOCKS else container, link or child.tag == "a"))
    yield from ended()


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_surroundings(tree.root)
    blocks = list(_blocks(tree.root))
    scored: dict[int, Node] = {}
    for block, text, linked in blocks:
        points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1.0
        node = block.parent if block.parent and block.tag not in ("div", "section", "article", "main", "body") else block
        while node:
            node.points += points * share
            node.length, node.linked = node.length + len(text), node.linked + linked
            scored[id(node)] = node
            node, share = node.parent, share / 2
    if not scored:
        return ""
    worth = lambda n: n.points * (1 - n.linked / max(1, n.length)) * (0.6 if n.doubtful else 1)
    best = max(scored.values(), key=worth)
    node: Node | None = best
    while node:  # a section of an article stands for the article
        if node.tag in ("article", "main"):
            best = node
            break
        node = node.parent
    chosen = {id(best)}
    if best.parent and best.tag not in ("article", "main"):
        for other in best.parent.children:
            if isinstance(other, Node) and not other.skipped:
                plain = other.tag in ("p", "pre", "blockquote", "h1", "h2", "h3")
                if plain or worth(other) >= max(10.0, worth(best) / 5):
                    chosen.add(id(other))

    def within(node: Node | None) -> bool:
        while node:
            if id(node) in chosen:
                return True
            node = node.parent
        return False

    return "\n\n".join(text for block, text, _ in blocks if within(block))


def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text).astype(object)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with its HTML replaced by ``text``; a column of that name is overwritten.

    A null, empty or textless page gives an empty text. Markup may be cut off or unclosed.
    """
    extract = F.pandas_udf(_main_texts, "string")
    return pages.withColumn("text", extract(F.coalesce(html_col, F.lit("")))).drop(*({html_col} - {"text"}))
