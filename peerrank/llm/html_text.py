"""Main-text extraction from HTML by composite text density.

Every node of a page gets its characters per tag, adjusted for links. Adding up the densities of a
node's children shows where the text is; the node with the highest sum is the core of the article. The
article is the widest element around it that is marked up as one or adds text of its own, such as
further sections. The lowest density on the path from the core to the body is the limit above which
other parts count as text too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are laid out as blocks; all others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p
    pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never belong to the article.
DROPPED = frozenset("""aside audio button canvas datalist dialog embed footer form head iframe input map menu
    nav noscript object script search select style svg template textarea title video""".split())
#: Words in a class or id, or a role, that mark such parts.
MARKS = frozenset("""ad ads adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    commentlist consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promoted promotion related replies share sharing sidebar skyscraper social sponsor sponsored
    subscribe toolbar widget alert complementary contentinfo alertdialog search""".split())
#: Elements that can be such a part of an article; in it, headings, paragraphs and words are text however they are marked.
PARTS = frozenset("article aside details div dl footer ol section table ul".split())
#: Elements whose start ends an open element, up to the container that holds both.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select", "datalist"})}
#: An open paragraph ends where one of these starts, unless one of SCOPES lies between.
ENDS_P = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup", "legend"}
SCOPES = frozenset(("td", "th", "table", "caption", "button", "html"))
#: A marked element with this share of the page's text is a wrapper around the article.
WRAPPED = 0.9
#: An element around the text found so far belongs to the article if it adds at least this share of text.
ADDED = 0.05


class Node:
    """A block of the page with its own text runs and child blocks, in page order."""

    __slots__ = ("tag", "marked", "parts", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, marked: bool = False):
        self.tag = tag
        self.marked = marked
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class _Tree(HTMLParser):
    """Builds the blocks of a page, leaving out parts that never belong to the article.

    Elements marked by class or id become blocks of their own, as they may be wrappers around the article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("body")
        self.open: list[tuple[str, Node, bool]] = [("html", self.root, False)]
        self.counts: Counter[str] = Counter()
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag == "plaintext":
            tag = "pre"
        if tag in ENDS:
            self._close(*ENDS[tag])
        elif tag in ENDS_P:
            self._close({"p"}, SCOPES)
        _, node, dropped = self.open[-1]
        if tag in VOID:
            if tag in ("br", "hr", "img") and not dropped:
                node.parts.append(" ")
            return
        dropped = dropped or tag in DROPPED or self._hidden(tag, attrs)
        if not dropped:
            marked = tag != "header" and self._marked(tag, attrs)
            if tag in BLOCKS or marked:
                child = Node(tag, marked)
                node.parts.append(child)
                node = child
            if tag == "a":
                self.links += 1
                node.link_tags += 1
        self.open.append((tag, node, dropped))
        self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        self._close({tag}, () if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        _, node, dropped = self.open[-1]
        if not dropped:
            node.parts.append(data)
            if self.links:
                node.link_chars += len(data)

    def _close(self, tags, limits):
        if not any(self.counts[t] for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] in tags:
                self.links -= sum(t == "a" and not dropped for t, _, dropped in self.open[k:])
                self.counts.subtract(t for t, _, _ in self.open[k:])
                del self.open[k:]
                return
            if self.open[k][0] in limits:
                return

    def _marked(self, tag, attrs):
        if not self.counts["article"] and not self.counts["main"]:
            return any(_has_mark(value) for name, value in attrs if name in ("class", "id"))
        # An id in an article is often made from the words of a heading.
        return tag in PARTS and any(_has_mark(value) and (name == "class" or _words(value) <= MARKS)
                                    for name, value in attrs if name in ("class", "id"))

    def _hidden(self, tag, attrs):
        if tag in ("article", "main"):
            return False
        if tag == "header":
            return not any(self.counts[t] for t in ("article", "main", "section"))
        return any(name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and _has_mark(value)
                   for name, value in attrs)


def _words(value: str | None) -> set[str]:
    return set(re.findall("[a-z]+", (value or "").lower()))


def _has_mark(value: str | None) -> bool:
    return not MARKS.isdisjoint(_words(value))


def _page_order(root: Node) -> list[Node]:
    nodes, stack = [], [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return nodes


def _drop_marked(root: Node) -> None:
    """Take the marked elements out of a page, but not those around the article: they hold a main element, the
    longest unmarked article element or nearly all of the text."""
    nodes = _page_order(root)
    if not any(n.marked for n in nodes):
        return
    size: dict[int, int] = {}
    for node in reversed(nodes):
        size[id(node)] = sum(len(p) - p.count(" ") if isinstance(p, str) else size[id(p)] for p in node.parts)
    articles = [n for n in nodes if n.tag == "article" and not n.marked]
    around = {id(n) for n in nodes if n.tag == "main"} | {id(n) for n in [max(articles, key=lambda n: size[id(n)], default=root)]}
    for node in reversed(nodes):
        if any(id(p) in around for p in node.parts):
            around.add(id(node))
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.marked or p.tag in ("article", "main")
                      or id(p) in around or size[id(p)] > WRAPPED * size[id(root)]]


def _measure(nodes: list[Node]) -> None:
    """Fill in counts, composite densities and their sums; children come after their parents."""
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - part.count(" ")
            else:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        node.tags += node.link_tags if not any(isinstance(p, Node) for p in node.parts) else 0
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            links, tags = max(node.link_chars, 1), max(node.tags, 1)
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            value = node.chars / links * tags / max(node.link_tags, 1)
            node.density = node.chars / tags * math.log(max(value, 1) + 1) / math.log(base + 1)
        node.density_sum = sum(p.density for p in node.parts if isinstance(p, Node)) or node.density


def _article(root: Node, nodes: list[Node]) -> dict[int, bool]:
    """Which nodes begin the article, and which ones in it are left out with all they hold.

    The node of the highest density sum grows to the widest element around it that is an article or main
    element or adds text. Lists of links that come in with added text are left out. Elsewhere, blocks as
    dense as the path to the densest node are chosen too.
    """
    best = max(nodes, key=lambda n: n.density_sum)
    parent = {id(p): n for n in nodes for p in n.parts if isinstance(p, Node)}
    limit, node, whole = best.density, best, best
    chosen: dict[int, bool] = {}
    passed: list[Node] = []
    while node is not root:
        below, node = node, parent[id(node)]
        limit = min(limit, node.density)
        passed += [p for p in node.parts if isinstance(p, Node) and p is not below]
        marked_up = node.tag in ("article", "main")
        if marked_up or node.chars - node.link_chars > (1 + ADDED) * (whole.chars - whole.link_chars):
            whole = node
            if node.tag != "article":
                chosen |= {id(p): False for p in passed if p.link_tags > 1 and 2 * p.link_chars > p.chars}
            passed = []
    chosen[id(whole)] = True
    stack = [root]
    while stack:
        node = stack.pop()
        if id(node) in chosen:
            continue
        children = [p for p in node.parts if isinstance(p, Node)]
        if node.density >= limit and not children:
            chosen[id(node)] = True
        stack.extend(children)
    return chosen


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one a line, white space collapsed.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are left out.
    A null, empty or text-free page gives an empty text; unclosed and stray tags are tolerated.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_marked(tree.root)
    nodes = _page_order(tree.root)
    _measure(nodes)
    chosen = _article(tree.root, nodes)
    blocks: list[str] = []
    run: list[str] = []

    def end_block():
        if line := " ".join("".join(run).split()):
            blocks.append(line)
        run.clear()

    stack: list[tuple[Node | str | None, bool]] = [(tree.root, False)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            if inside:
                run.append(part)
        else:
            end_block()
            inside = chosen.get(id(part), inside)
            stack.append((None, inside))
            stack.extend((p, inside) for p in reversed(part.parts))
    return "\n".join(blocks)


def extract_text(html: Column | str) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return text(html)
