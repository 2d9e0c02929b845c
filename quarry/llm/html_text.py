"""The main text of a web page, found by composite text density.

Running text has many characters for each tag and few of them in links; menus and link lists have
it the other way round. Every element gets a density, its characters per tag weighted by how little
of it is links. The element whose children have the largest sum of densities holds the article,
and the smallest density on the way from the page's body to it is the mark by which other parts of a
divided article are judged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']++|"[^"<]*+"|'[^'<]*+')*+)>"""
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)(?P<rest2>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/?$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr img").split())
# An opening tag ends an open element of these kinds, unless one of the enclosing kinds is nearer.
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "tr": (("tr",), ("table",)),
          "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
          "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",))}
# Any other element, and any text, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta title noframes head".split())
# Elements and names of parts that surround an article.
AROUND = frozenset(("head title nav footer aside form button select menu dialog object canvas audio video "
                    "fieldset datalist").split())
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu menubar form".split())
NOTICES = frozenset(("ad ads adv advert adverts advertisement adsense banner sponsor sponsored promo promotion "
                     "cookie cookies consent gdpr notice notices notification alert popup modal overlay "
                     "newsletter subscribe subscription paywall").split())
LISTS = frozenset(("share sharing social sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager "
                   "footer header masthead topbar toolbar related recommended recommendations login signup search "
                   "widget skip legal disclaimer replies discussion").split())
COMMENTS = frozenset("comment comments disqus respond".split())
# A name with one of these, like "comments-open", tells how a part is set up, not what it is.
STATES = frozenset("open closed enabled disabled on off no has with without allow".split())


class Node:
    __slots__ = ("tag", "names", "parent", "parts", "dropped", "chars", "tags", "link_chars",
                 "link_tags", "density", "total", "article", "main", "running", "links", "holds", "holds_part")

    def __init__(self, tag: str, parent: Node | None, names: frozenset = frozenset(), dropped: bool = False):
        self.tag, self.parent, self.names, self.dropped = tag, parent, names, dropped
        self.parts: list[Node | str] = []

    def elements(self) -> Iterator[Node]:
        return (x for x in self.parts if not isinstance(x, str) and not x.dropped)


def _names(found: str) -> frozenset:
    """The words of class names and ids, but for names that tell a state."""
    names = (frozenset(re.split(r"[^a-z0-9]+", name)) for name in found.split())
    return frozenset(word for words in names if not words & STATES for word in words)


def parse(html: str) -> Node:
    """The page's elements and texts, with missing end tags filled in. Never fails: what is not
    markup is text."""
    root = Node("html", None)
    at, here = 0, root
    seen = {"html"}  # kinds of elements so far: an end tag of another kind needs no search
    for m in _TOKEN.finditer(html):
        if m.start() > at:
            here = _add_text(here, html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if m["end"] or m["end2"]:
            node = here if tag in seen else None
            while node is not None and node.tag != tag:
                # An inline end tag doesn't reach beyond the block that it stands in.
                node = None if tag in INLINE and node.tag not in INLINE else node.parent
            if node is not None and node.parent is not None:
                here = node.parent
            continue
        if tag == "html":
            continue
        if here.tag == "head" and tag not in IN_HEAD:
            here = here.parent
        ends, within = CLOSES.get(tag, ((), ()))
        if tag not in INLINE and tag not in VOID:
            ends, within = (*ends, "p"), (*within, "td", "th", "li", "div", "article", "section", "table")
        node = here if seen.intersection(ends) else None
        while node is not None and node.tag not in within:
            if node.tag in ends:
                here = node.parent
                break
            node = node.parent
        rest = m["rest"] or m["rest2"] or ""
        names, hidden = frozenset(), False
        if "=" in rest or "hidden" in rest:
            found = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(rest)}
            names = _names(f"{found.get('class', '')} {found.get('id', '')}")
            role = found.get("role")
            hidden = bool(_HIDDEN.search(rest)) or role in ROLES and role != tag
        node = Node(tag, here, names, hidden)
        seen.add(tag)
        here.parts.append(node)
        if tag not in VOID and not rest.endswith("/"):
            here = node
    if at < len(html):
        _add_text(here, html[at:])
    return root


def _add_text(here: Node, text: str) -> Node:
    """Add a text to the open element, or after it if that is the head; returns what is open then."""
    if here.tag == "head" and not text.isspace():
        here = here.parent
    here.parts.append(unescape(text))
    return here


def _nodes(root: Node) -> list[Node]:
    """Every element that isn't dropped, parents first."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        out.append(node)
        todo += reversed(list(node.elements()))
    return out


def text_of(nodes: list[Node]) -> str:
    """The texts below the given elements in page order: blocks parted, and all white space
    made, by one space."""
    out: list[str] = []
    todo: list[Node | str] = list(reversed(nodes))
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            out.append(x)
        elif not x.dropped:
            if x.tag in INLINE:
                todo += reversed(x.parts)
            else:
                todo += [" ", *reversed(x.parts), " "]
        elif x.tag not in INLINE:
            out.append(" ")
    return " ".join("".join(out).split())


def _survey(order: list[Node]) -> None:
    """For every element: the nearest article and main part around it (or itself), whether it holds one or
    the page's heading, and its characters of running text, which is all text but that of links, controls and
    other surroundings, and of links."""
    for node in order:
        up = node.parent
        node.article = node if node.tag == "article" else up and up.article
        node.main = node if node.tag == "main" else up and up.main
    for node in reversed(order):
        own = sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        inner = list(node.elements())
        node.holds_part = node.tag in ("article", "main") or any(x.holds_part for x in inner)
        node.holds = node.holds_part or node.tag == "h1" or any(x.holds for x in inner)
        node.running, node.links = own + sum(x.running for x in inner), sum(x.links for x in inner)
        if node.tag == "a":
            node.running, node.links = 0, node.running + node.links
        elif node.tag == "label" or node.tag in AROUND and node.tag != "form":
            node.running = 0


def _drop_surroundings(root: Node) -> None:
    """Leave out menus, headers, footers, notices, adverts, forms and comments.

    A name alone drops no article: a part named like a list of links stays if it holds most of the page's
    running text, or stands in an article and isn't mostly links. Comments and adverts may be longer than the
    article, so they stay only if there is no other text. Of a form that holds the article, only
    the controls go."""
    order = _nodes(root)
    _survey(order)
    form = any(n.tag == "form" and _is_page(n, root) for n in order)
    for node in order:
        if node.tag in ("html", "body", "main") or node.tag == "form" and _is_page(node, root):
            continue
        inside = node.parent.article or node.parent.main
        if node.tag in AROUND or form and node.tag == "label":
            node.dropped = True
        elif node.names & COMMENTS or node.names & NOTICES and not node.holds:
            node.dropped = root.running > node.running
        elif node.tag == "header":
            node.dropped = inside is None or not node.holds
        elif node.names & LISTS and not node.holds:
            node.dropped = 2 * node.running <= root.running and (
                not inside and node.tag != "p" or 2 * node.links >= node.running)


def _is_page(form: Node, root: Node) -> bool:
    """Whether a form holds the article: an article or main part, or most of the running text."""
    return form.holds_part or 2 * form.running > root.running


def _measure(order: list[Node]) -> None:
    """Characters, tags, and densities of all elements."""
    for node in order:
        node.chars = sum(len(" ".join(x.split())) for x in node.parts if isinstance(x, str))
        node.tags = node.link_chars = node.link_tags = 0
    for node in reversed(order):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    page = order[0]
    share = page.link_chars / max(1, page.chars)
    for node in order:
        chars, tags, links = node.chars, max(1, node.tags), max(1, node.link_chars)
        base = math.log(chars / max(1, chars - node.link_chars) * node.link_chars + share * chars + math.e)
        weight = math.log(max(1.0, chars / links * tags / max(1, node.link_tags)) + 1) / math.log(base + 1)
        node.density = chars / tags * weight
    for node in order:
        node.total = sum(x.density for x in node.elements()) or node.density


def main_text(html: str | None) -> str:
    """The article of a page as one line of text, empty if it has none; NULL counts as empty."""
    if not html:
        return ""
    root = parse(html)
    _drop_surroundings(root)
    order = _nodes(root)
    _measure(order)
    order = [n for n in order if n.chars]
    if not order:
        return ""
    best = max(order, key=lambda n: n.total)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    mark = min(n.density for n in path)
    on_path, around = {id(n) for n in path}, {id(n) for n in path[1:]}
    chosen = {id(_whole(best))}
    # Other parts of a divided article: blocks beside the best one or its parents that are at least
    # half as dense as the path, and mostly not links.
    chosen |= {id(_whole(n)) for n in order if n.tag not in INLINE and 2 * n.density >= mark and 2 * n.link_chars < n.chars
               and id(n.parent) in around and id(n) not in on_path}
    # With the headings that stand beside a chosen part.
    beside = {id(n.parent) for n in order if id(n) in chosen}
    chosen |= {id(n) for n in order if n.tag in ("h1", "h2") and id(n.parent) in beside}
    return text_of(_outermost(order, chosen))


def _whole(node: Node) -> Node:
    """The article that an element belongs to, else the page's main part, else the element."""
    if node.article or node.main:
        return node.article or node.main
    while node.tag in INLINE or node.tag == "p":
        if node.parent is None or node.parent.tag in ("html", "body"):
            break
        node = node.parent
    return node


def _outermost(order: list[Node], chosen: set[int]) -> list[Node]:
    """The chosen elements that stand in no other; ``order`` has parents first."""
    out, covered = [], set()
    for node in order:
        if id(node.parent) in covered or id(node) in chosen:
            covered.add(id(node))
            if id(node.parent) not in covered:
                out.append(node)
    return out


def visible_text(html: str | None) -> str:
    """All text of a page but for its title, scripts and styles, as one line. Needs no tree
    of elements, so it is several times faster than looking for the article."""
    html = html or ""
    out, at, skipped = [], 0, ""
    for m in _TOKEN.finditer(html):
        if m.start() > at and not skipped:
            out.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            out.append(" ")
        if tag == "title" and not skipped:
            skipped = "" if m["end"] or m["end2"] else tag
        elif tag in (skipped, "head", "body"):
            skipped = ""
    if not skipped:
        out.append(html[at:])
    return " ".join("".join(unescape(x) if "&" in x else x for x in out).split())


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page; a column with the name of the result is replaced."""
    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in batch], dtype="object")
    return pages.withColumn(out, extract(F.col(html)))
