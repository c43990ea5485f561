"""The main text of web pages: what is left of a page without its site's template and its side matter.

1. Every page becomes a tree of its block elements, whose leaves are blocks
   of text.  Inline markup belongs to the text.
2. A few differing pages of each host are aligned by simple tree matching.
   Blocks that stay the same at their place are the host's template.
3. Each page is aligned with its host's template, and the blocks that match
   go.  So do menus, forms, adverts, comments and other parts that elements,
   roles or class names mark as such.
"""

from __future__ import annotations

import html
import json
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch

SAMPLE_PAGES = 8  # pages of a host that its template is learned from
CONSTANT_SHARE = 0.75  # of these pages have a template block
COPY_SHARE = 0.9  # pages that share more of their text are copies and show no template

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|noframes|iframe|template|svg|math|object|select|audio|video|canvas)\b"
    r"(?:[^>]*/>|.*?(?:</(?P=raw)\b[^>]*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>[^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+)>"
    r"|<[/!?a-z][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIDE_ELEMENTS = frozenset("aside button dialog footer form head menu nav".split())
SIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer discussion disqus footer gdpr login masthead menu menus modal nav navbar navigation newsletter notice notices "
    "notification outbrain overlay pager pagination popup promo promoted promotion recommended related replies respond search share "
    "sharing sidebar signup social sponsor sponsored subscribe subscription taboola tags toolbar topbar widget widgets".split()
)
MAIN_ELEMENTS = frozenset(("article", "main"))
# An element that opens ends an open one of these, unless one of the elements after it lies between them.
ENDED_BY_NEXT = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "body": (("head",), ()),
}


class Node(NamedTuple):
    """An element with its children, or a block of text: then ``name`` is its hash and ``block`` its number."""

    name: str
    children: tuple
    block: int = -1
    length: int = 0


class _Open:
    """An element that hasn't ended yet."""

    def __init__(self, tag: str, names: list[str], side: bool, first: int):
        self.tag, self.names, self.side, self.first = tag, names, side, first
        self.children: list[Node] = []
        self.holds_main = tag in MAIN_ELEMENTS


class Page:
    """Blocks of text in page order, the tree above them, and which blocks are side matter."""

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.side: list[bool] = []
        self._articles: list[tuple[int, int]] = []
        self._open = [_Open("", [], False, 0)]
        self._pieces: list[str] = []
        self._linked = 0
        in_link = False
        at = 0
        for match in _TAG.finditer(source):
            self._text(source[at : match.start()], in_link)
            at = match.end()
            tag = (match["tag"] or "").lower()
            if tag == "a":
                in_link = not match["end"]
            elif tag == "br":
                self._pieces.append(" ")
            elif tag and tag not in INLINE:
                self._end_block()
                if match["end"]:
                    self._close((tag,), ())
                else:
                    self._start(tag, match["attributes"])
        self._text(source[at:], in_link)
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        self.root = Node("", tuple(self._open[0].children))

    def _text(self, text: str, in_link: bool) -> None:
        if text:
            self._pieces.append(text)
            if in_link:
                self._linked += len(text)

    def _end_block(self) -> None:
        raw = "".join(self._pieces)
        text = " ".join(html.unescape(raw).split())
        if text:
            # Outside an article, text that is all links is a menu.
            links_only = self._linked > 0.8 * len(raw.strip()) and not any(o.tag in MAIN_ELEMENTS for o in self._open)
            self._open[-1].children.append(Node(xxhash.xxh64_hexdigest(text), (), len(self.blocks), len(text)))
            self.blocks.append(text)
            self.side.append(links_only)
        self._pieces.clear()
        self._linked = 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ENDED_BY_NEXT:
            self._close(*ENDED_BY_NEXT[tag])
        elif self._open[-1].tag == "p":
            self._pop()
        if tag in EMPTY:
            return
        side, names = tag in SIDE_ELEMENTS, []
        for attribute, value in _ATTRIBUTE.findall(attributes):
            attribute, value = attribute.lower(), value.strip("\"'")
            if attribute == "role":
                side |= value.lower() in SIDE_ROLES
            elif attribute == "aria-hidden":
                side |= value.lower() == "true"
            elif attribute == "hidden":
                side = True
            else:
                names += map(str.lower, _NAME_PART.findall(value))
        in_article = any(o.tag in MAIN_ELEMENTS for o in self._open)
        side |= not SIDE_NAMES.isdisjoint(names) and tag not in ("html", "body")
        side |= not in_article and (tag == "header" or "header" in names)
        self._open.append(_Open(tag, names, side, len(self.blocks)))

    def _close(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        """End the innermost open element of ``tags`` and all inside it; elements of ``within`` shield outer ones."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._pop()
            elif self._open[depth].tag not in within:
                continue
            return

    def _pop(self) -> None:
        element = self._open.pop()
        parent = self._open[-1]
        parent.holds_main |= element.holds_main and not (element.side and element.tag in MAIN_ELEMENTS)
        if element.side and (element.tag in MAIN_ELEMENTS or not element.holds_main):
            self.side[element.first :] = [True] * (len(self.blocks) - element.first)
        elif element.tag in MAIN_ELEMENTS:
            outside = [a for a in self._articles if a[0] < element.first]
            # An article replaces those inside it; a main element gives way to them.
            if element.tag == "article" or len(outside) == len(self._articles):
                self._articles = [*outside, (element.first, len(self.blocks))]
        if element.children:
            parent.children.append(Node(" ".join([element.tag, *element.names]), tuple(element.children)))

    def main_text(self, template: set[int]) -> str:
        """The blocks that are neither template nor side matter.

        Where articles hold a third of that text or more, only they count;
        where one of them holds most of it, only that one.
        """
        kept = [i for i, side in enumerate(self.side) if not side and i not in template]
        sizes = {i: len(self.blocks[i]) for i in kept}
        articles = [[i for i in kept if first <= i < end] for first, end in self._articles]
        by_size = sorted(articles, key=lambda a: -sum(sizes[i] for i in a))
        in_articles = sum(sizes[i] for a in articles for i in a)
        if in_articles and 3 * in_articles >= sum(sizes.values()):
            largest = by_size[0]
            kept = largest if 2 * sum(sizes[i] for i in largest) > in_articles else [i for a in articles for i in a]
        return "\n\n".join(self.blocks[i] for i in kept)


def pruned(node: Node, names: set[str] | frozenset[str]) -> Node:
    """The tree with only those blocks whose hash is in ``names``, and the elements above them."""
    children = (c if c.block >= 0 else pruned(c, names) for c in node.children)
    return node._replace(children=tuple(c for c in children if c.children or (c.block >= 0 and c.name in names)))


def _same(a: Node, b: Node) -> bool:
    return a.name == b.name and len(a.children) == len(b.children) and all(map(_same, a.children, b.children))


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes that can be paired, and the pairs of equal blocks among them.

    Pairs keep order and parents.  Children that are the same at the start
    or end of both lists are paired at once, which never costs a pair.
    """
    if a.name != b.name:
        return 0, []
    if a.block >= 0:
        return 1, [(a.block, b.block)]
    xs, ys = list(a.children), list(b.children)
    size, pairs = 1, []
    for end in (0, -1):
        while xs and ys and _same(xs[end], ys[end]):
            more, found = match_trees(xs.pop(end), ys.pop(end))
            size, pairs = size + more, pairs + found
    matched = [[match_trees(x, y) for y in ys] for x in xs]
    best = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, row in enumerate(matched):
        for j, (more, _) in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + more)
    i, j = len(xs), len(ys)
    size += best[i][j]
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs = pairs + matched[i][j][1]
    return size, pairs


def _to_json(node: Node) -> str:
    return json.dumps(node, separators=(",", ":"))


def _from_json(text: str) -> Node:
    def build(parts: list) -> Node:
        name, children, block, length = parts
        return Node(name, tuple(map(build, children)), block, length)

    return build(json.loads(text))


def _leaves(node: Node) -> Iterator[Node]:
    for child in node.children:
        if child.block >= 0:
            yield child
        else:
            yield from _leaves(child)


def induce_template(trees: list[Node]) -> Node | None:
    """The tree of those blocks that stay the same, at their place, on three quarters of the pages.

    ``None`` for fewer than three pages, for pages that are copies of each
    other, and where nothing stays the same.
    """
    if len(trees) < 3:
        return None
    needed = CONSTANT_SHARE * len(trees)
    seen = Counter(name for tree in trees for name in {leaf.name for leaf in _leaves(tree)})
    frequent = {name for name, n in seen.items() if n >= needed}
    copies = 0
    for tree in trees:
        lengths = [(leaf.length, leaf.name in frequent) for leaf in _leaves(tree)]
        copies += sum(n for n, shared in lengths if shared) > COPY_SHARE * sum(n for n, _ in lengths)
    if not frequent or 2 * copies > len(trees):
        return None
    trees = [pruned(tree, frequent) for tree in trees]
    model = max(trees, key=lambda tree: sum(1 for _ in _leaves(tree)))
    stays = Counter(block for tree in trees for block, _ in match_trees(model, tree)[1])
    template = pruned(model, {leaf.name for leaf in _leaves(model) if stays[leaf.block] >= needed})
    return template if template.children else None


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) learned from (host, html), for hosts that have a template."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(1_000_000)  # trees are as deep as the markup
        for batch in batches:
            sources = [source or "" for source in batch["html"].to_pylist()]
            ranks = pa.array([xxhash.xxh32_intdigest(source) for source in sources], pa.int64())
            trees = pa.array([_to_json(Page(source).root) for source in sources], pa.string())
            yield pa.RecordBatch.from_arrays([batch["host"], ranks, trees], ["host", "rank", "tree"])

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(1_000_000)
        for batch in batches:
            found = [induce_template(list(map(_from_json, trees))) for trees in batch["trees"].to_pylist()]
            templates = pa.array([_to_json(t) if t else None for t in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch["host"], templates], ["host", "template"])

    outlines = pages.where("host IS NOT NULL").mapInArrow(outline, "host string, rank long, tree string")
    sample = outlines.groupBy("host", F.col("rank") % SAMPLE_PAGES).agg(F.min_by("tree", "rank").alias("tree"))
    by_host = sample.groupBy("host").agg(F.collect_list("tree").alias("trees"))
    return by_host.mapInArrow(induce, "host string, template string").where("template IS NOT NULL")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line.  A null or empty page, and
    one without main text, gives an empty text.  Pages without a valid url
    have no host, so only their markup counts.  Equal rows give equal rows;
    other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", F.when(host != "", host).alias("host"), "html")
    templates = Scratch(pages.sparkSession).store(host_templates(pages.select("host", "html")), "templates")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([zlib.compress(source.encode(), 1) for source in batch["html"].fill_null("").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed], ["page_id", "url", "host", "packed"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(1_000_000)
        known: tuple[str | None, Node | None, frozenset[str]] = (None, None, frozenset())
        for batch in batches:
            texts = []
            for source, template in zip(batch["packed"].to_pylist(), batch["template"].to_pylist()):
                page = Page(zlib.decompress(source).decode())
                constant: set[int] = set()
                if template:
                    if template != known[0]:
                        tree = _from_json(template)
                        known = (template, tree, frozenset(leaf.name for leaf in _leaves(tree)))
                    constant = {block for _, block in match_trees(known[1], pruned(page.root, known[2]))[1]}
                texts.append(page.main_text(constant))
            lengths = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    id_type = dict(pages.dtypes)["page_id"]
    # Packed pages make the shuffle small where the templates are too many for Spark to broadcast.
    packed = pages.mapInArrow(pack, f"page_id {id_type}, url string, host string, packed binary")
    joined = packed.join(templates, "host", "left").select("page_id", "url", "packed", "template")
    return joined.mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")
