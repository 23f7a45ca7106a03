"""Main text of web pages, cut from their boilerplate.

A page's text falls into blocks, such as paragraphs and headings. What a block is made
of gives it a cost for being left out and a cost for being kept. Neighbouring blocks, and
blocks of the same element, pay when only one of them is kept. The cheapest labelling of all blocks
is a minimum cut between content and boilerplate, found by maximum flow: a short
line inside an article stays with it, and a long text in an advert goes with the advert.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from riskspark.session import ship_package

# Elements whose text is never shown as part of a page's prose.
HIDDEN = {"script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "audio", "video", "title",
          "select", "option", "textarea", "button", "datalist"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd",
          "label", "map", "mark", "meter", "output", "progress", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"} | HIDDEN
# An open element of the left kind ends where one of the right kind begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

CONTAINERS = {"", "html", "body", "div", "section", "article", "main", "td"}

# What an element's kind and its names in class, id and role say of the text in it: above 0 for content.
KINDS = {"article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0}
HEADER = -6.0  # of a page; inside content a header holds its headings
BOILERPLATE_NAMES = re.compile(
    r"ad|ads|adv|advert\w*|adsense|banner|sponsor\w*|promo\w*|comments?|commentlist|disqus|replies|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar\w*|side|widget\w*|footer\w*|footnav|masthead|topbar|toolbar|share|sharing|social|related|recommended|"
    r"subscribe|subscription|newsletter|signup|login|search|pagination|pager|copyright|legal|skip|complementary|contentinfo|navigation|dialog")
CONTENT_NAMES = re.compile(r"article\w*|content|story|post|entry|main|maincontent|prose")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNFINISHED = re.compile(r"<[/!a-zA-Z][^<>]*\Z")  # a page may end within a tag
_ABOUT_OTHERS = re.compile(r"\b(?:has|with|no|without)[-_]\S+")  # as in has-sidebar

LINKS = -5.0  # a block that is all links
PROSE = 1.5  # a block of a sentence or more
FRAGMENT = -0.5  # a block of a few words without an end of a sentence
NEXT = 0.6  # price of parting neighbouring blocks
TOGETHER = 1.0  # price of parting a block from the element it stands in
_CERTAIN = 12.0


@dataclass
class Element:
    tag: str
    parent: int
    leaning: float


@dataclass
class Block:
    element: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def leaning(tag: str, attributes: list[tuple[str, str | None]]) -> float:
    """How far an element speaks for content, from its kind and its names."""
    found = HEADER if tag == "header" else KINDS.get(tag, 0.0)
    if tag in ("body", "html"):
        return found
    for key, value in attributes:
        if key in ("class", "id", "role") and value:
            names = [n.lower() for n in _NAME.findall(_ABOUT_OTHERS.sub("", value))]
            if any(BOILERPLATE_NAMES.fullmatch(n) for n in names):
                return -_CERTAIN
            if any(CONTENT_NAMES.fullmatch(n) for n in names):
                found = max(found, 3.0)
            elif "header" in names:
                found = HEADER
        elif key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and value and "display:none" in value.replace(" ", "").lower()):
            return -_CERTAIN
    return found


class PageBlocks(HTMLParser):
    """Collects a page's blocks of text and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", -1, 0.0)]
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.hidden = self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._add(" ")
            return
        if tag in VOID:
            self.fresh |= tag not in INLINE
            return
        if tag not in INLINE:
            self.fresh = True
            self._end_implied(tag)
        self.hidden += tag in HIDDEN
        self.links += tag == "a"
        if tag in INLINE and tag not in HIDDEN and tag != "a" and not attrs:
            return
        self.elements.append(Element(tag, self.open[-1], leaning(tag, attrs)))
        self.open.append(len(self.elements) - 1)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends void elements only

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag not in INLINE
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            kind = self.elements[self.open[depth]].tag
            if kind == tag:
                self._close(depth)
                return
            if tag in INLINE and kind not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        self._add(data)

    def _end_implied(self, tag: str) -> None:
        """Ends elements that a new one closes without an end tag: paragraphs, list items and table cells."""
        if not self.open_tags["p"] and not any(tag in enders and self.open_tags[kind] for kind, enders in ENDED_BY.items()):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            kind = self.elements[self.open[depth]].tag
            if kind == "p" or tag in ENDED_BY.get(kind, ()):
                self._close(depth)
                return
            if kind not in INLINE:
                return

    def _close(self, depth: int) -> None:
        for at in self.open[depth:]:
            tag = self.elements[at].tag
            self.open_tags[tag] -= 1
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[depth:]

    def _add(self, text: str) -> None:
        if self.hidden or not text:
            return
        if self.fresh:
            if text.isspace():
                return
            self.blocks.append(Block(self.open[-1]))
            self.fresh = False
        if self.blocks:
            self.blocks[-1].parts.append(text)
            self.blocks[-1].linked += len(text) if self.links else 0


def worth(text: str, linked: int, names: float) -> float:
    """Cost of leaving a block out less that of keeping it."""
    sentence = len(text) >= 80 or text.rstrip("\"'”’»)]")[-1:] in tuple(".!?…。！？")
    return names + LINKS * min(linked / max(len(text), 1), 1.0) + (PROSE if sentence else FRAGMENT)


def minimum_cut(worths: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are kept in the cheapest labelling.

    A node of worth above 0 costs that much when it is left out, one below 0 when it is kept; an
    edge (a, b, price) costs its price when only one end is kept. Ties are left out.
    """
    n = len(worths)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        for start, end, capacity in ((a, b, forth), (b, a, back)):
            heads[start].append(len(to))
            to.append(end)
            room.append(capacity)

    for node, value in enumerate(worths):
        if value > 0:
            connect(source, node, value, 0.0)
        elif value < 0:
            connect(node, sink, -value, 0.0)
    for a, b, price in edges:
        connect(a, b, price, price)
    while True:
        # Distances from the source over edges with room, then flow along ever farther nodes until none gets through.
        level = [-1] * (n + 2)
        level[source] = 0
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for edge in heads[node]:
                if room[edge] > 1e-9 and level[to[edge]] < 0:
                    level[to[edge]] = level[node] + 1
                    waiting.append(to[edge])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(i for i, edge in enumerate(path) if room[edge] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
            while tried[node] < len(heads[node]):
                edge = heads[node][tried[node]]
                if room[edge] > 1e-9 and level[to[edge]] == level[node] + 1:
                    path.append(edge)
                    node = to[edge]
                    break
                tried[node] += 1
            else:
                if not path:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1


def main_text(html: str | None) -> str:
    """The text of a page's content blocks, one to a line; white space inside a block becomes one space."""
    page = PageBlocks()
    page.feed(_UNFINISHED.sub("", html or ""))
    page.close()
    # What surrounds an element counts for it, and boilerplate outweighs any content around it.
    names = [0.0]
    for element in page.elements[1:]:
        outer, own = names[element.parent], element.leaning
        if own == HEADER and outer > 0:
            own = 0.0
        names.append(min(outer, own) if own < 0 or outer < 0 else max(outer, own))
    blocks = [(block, text) for block in page.blocks if (text := " ".join("".join(block.parts).split()))]
    worths = [worth(text, block.linked, names[block.element]) for block, text in blocks]
    edges = [(at, at + 1, NEXT) for at in range(len(blocks) - 1)]
    # The elements that blocks stand in are nodes of their own, so that long ones need no edge for every pair.
    nodes: dict[int, int] = {}
    for at, (block, _) in enumerate(blocks):
        around = block.element if page.elements[block.element].tag in CONTAINERS else page.elements[block.element].parent
        if around not in nodes:
            nodes[around] = len(worths)
            worths.append(0.0)
        edges.append((at, nodes[around], TOGETHER))
    kept = minimum_cut(worths, edges)
    return "\n".join(text for (_, text), keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Every page with its main text: page_id, url, text, n_chars (its code points).

    Pages that are null, empty or without content have an empty text. Rows that repeat are all returned.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):  # pages can be long
                rows = batch.slice(start, 64)
                texts = [main_text(html.as_py()) for html in rows["html"]]
                yield pa.record_batch({"page_id": rows["page_id"], "url": rows["url"], "text": pa.array(texts, pa.string()),
                                       "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")


def pages_text(spark, folder: str) -> DataFrame:
    """Main text of the folder's web pages."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
