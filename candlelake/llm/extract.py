"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is a sequence of text blocks. A small classifier gives each block a cost for calling it
boilerplate and one for calling it content, from its enclosing elements, links and length. Blocks
that follow each other, and blocks of neighbouring elements, pay for having different labels. The
cheapest labelling is the minimum cut of a graph with these costs as capacities.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from candlelake.llm.words import sliced
from candlelake.workspace import ship_package

UNSEEN = {"head", "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "button"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that can stand in a head. Any other, and any text, begins the body, whose tag may be left out.
IN_HEAD = {
    "base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title",
}
#: Elements that end an open element of the same kind which was never closed.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CLOSES_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
    "h5", "h6", "header", "main", "menu", "nav", "ol", "pre", "section", "table", "ul",
}

#: Log-odds that text inside an element is content.
TAG_ODDS = {"article": 3.0, "main": 2.0, "nav": -5.0, "footer": -5.0, "aside": -5.0, "form": -5.0, "menu": -5.0, "dialog": -5.0}
#: What the last word of a class or id says an element is, once words for its layout are taken off.
BOILERPLATE = re.compile(
    r"ads?|advert\w*|sponsor\w*|nav\w*|menu|sidebars?|footer|breadcrumbs?|cookies?|newsletter|copyright|pagination|pager|"
    r"comments?|commentlist|disqus|repl(y|ies)|respond"
)
#: Names that whole pages are sometimes wrapped in too.
DOUBTFUL = re.compile(
    r"header|masthead|banner|promo\w*|notice|alert|popup|modal|consent|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|widget|toolbar|legal|disclaimer"
)
RELATED = re.compile(r"(related|recommended|similar|popular|trending|more|latest|recent)-(posts?|articles?|stories|links|news|reading|content)")
CONTENT = re.compile(r"(article|content|post|story|entry|body|text)")
LAYOUT = re.compile(
    r"(-(area|bar|block|bottom|box|container|content|form|group|inner|items?|left|links?|list|right|section|slot|thread|top|"
    r"widgets?|wrap|wrapper|text|\d+))+$"
)
#: Names of a state (has-sidebar) or of a part of the article (entry-header) rather than of what the element is.
OF_OTHERS = re.compile(r"(has|no|with|without|is|show|hide|article|content|entry|page|post|story)-")
NAME_ODDS = {"boilerplate": -5.0, "content": 1.0}
NEXT_TO, SIBLINGS = 0.5, 1.0


def name_kind(name: str) -> str:
    """What a class, id or role says about its element: boilerplate, doubtful, content or nothing."""
    name = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower().replace("_", "-")
    base = LAYOUT.sub("", name)
    last = base.rpartition("-")[2]
    if RELATED.fullmatch(name) or BOILERPLATE.fullmatch(last) and not re.match(r"(has|no|with|without|is|show|hide)-", base):
        return "boilerplate"
    if DOUBTFUL.fullmatch(last) and not OF_OTHERS.match(base):
        return "doubtful"
    return "content" if CONTENT.fullmatch(last) else ""


@dataclass
class Element:
    """An open or closed element: its evidence for content and against, and its text outside links."""

    tag: str
    parent: int
    content: float = 0.0
    boilerplate: float = 0.0
    doubtful: bool = False
    letters: int = 0


@dataclass
class Block:
    text: str
    parent: int
    linked: float


class BlockReader(HTMLParser):
    """Cuts a page, however badly nested, into blocks of visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("", 0)]
        self.open: list[int] = []
        self.parts: list[str] = []
        self.linked = self.in_link = self.unseen = 0

    def opened(self, tag: str) -> bool:
        return any(self.elements[i].tag == tag for i in self.open)

    def element(self, tag: str, attributes: list[tuple[str, str | None]]) -> Element:
        made = Element(tag, self.open[-1] if self.open else 0)
        names = " ".join(v for k, v in attributes if v and k in ("class", "id", "role")).split()
        kinds = {name_kind(name) for name in names} if tag not in ("html", "body", "article", "main") or self.opened("article") else set()
        inside = self.opened("article") or self.opened("main")
        made.content = max(TAG_ODDS.get(tag, 0.0), 0.0) + (NAME_ODDS["content"] if "content" in kinds else 0.0)
        if "boilerplate" in kinds or TAG_ODDS.get(tag, 0.0) < 0:
            made.boilerplate, made.doubtful = NAME_ODDS["boilerplate"], tag == "form" and "boilerplate" not in kinds
        elif "doubtful" in kinds and not (inside and tag == "header") or tag == "header" and not inside:
            made.boilerplate, made.doubtful = NAME_ODDS["boilerplate"], True
        return made

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            parent = self.open[-1] if self.open else 0
            linked = min(self.linked / len(text), 1.0)
            self.blocks.append(Block(text, parent, linked))
            self.elements[parent].letters += round(len(text) * (1 - linked))
        self.parts, self.linked = [], 0

    def close(self, *, upto: int | None = None) -> None:
        """End of the page, or of the open elements from number `upto` on."""
        if upto is None:
            super().close()
        self.end_block()
        for i in self.open[upto or 0 :]:
            self.unseen -= self.elements[i].tag in UNSEEN
        del self.open[upto or 0 :]

    def last_open(self) -> str:
        return self.elements[self.open[-1]].tag if self.open else ""

    def end_head(self) -> None:
        if self.last_open() == "head":
            self.close(upto=len(self.open) - 1)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in VOID:
            if tag in ("br", "hr"):
                self.parts.append(" ")
            return
        if tag in INLINE:
            self.in_link = 1 if tag == "a" else self.in_link
            #: An advert may stand inside a line; elements of its kind are then counted until it ends.
            if not self.opened(tag) and not (attributes and self.element(tag, attributes).boilerplate):
                return
        self.end_block()
        ends = SELF_CLOSING.get(tag, {"p"} if tag in CLOSES_PARAGRAPH else ())
        while self.last_open() in ends:
            self.close(upto=len(self.open) - 1)
        self.elements.append(self.element(tag, attributes))
        self.open.append(len(self.elements) - 1)
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        self.in_link = 0 if tag == "a" else self.in_link
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.elements[self.open[i]].tag == tag), None)
        if at is not None:
            self.close(upto=at)

    def handle_data(self, data: str) -> None:
        if self.unseen and data.strip():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            self.linked += self.in_link * len(data)

    def odds(self) -> list[float]:
        """The log-odds of each block, from its length and links and the strongest evidence around it.

        An element with a doubtful name that holds most of a page's text is what the page is about, and
        so is the likeliest block outside boilerplate, however short.
        """
        letters = [element.letters for element in self.elements]
        for i in range(len(letters) - 1, 0, -1):
            letters[self.elements[i].parent] += letters[i]
        content, boilerplate = [0.0], [0.0]
        for element, size in zip(self.elements[1:], letters[1:]):
            against = 0.0 if element.doubtful and 2 * size > letters[0] else element.boilerplate
            content.append(max(content[element.parent], element.content))
            boilerplate.append(min(boilerplate[element.parent], against))
        odds = [
            (boilerplate[b.parent] or content[b.parent]) + min(len(b.text) / 100, 3.0) + 0.5 - 5.0 * b.linked for b in self.blocks
        ]
        free = [i for i, block in enumerate(self.blocks) if not boilerplate[block.parent] and block.linked < 0.5]
        if free:
            likeliest = max(free, key=odds.__getitem__)
            odds[likeliest] = max(odds[likeliest], 4.0)
        return odds


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: `odds` against a label, edge weights for unlike neighbours.

    Dinic's algorithm: flow runs from the content terminal over shortest paths until none is left;
    what the terminal still reaches is content.
    """
    source, sink = len(odds), len(odds) + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(len(odds) + 2)]

    def connect(a: int, b: int, forth: float, back: float) -> None:
        out[a].append(len(to))
        out[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, value in enumerate(odds):
        connect(*((source, i) if value > 0 else (i, sink)), abs(value), 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)

    while True:
        depth = [-1] * len(out)
        depth[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] > 1e-9 and depth[to[e]] < 0:
                    depth[to[e]] = depth[a] + 1
                    queue.append(to[e])
        if depth[sink] < 0:
            return [d >= 0 for d in depth[: len(odds)]]
        tried, path = [0] * len(out), []
        while True:
            a = to[path[-1]] if path else source
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path = path[: next(i for i, e in enumerate(path) if room[e] <= 1e-9)]
            elif tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] > 1e-9 and depth[to[e]] == depth[a] + 1:
                    path.append(e)
                else:
                    tried[a] += 1
            elif path:
                tried[to[path.pop() ^ 1]] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The text of a page's content blocks in page order, joined by spaces."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks, edges, latest = reader.blocks, [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT_TO))
        above = reader.elements[block.parent].parent
        if above in latest:
            edges.append((latest[above], i, SIBLINGS))
        latest[above] = i
    labels = content_side(reader.odds(), edges)
    return " ".join(block.text for block, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and `text`, its article without anything around it.

    NULL, empty and textless pages give an empty text. Broken nesting is repaired as browsers do
    for paragraphs, lists and tables. Repeated rows are extracted each.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string")
