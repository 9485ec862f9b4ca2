"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block elements.  A linear classifier
gives each block a cost for being content and one for being boilerplate, from
the elements around it, its links and its words.  Blocks that follow each other
or lie close in the document tree should agree, so they are joined by smoothness
edges.  The cheapest labelling of the whole page is a minimum cut between the
two labels, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Elements whose text never shows as text of the page.
HIDDEN = frozenset("head script style noscript template title textarea select option button iframe object svg math "
                   "canvas audio video".split())
RAW = frozenset("script style textarea title iframe noscript".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr input".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_ELEMENTS = frozenset(["article", "main"])
OTHER_ELEMENTS = frozenset("nav footer aside form menu dialog header".split())
# Words in class, id or role that mark other parts of a page.
OTHER_WORDS = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar "
                        "navigation breadcrumb breadcrumbs footer header masthead cookie cookies consent notice alert newsletter "
                        "subscribe signup social share sharing comment comments disqus replies related recommended "
                        "widget popup modal login search copyright pagination pager toolbar".split())
CONTENT_WORDS = frozenset("article content post entry story main".split())

# What speaks for content; a block's cost of being boilerplate is the sum, if above 0.
WEIGHTS = {"content_part": 4.0, "other_part": -7.0, "links": -4.0, "words": 0.1, "few_words": -1.0,
           "sentence": 0.5, "heading": 0.5}
MOST_WORDS = 30
NEXT, SAME_PARENT, NEAR = 0.2, 0.8, 0.4  # smoothness edges

_PIECES = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                     r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>|([^<]+|<)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Part:
    """An open block element; ``sign`` is 1 inside content, -1 inside other parts, else 0."""

    name: str
    number: int
    sign: int
    parent: int


@dataclass
class Block:
    part: Part
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _sign(name: str, attributes: str, around: int) -> int:
    if name in CONTENT_ELEMENTS:
        return 1
    if name in OTHER_ELEMENTS and not (name == "header" and around > 0):
        return -1
    if attributes and name not in ("html", "body"):
        words = {w.lower() for names in _NAMES.findall(attributes) for w in _WORDS.findall(names)}
        if words & OTHER_WORDS and not (words & OTHER_WORDS == {"header"} and around > 0):
            return -1
        if words & CONTENT_WORDS and around == 0:
            return 1
    return around


def page_blocks(html: str) -> list[Block]:
    """Blocks with text, in page order.  Unclosed and stray tags are tolerated."""
    stack = [Part("", 0, 0, 0)]
    blocks, numbers, links, hidden = [], 0, 0, 0
    block = Block(stack[0])
    at = 0
    while at < len(html):
        found = _PIECES.match(html, at)
        at = found.end()
        text = found[7]
        if text is not None:
            if not hidden:
                text = unescape(text)
                block.pieces.append(text)
                if links:
                    block.linked += len(text.split())
            continue
        name = found[2] or found[5]
        if name is None:
            continue
        name, closes, attributes = name.lower(), found[1] or found[4], found[3] or found[6] or ""
        if name == "a":
            links = 0 if closes else 1
        if name == "br":
            block.pieces.append(" ")
        if name in INLINE:
            continue
        if name in RAW and not closes:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        blocks.append(block)
        links = 0
        if closes:
            if any(part.name == name for part in stack):
                while stack.pop().name != name:
                    pass
        elif name not in VOID:
            if name == "body":  # an unclosed head ends here
                del stack[1:]
            if stack[-1].name == "p" or stack[-1].name == name == "li":
                stack.pop()
            numbers += 1
            stack.append(Part(name, numbers, _sign(name, attributes, stack[-1].sign), stack[-1].number))
        hidden = any(part.name in HIDDEN for part in stack)
        block = Block(stack[-1])
    blocks.append(block)
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [block for block in blocks if block.text]


def block_score(block: Block) -> float:
    """The linear classifier: above 0 if the block looks like content."""
    words = block.text.count(" ") + 1
    score = WEIGHTS["words"] * min(words, MOST_WORDS) + WEIGHTS["few_words"]
    score += WEIGHTS["links"] * min(block.linked / words, 1)
    if block.part.sign:
        score += WEIGHTS["content_part" if block.part.sign > 0 else "other_part"]
    if block.text[-1] in ".!?。":
        score += WEIGHTS["sentence"]
    if re.fullmatch("h[1-6]", block.part.name):
        score += WEIGHTS["heading"]
    return score


def smoothness(blocks: list[Block]) -> list[dict[int, float]]:
    """For each block, the blocks that should agree with it and how strongly."""
    edges: list[dict[int, float]] = [{} for _ in blocks]

    def join(i: int, j: int, weight: float) -> None:
        edges[i][j] = edges[j][i] = edges[i].get(j, 0.0) + weight

    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            join(i - 1, i, NEXT)
        for place, weight in ((block.part.parent, SAME_PARENT), (-1 - block.part.number, NEAR)):
            if place in last:
                join(last[place], i, weight)
            last[place] = i
    return edges


def minimum_cut(scores: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """The cheapest labelling: true where a node is on the content side.

    A node whose own score outweighs all its edges has the same label in every
    cheapest cut; it is settled first and its edges become scores of its
    neighbours.  Maximum flow labels the rest.
    """
    scores, labels = list(scores), [None] * len(scores)
    weights = [sum(e.values()) for e in edges]
    queue = deque(range(len(scores)))
    while queue:
        i = queue.popleft()
        if labels[i] is None and abs(scores[i]) >= weights[i]:
            labels[i] = scores[i] > 0
            for j, weight in edges[i].items():
                if labels[j] is None:
                    scores[j] += weight if labels[i] else -weight
                    weights[j] -= weight
                    queue.append(j)
    rest = [i for i, label in enumerate(labels) if label is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {i: {j: w for j, w in edges[i].items() if labels[j] is None} for i in rest}
        room[source], room[sink] = {}, {}
        for i in rest:
            first, second = (source, i) if scores[i] > 0 else (i, sink)
            room[first][second] = abs(scores[i])
            room[second].setdefault(first, 0.0)
        reached = _maximum_flow(room, source, sink)
        for i in rest:
            labels[i] = i in reached
    return labels


def _maximum_flow(room: dict[int, dict[int, float]], source: int, sink: int) -> dict[int, int]:
    """Fill shortest paths until none is left; returns the nodes still reached from the source."""
    while True:
        before, queue = {source: source}, deque([source])
        while queue and sink not in before:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in before:
                    before[j] = i
                    queue.append(j)
        if sink not in before:
            return before
        path, j = [], sink
        while j != source:
            path.append((before[j], j))
            j = before[j]
        flow = min(room[i][j] for i, j in path)
        for i, j in path:
            room[i][j] -= flow
            room[j][i] = room[j].get(i, 0.0) + flow


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = page_blocks(html or "")
    labels = minimum_cut([block_score(b) for b in blocks], smoothness(blocks))
    return "\n".join(block.text for block, content in zip(blocks, labels) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page, with its length ``n_chars``.

    A null or empty page gives an empty text; repeated rows are extracted alike.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of a data folder."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
