"""Main text of web pages: a minimum cut separates the article's blocks from the rest of the page."""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.frames import with_arrow_columns
from clickflow.sources.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|iframe|object|textarea|select|button|title|annotation|annotation-xml"

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

#: Elements that stand in a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)

#: What an element says about the text inside it: positive for the article, negative for the rest.
ELEMENTS = {"article": 8, "main": 6, "nav": -20, "footer": -20, "aside": -20, "form": -20, "menu": -20, "dialog": -20, "header": -6, "h1": 3, "p": 1, "blockquote": 1, "pre": 1}

#: Words in a class, id or role that mark menus, notices, adverts, comments and the like.
OUTSIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|"
    r"comments?|commentlist|disqus|repl(?:y|ies)|respond|sidebar|side|widget|related|recommend\w*|share|sharing|social|nav|navbar|navigation|menu|breadcrumbs?|"
    r"pagination|pager|footer|header|masthead|toolbar|copyright|legal|search|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
INSIDE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|text|main)(?:[_-]?(?:body|content|text))?(?=$|[\s_-])", re.I)

#: Classes that tell what a page or a frame around the article also has, not what the element itself is.
FRAME = re.compile(r"(?<!\S)(?:(?:has|with|without|no|category|tag|single)-\S+|(?:content|main|article|entry|post)-\S*(?:wrap|wrapper|container|inner|outer|layout))(?!\S)", re.I)

#: What follows a tag's name. A quote only counts after an equals sign.
ATTRIBUTES = r"(?>=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<svg(?=[\s/>]){ATTRIBUTES}(?<!/)>.*?(?:</svg\s*>|\Z)|"
    rf"<(/?)([a-zA-Z][\w:-]*)({ATTRIBUTES})>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Element:
    """An open element: what it and its ancestors say about their text, and its distance from the root."""

    name: str
    above: Element | None
    score: int
    depth: int
    link: bool


@dataclass
class Block:
    """A run of text that no block element divides."""

    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _said(name: str, words: str) -> int:
    """What an element's class, id and role say about its text.

    Those of the whole page say nothing. An article or main part is outside only if one of them is such a word as a whole.
    """
    words = "" if name in ("html", "body") else FRAME.sub("", words)
    if name in ("article", "main"):
        outside = any(m[0] == w for w in words.split() if (m := OUTSIDE.match(w)))
    else:
        outside = bool(OUTSIDE.search(words))
    return -20 if outside else 4 if INSIDE.search(words) else 0


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order. End tags that match no open element are passed over."""
    root = Element("", None, 0, 0, False)
    at, blocks, end = root, [Block(root)], 0

    def add(raw: str) -> None:
        if raw:
            blocks[-1].parts.append(raw)
            if at.link:
                blocks[-1].linked += len(raw.strip())

    for m in TOKEN.finditer(page):
        add(page[end : m.start()])
        end = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if name == "br":
            blocks[-1].parts.append(" ")
        elif m[2]:
            found = at
            while found.above and found.name != name:
                found = found.above
            if found.above:
                at = found.above
        elif name not in VOID:
            if name not in INLINE:
                open_p = at
                while open_p.above and (open_p.name in INLINE):
                    open_p = open_p.above
                if open_p.name == "p" or open_p.name == name == "li":
                    at = open_p.above
            score = ELEMENTS.get(name, 0) + (_said(name, " ".join(a or b or c for a, b, c in NAMES.findall(m[4]))) if m[4] else 0)
            if name == "header" and at.score > 0:
                score = 0
            if not m[4].endswith("/"):
                at = Element(name, at, at.score + score, at.depth + 1, at.link or name == "a")
        if name not in INLINE:
            blocks.append(Block(at))
    add(page[end:])
    for b in blocks:
        b.text = " ".join(html.unescape("".join(b.parts)).split())
    return [b for b in blocks if b.text]


def _cost(block: Block) -> int:
    """How much likelier the block is part of the article, in hundredths, by its place and its text."""
    words = block.text.count(" ") + 1
    linked = min(1.0, block.linked / len(block.text))
    prose = min(words, 40) / 10 + (0.5 if block.text[-1] in ".!?:\"'" else 0) - 1
    return round(100 * (block.parent.score + prose * (1 - linked) - 4 * linked))


def _distance(a: Element, b: Element) -> int:
    """Elements between two blocks on the way through their common ancestor."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.above
        else:
            b = b.above
        steps += 1
    return steps


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Labels with the least total cost: a positive node costs its amount if it is outside, a negative one if it is
    inside, and an edge (node, node, amount) its amount if it joins the two. Found as a maximum flow.

    Flow enters at the positive nodes and leaves at the negative ones. What can still be reached from a node with
    flow to spare is inside. A search that finds no way out has found a closed part of the graph, which no later
    search enters.
    """
    excess, ways = list(costs), [{} for _ in costs]
    for a, b, amount in edges:
        ways[a][b] = ways[a].get(b, 0) + amount
        ways[b][a] = ways[b].get(a, 0) + amount
    inside = [False] * len(costs)
    for source in range(len(costs)):
        while excess[source] > 0 and not inside[source]:
            came, waiting, sink = {source: source}, deque([source]), None
            while waiting and sink is None:
                node = waiting.popleft()
                for other, room in ways[node].items():
                    if room > 0 and other not in came and not inside[other]:
                        came[other] = node
                        if excess[other] < 0:
                            sink = other
                            break
                        waiting.append(other)
            if sink is None:
                for node in came:
                    inside[node] = True
                break
            path, node = [], sink
            while node != source:
                path.append((came[node], node))
                node = came[node]
            flow = min(excess[source], -excess[sink], *(ways[a][b] for a, b in path))
            for a, b in path:
                ways[a][b] -= flow
                ways[b][a] += flow
            excess[source] -= flow
            excess[sink] += flow
    return inside


def main_text(page: str | None) -> str:
    """The blocks of the article, joined by line breaks; empty for an empty page or one without an article."""
    blocks = page_blocks(page or "")
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 300 // (1 + _distance(blocks[k - 1].parent, block.parent))))
        holder = id(block.parent.above or block.parent)
        if holder in last and last[holder] != k - 1:
            edges.append((last[holder], k, 100))
        last[holder] = k
    return "\n".join(b.text for b, inside in zip(blocks, minimum_cut([_cost(b) for b in blocks], edges), strict=True) if inside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds text, the article of each page, to the columns but the html; a column with that name is replaced.

    The whole page is read. Each block of text has a cost by the elements it lies in, its length and its links;
    edges between neighbours, and between blocks of the same container, make it cheaper to treat them alike. Null
    and empty pages have an empty text.
    """
    return with_arrow_columns(pages, lambda batch: [pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())], "text string", drop=("html",))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
