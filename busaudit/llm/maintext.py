"""Extract the main text of web pages by minimum-cut labelling.

A page becomes a list of text blocks. A small classifier prices both labels of
each block (main text, boilerplate) from the elements around it, its links and
its sentences. These prices are the capacities from the source and to the sink
of a flow network; edges between neighbours on the page and between blocks of
one parent element make it costly to label them apart. The minimum cut is the
cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Cost of going against an element that names its role, such as ``nav``.
ROLE_COST = 40.0
#: Cost of going against a name that may as well be the subject of an article.
DOUBT_COST = 1.5
ADJACENT_COST = 1.0
SIBLING_COST = 1.0

#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style template noscript title textarea svg iframe object canvas annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr "
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics annotation annotation-xml svg".split()
)
#: Hidden elements that a slash before the end of their tag closes.
SELF_CLOSING = frozenset(("svg", "annotation", "annotation-xml"))
#: Inline elements that part the text around them.
SPACING = frozenset(("br", "mspace", "mtd"))
BOILERPLATE_ELEMENTS = frozenset("nav footer aside form menu dialog button select head".split())
MAIN_ELEMENTS = frozenset(("article", "main"))
#: Words in class, id and role attributes that mark boilerplate or main text.
BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|adbox|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay|"
    r"comments?|commentlist|disqus|respond|repl(?:y|ies)|reviews?|sidebar|widgets?|menu|navbar|nav|navigation|"
    r"breadcrumbs?|footer|masthead|toolbar|pager|pagination|share|sharing|social|related|recommended|newsletter|"
    r"subscribe|signup|login|search|complementary|contentinfo|copyright|disclaimer|legal|alert)(?![a-z])"
)
#: Names made of these words and others may belong to articles, as in ``legal-review``.
DOUBTFUL_NAMES = re.compile(r"(?<![a-z])(?:review|legal|social|search|alert|copyright|disclaimer)(?![a-z])")
#: Names that say what a page has or allows, not what the element is.
STATE_NAMES = re.compile(r"(?<![a-z])(?:has|with|without|no|is|can)[-_]|[-_](?:enabled|disabled|on|off|open|closed)$")
MAIN_NAMES = re.compile(r"(?<![a-z])(?:article|content|post|entry|story|main|body|text)(?![a-z])")

_TAG = re.compile(
    r"<(/?)([a-zA-Z][^\s/<>]*+)"
    r"((?:[^\"'<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+|[\"'])*+)>"
    r"|<!--|<[!?][^>]*+>"
)
_NAMING = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_HIDING = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.I)
#: A slash that ends an attribute's unquoted value belongs to the value.
_UNQUOTED_END = re.compile(r"=\s*[^\s\"'=]+$")
_SENTENCE = re.compile(r"[.!?,;:]\s|[.!?]$|[。、！？]")


@dataclass
class Element:
    tag: str
    #: Cost of going against the element: positive for main text, negative for boilerplate.
    role: float
    #: Whether the role comes from the element's kind, not from a name.
    firm: bool
    number: int
    #: Number of the element around it.
    parent: int


@dataclass
class Block:
    text: str
    link_chars: int
    role: float
    parent: int


@dataclass
class _Reader:
    """Collects the text between block-level tags."""

    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    links: int = 0

    def text(self, raw: str, in_link: bool) -> None:
        if raw:
            self.parts.append(raw)
            if in_link:
                self.links += len(raw)

    def close(self, element: Element) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                self.blocks.append(Block(text, self.links, element.role, element.parent))
        self.parts, self.links = [], 0


def _named_role(names: str) -> float:
    """What an element's class, id and role say about its text."""
    role = 0.0
    for name in names.split():
        if STATE_NAMES.search(name):
            continue
        if BOILERPLATE_NAMES.search(name):
            rest = DOUBTFUL_NAMES.sub("", name)
            if rest == name or not re.search("[a-z-]", rest) or BOILERPLATE_NAMES.search(rest):
                return -ROLE_COST
            role = role or -DOUBT_COST
        elif MAIN_NAMES.search(name):
            role = ROLE_COST
    return role


def _role(tag: str, attributes: str, above: Element, opens_page: bool) -> tuple[float, bool]:
    if tag == "form" and opens_page:
        # Some sites put the whole page into one form.
        return -DOUBT_COST, False
    if tag in BOILERPLATE_ELEMENTS or (attributes and _HIDING.search(attributes)):
        return -ROLE_COST, True
    names = " ".join(n.strip("\"'") for n in _NAMING.findall(attributes)).lower() if attributes else ""
    named = _named_role(names) if names and tag not in ("html", "body") else 0.0
    if named == -ROLE_COST and not (tag in MAIN_ELEMENTS and MAIN_NAMES.search(names)):
        return named, above.firm and above.role < 0
    if above.role == -ROLE_COST and (above.firm or tag not in MAIN_ELEMENTS):
        return above.role, above.firm
    if tag in MAIN_ELEMENTS:
        return ROLE_COST, True
    if tag == "header" and above.role <= 0:
        return -ROLE_COST, True
    return (named, False) if named and above.role <= 0 else (above.role, above.firm)


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; broken markup is read as it comes."""
    reader, stack = _Reader(), [Element("", 0, False, 0, 0)]
    open_tags: Counter[str] = Counter()
    lower: str | None = None
    at = number = links = 0
    while match := _TAG.search(page, at):
        reader.text(page[at : match.start()], links > 0)
        at = match.end()
        tag = match[2]
        if tag is None:
            if match[0] == "<!--":
                end = page.find("-->", at)
                at = len(page) if end < 0 else end + 3
            continue
        tag = tag.lower()
        if match[1]:
            if tag == "a":
                links = 0
            elif tag in INLINE and tag != "span":
                continue
            if tag not in INLINE:
                reader.close(stack[-1])
            while open_tags[tag]:
                closed = stack.pop().tag
                open_tags[closed] -= 1
                if closed == tag:
                    break
            continue
        if tag in SELF_CLOSING and match[3].endswith("/") and not _UNQUOTED_END.search(match[3]):
            continue
        if tag in HIDDEN:
            lower = page.lower() if lower is None else lower
            # Lower-casing may change the length of rare characters.
            source = lower if len(lower) == len(page) else page
            end = source.find(f"</{tag}", at)
            at = len(page) if end < 0 else end
            continue
        if tag in INLINE:
            if tag == "a":
                links = 1
            elif tag in SPACING:
                reader.text(" ", False)
            continue
        reader.close(stack[-1])
        if tag in VOID:
            continue
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1].tag in (tag, "p"):
            open_tags[stack.pop().tag] -= 1
        number += 1
        opens_page = stack[-1].tag in ("", "html", "body") and not reader.blocks
        stack.append(Element(tag, *_role(tag, match[3], stack[-1], opens_page), number, stack[-1].number))
        open_tags[tag] += 1
        if tag == "body":
            stack[-1].role, stack[-1].firm = 0, False
    reader.text(page[at:], links > 0)
    reader.close(stack[-1])
    return reader.blocks


def label_costs(block: Block) -> tuple[float, float]:
    """Cost of calling a block boilerplate, and of calling it main text."""
    size = len(block.text)
    linked = min(1.0, block.link_chars / size)
    main = 0.5 + min(size, 400) / 100 + sum(1 for _ in islice(_SENTENCE.finditer(block.text), 4)) / 2
    other = 0.4 + 7 * linked
    if block.role > 0:
        main += block.role
    else:
        other -= block.role
    return main * (1 - 0.8 * linked) if block.role <= 0 else main, other


def minimum_cut(source: list[float], sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``source`` and ``sink`` hold each node's terminal capacities; ``edges`` are
    undirected. The flow is found by blocking flows over shortest paths.
    """
    count = len(source)
    rest = [a - b for a, b in zip(source, sink)]
    if all(r > 0 for r in rest) or all(r <= 0 for r in rest):
        return [r > 0 for r in rest]
    head: list[int] = []
    room: list[float] = []
    near: list[list[int]] = [[] for _ in range(count)]
    for a, b, capacity in edges:
        near[a].append(len(head))
        near[b].append(len(head) + 1)
        head += [b, a]
        room += [capacity, capacity]
    while True:
        level = [-1] * count
        queue = deque(v for v in range(count) if rest[v] > 1e-9)
        for v in queue:
            level[v] = 0
        reached = False
        while queue:
            v = queue.popleft()
            reached = reached or rest[v] < -1e-9
            for e in near[v]:
                if room[e] > 1e-9 and level[head[e]] < 0:
                    level[head[e]] = level[v] + 1
                    queue.append(head[e])
        if not reached:
            return [step >= 0 for step in level]
        following = [0] * count
        for start in range(count):
            path: list[int] = []
            v = start
            while rest[start] > 1e-9:
                if rest[v] < -1e-9:
                    flow = min(rest[start], -rest[v], *(room[e] for e in path)) if path else 0.0
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    rest[start] -= flow
                    rest[v] += flow
                    path, v = [], start
                elif following[v] < len(near[v]):
                    e = near[v][following[v]]
                    if room[e] > 1e-9 and level[head[e]] == level[v] + 1:
                        path.append(e)
                        v = head[e]
                    else:
                        following[v] += 1
                elif path:
                    v = head[path.pop() ^ 1]
                    following[v] += 1
                else:
                    break


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks, parted by blank lines."""
    blocks = read_blocks(page or "")
    costs = [label_costs(b) for b in blocks]
    edges = [(k, k + 1, ADJACENT_COST) for k in range(len(blocks) - 1)]
    latest: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if block.parent in latest:
            edges.append((latest[block.parent], k, SIBLING_COST))
        latest[block.parent] = k
    kept = minimum_cut([c[0] for c in costs], [c[1] for c in costs], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def main_text_of(page: Column) -> Column:
    """The main text of each page; empty for null, empty or text-free pages."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    texts = pages.select("page_id", "url", main_text_of(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
