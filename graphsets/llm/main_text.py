"""The main text of web pages, cut out by a minimum cut.

A page becomes a row of text blocks.  For each block a small classifier states how much it
costs to call it content or boilerplate, from the elements around it, the names of their
classes, and its share of link text.  Calling neighbours differently also costs something,
and so does it for successive blocks of one parent element.  The labelling of least total
cost is a minimum cut between a source that feeds the content costs and a sink that takes the
boilerplate costs, found by augmenting paths.  So a one-word paragraph goes with the article
around it, while an advert in its midst stays out.

Class names also describe a page's layout: what holds the page's longest article is no
sidebar, whatever its name says, so such a name does not count against articles inside.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from graphsets.llm.texts import map_batches, text_slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset(("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section "
                    "summary table tbody td tfoot th thead title tr ul").split())
#: Elements without content, and those whose content is no text of the page.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("head script style template noscript iframe object svg math select button textarea option datalist "
                   "canvas audio video".split())
#: Block elements that a new block closes.
CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_SAME = frozenset("li dd dt tr td th option".split())

#: What calling a block content costs for standing inside such an element, and what calling
#: it boilerplate costs.
BOILERPLATE = {"nav": 12.0, "aside": 12.0, "footer": 12.0, "form": 12.0, "menu": 12.0, "dialog": 12.0, "search": 12.0,
               "header": 8.0}
CONTENT = {"article": 4.0, "main": 3.0}
#: The same for words in the ``class``, ``id`` and ``role`` of the elements around.
NAMED_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|respond|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
NAMED_COST = 12.0
#: Parts of such names that only say how a page is laid out, as in ``has-sidebar`` and ``header-fixed``.
LAYOUT = re.compile(r"(?<![^\s_-])(?:(?:has|no|with|without)[_-]\S*|[^\s_-]+[_-]fixed(?![^\s_-]))", re.I)
#: Cost of a block that is all link, and the value of each word of running text.
LINK_COST, WORD_VALUE, MOST_WORDS = 6.0, 0.1, 20
#: Cost of different labels for neighbours, and for successive blocks of one parent.
NEIGHBOURS, SIBLINGS = 1.0, 1.0

_SPACE = re.compile(r"\s+")


def names_boilerplate(names: str) -> bool:
    """Whether a ``class``, ``id`` or ``role`` names boilerplate."""
    return bool(NAMED_BOILERPLATE.search(names) and NAMED_BOILERPLATE.search(LAYOUT.sub("", names)))


class Block(NamedTuple):
    text: str
    value: float  #: cost of calling it boilerplate less that of calling it content
    parent: int
    article: int  #: the innermost ``article`` or ``main`` around it, 0 if none


class _Page(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: (element, number, value of standing in it, whether its text counts, the innermost
        #: article and the innermost element named as boilerplate that it is or stands in)
        self.open: list[tuple[str, int, float, bool, int, int]] = [("", 0, 0.0, True, 0, 0)]
        #: Element named as boilerplate -> the next such one around it.
        self.named: dict[int, int] = {}
        #: Article -> (the innermost such element around it, whether its own name is one).
        self.articles: dict[int, tuple[int, bool]] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked, self.in_link, self.n_elements = 0, 0, 0

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            words = min(len(text.split(" ")), MOST_WORDS)
            share = min(1.0, self.linked / len(text))
            holder = next(e for e in reversed(self.open) if e[0] in BLOCKS - CLOSED_BY_BLOCK or not e[0])
            self.blocks.append(Block(text, self.open[-1][2] + WORD_VALUE * words * (1 - share) - LINK_COST * share, holder[1],
                                     self.open[-1][4]))
        self.parts, self.linked = [], 0

    def _close(self, depth: int) -> None:
        self.in_link -= sum(tag == "a" for tag, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            last = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] in BLOCKS), 0)
            if self.open[last][0] in CLOSED_BY_BLOCK or tag in CLOSED_BY_SAME and self.open[last][0] == tag:
                if last:
                    self._close(last)
            if tag != "title":  # nothing else of these stands in the head
                self._close(next((i for i, e in enumerate(self.open) if e[0] == "head"), len(self.open)))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.n_elements += 1
        _, _, value, counts, article, named = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        value += CONTENT.get(tag, 0.0) - BOILERPLATE.get(tag, 0.0)
        if tag in CONTENT:
            article = self.n_elements
            self.articles[article] = named, names_boilerplate(names)
        elif names and tag not in ("html", "body") and names_boilerplate(names):
            value -= NAMED_COST
            self.named[self.n_elements] = named
            named = self.n_elements
        hidden = tag in SILENT or any(k == "hidden" for k, _ in attrs)
        self.open.append((tag, self.n_elements, value, counts and not hidden, article, named))
        self.in_link += tag == "a"

    def handle_endtag(self, tag):
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if tag in BLOCKS:
            self.end_block()
        if depth:
            self._close(depth)

    def handle_data(self, data):
        if self.open[-1][3]:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)

    def values(self) -> list[float]:
        """The value of each block, without the cost of names around its article that also
        stand around the longest article of the page."""
        length: dict[int, int] = {}
        for block in self.blocks:
            if block.article:
                length[block.article] = length.get(block.article, 0) + len(block.text)
        if not length:
            return [b.value for b in self.blocks]
        # A comment can be longer than what it comments on.
        longest = max(length, key=lambda a: (not self.articles[a][1], length[a]))
        around, at = set(), self.articles[longest][0]
        while at:
            around.add(at)
            at = self.named[at]
        harmless = {0: 0}
        for element, outer in self.named.items():
            harmless[element] = harmless[outer] + (element in around)
        return [b.value + (NAMED_COST * harmless[self.articles[b.article][0]] if b.article else 0.0) for b in self.blocks]


def content_side(values: list[float], links: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node of positive value is fed that much by the source, one of negative value drains as
    much into the sink; ``links`` (a, b, capacity) carry flow both ways.
    """
    rest = list(values)
    flow: list[dict[int, float]] = [{} for _ in values]  # what each link still carries
    for a, b, capacity in links:
        flow[a][b] = flow[a].get(b, 0.0) + capacity
        flow[b][a] = flow[b].get(a, 0.0) + capacity
    while True:
        before = {i: i for i, v in enumerate(rest) if v > 1e-9}
        queue, end = deque(before), None
        while queue and end is None:
            a = queue.popleft()
            for b, capacity in flow[a].items():
                if capacity > 1e-9 and b not in before:
                    before[b] = a
                    if rest[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in before for i in range(len(values))]
        path = [end]
        while before[path[-1]] != path[-1]:
            path.append(before[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(rest[path[-1]], -rest[end], *(flow[a][b] for a, b in steps))
        rest[path[-1]] -= amount
        rest[end] += amount
        for a, b in steps:
            flow[a][b] -= amount
            flow[b][a] += amount


def main_text(html: str | None) -> str:
    """The content blocks of a page in order, joined by line feeds; white space inside a
    block is one space.  Empty for a null, an empty page and one without content."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    last: dict[int, int] = {}
    links = [(i - 1, i, NEIGHBOURS) for i in range(1, len(page.blocks))]
    for i, block in enumerate(page.blocks):
        if block.parent in last:
            links.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    keep = content_side(page.values(), links)
    return "\n".join(b.text for b, k in zip(page.blocks, keep) if k)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, see :func:`main_text`."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            texts = [main_text(t) for t in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", pages[html].alias("html")), extract,
                       f"page_id {kind}, url string, text string, n_chars long")
