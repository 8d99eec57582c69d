"""Main text of web pages by minimum cut.

A page falls into text blocks. A classifier, learned from the blocks whose markup
says what they are, and the markup itself give each block a cost for being called
content and one for being called boilerplate; blocks that are adjacent or close in
the document tree pay for being labelled apart. The cheapest labelling is a
minimum cut, found by maximum flow over the page's blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|title|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)

# Elements that end the text block before them.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose text is no part of the text around them. Pages often leave out their end tags.
_CONTROLS = frozenset("button iframe object select svg template".split())

# Elements and class, id or role words that mark page furniture, and those that mark the article.
_FURNITURE_TAGS = frozenset("aside footer head header menu nav".split())
_FURNITURE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs combx comment comments complementary contentinfo "
    "cookie cookies copyright discussion disqus footer gdpr header masthead menu nav navbar navigation newsletter outbrain pagination "
    "pager promotion recommended related replies reply respond sidebar skyscraper sponsor sponsored subscribe taboola toc toolbar".split()
)
# These mark furniture too, but also wrappers of whole pages: one form around everything, "search-page", "modal-open".
_LOOSE_TAGS = frozenset("dialog fieldset form".split())
_LOOSE_NAMES = frozenset(
    "alert alertdialog author banner bio consent dialog disclaimer form login modal notice notices notification popup promo search share "
    "sharing signup social tags widget".split()
)
# Names of a page's parts that its wrappers also bear, to say what lies beside or inside them.
_LAYOUT_NAMES = frozenset("footer header nav navbar sidebar toc widget".split())
_BESIDE = re.compile(r"(?:has|with|no|without)[-_]")
_ARTICLE_TAGS = frozenset({"article", "main"})
_ARTICLE_NAMES = frozenset("article articlebody content entry main maincontent post story".split())

FURNITURE, ARTICLE, APART = -80, 40, (10, 5, 1)
PROSE_CHARS = 80
# The classifier starts as if it had seen this many blocks of each kind, labelled by the starting costs.
START_BLOCKS = 50


class Block(NamedTuple):
    """A run of text, with what the markup says of it and its place in the document tree."""

    text: str
    standing: int
    linked: float
    tag: str
    depth: int
    shared: int
    parents: tuple[int, ...]

    @property
    def kind(self) -> int:
        """What the classifier sees: size, links, sentence end and element, as one number below 32."""
        size = (len(self.text) >= 20) + (len(self.text) >= PROSE_CHARS) + (len(self.text) >= 300)
        ended = self.text[-1] in ".!?…:;\"”»)"
        return size * 8 + (self.linked > 0.5) * 4 + ended * 2 + (self.tag in ("h1", "h2", "h3", "p", "pre", "blockquote"))


class _Element(NamedTuple):
    tag: str
    standing: int
    number: int
    strict: bool
    prose_before: tuple[int, int] | None


def _standing(tag: str, rest: str, outer: int, wrapper: bool = False) -> tuple[int, bool]:
    """Evidence that an element's text is content (positive) or furniture, given its parent's, and if the mark is a loose one.

    The innermost mark counts. Loose marks of a wrapper count for nothing.
    """
    given = " ".join("".join(found) for found in _NAMES.findall(rest)).lower().split() if "=" in rest else []
    parts = [set(re.split(r"[^a-z0-9]+", name)) - {""} for name in given if not _BESIDE.match(name)]
    names = set().union(*parts)
    if any(part and part <= _ARTICLE_NAMES for part in parts):
        names -= _LAYOUT_NAMES
    strict = names & _FURNITURE_NAMES
    loose = not wrapper and (tag in _LOOSE_TAGS or bool(names & _LOOSE_NAMES))
    if tag in _ARTICLE_TAGS and not strict - {"header"} and not loose:
        return ARTICLE, False
    if tag == "header" and outer == ARTICLE:
        return outer, False
    if tag in _FURNITURE_TAGS or tag in _CONTROLS or (strict and tag not in ("html", "body")) or (rest and _HIDDEN.search(rest)):
        return FURNITURE, False
    if loose and tag not in ("html", "body"):
        return FURNITURE, True
    return (ARTICLE if names & _ARTICLE_NAMES and outer >= 0 else outer), False


def _control_ends(marks: list[re.Match]) -> dict[int, int]:
    """Number of the end tag for each control's start tag; those that close themselves or are never closed have none."""
    ends, began = {}, {}
    for i, m in enumerate(marks):
        if m["tag"] and (tag := m["tag"].lower()) in _CONTROLS:
            if not m["end"]:
                if not m["rest"].endswith("/"):
                    began.setdefault(tag, []).append(i)
            elif began.get(tag):
                ends[began[tag].pop()] = i
    return ends


def text_blocks(html: str) -> list[Block]:
    """The page's non-empty text blocks in order.

    A loosely marked element that holds most of the page's prose wraps the page
    and is no furniture.
    """
    marks = list(_MARKUP.finditer(html))
    blocks, wrappers = _read_blocks(html, marks, frozenset())
    return _read_blocks(html, marks, wrappers)[0] if wrappers else blocks


def _read_blocks(html: str, marks: list[re.Match], wrappers: frozenset[int]) -> tuple[list[Block], frozenset[int]]:
    """The blocks, where the elements numbered in ``wrappers`` are wrappers, and the numbers of those that look like ones."""
    blocks, parts, loose = [], [], []
    stack, opened = [_Element("", 0, 0, False, None)], Counter()
    linked = total = links = number = at = shared = prose = long_blocks = 0

    def flush():
        nonlocal linked, total, shared, prose, long_blocks
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                top = stack[-1]
                blocks.append(Block(text, top.standing, linked / max(total, 1), top.tag, len(stack), shared, tuple(e.number for e in stack[-2:])))
                shared = len(stack)
                if not top.strict and (top.tag == "h1" or (len(text) >= PROSE_CHARS and linked * 2 <= total)):
                    prose, long_blocks = prose + len(text), long_blocks + 1
            parts.clear()
        linked = total = 0

    def add(text: str):
        nonlocal linked, total
        if text:
            parts.append(text)
            size = len(text.strip())
            total += size
            linked += size * (links > 0)

    def close() -> str:
        nonlocal shared
        element = stack.pop()
        opened[element.tag] -= 1
        shared = min(shared, len(stack))
        if element.prose_before:
            loose.append((element.number, prose - element.prose_before[0], long_blocks - element.prose_before[1]))
        return element.tag

    ends = _control_ends(marks)
    blocks_before = list(accumulate(((m["tag"] or "").lower() in _BLOCKS for m in marks), initial=0))
    skipped = -1
    for i, m in enumerate(marks):
        if i <= skipped:
            continue
        add(html[at : m.start()])
        at = m.end()
        if (tag := m["tag"]) is None:
            continue
        tag = tag.lower()
        if tag in _CONTROLS and not m["end"]:
            if i not in ends:
                continue
            if blocks_before[ends[i]] == blocks_before[i]:
                skipped = ends[i]
                at = marks[skipped].end()
                continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            links = 0 if m["end"] else 1
        elif m["end"]:
            if opened[tag] or tag in _BLOCKS:
                flush()
            if opened[tag]:
                while close() != tag:
                    pass
        elif tag in _BLOCKS or tag in _CONTROLS or (tag not in _EMPTY and "=" in m["rest"] and _standing(tag, m["rest"], 0)[0] < 0):
            flush()
            if tag not in _EMPTY and not m["rest"].endswith("/"):
                if stack[-1].tag == "p" or stack[-1].tag == tag == "li":
                    close()
                number += 1
                outer = stack[-1]
                standing, unsure = _standing(tag, m["rest"], outer.standing, number in wrappers)
                strict = standing < 0 and (outer.strict or (not unsure and _standing(tag, m["rest"], 0, True)[0] < 0))
                stack.append(_Element(tag, standing, number, strict, (prose, long_blocks) if unsure else None))
                opened[tag] += 1
    add(html[at:])
    flush()
    while len(stack) > 1:
        close()
    return blocks, frozenset(n for n, chars, held in loose if held > 1 and chars * 2 > prose)


def _start_cost(kind: int) -> int:
    """Starting value of what calling a block of this kind boilerplate costs more than calling it content."""
    size, linked, ended, prose_tag = kind // 8, kind // 4 % 2, kind // 2 % 2, kind % 2
    return (15 if size >= 2 else 0) + (5 if ended else 1) - 60 * linked + 10 * prose_tag


START_COSTS = [_start_cost(kind) for kind in range(32)]


def learned_costs(content: list[int], furniture: list[int]) -> list[int]:
    """Costs by kind (tenfold log odds) from the numbers of blocks that markup calls content and furniture."""
    larger = max(sum(content), sum(furniture), 1)
    weights = [larger / max(sum(found), 1) for found in (content, furniture)]
    costs = []
    for start, good, bad in zip(START_COSTS, content, furniture, strict=True):
        share = 1 / (1 + math.exp(-start / 10))
        odds = (good * weights[0] + START_BLOCKS * share) / (bad * weights[1] + START_BLOCKS * (1 - share))
        costs.append(max(-60, min(35, round(10 * math.log(odds)))))
    return costs


def minimum_cut(excess: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay on the source side of a minimum cut.

    ``excess`` is each node's source capacity less its sink capacity; edges
    (a, b, capacity) count both ways. Of equal cuts it takes the smallest source side.

    Each node sends what it has too much to the nearest nodes that lack it. Once
    it reaches none, nothing leaves the nodes it does reach, so they are settled
    and no later search enters them.
    """
    excess, room, settled = list(excess), [{} for _ in excess], [False] * len(excess)
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    for source in range(len(excess)):
        while excess[source] > 0 and not settled[source]:
            came, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 0 and b not in came and not settled[b]:
                        came[b] = a
                        if excess[b] < 0:
                            end = b
                            break
                        queue.append(b)
            if end is None:
                for a in came:
                    settled[a] = True
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            steps = list(zip(path, path[1:], strict=False))
            flow = min(excess[source], -excess[end], *(room[a][b] for b, a in steps))
            for b, a in steps:
                room[a][b] -= flow
                room[b][a] += flow
            excess[source] -= flow
            excess[end] += flow
    return settled


def main_text(html: str, costs: list[int] = START_COSTS) -> str:
    """The article's blocks in page order, one a line; empty if there is none."""
    blocks = text_blocks(html)
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            apart = max(block.depth, blocks[i - 1].depth) - block.shared
            edges.append((i - 1, i, APART[min(max(apart, 1), 3) - 1]))
        for parent in block.parents:
            if last.get(parent, i - 1) != i - 1:
                edges.append((last[parent], i, APART[1]))
            last[parent] = i
    kept = minimum_cut([block.standing + costs[block.kind] for block in blocks], edges)
    return "\n".join(block.text for block, keep in zip(blocks, kept, strict=True) if keep)


def block_costs(pages: DataFrame) -> list[int]:
    """Classifier costs learned from the marked blocks of all pages; only 32 counts for each label reach the driver."""

    def run(batches):
        found = Counter()
        for batch in slices(batches, "html"):
            for html in batch.column("html").to_pylist():
                found.update((block.kind, block.standing > 0) for block in text_blocks(html or "") if block.standing)
        if found:
            kinds, good = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(good), pa.array(found.values(), pa.int64())], names=["kind", "good", "n"])

    counts = pages.select("html").mapInArrow(run, "kind int, good boolean, n long").groupBy("kind", "good").agg(F.sum("n").alias("n"))
    content, furniture = [0] * 32, [0] * 32
    for row in counts.collect():
        (content if row["good"] else furniture)[row["kind"]] = row["n"]
    return learned_costs(content, furniture)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row for each page: page_id, url, text and n_chars (code points of text).

    Reads the whole ``html``, once to learn what content looks like and once to
    extract it; null or empty html gives an empty text. Null ids and urls and
    repeated rows come back as they are; other columns are ignored.
    """
    costs = block_costs(pages)

    def run(batches):
        for batch in slices(batches, "html"):
            texts = [main_text(h or "", costs) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
