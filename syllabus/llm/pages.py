"""Main text of web pages by tag-path ratios.

Each piece of text belongs to the path of elements above it. For every path the
text length and the number of punctuation marks are added up and divided by the
number of its pieces. Both ratios are smoothed with the best ones of the same
article, or of the element with most text where no article has it. They are fused,
and paths far below the best are left out.
Elements that never hold main text (menus, forms, scripts and the like) don't take
part.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is not markup; it ends at their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
#: Elements that never hold main text.
SIDE = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "menu", "dialog", "object", "canvas", "audio", "video"}
_SIDE_WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|login|masthead|menu|modal"
    r"|nav[a-z]*|newsletter|notice|popup|promo[a-z]*|related|search|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscribe|toolbar|widget)"
)
_PLACE = r"(?:bottom|global|left|main|mobile|page|primary|right|secondary|site|top)"
#: Names in ``class``, ``id`` or ``role`` that mark such parts where the element doesn't, as in ``sidebar`` and ``site-footer``, but not ``no-sidebar``.
SIDE_NAME = re.compile(rf"(?:{_PLACE}[_-])*{_SIDE_WORD}(?:[_-](?:{_SIDE_WORD}|{_PLACE}))*")
#: Elements inside a line of text; they don't end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when another one of their group starts.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
#: Elements that hold a whole article, and those that lay out a page. Text is smoothed within them.
ARTICLE, LAYOUT = {"article", "main"}, {"div", "section", "td"}
#: Elements whose own names never make them a side part.
NEVER_SIDE = ARTICLE | {"html", "body"}
#: Paths with less than this part of the best path's value are left out.
THRESHOLD = 0.2

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")


@dataclass(eq=False, slots=True)
class _Element:
    """An element with text below it. What its blocks need to know of those above is handed down."""

    parent: _Element | None
    name: str
    #: Number of the element's path of names, equal for equal paths.
    path: int
    side: bool
    #: The outermost article and the nearest layout element, this one included.
    article: _Element | None = None
    layout: _Element | None = None
    #: The nearest element with a side name, this one included, and the next one above it.
    mark: _Element | None = None
    outer_mark: _Element | None = None
    size: int = 0


class _Block(NamedTuple):
    element: _Element
    text: str


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page: one line for each block of text, character references decoded."""
    elements, blocks = _read(page or "")
    blocks = _without_side_parts(elements, blocks)
    if not blocks:
        return ""
    containers = _containers(elements, blocks)
    values = _path_values(containers, blocks)
    least = threshold * max(values.values())
    return "\n".join(block.text for container, block in zip(containers, blocks) if values[container, block.element.path] >= least)


def _without_side_parts(elements: list[_Element], blocks: list[_Block]) -> list[_Block]:
    """The blocks that no element with a side name holds.

    A name doesn't count on an element with more than half of the page's text, which
    may be named after its layout. It does if only others hold an article: then long
    comments, or an advertisement beside a short text, are what they are called.
    """
    marks = [element for element in elements if element.mark is element]
    _add_up(marks, blocks, lambda element: element.mark, lambda mark: mark.outer_mark)
    half = sum(len(block.text) for block in blocks) / 2
    large = {mark for mark in marks if mark.size > half}
    found: set[_Element] = set()
    free = _free_marks(marks, large)
    for block in blocks:
        mark = block.element.mark
        if block.element.article and mark in free:
            found.add(mark)
    if found:
        holders = set()
        for mark in found:
            while mark and mark not in holders:
                holders.add(mark)
                mark = mark.outer_mark
        free = _free_marks(marks, large & holders)
    return [block for block in blocks if block.element.mark in free]


def _free_marks(marks: list[_Element], allowed: set[_Element]) -> set[_Element | None]:
    """Marks that are allowed like all marks above them; None stands for no mark."""
    free: set[_Element | None] = {None}
    for mark in marks:
        if mark in allowed and mark.outer_mark in free:
            free.add(mark)
    return free


def _add_up(elements: list[_Element], blocks: list[_Block], holder: Callable, above: Callable) -> None:
    """Give each of ``elements``, which are in page order, the length of all text below it."""
    for element in elements:
        element.size = 0
    for block in blocks:
        if own := holder(block.element):
            own.size += len(block.text)
    for element in reversed(elements):
        if outer := above(element):
            outer.size += element.size


def _read(page: str) -> tuple[list[_Element], list[_Block]]:
    """All elements, outer ones first, and each block of text outside the side elements, in page order."""
    stack = [_Element(None, "", 0, False)]
    elements, blocks = [stack[0]], []
    paths: dict[tuple[int, str], int] = {}
    opened: dict[str, int] = defaultdict(int)
    pieces: list[str] = []
    # No tag ends after the last bracket.
    at, end, last = 0, len(page), page.rfind(">") + 1

    def finish_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(_Block(stack[-1], text))

    def close(name: str | None = None) -> None:
        """End the last element, or all up to the last one of this name."""
        while True:
            closed = stack.pop().name
            opened[closed] -= 1
            if name in (None, closed):
                return

    while at < end:
        tag = _TAG.search(page, at, last) if at < last else None
        if not stack[-1].side:
            # After the last bracket a comment can only be an open one.
            pieces.append(page[at : tag.start()] if tag else page[at:].partition("<!--")[0])
        if not tag or tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        if name in VOID:
            pieces.append(" ")
            continue
        finish_block()
        if tag[1]:
            if opened[name]:
                close(name)
            continue
        if stack[-1].name == "p":
            close()
        for group in SIBLINGS:
            if name in group and stack[-1].name in group:
                close()
        if name in RAW:
            ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = ending.end() if ending else end
            continue
        if not tag[3].endswith("/"):
            parent = stack[-1]
            own = _Element(parent, name, paths.setdefault((parent.path, name), len(paths) + 1), parent.side or name in SIDE)
            own.article = parent.article or (own if name in ARTICLE else None)
            own.layout = own if name in LAYOUT else parent.layout
            own.mark = own.outer_mark = parent.mark if name != "main" else None
            if tag[3] and name not in NEVER_SIDE and any(SIDE_NAME.fullmatch(word) for found in _NAMES.findall(tag[3]) for word in "".join(found).lower().split()):
                own.mark = own
            stack.append(own)
            elements.append(own)
            opened[name] += 1
    finish_block()
    return elements, blocks


def _path_values(containers: list[int], blocks: list[_Block]) -> dict[tuple[int, int], float]:
    """Text and punctuation ratio of each path in its container, smoothed with the best ones there and fused."""
    sums: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
    for container, block in zip(containers, blocks):
        total = sums[container, block.element.path]
        total[0] += len(block.text)
        total[1] += len(_PUNCTUATION.findall(block.text))
        total[2] += 1
    ratios = {key: (length / count, 1 + marks / count) for key, (length, marks, count) in sums.items()}
    best: dict[int, tuple[float, float]] = defaultdict(lambda: (0.0, 0.0))
    for (container, _), ratio in ratios.items():
        best[container] = tuple(map(max, ratio, best[container]))
    return {key: math.sqrt(math.prod((own + top) / 2 for own, top in zip(ratio, best[key[0]]))) for key, ratio in ratios.items()}


def _containers(elements: list[_Element], blocks: list[_Block]) -> list[int]:
    """For each block, the path of the element within which its ratios are smoothed.

    That is its article. Where most text is in none, the outermost layout element with
    more than half of that text, or else the whole page, is one container, named by
    path 0: short cells, items and headings belong to the paragraphs around them.
    Other blocks have their last layout element.
    """
    outside = [block for block in blocks if not block.element.article]
    half = sum(len(block.text) for block in outside) / 2
    layouts = [element for element in elements if element.layout is element]
    _add_up(layouts, outside, lambda element: element.layout, lambda element: element.parent.layout)
    area = next((element for element in layouts if element.size > half), None)
    mostly_outside = 4 * half > sum(len(block.text) for block in blocks)
    inside = {area} if area else set(elements)
    for element in elements:
        if element.parent in inside:
            inside.add(element)

    def container(element: _Element) -> int:
        if element.article:
            return element.article.path
        if mostly_outside and element in inside:
            return 0
        return (element.layout or element).path

    return [container(block.element) for block in blocks]


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page's ``html``, with ``n_chars`` code points.

    A null or empty page gives an empty text. Other columns are dropped, and
    repeated rows stay repeated.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"), F.col("html").alias("html"))
    return columns.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
