"""The main text of a web page, found by the distribution of text over its lines.

Markup is turned into lines, one per block of the page.  Text lengths are summed over
a sliding window of lines; where the sum surges the article begins, where it dives to
nothing it ends, and all text between is kept, with the short blocks next to it in the
same container.  Menus, adverts, forms and the like count as lines without text, so
they part an article from what surrounds it.  Text that the page itself marks as an
article weighs more than other text; unless other text outweighs it, it is the result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.words import pieces, texts_of

WINDOW_LINES = 3
SURGE_CHARS = 80
# How many times text in an article element counts against text elsewhere.
ARTICLE_WEIGHT = 2

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # In these, a slash at the end closes the element.
    r"|<(?:svg|math|object|canvas|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"
    r"|<(script|style|noscript|template|svg|math|iframe|object|canvas|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
# Elements that run inside a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
# Elements that never belong to an article.
_AROUND = set("nav footer aside button dialog menu head".split())
# All that a head can hold; anything else ends it.
_HEAD = set("head meta link base".split())
# Of these, and of headers and comments, an article has none in its midst.
_ENDS = set("nav footer header menu head".split())
# Elements that hold blocks.
_BOXES = set("body div section article main center table tbody tr td ul ol dl blockquote figure fieldset".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_COMMENT_NAMES = set("comment comments reply replies respond discussion disqus".split())
# Words in class names, ids and roles of what surrounds an article.
_AROUND_NAMES = _COMMENT_NAMES | set(
    "ad ads adbox advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar widget widgets footer related recommended share sharing social toolbar pagination pager search".split()
)


# Words that go with these in a name, as in "site-footer"; beside any other word a name tells about content, as in "share-price".
_PLAIN_NAMES = set(
    "site page main global top bottom left right header inner outer wrapper wrap container content box block area section panel bar row col column "
    "list item items link links button buttons btn form text image img slot unit primary secondary post article entry message thread author body media icon icons nav js is l m s xl id the".split()
)
# Words that make a class name tell about an element's layout, not its content, as in "has-sidebar".
_LAYOUT_NAMES = set("has no not with without enabled disabled".split())


class Line(NamedTuple):
    """One block of a page; a gap, left by a skipped element, has no text."""

    text: str
    size: int  # characters outside links
    article: bool
    box: int  # the innermost element around it that holds blocks
    ends: bool = False  # a gap that no article spans


class Box:
    """An element that holds the lines from ``begin`` to before ``end``."""

    def __init__(self, tag: str, parent: int, begin: int):
        self.tag, self.parent, self.begin, self.end = tag, parent, begin, -1


def _names(attributes: str) -> set[str]:
    """Words of an element's class names, ids and roles, without names that tell about its layout or content."""
    if "=" not in attributes:
        return set()
    names = [set(re.findall(r"[a-z]+", name)) for value in _NAMES.findall(attributes) for name in value.lower().strip("\"'").split()]
    return set().union(*(words for words in names if not words & _LAYOUT_NAMES and words <= _AROUND_NAMES | _PLAIN_NAMES))


def _begins(tag: str, skipped: str) -> bool:
    """Whether a tag ends a skipped element that was never closed."""
    return tag in _ARTICLE or (skipped == "head" and tag not in _HEAD)


def _by_tag(tag: str, article: int, names: set[str]) -> bool:
    return tag in _AROUND or (tag == "header" and not article) or bool(names & _COMMENT_NAMES)


def _by_name(tag: str, article: int, names: set[str]) -> bool:
    """Whether an element looks like surroundings but may turn out to hold the page's text."""
    return tag not in _ARTICLE and (tag == "form" or bool(names & _AROUND_NAMES) or (not article and "header" in names))


def text_holders(page: str) -> set[int]:
    """Where elements start that look like surroundings but hold most of the page's unlinked text.

    Every element is weighed in one pass, however deep they are nested.  Where an article
    begins, what surrounds it ends.
    """
    total = article = marked = depth = at = 0
    link, hidden = False, ""
    opened: dict[str, list[list]] = {}
    waiting: list[list] = []
    weighed: list[tuple[int, int, bool]] = []

    def weigh(element: list) -> None:
        start, before, inside = element
        if start >= 0:
            weighed.append((start, total - before, inside))
            element[0] = -1

    for found in _MARKUP.finditer(page):
        if not hidden and not link:
            size = len(page[at : found.start()].strip())
            total += size
            marked += size if article else 0
        at = found.end()
        tag, closes = (found[3] or "").lower(), bool(found[2])
        if not tag:
            continue
        if hidden:
            depth += (-1 if closes else 1) if tag == hidden else 0
            if depth and (closes or not _begins(tag, hidden)):
                continue
            hidden = ""
            if closes:
                continue
        if tag == "a":
            link = not closes
        if closes:
            article -= 1 if article and tag in _ARTICLE else 0
            if opened.get(tag):
                weigh(opened[tag].pop())
        elif tag not in _EMPTY and tag not in ("html", "body"):
            names = _names(found[4])
            if _by_tag(tag, article, names):
                hidden, depth = tag, 1
                continue
            if tag in _ARTICLE:
                article += 1
                while waiting:
                    weigh(waiting.pop())
            element = [found.start() if _by_name(tag, article, names) else -1, total, article > 0]
            opened.setdefault(tag, []).append(element)
            if element[0] >= 0:
                waiting.append(element)
    total += 0 if hidden or link else len(page[at:].strip())
    for element in waiting:
        weigh(element)
    return {start for start, size, inside in weighed if size >= SURGE_CHARS and 2 * size > total and (inside or not marked)}


def page_lines(page: str) -> tuple[list[Line], list[Box]]:
    """Lines of a page and the boxes that hold them; what only its name gives away is skipped unless it holds most of the text."""
    spared = text_holders(page)
    lines: list[Line] = []
    boxes, box, opened = [Box("", -1, 0)], 0, Counter()
    parts: list[str] = []
    linked = article = link = 0
    skipped, depth = "", 0

    def end_line() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, max(0, len(text) - linked), article > 0, box))
        parts, linked = [], 0

    def open_box(tag: str) -> None:
        nonlocal box
        boxes.append(Box(tag, box, len(lines)))
        box = len(boxes) - 1
        opened[tag] += 1

    at = 0
    for found in _MARKUP.finditer(page):
        text, at_next = page[at : found.start()], found.end()
        at = at_next
        if not skipped and text:
            parts.append(text)
            linked += len(text) if link else 0
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closes = bool(found[2])
        if skipped:
            if tag == "a":
                link = not closes
            if tag == skipped:
                depth += -1 if closes else 1
            if depth and (closes or not _begins(tag, skipped)):
                continue
            for _ in range(depth if skipped in _BOXES else 0):
                open_box(skipped)
            skipped = ""
            if closes:
                link = False
                continue
        if tag == "a":
            link = not closes
        if not closes and tag not in _EMPTY and tag not in ("html", "body"):
            names = _names(found[4])
            if _by_tag(tag, article, names) or (_by_name(tag, article, names) and found.start() not in spared):
                end_line()
                lines += [Line("", 0, False, box, bool(names & _COMMENT_NAMES) or tag in _ENDS)] * WINDOW_LINES
                skipped, depth = tag, 1
                continue
        if tag not in _INLINE:
            end_line()
        if tag in _ARTICLE:
            article = max(0, article - 1) if closes else article + 1
        if tag in _BOXES and not closes:
            open_box(tag)
        elif closes and opened[tag]:
            while True:
                closed = boxes[box]
                closed.end, box = len(lines), closed.parent
                opened[closed.tag] -= 1
                if closed.tag == tag:
                    break
    if not skipped:
        parts.append(page[at:])
    end_line()
    for open_one in boxes:
        if open_one.end < 0:
            open_one.end = len(lines)
    return lines, boxes


def _runs(lines: list[Line], boxes: list[Box]) -> list[list[Line]]:
    """Stretches of text outside article elements, from surge to dive, with the unlinked blocks next to them in their box."""
    sizes = [0 if line.article else line.size for line in lines]
    surge = min(SURGE_CHARS, max([0, *sizes]) or 1)
    found, inside = [], False
    for i in range(len(lines)):
        ahead = sum(sizes[i : i + WINDOW_LINES])
        if not inside and ahead >= surge and sizes[i]:
            found.append([i, len(lines)])
            inside = True
        elif inside and ahead == 0:
            found[-1][1] = i
            inside = False
    kept = [False] * len(lines)
    for low, high in found:
        kept[low:high] = [True] * (high - low)

    def joins(i: int) -> bool:
        line = lines[i]
        return kept[i] or line.article or (not line.ends and 2 * line.size >= len(line.text))

    runs, done, reached = [], 0, {}
    for low, high in found:
        box = lines[max(range(low, high), key=sizes.__getitem__)].box
        while boxes[box].end - boxes[box].begin <= 1 and boxes[box].parent >= 0:
            box = boxes[box].parent
        if high <= reached.get(box, 0):
            continue
        while low > max(done, boxes[box].begin) and joins(low - 1):
            low -= 1
        while high < boxes[box].end and joins(high):
            high += 1
        reached[box] = high
        runs.append([line for line in lines[max(low, done) : high] if line.text and not line.article])
        done = max(done, high)
    return runs


def main_text(page: str) -> str:
    """The article of one page: its blocks in page order, joined by one space; empty if there is none."""
    lines, boxes = page_lines(page)
    marked = [line for line in lines if line.article]
    runs = _runs(lines, boxes)
    weigh = lambda run: sum(line.size for line in run)
    if marked:
        # Articles that other text outweighs are teasers.
        largest = max(map(weigh, runs), default=0)
        if largest < SURGE_CHARS or largest <= ARTICLE_WEIGHT * weigh(marked):
            return " ".join(line.text for line in marked)
    return " ".join(line.text for run in runs for line in run)


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``, its length in code points.

    Null and empty pages, and pages without an article, have the empty text.  Unclosed
    elements end with the page or where an article begins.  Repeated rows give repeated
    results; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [main_text(page.decode("utf-8", "replace")) for page in texts_of(piece.column("html"))]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), piece.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    kinds = {field.name: field.dataType.simpleString() for field in rows.schema}
    found = rows.mapInArrow(run, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_column, "url": url_column})
