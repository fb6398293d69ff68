"""The visible text of web pages, laid out the way a browser would."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas svg datalist".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 menu ol p pre table ul".split())
LISTS = frozenset(["ul", "ol", "menu"])
LINES = BLOCKS | frozenset("caption tbody td tfoot th thead tr".split())
IN_HEAD = frozenset("base basefont bgsound head link meta noscript script style template title".split())
FOREIGN = frozenset(["svg", "math"])
P_LIMITS = frozenset("td th li dd table div article section blockquote".split())
CELL_LIMITS = frozenset("td th table".split())
TABLE_PARTS = frozenset("tr tbody thead tfoot table".split())
# Open elements that a start tag ends, and the elements beyond which it doesn't look for them.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
MAX_DEPTH = 200
MAX_COLUMN = 80
MAX_INDENT = 1000
ROW_GROUPS = frozenset(["thead", "tbody", "tfoot"])
CELLS = frozenset(["td", "th"])
CHOICES = frozenset(["option", "optgroup"])
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")
_NUMBER = re.compile(r"[ \t\n\r\f]*([+-]?[0-9]{1,9})")


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or a and ("hidden" in a or _INVISIBLE.search(a.get("style") or "")))

    def number(self, name: str, default: int) -> int:
        """An attribute's whole number, or ``default`` without one."""
        found = _NUMBER.match(self.attributes.get(name) or "")
        return int(found[1]) if found else default


class TreeBuilder(HTMLParser):
    """Elements and texts as a tree, with the end tags that authors leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = {}  # of each tag, where its elements are in ``open``

    def _innermost(self, tags: Collection[str]) -> int:
        """The place of the innermost open element of ``tags``, or 0."""
        return max((places[-1] for tag in tags if (places := self.places.get(tag))), default=0)

    def _close(self, at: int) -> None:
        """Close the open element at this place and all inside it."""
        while len(self.open) > at:
            element = self.open.pop()
            self.places[element.tag].pop()
            if len(self.open) > MAX_DEPTH and element.tag in LINES:
                element.children.append(Element("br", {}))

    def _end(self, tags: Collection[str], within: Collection[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest of ``within``."""
        found = [places for tag in tags if (places := self.places.get(tag))]
        if found:
            limit = self._innermost(within)
            inside = [places[k] for places in found if (k := bisect_right(places, limit)) < len(places)]
            if inside:
                self._close(min(inside))

    def _add(self, element: Element) -> None:
        """Put an element into the innermost open one; beyond ``MAX_DEPTH``, what it will hold goes there instead."""
        siblings, depth = self.open[-1].children, len(self.open)
        if depth < MAX_DEPTH or element.tag in VOID:
            siblings.append(element)
        elif element.visible():
            if depth == MAX_DEPTH:
                box = Element("div" if element.tag in LINES else "span", {})
                siblings.append(box)
                element.children = box.children
            else:
                if element.tag in LINES:
                    siblings.append(Element("br", {}))
                element.children = siblings

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        elif tag in BLOCKS:
            self._end(("head",), ("noscript", "template"))
            self._end(("p",), P_LIMITS)
        element = Element(tag, dict(attrs))
        self._add(element)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # Only drawings and formulas, and what they hold, can end in their start tag.
        if self.open[-1].tag == tag and self._innermost(FOREIGN):
            self._close(len(self.open) - 1)

    def handle_endtag(self, tag: str) -> None:
        at = self._innermost((tag,))
        if at and (tag in TABLE_PARTS or at >= self._innermost(CELL_LIMITS)):
            self._close(at)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


class Layout:
    """Lines of text, filled by walking a tree."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False

    def end_line(self, space: bool = False) -> None:
        """Finish the line that is being filled; with ``space``, leave a blank one before what follows."""
        line = _SPACE.sub(" ", "".join(self.words)).strip(" ")
        self.words = []
        if line:
            self.add([line])
        self.gap = self.gap or space

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = self.gap and not lines
        self.lines += lines

    def walk(self, element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                self.words.append(child)
            elif child.visible():
                self.element(child)

    def inner(self, element: Element) -> list[str]:
        """The lines of an element laid out on its own."""
        layout = Layout()
        layout.walk(element)
        layout.end_line()
        return layout.lines

    def element(self, element: Element) -> None:
        tag = element.tag
        if tag == "br":
            self.end_line()
        elif tag in CHOICES:
            self.end_line()
            self.walk(element)
            self.end_line()
        elif tag not in BLOCKS:
            self.walk(element)
        else:
            self.end_line(tag in SPACED)
            if tag == "pre":
                self.add("".join(_texts(element)).strip("\n").split("\n"))
            elif tag in LISTS:
                self.list(element)
            elif tag == "table":
                self.table(element)
            elif tag == "li":
                self.item("- ", element)
            elif tag == "dd":
                self.item("  ", element)
            else:
                self.walk(element)
            self.end_line(tag in SPACED)

    def item(self, mark: str, element: Element) -> None:
        lines = self.inner(element)
        if lines:
            self.add([(mark if not k else " " * len(mark)) + line if line else "" for k, line in enumerate(lines)])

    def list(self, element: Element) -> None:
        number = element.number("start", 1)
        for child in element.children:
            if isinstance(child, str):
                self.words.append(child)
            elif child.visible():
                self.end_line()
                if child.tag == "li":
                    number = child.number("value", number)
                    self.item(f"{number}. " if element.tag == "ol" else "- ", child)
                    number += 1
                else:
                    self.element(child)

    def rows(self, children: list[Element | str]) -> list[list[Element]]:
        """The cells of every row among the children of a table or row group; other content joins the text before the table.

        Cells outside a row make up one with those next to them.
        """
        rows, loose = [], None
        for child in children:
            if isinstance(child, str):
                self.words.append(child)
            elif not child.visible():
                continue
            elif child.tag in CELLS:
                if loose is None:
                    rows.append(loose := [])
                loose.append(child)
            elif child.tag == "tr":
                loose = None
                self.words += [x for x in child.children if isinstance(x, str)]
                rows.append([x for x in child.children if isinstance(x, Element) and x.visible()])
            else:
                self.element(child)
        return rows

    def table(self, element: Element) -> None:
        """Rows as lines in which the cells of a column begin at the same place.

        Cells that span columns or rows keep them free. A column is as wide as its
        widest cell, up to ``MAX_COLUMN`` characters, and begins ``MAX_INDENT``
        characters into the line at most; longer cells push back the rest of theirs.
        """
        groups: list[list[Element | str]] = []
        own = None  # what stands in the table itself
        for child in element.children:
            if isinstance(child, Element) and child.tag in ROW_GROUPS:
                own = None
                if child.visible():
                    groups.append(child.children)
            else:
                if own is None:
                    groups.append(own := [])
                own.append(child)
        placed = [row for group in groups for row in _placed(self.rows(group))]
        rows = [[(begin, end, self.inner(cell)) for begin, end, cell in row] for row in placed]
        self.end_line()
        indent = _indents([(begin, end, max(map(len, lines), default=0)) for row in rows for begin, end, lines in row])
        for row in rows:
            for n in range(max((len(lines) for *_, lines in row), default=0)):
                line = ""
                for begin, _, lines in row:
                    if n < len(lines) and lines[n]:
                        line = (line + "  " if line else "").ljust(indent[begin]) + lines[n]
                self.add([line])


def _placed(rows: list[list[Element]]) -> Iterator[list[tuple[int, int, Element]]]:
    """(first column, column after the last, cell) of every row's cells, beside those that reach down from rows above."""
    held: dict[int, tuple[int, int]] = {}  # first column of a cell: the column after it, the row after it
    for number, row in enumerate(rows):
        at, out = 0, []
        for cell in row:
            while at in held and held[at][1] > number:
                at = held[at][0]
            end = at + min(max(cell.number("colspan", 1), 1), 1000)
            height = cell.number("rowspan", 1)
            held[at] = end, number + height if height > 0 else len(rows)
            out.append((at, end, cell))
            at = end
        yield out


def _indents(cells: list[tuple[int, int, int]]) -> dict[int, int]:
    """Where each column begins, two characters after every cell that ends before it; ``cells`` have first column, end and width."""
    indent, reach, k = {}, 0, 0
    ending = sorted(cells, key=lambda cell: cell[1])
    for column in sorted({begin for begin, *_ in cells}):
        while k < len(ending) and ending[k][1] <= column:
            begin, _, width = ending[k]
            reach = max(reach, indent[begin] + min(width, MAX_COLUMN) + 2)
            k += 1
        indent[column] = min(reach, MAX_INDENT)
    return indent


def _texts(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, str):
            yield child
        elif child.visible():
            yield "\n" if child.tag == "br" else "".join(_texts(child))


def render(html: str | None) -> str:
    """All visible text of a page; null gives an empty text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(Layout().inner(builder.root))


def _render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            texts = pa.array([render(x.as_py()) for x in part.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), texts], ["page_id", "text"])


def visible_text(pages: DataFrame) -> DataFrame:
    """(page_id, text) with the visible text of every page's ``html``.

    Blocks stand on lines of their own, with a blank line around paragraphs,
    headings, lists and tables; list items are marked or numbered, table cells
    aligned. Script, style and elements hidden by attribute or inline style are
    left out. Null and empty pages give an empty text; repeated pages stay.
    What is nested over 200 deep is laid out as plain lines.
    """
    columns = [F.col("page_id").cast("bigint").alias("page_id"), F.col("html").cast("string").alias("html")]
    return pages.select(*columns).mapInArrow(_render_batches, "page_id bigint, text string")
