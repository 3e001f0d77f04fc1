"""Readable text of HTML pages, laid out as a browser would place it.

One pass over the markup keeps the path of open elements, closing those whose end tags are implied. Elements that are
not displayed pass this on to their content. Text flows into the innermost layout: the page, a list item or a table cell.
Finished items are indented under their marker and finished tables are aligned column by column.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion.llm.staging import map_texts, text_slices
from medallion.session import read_table

#: Comments, declarations and the starts of tags.
_MARKUP = re.compile(r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|</?([a-zA-Z][^\s/>]*+)", re.DOTALL)
#: The rest of a tag. A quoted value of any length may hold ">"; if its quote is never closed, the tag ends at the first ">".
_REST = re.compile(r"((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|(?![\"'])[^\s>]*+))?+)*+)>")
_PLAIN_REST = re.compile(r"([^>]*+)>")
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")
_NO_BREAK = "\xa0"

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain characters up to their end tag; only that of textarea is displayed.
RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
#: Elements that browsers do not display.
UNSEEN = frozenset("head script style title template noscript iframe noembed noframes datalist audio video canvas object "
                   "rp".split())
#: Elements that start and end a line, with the blank lines around them.
BLOCKS = dict.fromkeys("html body address article aside center dd details dialog div dt fieldset figcaption footer form "
                       "header hgroup legend li main nav optgroup option search section summary tr tbody thead tfoot "
                       "td th caption".split(), 0)
BLOCKS |= dict.fromkeys("blockquote dl figure h1 h2 h3 h4 h5 h6 hr ol p pre table ul menu".split(), 1)
#: What a start tag closes, and the elements beyond which it closes nothing.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th", "caption"}, {"table", "tr"}), "th": ({"td", "th", "caption"}, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}), "body": ({"head"}, {"html"}),
} | dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"}))
#: Elements that an end tag outside them, or an implied end of a paragraph, never reaches into.
SCOPES = frozenset("table td th caption".split())


class _Layout:
    """Lines of text; loose text collects until the line ends."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.loose: list[str] = []
        self.gap = 0

    def end_line(self, keep_empty: bool = False) -> None:
        line = _SPACES.sub(" ", "".join(self.loose)).strip(" ").replace(_NO_BREAK, " ").rstrip()
        self.loose.clear()
        if line or keep_empty:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        self.lines += lines

    def separate(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


class _Element:
    __slots__ = ("tag", "displayed", "visible", "pre", "layout", "rows", "number", "span", "depth")

    def __init__(self, tag: str, parent: _Element | None) -> None:
        self.tag = tag
        self.displayed = parent.displayed if parent else True
        self.visible = parent.visible if parent else True
        self.pre = parent.pre if parent else False
        self.layout = parent.layout if parent else _Layout()
        self.rows: list[list[tuple[list[str], int, int]]] = []
        self.number: int | None = None
        self.span = self.depth = 1


def _whole(text: str | None, otherwise: int) -> int:
    return int(text) if text and re.fullmatch(r"-?[0-9]{1,9}", text) else otherwise


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Table rows as lines, every column as wide as its widest cell of one column.

    A cell is (lines, columns, rows); one that spans several rows stands in the first and keeps its columns free below.
    """
    placed, taken = [], {}
    for row in rows:
        cells, column = [], 0
        for lines, span, depth in row:
            while taken.get(column, 0) > 0:
                column += 1
            cells.append((column, lines, span))
            taken |= dict.fromkeys(range(column, column + span), depth)
            column += span
        taken = {c: n - 1 for c, n in taken.items() if n > 1}
        placed.append(cells)
    widths: dict[int, int] = {}
    for cells in placed:
        for column, lines, span in cells:
            widths[column] = max(widths.get(column, 0), *(map(len, lines) if span == 1 else ()), 0)
    starts, at = {}, 0
    for column in sorted(widths):
        starts[column] = at
        at += widths[column] + 2 if widths[column] else 0
    result = []
    for cells in placed:
        for k in range(max((len(lines) for _, lines, _ in cells), default=0)):
            line = ""
            for column, lines, _ in cells:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line.strip() else "").ljust(starts[column]) + lines[k]
            result.append(line.rstrip())
    return result


class _Page:
    def __init__(self) -> None:
        self.path = [_Element("", None)]
        self.open: Counter[str] = Counter()

    def text(self, text: str) -> None:
        at = self.path[-1]
        if not (at.displayed and at.visible) or at.tag in ("table", "tbody", "thead", "tfoot", "tr") and text.isspace():
            return
        if not at.pre:
            at.layout.loose.append(text)
            return
        for k, line in enumerate(text.replace("\r\n", "\n").split("\n")):
            if k:
                at.layout.end_line(keep_empty=True)
            at.layout.loose.append(line.replace("\t", " " * 4).replace(" ", _NO_BREAK))

    def start(self, tag: str, given: str) -> None:
        if tag in CLOSES:
            self._close_implied(*CLOSES[tag])
        if tag in BLOCKS and self.open["p"]:
            self._close_implied({"p"}, SCOPES)
        parent = self.path[-1]
        attributes = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(given)} \
            if given and not given.isspace() else {}
        if tag in ("td", "th") and parent.tag != "tr":
            self.start("tr", "")
            parent = self.path[-1]
        element = _Element(tag, parent)
        style = re.sub(r"\s", "", attributes.get("style", "")).lower()
        if tag in UNSEEN or "hidden" in attributes or "display:none" in style or tag == "dialog" and "open" not in attributes:
            element.displayed = False
        if seen := re.search(r"(?:^|;)visibility:(\w+)", style):
            element.visible = seen[1] == "visible"
        if element.displayed and tag in BLOCKS:
            parent.layout.separate(0 if self.open["li"] and tag in ("ul", "ol", "menu") else BLOCKS[tag])
        if tag == "br" and element.displayed:
            parent.layout.end_line(keep_empty=not parent.layout.loose and bool(parent.layout.lines))
        if tag == "input" and attributes.get("type", "").lower() in ("submit", "button", "reset"):
            self.text(attributes.get("value", ""))
        if tag in VOID:
            return
        if tag in ("pre", "textarea"):
            element.pre = True
        if tag in ("ol", "li"):
            element.number = _whole(attributes.get("start" if tag == "ol" else "value"), 1 if tag == "ol" else 0)
        if tag == "li":
            holder = next((e for e in reversed(self.path) if e.tag in ("ul", "ol", "menu")), None)
            numbered = holder is not None and holder.tag == "ol"
            if numbered:
                element.number = element.number or holder.number
                holder.number = element.number + bool(element.displayed)
            else:
                element.number = None
        if tag in ("li", "td", "th"):
            element.layout = _Layout()
            element.span = min(max(_whole(attributes.get("colspan"), 1), 1), 1000)
            element.depth = _whole(attributes.get("rowspan"), 1)
            element.depth = min(element.depth, 65_534) if element.depth > 0 else 65_534 if element.depth == 0 else 1
        if tag == "tr":
            element.rows.append([])
        self.path.append(element)
        self.open[tag] += 1

    def _close_implied(self, closed: set[str], scope: frozenset[str] | set[str]) -> None:
        if not any(self.open[t] for t in closed):
            return
        for k in range(len(self.path) - 1, 0, -1):
            if self.path[k].tag in closed:
                self._close_to(k)
                return
            if self.path[k].tag in scope:
                return

    def end(self, tag: str) -> None:
        if not self.open[tag]:
            return
        for k in range(len(self.path) - 1, 0, -1):
            if self.path[k].tag == tag:
                self._close_to(k)
                return
            if self.path[k].tag in SCOPES and tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html"):
                return

    def _close_to(self, k: int) -> None:
        while len(self.path) > k:
            self._close(self.path.pop())

    def _close(self, element: _Element) -> None:
        tag, parent = element.tag, self.path[-1]
        self.open[tag] -= 1
        if not element.displayed:
            return
        if tag in BLOCKS:
            element.layout.end_line()
        if tag == "li" and element.layout.lines:
            marker = "- " if element.number is None else f"{element.number}. "
            first, *others = element.layout.lines
            parent.layout.add([marker + first, *(" " * len(marker) + x if x else x for x in others)])
        elif tag in ("td", "th"):
            parent.rows[-1].append((element.layout.lines or [""], element.span, element.depth))
        elif tag == "tr":
            table = next((e for e in reversed(self.path) if e.tag == "table"), None)
            if table is None:
                parent.layout.add(_aligned(element.rows))
            else:
                table.rows += element.rows
        elif tag == "table":
            element.layout.add(_aligned(element.rows))
        if tag in BLOCKS:
            parent.layout.separate(0 if self.open["li"] and tag in ("ul", "ol", "menu") else BLOCKS[tag])

    def finish(self) -> str:
        self._close_to(1)
        page = self.path[0].layout
        page.end_line()
        return "\n".join(page.lines).strip("\n")


def page_text(markup: str) -> str:
    """The visible text of one page."""
    page, at, rest_of_tag = _Page(), 0, _REST
    while (found := _MARKUP.search(markup, at)) is not None:
        tag, rest = (found[1] or "").lower(), None
        if tag:
            rest = rest_of_tag.match(markup, found.end())
            if rest is None:
                # Every ">" left is quoted. Later tags are not tried again, so that the page is read in linear time.
                rest_of_tag = _PLAIN_REST
                rest = rest_of_tag.match(markup, found.end())
            if rest is None:
                break
        if found.start() > at:
            page.text(html.unescape(markup[at:found.start()]))
        at = (rest or found).end()
        if not tag:
            continue
        if markup[found.start() + 1] == "/":
            page.end(tag)
            continue
        page.start(tag, rest[1])
        if tag in RAW:
            ending = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(markup, at)
            stop = ending.start() if ending else len(markup)
            page.text(html.unescape(markup[at:stop]) if tag == "textarea" else markup[at:stop])
            at = stop
            if ending is None:
                page.end(tag)
    # What is left holds no whole tag, but may end in an open comment.
    page.text(html.unescape(re.split("<[!?]", markup[at:], maxsplit=1)[0]))
    return page.finish()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and the visible ``text`` of every row's whole ``html``.

    Paragraphs, headings, lists and tables are set off by a blank line, other blocks by a new line; list items carry
    their marker and indentation, table cells are padded to columns. NULL and empty pages give the empty text. Rows that
    repeat each give a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [page_text(markup or "") for markup in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string())],
                                             names=["page_id", "text"])

    return map_texts(pages.select(F.col("page_id").cast("bigint").alias("page_id"), "html"), run,
                     "page_id bigint, text string")


def web_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(read_table(spark, root, "pages"))
