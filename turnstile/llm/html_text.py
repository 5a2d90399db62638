"""Extract the visible text from HTML pages, formatted as in a text-mode browser.

Block elements start a new line; paragraphs, headings, lists and tables are surrounded by blank lines.
List items get a bullet or number and a hanging indent. Table cells are padded to align columns,
accounting for row and column spans. Whitespace is collapsed except in preformatted text.

The output excludes the head, scripts, styles, templates, fallback content, closed dialogs, the body of
closed details, and anything hidden by the `hidden` attribute or an inline style. Stylesheets are not applied.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnstile.llm.batches import map_texts
from turnstile.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc head iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
# Number of line breaks required before and after each element; two produce a blank line.
LINE_BREAKS_BY_TAG = {
    **dict.fromkeys(
        BLOCK_TAGS | TABLE_PART_TAGS | {"optgroup", "option", "textarea"}, 1
    ),
    **dict.fromkeys(
        HEADING_TAGS
        | LIST_TAGS
        | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"},
        2,
    ),
}
BULLET, INDENT, COLUMN_GAP = "* ", "  ", 2
# Wider cells overflow within their own row to avoid padding every other row. Spans are capped for the same reason.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 64
MAX_PADDING = 1000

WHITESPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
CSS_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return `page_id` and the visible `text` of each page, without a shuffle.

    Reads only `page_id` and `html`. Null or empty HTML produces an empty string, and malformed markup
    is repaired rather than rejected.
    """
    text = map_texts(
        col("html"),
        lambda batch: pa.array(map(render, batch.to_pylist()), pa.string()),
        "string",
    )
    return pages.select("page_id", text.alias("text"))


def render(page: str) -> str:
    """Render a single HTML page as plain text."""
    tree = parse(
        page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        .replace("\r\n", "\n")
        .replace("\0", "")
    )
    return "\n".join(_render_lines(tree.children, Style())).replace("\xa0", " ")


class Style(NamedTuple):
    """Style inherited by an element's children. `markers` generates the enclosing list's bullets or numbers."""

    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None


class _ListMarkers:
    def __init__(self, element: Element) -> None:
        self._numbered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        default_start = (
            sum(getattr(child, "tag", "") == "li" for child in element.children)
            if self._step < 0
            else 1
        )
        self._next = _get_int_attribute(element, "start", default_start)

    def mark(self, item: Element) -> str:
        if not self._numbered:
            return BULLET
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. "


class _TextLayout:
    """Line buffer for rendered text. Blank lines are deferred until more text is written, so margins collapse."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._owes_blank_line = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._pieces.append(line)
                self.end_line()
        else:
            if "  " in text or not text.isprintable():
                text = WHITESPACE_PATTERN.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def end_line(self) -> None:
        line, self._pieces = "".join(self._pieces).rstrip(" "), []
        if line or self.lines:
            self.add_lines([line])

    def separate(self, line_breaks: int) -> None:
        if self._pieces:
            self.end_line()
        self._owes_blank_line |= line_breaks > 1

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._owes_blank_line and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self._owes_blank_line = False
            self.lines += lines


def _render_lines(nodes: list[Element | str], style: Style) -> list[str]:
    layout = _TextLayout()
    _render_nodes(nodes, style, layout)
    layout.separate(1)
    while layout.lines and not layout.lines[-1]:
        layout.lines.pop()
    return layout.lines


def _render_nodes(
    nodes: list[Element | str], parent_style: Style, layout: _TextLayout
) -> None:
    for node in nodes:
        if isinstance(node, str):
            layout.write(
                node if parent_style.visible else " ", parent_style.preformatted
            )
            continue
        style, line_breaks = _compute_style(node, parent_style)
        if style is None:
            continue
        if line_breaks:
            layout.separate(line_breaks)
        if node.tag == "br":
            layout.end_line()
        elif node.tag == "li":
            marker = style.markers.mark(node) if style.markers else BULLET
            layout.add_lines(_indent_lines(_render_lines(node.children, style), marker))
        elif node.tag in ("blockquote", "dd"):
            layout.add_lines(_indent_lines(_render_lines(node.children, style), INDENT))
        elif node.tag == "table":
            layout.add_lines(_render_table(node, style))
        elif node.tag == "details" and "open" not in node.attributes:
            _render_nodes(
                [
                    child
                    for child in node.children
                    if getattr(child, "tag", "") == "summary"
                ][:1],
                style,
                layout,
            )
        else:
            _render_nodes(node.children, style, layout)
        if line_breaks:
            layout.separate(line_breaks)


def _compute_style(element: Element, style: Style) -> tuple[Style | None, int]:
    """Return the element's computed style (None if it is not rendered) and the number of line breaks around it."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in NON_RENDERED_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return None, 0
    line_breaks = LINE_BREAKS_BY_TAG.get(tag, 0)
    if tag in LIST_TAGS:
        line_breaks = 1 if style.markers else line_breaks
        style = style._replace(markers=_ListMarkers(element))
    elif tag in PREFORMATTED_TAGS:
        style = style._replace(preformatted=True)
    if "style" in attributes:
        declarations = dict(
            CSS_DECLARATION_PATTERN.findall(attributes["style"].lower())
        )
        if (display := declarations.get("display", "")) == "none":
            return None, 0
        if display in ("block", "flex", "grid"):
            line_breaks = line_breaks or 1
        elif display.startswith("inline") and tag not in (
            "blockquote",
            "dd",
            "li",
            "table",
        ):
            line_breaks = 0
        if declarations.get("visibility") in ("collapse", "hidden", "visible"):
            style = style._replace(visible=declarations["visibility"] == "visible")
        if "white-space" in declarations:
            style = style._replace(
                preformatted=declarations["white-space"].startswith("pre")
            )
    return style, line_breaks


def _indent_lines(lines: list[str], marker: str) -> list[str]:
    return [
        line and (" " * len(marker) if index else marker) + line
        for index, line in enumerate(lines)
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _width(line: str) -> int:
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


def _iter_visible_children(
    parent: Element, tags: frozenset | set, style: Style, fallback_layout: _TextLayout
) -> Iterator[tuple[Element, Style]]:
    """Yield visible children matching `tags`, with their styles, recursing into row groups and forms.

    All other content is rendered to `fallback_layout`.
    """
    for child in parent.children:
        if isinstance(child, str) or not (
            child.tag in tags or child.tag in ROW_GROUP_TAGS or child.tag == "form"
        ):
            _render_nodes([child], style, fallback_layout)
        elif child_style := _compute_style(child, style)[0]:
            yield from (
                [(child, child_style)]
                if child.tag in tags
                else _iter_visible_children(child, tags, child_style, fallback_layout)
            )


def _render_table(table: Element, style: Style) -> list[str]:
    """Render a table as aligned lines. As in browsers, the caption and any content outside cells come first."""
    layout = _TextLayout()
    rows = []
    next_free_row = {}
    for row_index, (row, row_style) in enumerate(
        _iter_visible_children(table, {"tr"}, style, layout)
    ):
        rows.append([])
        column = 0
        for cell, cell_style in _iter_visible_children(
            row, CELL_TAGS, row_style, layout
        ):
            while next_free_row.get(column, 0) > row_index:
                column += 1
            colspan, rowspan = (
                min(MAX_SPAN, max(1, _get_int_attribute(cell, attr, 1)))
                for attr in ("colspan", "rowspan")
            )
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_index + rowspan)
            )
            rows[-1].append((column, colspan, _render_lines(cell.children, cell_style)))
            column += colspan

    widths = [0] * len(next_free_row)
    for column, colspan, lines in sorted(
        (cell for row in rows for cell in row if cell[2]), key=lambda cell: cell[1]
    ):
        required_width = min(MAX_COLUMN_WIDTH, max(map(_width, lines))) + COLUMN_GAP
        widths[column + colspan - 1] += max(
            0, required_width - sum(widths[column : column + colspan])
        )
    column_offsets = list(accumulate(widths, initial=0))

    layout.separate(1)
    for row in rows:
        height = max((len(lines) for _, _, lines in row), default=0)
        line_parts, line_widths = [[] for _ in range(height)], [0] * height
        for column, _, lines in row:
            for i, line in enumerate(lines):
                padding = min(
                    MAX_PADDING,
                    max(
                        column_offsets[column] - line_widths[i],
                        COLUMN_GAP * bool(line_widths[i]),
                    ),
                )
                line_parts[i].append(" " * padding + line)
                line_widths[i] += padding + _width(line)
        layout.add_lines(["".join(line).rstrip(" ") for line in line_parts])
    return layout.lines
