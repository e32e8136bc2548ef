"""The visible text of web pages, laid out as a reader sees it.

A tolerant tree builder supplies the tags that authors leave out: a new list item ends the last
one, a paragraph ends where a block begins, a cell without a row gets one.  The tree is then
rendered.  Hidden elements are skipped, everything else keeps its text: blocks on lines of their
own, paragraphs apart, list items marked and indented, table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html import unescape
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import DataFrame

from countwise.llm.batches import add_columns

#: Elements nested deeper than this are read as if they lay side by side; hidden ones, which are never
#: laid out, only beyond the second limit.
DEEPEST, DEEPEST_HIDDEN = 150, 512
#: Longer lines of a table cell are broken, if another cell follows in the row.
WIDEST = 40

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = frozenset(
    "title script style template noscript iframe noembed noframes object audio video canvas datalist".split()
)
#: Blocks with an empty line around them, and blocks on lines of their own.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center dd details dialog div dt figcaption footer form header html legend li "
    "main menu nav option optgroup section summary tbody td tfoot th thead tr".split()
)
_CELLS, _GROUPS = frozenset(["td", "th"]), frozenset(["thead", "tbody", "tfoot", "caption"])
#: For a start tag: the open elements that it ends, and those beyond which it ends none.
IMPLIED_ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
    "td": (_CELLS, frozenset(["table", "tr"])),
    "th": (_CELLS, frozenset(["table", "tr"])),
    "tr": (frozenset(["tr", "caption"]), frozenset(["table"])),
    **{tag: (_GROUPS, frozenset(["table"])) for tag in _GROUPS},
}
_PARAGRAPH = (frozenset(["p"]), frozenset(["td", "th", "table", "button", "caption"]))

# Every part takes what it can and gives nothing back, so a page is read once however broken it is.
# Quotes only count after an equals sign.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
#: Used from the first tag on that never ends, which is text then: a tag must end before the next one begins.
_SHORT_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>|<[!?/][^<>]*+>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']\S*+)))?""")
#: A declaration that hides an element, at the start of a style or after another one or a comment.
_HIDING = re.compile(r"(?:^|;|\*/)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.IGNORECASE)
_NUMBER = re.compile(r"\s*(\d{1,6})")


class Element:
    """An element of the page: its tag, its attributes as written, and what it holds."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []

    def value(self, name: str) -> str | None:
        """An attribute's value, empty if only its name is given; None without the attribute."""
        if name in self.attributes.lower():
            for found in _ATTRIBUTE.finditer(self.attributes):
                if found[1].lower() == name:
                    return unescape(found[2] or found[3] or found[4] or "")
        return None

    def number(self, name: str, usual: int) -> int:
        found = _NUMBER.match(self.value(name) or "")
        return int(found[1]) if found else usual

    def visible(self) -> bool:
        if self.tag in HIDDEN or self.tag == "dialog" and self.value("open") is None:
            return False
        return self.value("hidden") is None and not _HIDING.search(self.value("style") or "")


def _end(stack: list[Element], ended: frozenset[str], beyond: frozenset[str]) -> None:
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in ended:
            del stack[depth:]
            return
        if stack[depth].tag in beyond:
            return


def build_tree(html: str) -> Element:
    """The page's elements, with implied tags supplied and stray end tags ignored."""
    root = Element("html")
    stack, at, pattern = [root], 0, _TAG
    while (tag := pattern.search(html, at)) is not None:
        if pattern is _TAG and tag[0][-1] != ">" and not tag[0].startswith("<!--"):
            pattern = _SHORT_TAG
            continue
        if tag.start() > at:
            stack[-1].children.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "br":
                stack[-1].children.append(Element("br"))
            else:
                beyond = frozenset() if name == "table" else frozenset(["table"]) | (_CELLS if name not in BLOCKS else frozenset())
                _end(stack, frozenset([name]), beyond)
            continue
        # A head ends where its first visible content begins, with or without an end tag, and what
        # may stand in it is hidden by itself.  So its text needs no element around it.
        if name in ("html", "head", "body"):
            continue
        if name in BLOCKS:
            _end(stack, *_PARAGRAPH)
        if name in IMPLIED_ENDS:
            _end(stack, *IMPLIED_ENDS[name])
        if name in _CELLS and stack[-1].tag != "tr":
            row = Element("tr")
            stack[-1].children.append(row)
            stack.append(row)
        element = Element(name, tag[3])
        stack[-1].children.append(element)
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}[\s/>]", re.IGNORECASE).search(html, at)
            inner = html[at : close.start() if close else len(html)]
            element.children.append(unescape(inner) if name in ("textarea", "title") else inner)
            at = close.start() if close else len(html)
            if close:
                at = html.find(">", close.start()) + 1 or len(html)
        elif name not in VOID and len(stack) < DEEPEST_HIDDEN:
            # Only a hidden element passes the first limit, so everything beyond it is inside one.
            if len(stack) != DEEPEST or not element.visible():
                stack.append(element)
    if at < len(html):
        stack[-1].children.append(unescape(html[at:]))
    return root


class Page:
    """Lines of text being laid out; empty lines are only added between lines with text."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = self.space = False

    def write(self, text: str) -> None:
        words = text.split()
        if words:
            lead = " " if self.line and (self.space or text[0].isspace()) else ""
            self.line.append(lead + " ".join(words))
            self.space = text[-1].isspace()
        elif text:
            self.space = True

    def end_line(self, gap: bool = False) -> None:
        if self.line:
            self.add(["".join(self.line)])
            self.line = []
        self.space = False
        self.gap |= gap

    def add(self, lines: list[str]) -> None:
        """Add finished lines, after an empty one if a gap is due."""
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def finished(self) -> list[str]:
        self.end_line()
        return self.lines


def _inside(element: Element) -> list[str]:
    page = Page()
    _render(element, page)
    return page.finished()


def _broken(lines: list[str]) -> list[str]:
    """The lines, broken between words where they are too long for a table column."""
    if all(len(line) <= WIDEST for line in lines):
        return lines
    return [part for line in lines for part in wrap(line, WIDEST, break_on_hyphens=False) or [""]]


def _table(table: Element) -> list[str]:
    """A table's caption and rows; every column starts at the same place in all rows."""
    captions, rows, waiting = [], [], list(reversed(table.children))
    below: dict[int, int] = {}  # columns taken by cells from above, and for how many more rows
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            if part.strip():
                captions.append(" ".join(part.split()))
        elif part.visible():
            if part.tag in ("thead", "tbody", "tfoot"):
                waiting += reversed(part.children)
            elif part.tag == "tr":
                row: list[list[str]] = []
                taken, below = below, {c: n - 1 for c, n in below.items() if n > 1}
                for cell in part.children:
                    if not (cell.strip() if isinstance(cell, str) else cell.visible()):
                        continue
                    while len(row) in taken:
                        row.append([])
                    if isinstance(cell, str):
                        row.append([" ".join(cell.split())])
                        continue
                    wide, high = min(cell.number("colspan", 1), 1000), cell.number("rowspan", 1)
                    if high > 1:
                        below |= {len(row) + i: high - 1 for i in range(max(wide, 1))}
                    row += [_inside(cell)] + [[]] * (wide - 1)
                rows.append([_broken(cell) for cell in row[:-1]] + row[-1:])
            else:
                captions += _inside(part)
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], min(max(map(len, cell), default=0), WIDEST))
    lines = captions
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = [cell[k] if k < len(cell) else "" for cell in row]
            lines.append("  ".join(c.ljust(w) for c, w in zip(cells, widths)).rstrip())
    return lines


def _render(element: Element, page: Page) -> None:
    number = element.number("start", 1) if element.tag == "ol" else 0
    children = element.children
    if element.tag == "details" and element.value("open") is None:
        children = [c for c in children if not isinstance(c, str) and c.tag == "summary"][:1]
    for child in children:
        if isinstance(child, str):
            page.write(child)
            continue
        tag = child.tag
        if tag == "br":
            page.end_line()
        elif not child.visible():
            continue
        elif tag not in BLOCKS:
            _render(child, page)
        else:
            gap = tag in SPACED and not (tag in ("ul", "ol") and element.tag == "li")
            page.end_line(gap)
            if tag == "table":
                lines = _table(child)
            elif tag == "pre":
                lines = _plain(child).strip("\n").split("\n")
            elif tag == "li":
                lines = _inside(child)
                mark = f"{child.number('value', number)}. " if element.tag == "ol" else "- "
                number = child.number("value", number) + 1
                lines = [(" " * len(mark) if i else mark) + line if line else line for i, line in enumerate(lines)]
            elif tag in ("dd", "blockquote"):
                lines = ["  " + line if line else line for line in _inside(child)]
            else:
                _render(child, page)
                lines = []
            if any(lines):
                page.add(lines)
            page.end_line(gap)


def _plain(element: Element) -> str:
    """The visible text of preformatted content, spaces and line ends as they are."""
    parts = []
    for child in element.children:
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif child.visible():
            parts.append(_plain(child))
    return "".join(parts)


def render_html(html: str | None) -> str:
    """The visible text of a page; an empty string for NULL."""
    return "\n".join(_inside(build_tree(html))) if html else ""


def extract_text(df: DataFrame, html: str = "html", out: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``out``, the visible text of the pages in ``html``.

    Broken markup never fails: what cannot be a tag is text.  NULL and empty pages, and pages
    with nothing visible, give an empty string.  An existing column ``out`` is replaced.
    """
    return add_columns(df, html, lambda pages: [pa.array([render_html(p) for p in pages], pa.string())], f"`{out}` string", keep)
