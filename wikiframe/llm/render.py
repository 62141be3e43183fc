"""Visible text of web pages, laid out as a browser would show it in a plain-text window.

A tolerant tree builder closes elements that pages leave open (a list item ends the one before,
a block ends a paragraph, an end tag ends what stands open inside it) and drops what no reader
sees: head, scripts, comments, templates, and elements hidden by attribute or inline style. The
tree is then written out: blocks on lines of their own with a blank line around paragraphs,
list items with bullets or numbers and indented by depth, preformatted text as it stands, and
table cells padded to the width of their column.
"""

from __future__ import annotations

import re
import unicodedata
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from wikiframe.llm.frames import append_columns

#: The start of a comment, a declaration, or a tag. A quote opens a value only after "="; one that is never closed is text.
TAG = re.compile(r"<(?:(!--)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>)")
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
WHITE = re.compile(r"[ \t\n\r\f]+")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"head", "script", "style", "template", "noscript", "iframe", "noembed", "noframes", "title", "datalist", "audio", "video", "canvas", "object", "svg"}
#: What may stand in a head; any other start tag ends it, as text does.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Blocks with a blank line around them, and blocks on lines of their own.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure", "hr"}
PLAIN = {"html", "body", "div", "article", "section", "header", "footer", "main", "nav", "aside", "address", "form", "fieldset", "li", "dt", "dd",
         "figcaption", "details", "summary", "center", "legend", "caption", "tr", "thead", "tbody", "tfoot", "option", "dialog", "hgroup", "menu"}
BLOCKS = SPACED | PLAIN
#: A start tag (left) ends an open element of these names, if none of the fences (right) stands between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
#: An end tag reaches no element outside these, unless it names one of them.
FENCES = {"table", "td", "th", "template"}

#: Lists and tables inside this many others are laid out as plain blocks, and elements inside this many open ones
#: take their content as a neighbour, as in browsers; no text is lost.
NESTING = {"ul", "ol", "menu", "table"}
MOST_NESTED, MOST_OPEN = 60, 500


class Node:
    __slots__ = ("name", "children", "hidden", "attributes")

    def __init__(self, name: str, attributes: dict[str, str], hidden: bool):
        self.name, self.attributes, self.hidden, self.children = name, attributes, hidden, []


def parse(html: str) -> Node:
    """Tree of elements and strings; every input gives one."""
    root = Node("html", {}, False)
    stack = [root]

    def close(names: set[str], fences: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                del stack[i:]
                return
            if stack[i].name in fences:
                return

    def write(text: str) -> None:
        if stack[-1].name == "head" and WHITE.sub("", text):
            stack.pop()
        stack[-1].children.append(text)

    # No tag ends after the last ">", so none is sought there, however many seem to begin.
    at, last = 0, html.rfind(">") + 1
    while at < len(html):
        tag = TAG.search(html, at, last)
        if not tag:
            rest = html[at:].partition("<!--")[0]
            if rest:
                write(unescape(rest))
            break
        if tag.start() > at:
            write(unescape(html[at:tag.start()]))
        at = tag.end()
        if tag[1]:
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            continue
        if not tag[3]:
            continue
        name = tag[3].lower()
        if tag[2]:
            if name == "p" and not any(node.name == "p" for node in stack):
                stack[-1].children.append(Node("p", {}, False))
            close({name}, FENCES - {name} if name not in ("tr", "tbody", "thead", "tfoot", "table") else {"table"} - {name})
            continue
        if stack[-1].name == "head" and name not in IN_HEAD:
            stack.pop()
        if name in ("html", "body") and len(stack) > 1 and any(node.name == name for node in stack[1:]):
            continue
        if name in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[name])
        if name in BLOCKS and name not in ("html", "body"):
            close({"p"}, FENCES | {"button", "object"})
        attributes = {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(tag[4])} if tag[4] else {}
        hidden = name in UNSEEN or "hidden" in attributes or bool(HIDING_STYLE.search(attributes.get("style", ""))) or name == "input" and attributes.get("type", "").lower() == "hidden"
        if name in NESTING and sum(node.name in NESTING for node in stack) >= MOST_NESTED:
            name = "div"
        node = Node(name, attributes, hidden)
        stack[-1].children.append(node)
        if name in RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            node.children.append(unescape(html[at:end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif name not in VOID and not tag[4].endswith("/") and len(stack) < MOST_OPEN:
            stack.append(node)
    return root


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    return len(text) if text.isascii() else sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Page:
    """Lines written so far; blank lines between blocks are owed until more text comes."""

    def __init__(self):
        self.lines, self.line, self.owed, self.space = [], [], 0, False

    def write(self, text: str) -> None:
        """Running text: white space folds into single spaces."""
        folded = WHITE.sub(" ", text)
        if not folded.strip(" "):
            self.space = self.space or bool(folded) and bool(self.line)
            return
        if folded[0] == " " or self.space:
            folded = (" " if self.line else "") + folded.lstrip(" ")
        self.space = folded[-1] == " "
        self.line.append(folded.rstrip(" ") if self.space else folded)

    def end_line(self, always: bool = False) -> None:
        if self.line or always:
            if self.lines:
                self.lines += [""] * self.owed
            self.lines.append("".join(self.line))
            self.line, self.owed = [], 0
        self.space = False

    def add(self, lines: list[str]) -> None:
        """Finished lines of a list item, table or preformatted text."""
        self.end_line()
        if lines:
            if self.lines:
                lines = [""] * self.owed + lines
            self.lines += lines
            self.owed = 0


def _lines(nodes: list, kind: str = "") -> list[str]:
    """Lines of a run of nodes. Works through a list of steps, so depth of nesting is no limit for plain elements."""
    page, steps, number = Page(), [(node, True) for node in reversed(nodes)], 0
    while steps:
        node, opening = steps.pop()
        if isinstance(node, str):
            page.write(node)
            continue
        name = node.name
        if node.hidden:
            continue
        if name in BLOCKS:
            page.end_line()
            page.owed = max(page.owed, int(name in SPACED))
        if not opening:
            continue
        if name == "br":
            page.end_line(always=True)
        elif name == "img" and node.attributes.get("alt"):
            page.write(node.attributes["alt"])
        elif name in ("ul", "ol", "menu"):
            page.add(_list(node))
        elif name == "table":
            page.add(_table(node))
        elif name in ("pre", "textarea", "xmp"):
            page.add(_text(node).strip("\r\n").splitlines())
        else:
            if name in BLOCKS:
                steps.append((node, False))
            steps += [(child, True) for child in reversed(node.children)]
            if name in ("td", "th"):
                page.space = True
            continue
        if name in BLOCKS:
            page.owed = max(page.owed, int(name in SPACED))
    page.end_line()
    return page.lines


def _text(node: Node) -> str:
    """Text of an element as it stands, line breaks included."""
    out, steps = [], [node]
    while steps:
        node = steps.pop()
        if isinstance(node, str):
            out.append(node)
        elif node.name == "br":
            out.append("\n")
        elif not node.hidden:
            steps += reversed(node.children)
    return "".join(out)


def _list(node: Node) -> list[str]:
    """Items with a bullet, or a number that a start or value attribute may set; content is indented under it."""
    out, start = [], node.attributes.get("start", "")
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    for child in node.children:
        if isinstance(child, str) or child.hidden:
            if isinstance(child, str) and child.strip():
                out += _lines([child])
            continue
        if child.name != "li":
            out += ["  " + line for line in _lines([child])]
            continue
        value = child.attributes.get("value", "")
        number = int(value) if re.fullmatch(r"-?\d{1,9}", value) else number
        mark = f"{number}. " if node.name == "ol" else "- "
        number += 1
        lines = _lines(child.children)
        out += [(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)]
    return out


def _table(table: Node) -> list[str]:
    """Caption, then rows with cells side by side, each padded to its column's width. A cell of several columns widens none."""
    rows, out, steps = [], [], list(reversed(table.children))
    while steps:
        node = steps.pop()
        if isinstance(node, str):
            if node.strip():
                out += _lines([node])
        elif node.hidden:
            continue
        elif node.name == "tr":
            cells = []
            for cell in node.children:
                if isinstance(cell, Node) and not cell.hidden:
                    span = cell.attributes.get("colspan", "") if cell.name in ("td", "th") else ""
                    cells.append((_lines(cell.children if cell.name in ("td", "th") else [cell]) or [""], min(1000, max(1, int(span))) if re.fullmatch(r"\d{1,9}", span) else 1))
                elif isinstance(cell, str) and cell.strip():
                    cells.append((_lines([cell]), 1))
            rows.append(cells)
        elif node.name in ("thead", "tbody", "tfoot"):
            steps += reversed(node.children)
        elif node.name == "td" or node.name == "th":
            rows.append([(_lines(node.children) or [""], 1)])
        else:
            out += _lines([node])
    widths: dict[int, int] = {}
    for cells in rows:
        column = 0
        for lines, span in cells:
            if span == 1:
                widths[column] = max(widths.get(column, 0), max(map(width, lines)))
            column += span
    for cells in rows:
        for i in range(max((len(lines) for lines, _ in cells), default=0)):
            column, line = 0, []
            for lines, span in cells:
                text = lines[i] if i < len(lines) else ""
                room = sum(widths.get(c, 0) for c in range(column, column + span)) + 2 * (span - 1)
                line.append(text + " " * (room - width(text)))
                column += span
            out.append("  ".join(line).rstrip())
    return out


def render(html: str | None) -> str:
    """Visible text of a page; empty for null, empty and invisible pages."""
    if not html:
        return ""
    return "\n".join(line.rstrip() for line in _lines([parse(html)])).strip("\n")


def with_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None, output: str = "text") -> DataFrame:
    """The `keep` columns (all by default) and the visible text of each page."""
    return append_columns(pages, html, lambda: lambda values: [pa.array([render(x.as_py()) for x in values], pa.string())], f"`{output}` string", keep)
