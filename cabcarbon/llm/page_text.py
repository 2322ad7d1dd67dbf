"""Visible text of web pages, laid out as a reader sees it.

A small tree builder follows the rules for implied tags: a new paragraph, list item,
row or cell ends the open one, the first thing that belongs in the body ends the head,
and stray end tags are ignored.  Elements that
browsers do not show are left out with all they hold.  Rendering keeps the layout:
blocks stand on lines of their own, paragraphs are set apart, list items have their
bullet or number and indent, and table cells are aligned in columns.  In a row with a cell of
several lines, such as a list, each cell stands on its own lines instead.

Defined results: a null page has null text; a page without visible text has an empty
one.  Elements nested deeper than ``DEEPEST`` join the element at that depth, so that
no text is lost.  A tag that never ends takes the rest of the page with it, as in browsers.  The time and
the length of the text grow in proportion to the page: cells longer than ``WIDEST_COLUMN`` do not widen their column, and
tables wider than ``WIDEST_TABLE`` are not aligned.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.llm.texts import per_text

DEEPEST = 150
WIDEST_COLUMN, WIDEST_TABLE = 40, 200

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>"""
    r"""|<[!?/][^>]*>?|(?P<text>[^<]+|<)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title xmp iframe noembed noframes noscript template".split())
_UNSEEN = set("head script style title template noscript iframe noembed noframes datalist audio video canvas object svg".split())
#: What may stand in a head; anything else ends it.
_IN_HEAD = set("html base basefont bgsound link meta title noscript noframes style script template".split())
_APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
_BLOCK = _APART | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header hr html "
    "legend li main menu nav section summary tbody tfoot thead tr".split()
)
#: Shown on lines of their own, though they end no paragraph.
_LINES = _BLOCK | {"option", "optgroup"}
#: What an opening tag ends, and the elements that shield those further out.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}), **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"})),
}


class Element:
    """``seen`` tells whether its text is visible, ``gone`` whether it is left out with all it holds."""

    __slots__ = ("tag", "children", "seen", "gone", "span")

    def __init__(self, tag: str, seen: bool = True, gone: bool = False, span: tuple[int, int] = (1, 1)):
        self.tag, self.children, self.seen, self.gone, self.span = tag, [], seen, gone, span


def _values(attributes: str) -> dict[str, str]:
    """The attributes of a tag; the first of repeated ones counts."""
    values: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(attributes):
        quoted = value[:1] in ("'", '"') and value[-1] == value[0]
        values.setdefault(name.lower(), html.unescape(value[1:-1] if quoted else value))
    return values


def _appearance(values: dict[str, str]) -> tuple[bool, str | None]:
    """Whether the ``hidden`` attribute or the ``style`` takes an element away, and the visibility the style sets.

    As in browsers, a ``display`` in the style overrides ``hidden``.  Text that is hidden only
    until it is searched for counts as visible.
    """
    style = {"display": "none"} if values.get("hidden", "until-found").lower() != "until-found" else {}
    declarations = _STYLE_COMMENT.sub("", values.get("style", "")).lower().split(";")
    for declaration in sorted(declarations, key=lambda d: "!" in d):  # important ones win
        name, _, value = declaration.partition(":")
        if value := value.partition("!")[0].strip():
            style[name.strip()] = value
    return style.get("display") == "none", style.get("visibility")


def _span(values: dict[str, str], name: str) -> int:
    """How many columns or rows a cell covers, as far as alignment can use it."""
    number = re.match(r"\s*0*([1-9][0-9]{0,5})", values.get(name, ""))
    return min(int(number[1]), WIDEST_TABLE) if number else 1


def _ends_itself(attributes: str) -> bool:
    """Whether the tag ends in a slash that is not part of an attribute's value."""
    return attributes.endswith("/") and _ATTRIBUTE.sub("", attributes).endswith("/")


def build_tree(page: str) -> Element:
    """The visible elements of a page; text is held as strings among the children."""
    root = Element("body")
    open_elements, at = [root], 0
    too_deep = Counter()  # open elements below the deepest kept one, by tag

    def close(tags: set, shields: set) -> None:
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].tag in tags:
                del open_elements[depth:]
                return
            if open_elements[depth].tag in shields:
                return

    while token := _TOKEN.match(page, at):
        at = token.end()
        if open_elements[-1].tag == "head":
            begun = token["tag"] and not token["end"] and token["tag"].lower() not in _IN_HEAD
            if begun or (token["text"] and not token["text"].isspace()):
                open_elements.pop()
        if token["text"] == "<" and page[at : at + 1].isalpha():
            break  # a tag without an end
        parent = open_elements[-1]
        if token["text"] and parent.seen:
            parent.children.append(html.unescape(token["text"]))
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if len(open_elements) < DEEPEST:
            too_deep.clear()
        if token["end"]:
            if too_deep[tag]:
                too_deep[tag] -= 1
                continue
            close({tag}, set() if tag == "table" else {"table"})
            continue
        if _ends_itself(token["rest"]) and (tag == "svg" or any(element.tag == "svg" for element in open_elements)):
            continue  # only drawings have elements that end themselves
        if tag in _BLOCK:
            close({"p"}, {"table", "td", "th", "li"})
        if tag in _ENDS:
            close(*_ENDS[tag])
        values, parent = _values(token["rest"]), open_elements[-1]
        taken_away, visibility = _appearance(values)
        gone = parent.gone or taken_away or tag in _UNSEEN
        seen = visibility == "visible" if visibility in ("visible", "hidden", "collapse") else parent.seen
        element = Element(tag, seen, gone, (_span(values, "colspan"), _span(values, "rowspan")))
        if not gone:
            parent.children.append(element)
        if tag in _RAW:
            stop = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            element.children.append(html.unescape(page[at : stop.start() if stop else len(page)]))
            at = stop.end() if stop else len(page)
        elif tag not in _VOID:
            if len(open_elements) < DEEPEST or gone > parent.gone:
                open_elements.append(element)
            else:
                too_deep[tag] += 1
    return root


class _Page:
    """Lines under construction; breaks are held back until text follows."""

    def __init__(self):
        self.lines, self.gap, self.space, self.prefix, self.indent = [""], 0, False, "", ""

    def end_line(self, gap: int) -> None:
        self.gap, self.space = max(self.gap, gap), False

    def add(self, text: str) -> None:
        if self.gap:
            if self.lines != [""]:
                self.lines += [""] * self.gap
            self.gap, self.lines[-1] = 0, self.indent
        if self.prefix:
            self.lines[-1] = self.indent[: -len(self.prefix)] + self.prefix
            self.prefix = ""
        self.lines[-1] += (" " if self.space else "") + text
        self.space = False


def _draw(element: Element, page: _Page, exact: bool = False) -> None:
    around = 2 if element.tag in _APART else 1 if element.tag in _LINES else 0
    if element.tag in ("ul", "ol") and page.indent:
        around = 1  # a list inside a list item
    if around:
        page.end_line(around)
    number = 0
    for child in element.children:
        if isinstance(child, str):
            if exact:
                for n, line in enumerate(child.split("\n")):
                    if n:
                        page.end_line(page.gap + 1)
                    if line.strip():
                        page.add(line)
                continue
            words = child.split()
            page.space |= child[:1].isspace() and not page.gap and page.lines[-1] != ""
            if words:
                page.add(" ".join(words))
                page.space = child[-1].isspace()
        elif child.tag == "br":
            page.end_line(page.gap + 1)
        elif child.tag == "table":
            page.end_line(2)
            for line in _table_lines(child):
                page.add(line)
                page.end_line(1)
            page.end_line(2)
        elif child.tag == "li":
            number += 1
            mark, outer = f"{number}. " if element.tag == "ol" else "- ", page.indent
            page.end_line(1)
            page.prefix, page.indent = mark, outer + " " * len(mark)
            _draw(child, page, exact)
            page.prefix, page.indent = "", outer
        else:
            _draw(child, page, exact or child.tag in ("pre", "textarea"))
    if around:
        page.end_line(around)


def _table_lines(table: Element) -> list[str]:
    rows, parts, lines = [], [table], []
    while parts:
        part = parts.pop()
        if part.tag == "tr":
            rows.append([(cell.span, render(cell).split("\n")) for cell in part.children if isinstance(cell, Element)])
        elif part.tag in ("table", "tbody", "thead", "tfoot"):
            parts += [c for c in reversed(part.children) if isinstance(c, Element)]
        else:
            lines.append(render(part))
            continue
        lines.append(" ".join(" ".join(c.split()) for c in part.children if isinstance(c, str)).strip())
    lines = [line for line in lines if line]
    places = _places([[span for span, _ in row] for row in rows])
    starts = _column_starts(rows, places)
    for row, columns in zip(rows, places):
        if any(len(text) > 1 for _, text in row):
            lines += [line for _, text in row if text != [""] for line in text]
            continue
        line = ""
        for (_, (text,)), column in zip(row, columns):
            gap = max(2 if line else 0, starts[column] - len(line)) if starts else 2
            line += " " * gap + text if text else ""
        if line.strip():
            lines.append(line if starts else line.lstrip())
    return lines


def _places(rows: list[list[tuple[int, int]]]) -> list[list[int]]:
    """The column of each cell, given how many columns and rows each covers; cut at the widest table."""
    covered: dict[int, int] = {}  # rows that a cell further up still covers, by column
    places = []
    for row in rows:
        column, columns, below = 0, [], {}
        for wide, deep in row:
            while column < WIDEST_TABLE and covered.get(column):
                column += 1
            columns.append(min(column, WIDEST_TABLE))
            if deep > 1:
                below |= dict.fromkeys(range(column, min(column + wide, WIDEST_TABLE)), deep)
            column += wide
        covered = {column: left - 1 for column, left in (covered | below).items() if left > 1}
        places.append(columns)
    return places


def _column_starts(rows: list, places: list[list[int]]) -> list[int] | None:
    """Where each column begins, or None if the table is too wide to be aligned."""
    widths = [0] * (1 + max((column for columns in places for column in columns), default=0))
    for row, columns in zip(rows, places):
        for ((wide, _), text), column in zip(row, columns):
            if wide == 1 and len(text) == 1:
                widths[column] = max(widths[column], min(len(text[0]), WIDEST_COLUMN))
    starts = [0]
    for width in widths:
        starts.append(starts[-1] + width + 2)
    return starts if starts[-1] <= WIDEST_TABLE else None


def render(element: Element) -> str:
    page = _Page()
    _draw(element, page)
    return "\n".join(line.rstrip() for line in page.lines).strip("\n")


def visible_text(page: str) -> Column:
    """The laid-out visible text of a column of HTML pages."""

    def prepare():
        return lambda raw: None if raw is None else render(build_tree(raw.decode()))

    return per_text(prepare, "string", pa.string())(F.col(page))
