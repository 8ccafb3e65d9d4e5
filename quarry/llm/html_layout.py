"""Visible text of HTML pages, laid out as a reader would see it.

Tags are read into a stack of open elements with the end tags that HTML
implies. Hidden parts stay out; blocks are set apart, lists get markers and
indentation, and table cells line up in columns. The page is walked once with
an explicit stack, so deep nesting costs no recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title textarea select datalist object iframe audio video canvas svg math".split())
RAW = frozenset("script style textarea title iframe".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table hr figure".split())
BLOCKS = PARAGRAPHS | frozenset(
    "address article aside body caption dd details dialog div dt fieldset figcaption footer form header html legend li "
    "main menu nav section summary tr".split())
# An opening tag closes these elements, unless one of the second group stands between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"tr", "td", "th", "thead", "tbody", "caption"}, {"table"}),
    "tfoot": ({"tr", "td", "th", "thead", "tbody", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)|<[!?][^<>]*+>", re.S)
ATTRIBUTE = re.compile(r"[\s/]*+(=?[^\s/>=]*+)(\s*+=\s*+)?")  # up to its value
UNQUOTED = re.compile(r"[^\s>]*+")
SPACES = re.compile(r"[ \t\n\r\f]+")


def read_attributes(html: str, at: int, last: dict[str, int]) -> tuple[dict[str, str], int]:
    """Attributes of the tag whose name ends at ``at``, and where the tag ends.

    Names are lower case; of repeated ones the first counts. ``last`` has the
    last place of each kind of quote: a later one opens no value, so no search
    for its end runs in vain. The end is -1 if the page ends within the tag and
    0 if "<" comes before any quoted value, as in "a <b <p>": that is text.
    """
    found: dict[str, str] = {}
    quoted = False
    while at < len(html):
        if html[at] == ">":
            return found, at + 1
        part = ATTRIBUTE.match(html, at)
        name, value, at = part[1], "", part.end()
        bare = name
        if part[2]:
            quote = html[at:at + 1]
            if at < last.get(quote, -1):
                end = html.index(quote, at + 1)
                value, at, quoted = html[at + 1:end], end + 1, True
            else:
                value = bare = UNQUOTED.match(html, at)[0]
                at += len(value)
        if not quoted and ("<" in bare or "<" in name):
            return found, 0
        if name:
            found.setdefault(name.lower(), value)
    return found, -1


def is_hidden(attributes: dict[str, str]) -> bool:
    """Whether the hidden attribute or the element's own style keeps it from view."""
    if "hidden" in attributes:
        return True
    style: dict[str, tuple[bool, str]] = {}
    for declaration in unescape(attributes.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        if important or not style.get(name.strip(), (False, ""))[0]:
            style[name.strip()] = bool(important), value.strip()
    return style.get("display", (False, ""))[1] == "none" or style.get("visibility", (False, ""))[1] in ("hidden", "collapse")


class Flow:
    """Text that collects words, line ends and gaps between blocks."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.space = False

    def add(self, text: str, keep_spaces: bool = False) -> None:
        if keep_spaces:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self._put(first)
            for part in rest:
                self.end_line(empty=True)
                self._put(part)
            return
        words = SPACES.sub(" ", text)
        if words.startswith(" "):
            self.space, words = bool(self.line), words[1:]
        if words:
            self._put(words.rstrip(" "))
            self.space = words.endswith(" ")

    def _put(self, text: str) -> None:
        if text:
            if self.gap and not self.line and self.lines:
                self.lines.append("")
            self.gap = False
            self.line.append(" " + text if self.space else text)
            self.space = False

    def end_line(self, empty: bool = False) -> None:
        if self.line or empty:
            self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def paragraph(self) -> None:
        self.end_line()
        self.gap = True

    def text_lines(self) -> list[str]:
        self.end_line()
        return self.lines


class Element:
    def __init__(self, tag: str, hidden: bool, pre: bool, flow: Flow):
        self.tag, self.hidden, self.pre, self.flow = tag, hidden, pre, flow
        self.items = 0
        self.rows: list[list[list[str]]] = []


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells (each a list of lines) with columns padded to one width."""
    widths: list[int] = []
    for row in rows:
        for at, cell in enumerate(row):
            widths[at:at + 1] = [max([*widths[at:at + 1], 0, *map(len, cell)])]
    lines = []
    for row in rows:
        for k in range(max((len(cell) for cell in row), default=0)):
            parts = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
            lines.append("  ".join(parts).rstrip())
    return lines


class Page:
    """Builds the text of one page from its tags and character data."""

    def __init__(self) -> None:
        self.flow = Flow()
        self.open = [Element("", False, False, self.flow)]
        self.depth: Counter[str] = Counter()

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCKS:
            self._close_implied({"p"}, {"td", "th", "table", "button"})
        if tag in CLOSES:
            self._close_implied(*CLOSES[tag])
        top = self.open[-1]
        hidden = top.hidden or tag in UNSEEN or is_hidden(attributes)
        if tag == "br" and not hidden:
            top.flow.end_line(empty=True)
        elif tag == "hr" and not hidden:
            top.flow.paragraph()
        if tag in VOID:
            return
        element = Element(tag, hidden, top.pre or tag == "pre", top.flow)
        if not hidden:
            self._set_apart(element)
            if tag in ("li", "td", "th", "caption", "table", "blockquote"):
                element.flow = Flow()
            if tag == "tr" and (table := self._nearest("table")):
                table.rows.append([])
        self.open.append(element)
        self.depth[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "p" and not self._within("p"):
            self.start("p", {})
        if tag in VOID or not self._within(tag):
            return
        while self._pop() != tag:
            pass

    def data(self, text: str) -> None:
        top = self.open[-1]
        if text and not top.hidden:
            top.flow.add(unescape(text) if "&" in text else text, top.pre)

    def text(self) -> str:
        while len(self.open) > 1:
            self._pop()
        return "\n".join(line.rstrip() for line in self.flow.text_lines()).strip("\n")

    def _within(self, tag: str) -> bool:
        return self.depth[tag] > 0

    def _nearest(self, *tags: str) -> Element | None:
        if any(self.depth[tag] for tag in tags):
            return next(e for e in reversed(self.open) if e.tag in tags)
        return None

    def _close_implied(self, tags: set[str], stop: set[str]) -> None:
        while (found := self._nearest(*tags, *stop)) and found.tag in tags:
            self.end(found.tag)

    def _set_apart(self, element: Element) -> None:
        if element.tag in PARAGRAPHS and not (element.tag in ("ul", "ol") and self._within("li")):
            element.flow.paragraph()
        elif element.tag in BLOCKS:
            element.flow.end_line()

    def _pop(self) -> str:
        element = self.open.pop()
        self.depth[element.tag] -= 1
        if not element.hidden:
            outer = self.open[-1].flow
            if element.flow is not outer:
                self._place(element, outer)
            self._set_apart(Element(element.tag, False, False, outer))
        return element.tag

    def _place(self, element: Element, outer: Flow) -> None:
        """Put the finished text of an item, cell, table or quote where it belongs."""
        lines = element.flow.text_lines()
        table = self._nearest("table")
        if element.tag in ("td", "th") and table:
            table.rows = table.rows or [[]]
            table.rows[-1].append(lines)
            return
        first = rest = ""
        if element.tag == "table":
            lines = lines + table_lines(element.rows)
        elif element.tag == "blockquote":
            first = rest = "> "
        elif element.tag == "li":
            group = self._nearest("ol", "ul", "menu") or element
            group.items += 1
            first = f"{group.items}. " if group.tag == "ol" else "- "
            rest = " " * len(first)
        for at, line in enumerate(lines):
            outer.add((rest if at else first) + line, keep_spaces=True)
            outer.end_line(empty=True)


def visible_text(html: str | None) -> str | None:
    """All text that a page shows; NULL for no page."""
    if html is None:
        return None
    page, at, shown = Page(), 0, 0  # text before ``shown`` is placed
    last = {quote: html.rfind(quote) for quote in "\"'"}
    while found := MARKUP.search(html, at):
        at, (closing, tag) = found.end(), found.groups()
        attributes: dict[str, str] = {}
        if tag is not None:
            attributes, end = read_attributes(html, at, last)
            if end < 0:
                break
            if not end:
                continue
            at = end
        page.data(html[shown:found.start()])
        shown = at
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            page.end(tag)
            continue
        page.start(tag, attributes)
        if tag in RAW:  # its content is not markup
            close = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = shown = close.start() if close else len(html)
    page.data(html[shown:])
    return page.text()


def extract_text(html: Column) -> Column:
    """The visible text of each page, laid out; NULL stays NULL and a page
    that shows nothing gives an empty text."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([visible_text(p) for p in pages], dtype=object)

    return run(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
