"""Visible text of web pages, laid out as a browser would space it.

Tags are read in order into a stack of open elements, with the end tags that HTML
leaves out implied. Visible text goes to the page or, inside a table, to its cell;
blocks are set apart by line breaks, list items are marked and indented, and cells
are padded to aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: One attribute: its name and its value, in double, single or no quotes. A quote that
#: is never closed counts as part of a name, so reading goes on and never turns back.
ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(?!["'])([^\s>]*+)))?+""")
#: Comments, declarations and tags. A quoted value may hold ">". A comment may end at once.
MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|"
                    + re.sub(r"\((?!\?)", "(?:", ATTRIBUTE.pattern) + ")*+)>", re.S)
#: The declarations of a style that hide text or show it again.
STYLE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
NEVER_SHOWN = set("audio canvas datalist head iframe noembed noframes noscript object script style "
                  "template title video".split())
IN_HEAD = set("base link meta noscript script style template title".split())
#: Blocks with a blank line around them, and blocks on lines of their own.
SPACED = set("article blockquote dl fieldset figure h1 h2 h3 h4 h5 h6 hr ol p pre section table ul".split())
BLOCKS = SPACED | set("address aside body caption center dd details dialog dir div dt figcaption footer form header html "
                      "legend li main menu nav option summary tbody td tfoot th thead tr".split())
#: An opening tag ends these open elements, up to the nearest one of the second set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
} | {group: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for group in ("thead", "tbody", "tfoot")}
#: Tables and cells nested deeper are laid out as plain blocks of the one around them,
#: and lists nested deeper are indented no further.
DEEPEST = 512
#: A column is at most this wide; after a longer cell, its row goes on in the next line.
COLUMN_WIDTH = 40


@dataclass
class Flow:
    """Text being laid out: white space collapses, line breaks add up to the
    largest that is asked for."""
    parts: list[str] = field(default_factory=list)
    breaks: int = 0
    space: bool = False

    def line(self, breaks: int) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def add(self, text: str, keep_spaces: bool = False) -> None:
        shown = text if keep_spaces else SPACES.sub(" ", text)
        if not keep_spaces and shown[:1] == " ":
            self.space, shown = True, shown[1:]
        if not shown:
            return
        if self.parts:
            self.parts.append("\n" * self.breaks if self.breaks else " " if self.space else "")
        self.breaks, self.space = 0, not keep_spaces and shown[-1] == " "
        self.parts.append(shown[:-1] if self.space else shown)

    def text(self) -> str:
        return "".join(self.parts)


@dataclass
class Element:
    tag: str
    shown: bool  # has a place in the layout
    visible: bool = True  # its own text shows there
    keeps_spaces: bool = False
    items: int = 0
    rows: list[list[str]] = field(default_factory=list)
    outer: Flow | None = None


def visibility(tag: str, attributes: str, inherited: bool) -> tuple[bool, bool]:
    """Whether an element has a place in the layout, and whether its text is visible
    there. Without a place nothing inside it shows; hidden text only passes its state
    on, so that elements inside can be visible again."""
    low = attributes.lower()
    if tag in NEVER_SHOWN:
        return False, inherited
    if tag != "dialog" and "hidden" not in low and "style" not in low:
        return True, inherited
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value))  # of repeated attributes, the first counts
    style = {k.lower(): v.lower() for k, v in STYLE.findall(unescape(values.get("style", "")))}  # the last counts
    placed = style.get("display") != "none" and "hidden" not in values and (tag != "dialog" or "open" in values)
    return placed, {"hidden": False, "collapse": False, "visible": True}.get(style.get("visibility"), inherited)


def aligned(rows: list[list[str]]) -> str:
    """Table rows as lines, each cell at the start of its column. A cell of several
    lines takes several lines of its row. The cells after one that is wider than its
    column stand below it, so that no text is broken and padding stays small."""
    cells = [[c.split("\n") for c in row] for row in rows]
    widths: dict[int, int] = {}
    for row in cells:
        for i, lines in enumerate(row):
            widths[i] = max(widths.get(i, 0), min(COLUMN_WIDTH, max(map(len, lines))))
    starts = list(accumulate((widths[i] + 2 for i in range(len(widths))), initial=0))
    out: list[str] = []
    for row in cells:
        for n in range(max(map(len, row), default=0)):
            line, length = [], 0
            for start, lines in zip(starts, row):
                if n >= len(lines) or not lines[n]:
                    continue
                if length > max(0, start - 2):
                    out.append("".join(line).rstrip())
                    line, length = [], 0
                line += " " * (start - length), lines[n]
                length = start + len(lines[n])
            out.append("".join(line).rstrip())
    return "\n".join(out)


class Page:
    """The open elements of a page and the text shown so far."""

    def __init__(self):
        self.flow = Flow()
        self.open = [Element("", True)]
        #: By tag, the places in ``open`` of its elements, and how many have a flow of their own.
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.flows = 0

    def read(self, html: str) -> str:
        at, last = 0, html.rfind(">") + 1  # no tag ends after that
        if (comment := html.find("<!--", last)) >= 0:
            html = html[:comment]
        while m := MARKUP.search(html, at, last):
            if m.start() > at:
                self.show(html[at:m.start()])
            at = len(html) if m[0].startswith("<!--") and not m[0].endswith(("-->", "--!>")) else m.end()
            tag = (m[2] or "").lower()
            if not tag:
                continue
            if m[1]:
                self.end(tag)
                continue
            self.start(tag, m[3])
            if tag in RAW:
                stop = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                if self.open[-1].shown:
                    self.show(html[at:stop.start() if stop else len(html)])
                at = stop.start() if stop else len(html)
        self.show(html[at:])
        while len(self.open) > 1:
            self.close()
        return self.flow.text()

    def show(self, text: str) -> None:
        if self.open[-1].tag == "head" and text.strip():
            self.close()
        if self.open[-1].shown and self.open[-1].visible:
            self.flow.add(unescape(text) if "&" in text else text, self.open[-1].keeps_spaces)

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close()
        if tag in BLOCKS:
            self.end_through({"p"}, {"table", "td", "th", "button", "object"})
        if tag in IMPLIED_ENDS:
            ends, within = IMPLIED_ENDS[tag]
            while self.end_through(ends, within):
                pass
        placed, visible = visibility(tag, attributes, self.open[-1].visible)
        shown = self.open[-1].shown and placed
        if shown and tag in BLOCKS or tag == "br" and shown:
            nested = tag in ("ul", "ol") and self.places["li"]
            self.flow.line(self.flow.breaks + 1 if tag == "br" else 2 if tag in SPACED and not nested else 1)
        if tag in VOID:
            return
        element = Element(tag, shown, visible, self.open[-1].keeps_spaces or tag in ("pre", "textarea"))
        if shown and tag == "li":
            self.mark_item(visible)
        elif shown and tag == "tr" and (table := self.table()):
            table.rows.append([])
        elif shown and tag in ("td", "th", "table", "caption") and self.flows < DEEPEST:
            element.outer, self.flow = self.flow, Flow()
            self.flows += 1
        self.places[tag].append(len(self.open))
        self.open.append(element)

    def mark_item(self, visible: bool) -> None:
        lists = ("ul", "ol", "menu", "dir")
        number = ""
        if nearest := self.nearest(lists):
            around = self.open[nearest]
            around.items += 1
            number = f"{around.items}." if around.tag == "ol" else ""
        depth = min(sum(len(self.places[t]) for t in lists), DEEPEST)
        if visible:
            self.flow.add("  " * max(0, depth - 1) + (number or "-") + " ", keep_spaces=True)

    def table(self) -> Element | None:
        """The innermost open table, if it is laid out as one."""
        table = self.open[self.nearest(("table",))]
        return table if table.outer else None

    def nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, "")
        elif tag not in VOID:
            self.end_through({tag}, set() if tag in ("table", "body", "html") else {"table", "td", "th"} - {tag})

    def end_through(self, tags: set[str], within: set[str]) -> bool:
        """Close the innermost open element of ``tags`` and all inside it, unless
        one of ``within`` lies between."""
        place = self.nearest(tags)
        if not place or place < self.nearest(within):
            return False
        while len(self.open) > place:
            self.close()
        return True

    def close(self) -> None:
        element = self.open.pop()
        self.places[element.tag].pop()
        if element.outer:
            self.flows -= 1
            own, self.flow = self.flow.text(), element.outer
            if element.tag in ("td", "th") and (table := self.table()):
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(own)
            else:
                rows = aligned(element.rows)
                self.flow.line(1)
                for part in filter(None, (own, rows)):  # text outside cells stands before the table
                    self.flow.add(part, keep_spaces=True)
                    self.flow.line(1)
        if element.shown and element.tag in BLOCKS:
            self.flow.line(2 if element.tag in SPACED and not self.places["li"] else 1)


def visible_text(html: str | None) -> str | None:
    """All text that a page shows. Null stays null; an empty page is empty."""
    return None if html is None else Page().read(html)


def extract_text(html: Column | str) -> Column:
    """Visible text of a column of whole pages."""
    @pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([visible_text(p) for p in pages], dtype=object)

    return extracted(F.col(html) if isinstance(html, str) else html)
