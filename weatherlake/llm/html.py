"""Visible text of web pages, laid out as a browser would show it.

A page is parsed into a tree.  Tags that authors leave out are implied: a new
paragraph ends the one before, a cell opens its row, and so on.  The tree is
then rendered: blocks stand on lines of their own, lists keep their marks and
indentation, and the cells of a table are aligned in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from weatherlake.llm.tables import read_table
from weatherlake.llm.words import slices

# Every construct also ends with the text, so that no character is scanned twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']++)(?:\s*+=\s*+(\"[^\"]*+\"?|'[^']*+'?|[^\s>]++))?")
SPACES = re.compile(r"[ \t\n\f\r]+")
UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
PLAIN_CONTENT = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "object", "audio",
          "video", "canvas", "datalist"}
DRAWN = {"svg", "math"}   # formulas and drawings, whose text is seen except in these parts
UNSEEN_IN_DRAWN = {"annotation", "annotation-xml", "mphantom", "defs", "desc", "metadata", "symbol", "clippath", "mask",
                   "pattern", "marker"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "ul", "ol", "dl", "pre", "table", "figure", "hr",
          "fieldset"}   # blocks with an empty line around them
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "aside", "header", "footer", "nav", "main", "address",
                   "li", "dt", "dd", "tr", "td", "th", "caption", "thead", "tbody", "tfoot", "form", "figcaption",
                   "details", "summary", "legend", "option", "optgroup", "center", "menu", "dir", "hgroup"}
CELLS, ROW_GROUPS, LISTS = {"td", "th"}, {"thead", "tbody", "tfoot"}, {"ul", "ol", "menu", "dir"}
# A start tag ends the open elements on the left, looked for up to those on the right.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    **{tag: (CELLS, {"table"}) for tag in CELLS}, "tr": ({"tr", "caption"}, {"table"}),
    **{tag: (ROW_GROUPS | {"tr", "caption"}, {"table"}) for tag in ROW_GROUPS}}
DEEPEST = 150        # elements nested deeper are placed beside each other
WIDEST_CELL = 60     # longer cells do not widen their column


@dataclass
class Node:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)


def _attributes(source: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape(value.strip("\"'")))
    return found


def _close(open_: list[Node], tags: set[str], limits: set[str]) -> None:
    """End the outermost open element of ``tags`` within the nearest of ``limits``, with all inside it."""
    at = None
    for i in range(len(open_) - 1, 0, -1):
        if open_[i].tag in limits:
            break
        if open_[i].tag in tags:
            at = i
    if at:
        del open_[at:]


def parse(page: str) -> Node:
    """The tree of a page, with implied tags in place."""
    root = Node("html")
    open_, at = [root], 0
    while at < len(page):
        found = MARKUP.search(page, at)
        text = page[at:found.start() if found else len(page)]
        if text:
            open_[-1].children.append(unescape(text))
        if not found:
            break
        at, (slash, tag, source) = found.end(), found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash and tag != "br":
            for i in range(len(open_) - 1, 0, -1):
                if open_[i].tag == tag:
                    del open_[i:]
                    break
                if open_[i].tag in CELLS | {"table"} and tag not in CELLS | ROW_GROUPS | {"tr", "table"}:
                    break   # a stray end tag in a cell does not end what is outside
            continue
        if tag in BLOCKS:
            _close(open_, {"p"}, CELLS | {"table", "li", "caption", "button", "object"})
        if tag in IMPLIED_ENDS:
            _close(open_, *IMPLIED_ENDS[tag])
        if tag in CELLS and open_[-1].tag in ROW_GROUPS | {"table"}:
            open_[-1].children.append(Node("tr"))
            open_.append(open_[-1].children[-1])
        node = Node(tag, _attributes(source) if source.strip(" /") else {})
        if len(open_) > DEEPEST and _seen(open_[DEEPEST]):   # what is hidden is never rendered, so it may be deeper
            del open_[DEEPEST:]
        ended = source.endswith("/")
        if ended or tag == "text" or tag in UNSEEN_IN_DRAWN:
            around = next((n.tag for n in reversed(open_) if n.tag in DRAWN or n.tag == "foreignobject"), "")
            ended &= tag in DRAWN or around in DRAWN   # elsewhere the slash has no meaning
            if around in DRAWN and tag in UNSEEN_IN_DRAWN:
                node.attributes["hidden"] = ""
            elif around == "svg" and tag == "text":
                open_[-1].children.append(" ")   # each label has a place of its own
        open_[-1].children.append(node)
        if ended:
            continue
        if tag in PLAIN_CONTENT:
            end = re.compile(f"</{tag}(?=[\\s/>])", re.I).search(page, at)
            content = page[at:end.start() if end else len(page)]
            node.children.append(unescape(content) if tag == "textarea" else content)
            at = end.start() if end else len(page)
            open_.append(node)
        elif tag not in VOID:
            open_.append(node)
    return root


class Flow:
    """Text that is written from top to bottom, with the white space between pieces settled late."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.lines, self.space = 0, False

    def put(self, text: str) -> None:
        if self.parts:
            self.parts.append("\n" * self.lines if self.lines else " " * self.space)
        self.parts.append(text)
        self.lines, self.space = 0, False

    def words(self, text: str) -> None:
        text = SPACES.sub(" ", text)
        self.space |= text[:1] == " "
        if text.strip(" "):
            self.put(text.strip(" "))
            self.space = text[-1] == " "

    def part(self, lines: int) -> None:
        self.lines = max(self.lines, lines)

    def text(self) -> str:
        return "".join(self.parts)


def _seen(node: Node) -> bool:
    a = node.attributes
    return not (node.tag in UNSEEN or "hidden" in a or UNSEEN_STYLE.search(a.get("style", ""))
                or node.tag == "dialog" and "open" not in a)


def _count(node: Node, name: str, most: int) -> int:
    value = node.attributes.get(name, "")
    return min(max(int(value), 1), most) if re.fullmatch("[0-9]{1,9}", value) else 1


def _inner(node: Node) -> str:
    flow = Flow()
    _render(node.children, flow, False, node.tag)
    return flow.text()


def _list(node: Node, flow: Flow) -> None:
    number = _count(node, "start", 10 ** 9)
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li" and _seen(child):
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1
            flow.part(1)
            flow.put(mark + _inner(child).replace("\n", "\n" + " " * len(mark)))
            flow.part(1)
        else:
            _render([child], flow, False, node.tag)


def _table(node: Node, flow: Flow) -> None:
    rows: list[dict[int, list[str]]] = []
    held: dict[int, int] = {}    # columns that a cell from above still takes, and for how many rows
    for group in node.children:
        if isinstance(group, Node) and group.tag in ROW_GROUPS and not _seen(group):
            continue
        for row in group.children if isinstance(group, Node) and group.tag in ROW_GROUPS else [group]:
            if not isinstance(row, Node) or row.tag != "tr":
                _render([row], flow, False, "table")
                continue
            if not _seen(row):
                continue
            cells, column, taken = {}, 0, {k: n - 1 for k, n in held.items() if n > 1}
            for cell in row.children:
                if not isinstance(cell, Node) or cell.tag not in CELLS:
                    _render([cell], flow, False, "table")
                elif _seen(cell):
                    while held.get(column):
                        column += 1
                    cells[column] = _inner(cell).split("\n")
                    for k in range(column, column + _count(cell, "colspan", 1000)):
                        if (below := _count(cell, "rowspan", 65534)) > 1:
                            taken[k] = below - 1
                        column = k + 1
            rows.append(cells)
            held = taken
    width: dict[int, int] = {}
    for cells in rows:
        for k, lines in cells.items():
            width[k] = max([width.get(k, 0), *(len(x) for x in lines if len(x) <= WIDEST_CELL)])
    flow.part(1)
    for cells in rows:
        for i in range(max(map(len, cells.values()), default=0)):
            line = "  ".join((cells[k][i] if k in cells and i < len(cells[k]) else "").ljust(width[k])
                             for k in sorted(width) if k <= max(cells)).rstrip(" ")
            if line:
                flow.put(line)
            flow.part(1)


def _render(nodes: list[Node | str], flow: Flow, pre: bool, inside: str) -> None:
    for node in nodes:
        if isinstance(node, str):
            if not pre:
                flow.words(node)
                continue
            flow.lines += len(node) - len(node.lstrip("\n"))
            if node.strip("\n"):
                flow.put(node.strip("\n"))
                flow.lines = len(node) - len(node.rstrip("\n"))
            continue
        if not _seen(node):
            continue
        if node.tag == "br":
            flow.lines += 1
            continue
        around = 0 if node.tag not in BLOCKS else 2 if node.tag in SPACED and inside != "li" else 1
        flow.part(around)
        if node.tag in LISTS:
            _list(node, flow)
        elif node.tag == "table":
            _table(node, flow)
        else:
            keeps_lines = node.tag in ("pre", "textarea", "xmp")
            if keeps_lines and node.children and isinstance(node.children[0], str):
                node.children[0] = node.children[0].lstrip("\n")
            _render(node.children, flow, pre or keeps_lines, node.tag)
        flow.part(around)


def visible_text(page: str | None) -> str:
    """All text that a reader of the page sees; empty for null."""
    return _inner(parse(page)) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` by ``text``, what a reader sees of each page.

    Scripts, styles, titles, and elements hidden by an attribute or their own
    style are left out; style sheets are not applied.  A null, empty or textless
    page gives an empty text, broken markup is read as browsers do, and repeated
    rows give equal texts.  All other columns stay, except an earlier ``text``,
    which is replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "html"):
                at = batch.schema.get_field_index("html")
                texts = [visible_text(x.as_py()) for x in batch.column(at)]
                yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    pages = pages.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" if f.name != "html" else "text string"
                       for f in pages.schema)
    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of all web pages."""
    return extract_text(read_table(spark, sf_dir, "pages"))
