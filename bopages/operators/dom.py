"""One DOM pass per page: HTML in, a flat node table out.

Spark has no HTML parser, so this is the one place where page bytes go through Python.  Each
page becomes a struct holding

* ``pieces``: the page's text nodes, each trimmed, empty ones dropped, in document order;
* ``visible``: for each piece, whether it is text (not script or style contents);
* ``nodes``: every element in document (pre-)order with its index ``i``, the index ``e`` of its
  last descendant, its parent ``p`` (-1 at the root), tag, attributes, and the range
  ``[ps, pe)`` of pieces it contains;
* ``body_text``: the raw text of the body joined without separator.

Selectors, text assembly and all business rules run afterwards as Spark expressions over this
struct (see ``bopages.functions.nodes``), so the Python part stays a tokenizer.  The parser
closes the elements HTML closes implicitly (``p``, ``li``, ``dt``/``dd``, ``td``/``th``, ``tr``,
``option``) and ignores stray end tags.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

NODE_DDL = "struct<i:int,e:int,p:int,tag:string,attrs:map<string,string>,ps:int,pe:int>"
DOM_DDL = f"struct<pieces:array<string>,visible:array<boolean>,nodes:array<{NODE_DDL}>,body_text:string>"

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSES_P = frozenset(
    "address article aside blockquote dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
# start tag -> (tags it closes, tags that stop the search)
_IMPLIED = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table", "tbody", "thead", "tfoot"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
}
_HIDDEN = frozenset(["script", "style"])
_P = frozenset(["p"])
_P_STOPS = frozenset(["button", "table", "td", "th", "li", "div", "section"])

# A tag as most are written, and the text after it: attributes without references, quoted or without value.
# All others are left to the base class.
_PLAIN_TAG = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[ \t\n\r\f]+[a-zA-Z][a-zA-Z0-9_:-]*(?:="[^"&]*"|='[^'&]*')?)*)[ \t\n\r\f]*>([^<]*)"""
)
_PLAIN_ATTRIBUTE = re.compile(r"""([a-zA-Z][a-zA-Z0-9_:-]*)(?:="([^"]*)"|='([^']*)')?""")
# Elements whose contents aren't markup, or not always.
_RAW = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())


def _first_of_each(attrs: list[tuple[str, str | None]]) -> list[tuple[str, str]]:
    """The attributes of a tag: a repeated one keeps its first value, one without value is empty."""
    amap: dict[str, str] = {}
    for k, v in attrs:
        if k not in amap:
            amap[k] = "" if v is None else v
    return list(amap.items())


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[dict] = []
        self.stack: list[int] = []
        self.open: list[str] = []  # the tags of the stack
        self.pieces: list[str] = []
        self.visible: list[bool] = []
        self.body: list[str] = []
        self.hidden = 0
        self.in_body = 0
        self.pending: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        """Source positions are never read, so skip the line counting the base class does."""
        return j

    def parse_starttag(self, i: int) -> int:
        """Read plain tags and the text between them in one go, up to the first thing that is neither."""
        raw, start, end = self.rawdata, i, len(self.rawdata)
        match, pending = _PLAIN_TAG.match, self.pending
        while self.cdata_elem is None:
            tag = match(raw, i)
            if tag is None:
                break
            closing, name, attributes, following = tag.groups()
            name = name.lower()
            if name in _RAW or (closing and attributes):
                break
            if closing:
                self.handle_endtag(name)
            elif attributes:
                found = [(key.lower(), double or single) for key, double, single in _PLAIN_ATTRIBUTE.findall(attributes)]
                self._open_tag(name, found if len(found) == 1 else _first_of_each(found))
            else:
                self._open_tag(name, [])
            i = tag.end()
            if i == end:
                return i - len(following)
            if following:
                pending.append(unescape(following) if "&" in following else following)
        return i if i > start else super().parse_starttag(i)

    def _flush(self) -> None:
        """Adjacent character data forms one text node (the tokenizer may split it at a stray '<')."""
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending.clear()
        if self.in_body:
            self.body.append(data)
        text = data.strip()
        if text:
            self.pieces.append(text)
            self.visible.append(self.hidden == 0)

    def _close_top(self) -> None:
        node, tag = self.nodes[self.stack.pop()], self.open.pop()
        node["e"] = len(self.nodes) - 1
        node["pe"] = len(self.pieces)
        if tag in _HIDDEN:
            self.hidden -= 1
        elif tag == "body":
            self.in_body -= 1

    def _close_through(self, pos: int) -> None:
        while len(self.stack) > pos:
            self._close_top()

    def _implied(self, tag: str) -> None:
        if tag in _CLOSES_P and "p" in self.open:
            self._close_nearest(_P, _P_STOPS)
        rule = _IMPLIED.get(tag)
        if rule:
            self._close_nearest(*rule)

    def _close_nearest(self, targets: frozenset, stops: frozenset) -> None:
        for pos in range(len(self.open) - 1, -1, -1):
            t = self.open[pos]
            if t in targets:
                self._close_through(pos)
                return
            if t in stops:
                return

    def handle_starttag(self, tag, attrs):
        self._open_tag(tag, _first_of_each(attrs))

    def _open_tag(self, tag: str, attrs: list[tuple[str, str]]) -> None:
        if self.pending:
            self._flush()
        if tag in _CLOSES_P or tag in _IMPLIED:
            self._implied(tag)
        idx, pieces = len(self.nodes), len(self.pieces)
        self.nodes.append(
            {"i": idx, "e": idx, "p": self.stack[-1] if self.stack else -1, "tag": tag, "attrs": attrs, "ps": pieces, "pe": pieces}
        )
        if tag in _VOID:
            return
        self.stack.append(idx)
        self.open.append(tag)
        if tag in _HIDDEN:
            self.hidden += 1
        if tag == "body":
            self.in_body += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and self.open and self.open[-1] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        if self.pending:
            self._flush()
        if self.open and self.open[-1] == tag:
            self._close_top()
            return
        for pos in range(len(self.open) - 1, -1, -1):
            if self.open[pos] == tag:
                self._close_through(pos)
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def parse_marked_section(self, i, report=1):
        """Sections the parser doesn't know (``<![name[...]>``) are comments, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            self._flush()
            return end + 1 if end >= 0 else len(self.rawdata)

    def handle_pi(self, data):
        self._flush()

    def finish(self) -> dict:
        self.close()
        self._flush()
        self._close_through(0)
        return {"pieces": self.pieces, "visible": self.visible, "nodes": self.nodes,
                "body_text": "".join(self.body) if self.body else None}


def parse_html(html: str | None) -> dict | None:
    """Parse one page into the flat node struct described in the module docstring."""
    if html is None:
        return None
    builder = _Builder()
    try:
        builder.feed(html)
        return builder.finish()
    except (AssertionError, ValueError, IndexError):
        return {"pieces": builder.pieces, "visible": builder.visible, "nodes": builder.nodes, "body_text": None}


def with_dom(pages: DataFrame, html_col: str = "html", out_col: str = "dom") -> DataFrame:
    """Add the parsed ``dom`` struct to every row, one Arrow batch at a time (other columns pass through)."""
    from pyspark.sql.types import StructField, StructType

    out_schema = StructType(pages.schema.fields + [StructField(out_col, _dom_type(), True)])
    arrow_type = None

    def run(batches):
        nonlocal arrow_type
        for batch in batches:
            if arrow_type is None:
                arrow_type = _arrow_dom_type()
            docs = [parse_html(h) for h in batch.column(html_col).to_pylist()]
            dom = pa.array(docs, type=arrow_type)
            yield pa.RecordBatch.from_arrays(batch.columns + [dom], names=batch.schema.names + [out_col])

    return pages.mapInArrow(run, out_schema)


def _dom_type():
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(DOM_DDL)


def _arrow_dom_type() -> pa.DataType:
    node = pa.struct([
        ("i", pa.int32()), ("e", pa.int32()), ("p", pa.int32()), ("tag", pa.string()),
        ("attrs", pa.map_(pa.string(), pa.string())), ("ps", pa.int32()), ("pe", pa.int32()),
    ])
    return pa.struct([
        ("pieces", pa.list_(pa.string())), ("visible", pa.list_(pa.bool_())),
        ("nodes", pa.list_(node)), ("body_text", pa.string()),
    ])
