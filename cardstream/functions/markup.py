"""Rate documents: quotes from the XML feed and from the rendered HTML page.

Each document is parsed by a standard-library parser inside an Arrow-batched
pandas UDF, one document per value.  Spark has no HTML parser, and regular
expressions cannot tell well-formed XML from a truncated document or find
where a nested element ends; the parsers here give exact answers.  Rate
documents are small (a few kilobytes) and arrive about hourly, so this code
never sits on the transaction path.
"""

from __future__ import annotations

from html.parser import HTMLParser
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_QUOTE = T.StructType([
    T.StructField("code", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("buy_text", T.StringType(), True),
    T.StructField("transfer_text", T.StringType(), True),
    T.StructField("sell_text", T.StringType(), True),
])

XML_RESULT = T.StructType([
    T.StructField("well_formed", T.BooleanType(), True),
    T.StructField("quotes", T.ArrayType(RAW_QUOTE), True),
])

HTML_RESULT = T.StructType([
    T.StructField("has_tbody", T.BooleanType(), True),
    T.StructField("quotes", T.ArrayType(RAW_QUOTE), True),
])


def xml_quotes(body: str | None) -> tuple[bool, list[dict]]:
    """Parse one XML rate sheet.

    Returns whether the body is well-formed, and one quote per ``Exrate``
    element at any depth below the root, in document order, skipping
    elements whose ``CurrencyCode`` is missing or empty.  A missing name
    reads as ``""`` and a missing number as ``"0"``.
    """
    if body is None:
        return False, []
    try:
        root = ElementTree.fromstring(body.encode("utf-8"))
    except (ElementTree.ParseError, ValueError):
        return False, []
    quotes = []
    for el in root.iter("Exrate"):
        if el is root:
            continue
        code = el.get("CurrencyCode")
        if not code:
            continue
        quotes.append({
            "code": code,
            "name": el.get("CurrencyName", ""),
            "buy_text": el.get("Buy", "0"),
            "transfer_text": el.get("Transfer", "0"),
            "sell_text": el.get("Sell", "0"),
        })
    return True, quotes


# Elements that never hold content and are closed where they open.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link",
    "meta", "param", "source", "track", "wbr",
})


class _Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag, classes, parent):
        self.tag = tag
        self.classes = classes
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """A minimal element tree: tags, class lists and text pieces."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", (), None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        classes = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        node = _Node(tag, classes, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _descendants(node, tag):
    for child in node.children:
        if isinstance(child, _Node):
            if child.tag == tag:
                yield child
            yield from _descendants(child, tag)


def _inside_class(node, cls):
    parent = node.parent
    while parent is not None:
        if cls in parent.classes:
            return True
        parent = parent.parent
    return False


def _text(node) -> str:
    """Text pieces of the element, each stripped, empty ones left out."""
    pieces = []
    stack = [iter(node.children)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        elif isinstance(child, _Node):
            if child.tag not in ("script", "style"):
                stack.append(iter(child.children))
        else:
            piece = child.strip()
            if piece:
                pieces.append(piece)
    return "".join(pieces)


def html_quotes(page: str | None) -> tuple[bool, list[dict]]:
    """Parse one rendered rate page.

    The table body is the first ``tbody`` inside an element whose class list
    holds ``table-responsive``, else the page's first ``tbody``.  Each of its
    rows with at least five ``td`` cells gives a quote from cells 0, 2, 3, 4.
    Returns whether a body was found, and the quotes in row order.
    """
    if page is None:
        return False, []
    builder = _TreeBuilder()
    builder.feed(page)
    builder.close()
    bodies = list(_descendants(builder.root, "tbody"))
    if not bodies:
        return False, []
    chosen = next((b for b in bodies if _inside_class(b, "table-responsive")), bodies[0])
    quotes = []
    for row in _descendants(chosen, "tr"):
        cells = list(_descendants(row, "td"))
        if len(cells) >= 5:
            quotes.append({
                "code": _text(cells[0]),
                "name": None,
                "buy_text": _text(cells[2]),
                "transfer_text": _text(cells[3]),
                "sell_text": _text(cells[4]),
            })
    return True, quotes


def _apply(parse, values: pd.Series, flag: str) -> pd.DataFrame:
    flags, quotes = [], []
    for value in values:
        ok, found = parse(value)
        flags.append(ok)
        quotes.append(found)
    return pd.DataFrame({flag: flags, "quotes": quotes})


@F.pandas_udf(XML_RESULT)
def parse_xml_sheet(bodies: pd.Series) -> pd.DataFrame:
    """Column function: XML body -> struct(well_formed, quotes)."""
    return _apply(xml_quotes, bodies, "well_formed")


@F.pandas_udf(HTML_RESULT)
def parse_html_page(pages: pd.Series) -> pd.DataFrame:
    """Column function: page text -> struct(has_tbody, quotes)."""
    return _apply(html_quotes, pages, "has_tbody")
