"""HTML text and anchors, parsed on executors in Arrow batches.

Spark has no HTML parser, so this is the one place page bodies enter Python:
a small scanner on the standard library's ``html.parser`` that follows the
tree the way a DOM builder does (an end tag closes everything opened after
its start tag; void elements never stay open). ``script`` and ``style``
bodies are raw text to the parser, so anchors inside them are not anchors.

Arrow batches hold thousands of pages. Pages are taken out of them one at a
time and results are handed back in small pieces, so that a Python worker
holds little more than the batch it reads.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content (HTML void elements).
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
])
HIDDEN_TEXT = frozenset(["script", "style"])

# Pages whose results are handed back together.
PIECE_ROWS = 128


class PageScan(HTMLParser):
    """Collects visible text and anchors of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.open: Counter[str] = Counter()
        self.text: list[str] = []
        self.anchors: list[tuple[str, bool]] = []

    def parse_html_declaration(self, i):
        """Skip a declaration that the standard parser rejects, as browsers do, and read on after it."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def _inside(self, names) -> bool:
        return any(self.open[t] for t in names)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = None
            for key, value in attrs:
                if key == "href":
                    href = "" if value is None else value
            if href is not None:
                self.anchors.append((href, self._inside(("nav",)) or self._inside(HIDDEN_TEXT)))
        if tag not in VOID_ELEMENTS:
            self.stack.append(tag)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        while self.open[tag]:
            closed = self.stack.pop()
            self.open[closed] -= 1
            if closed == tag:
                break

    def handle_data(self, data):
        if not self._inside(HIDDEN_TEXT):
            self.text.append(data)


def scan(html: str | None) -> PageScan | None:
    if html is None:
        return None
    parser = PageScan()
    parser.feed(html)
    parser.close()
    return parser


def visible_text(html: str | None) -> str | None:
    """All text outside script and style, joined with no separator."""
    page = scan(html)
    return None if page is None else "".join(page.text)


def anchor_hrefs(html: str | None, skip_nav: bool = True) -> list[str] | None:
    """Hrefs of ``a`` elements in document order (optionally outside nav)."""
    page = scan(html)
    if page is None:
        return None
    return [href for href, hidden in page.anchors if not (skip_nav and hidden)]


def _in_pieces(read: Callable[[str | None], object], batches: Iterator[pa.Array], kind: pa.DataType) -> Iterator[pa.Array]:
    """``read`` of every page, in pieces of ``PIECE_ROWS`` pages."""
    for pages in batches:
        for lo in range(0, len(pages), PIECE_ROWS):
            yield pa.array([read(page.as_py()) for page in pages.slice(lo, PIECE_ROWS)], kind)
        del pages  # before the next batch is read


@F.arrow_udf(T.StringType())
def html_text(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Visible text of each page (nav and title kept, entities decoded)."""
    return _in_pieces(visible_text, html, pa.string())


@F.arrow_udf(T.ArrayType(T.StringType()))
def content_hrefs(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hrefs of anchors outside script, style and nav, in document order."""
    return _in_pieces(anchor_hrefs, html, pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def all_hrefs(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hrefs of every anchor element, nav included, in document order."""
    return _in_pieces(lambda page: anchor_hrefs(page, skip_nav=False), html, pa.list_(pa.string()))
