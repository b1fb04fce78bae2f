"""Web pages to text documents, and recursive chunking of long texts.

Both are per-row algorithms with no SQL equivalent (an HTML tokenizer; a greedy recursive
splitter), so they run as small Python helpers: Spark still partitions the rows, and each row's
work is independent (no shuffle). Spark hands plain Python functions about a hundred rows at a
time, so a task's memory follows from the length of a text, not from the size of its partition.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabvec.operators.models import spread

# Elements whose whole content is not visible text.
HIDDEN_TAGS = {"script", "style"}
# Elements that start a new paragraph (block-level) in the extracted text.
BLOCK_TAGS = {
    "address", "article", "aside", "blockquote", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
    "header", "hr", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "body", "html", "head", "title",
}
# Recursive splitter separators: paragraph, line, word, character.
SEPARATORS = ("\n\n", "\n", " ", "")


class _PageText(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.hidden = 0
        self.in_title = False
        self.title_parts: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag in HIDDEN_TAGS:
            self.hidden += 1
        elif tag == "title" and self.title_parts is None:
            self.in_title = True
            self.title_parts = []
        if tag == "br":
            self.parts.append("\n")
        elif tag in BLOCK_TAGS:
            self.parts.append("\n\n")

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self.parts.append("\n")
        elif tag in BLOCK_TAGS:
            self.parts.append("\n\n")

    def handle_endtag(self, tag):
        if tag in HIDDEN_TAGS:
            self.hidden = max(0, self.hidden - 1)
        elif tag == "title":
            self.in_title = False
        if tag in BLOCK_TAGS:
            self.parts.append("\n\n")

    def handle_data(self, data):
        if self.hidden:
            return
        if self.in_title:
            self.title_parts.append(data)
        else:
            self.parts.append(data)


def _tidy(text: str) -> str:
    """Blanks collapsed within lines, lines trimmed, at most one empty line between paragraphs."""
    lines = [" ".join(line.split()) for line in text.split("\n")]
    return re.sub(r"\n{3,}", "\n\n", "\n".join(lines)).strip()


def html_to_text(html: str | None) -> tuple[str | None, str | None]:
    """(title, visible text) of one HTML document; (None, None) for None. Text without tags is only trimmed."""
    if html is None:
        return None, None
    parser = _PageText()
    parser.feed(html)
    parser.close()
    title = None if parser.title_parts is None else " ".join("".join(parser.title_parts).split())
    text = "".join(parser.parts)
    return title, text.strip() if parser.get_starttag_text() is None else _tidy(text)


def _pieces(text: str, sep: str) -> list[str]:
    if sep == "":
        return list(text)
    parts = text.split(sep)
    return parts[:1] + [sep + p for p in parts[1:]]


def _split(text: str, separators: Sequence[str], size: int, overlap: int, out: list[str]) -> None:
    for i, sep in enumerate(separators):
        if sep == "" or sep in text:
            break
    rest = separators[i + 1:]
    buf: list[str] = []
    total = 0
    for piece in _pieces(text, sep):
        if len(piece) > size:
            out.append("".join(buf))
            buf, total = [], 0
            _split(piece, rest, size, overlap, out)
            continue
        if total + len(piece) > size:
            out.append("".join(buf))
            # carry over whole trailing pieces worth at most ``overlap`` that leave room for this one
            while buf and (total > overlap or total + len(piece) > size):
                total -= len(buf.pop(0))
        buf.append(piece)
        total += len(piece)
    out.append("".join(buf))


def split_text(text: str | None, chunk_size: int = 500, overlap: int = 0,
               separators: Sequence[str] = SEPARATORS) -> list[str]:
    """Chunks of at most ``chunk_size`` code points: cut on the first separator that occurs
    (each later piece starts with it), merge pieces greedily while they fit, and split an
    oversized piece again with the later separators. When a chunk is emitted, its trailing
    whole pieces totalling at most ``overlap`` start the next chunk. Chunks are trimmed; empty
    ones dropped."""
    if text is None:
        return []
    out: list[str] = []
    _split(text, tuple(separators), chunk_size, overlap, out)
    return [c.strip() for c in out if c.strip()]


_DOC_TYPE = T.StructType([T.StructField("title", T.StringType()), T.StructField("text", T.StringType())])


_page_text_udf = F.udf(html_to_text, _DOC_TYPE, useArrow=False)


def page_text(html: Column | str) -> Column:
    """Struct (title, text) extracted from an HTML column."""
    return _page_text_udf(F.col(html) if isinstance(html, str) else html)


def chunk_column(text: Column | str, chunk_size: int = 500, overlap: int = 0) -> Column:
    """Array of chunks of a text column (see :func:`split_text`)."""

    def _chunks(value: str | None) -> list[str]:
        return split_text(value, chunk_size, overlap)

    # A deterministic function would run twice: Spark also filters by it before it explodes the chunks.
    chunks = F.udf(_chunks, T.ArrayType(T.StringType()), useArrow=False).asNondeterministic()
    return chunks(F.col(text) if isinstance(text, str) else text)


def pages_to_documents(pages: DataFrame, html_col: str = "html", keys: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """(keys..., title, text) per page."""
    parsed = spread(pages).select(*keys, page_text(html_col).alias("_doc"))
    return parsed.select(*keys, F.col("_doc.title").alias("title"), F.col("_doc.text").alias("text"))


def chunk_documents(docs: DataFrame, text_col: str, keys: Sequence[str], chunk_size: int = 500,
                    overlap: int = 0) -> DataFrame:
    """One row per chunk: (keys..., chunk_no int, text); rows without text give no chunks."""
    chunked = spread(docs).select(*keys, chunk_column(text_col, chunk_size, overlap).alias("_chunks"))
    exploded = chunked.select(*keys, F.posexplode("_chunks").alias("chunk_no", "text"))
    return exploded.select(*keys, F.col("chunk_no").cast("int").alias("chunk_no"), "text")
