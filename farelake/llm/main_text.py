"""The main text of web pages.

Markup tells most of it: what stands in menus, headers, footers, sidebars, forms, adverts,
notices or comments is never main text, and in pages that mark their article (``article`` or
``main``) nothing outside it is.

Pages without such a mark are told apart by what their host repeats. The text outside of marked
articles is one stream per page. Long strings that different pages of a host share are found with
suffix arrays over the host's streams (see :mod:`farelake.llm.repeated_passages`, which
divides them by content, so a host with a third of all pages is no single task). Blocks covered
by shared strings are boilerplate; the unique rest is the page's text. Inside a marked
article nothing is removed, since articles are copied from page to page as a whole.

Defined results: null and empty pages have an empty text; an address without a host belongs to
the empty host; unclosed and stray tags are tolerated; repeated rows are reported each; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.repeated_passages import repeated_spans
from farelake.llm.storage import stored
from farelake.sources.pages import TolerantParser
from farelake.sources.tables import table_path

MAIN = {"article", "main"}
NEVER_TEXT = {
    "head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button",
    "select", "textarea", "iframe", "svg", "object", "dialog", "menu",
}
# Words in class, id or role that mark an element as something other than the article.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu",
    "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social",
    "sponsored", "subscribe", "toolbar", "widget",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "script", "small", "span", "strike", "strong", "style", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
_ARTICLE, _OUTSIDE, _DROPPED = 2, 1, 0


class PageBlocks(TolerantParser):
    """Text blocks of one page, each with whether it is in a marked article, outside, or never main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self._parts: list[str] = []
        self._open: list[tuple[str, int]] = []
        self._kind = _OUTSIDE

    def _end_block(self) -> None:
        text = re.sub(r"\s+", " ", "".join(self._parts)).strip()
        if text:
            self.blocks.append((self._kind, text))
        self._parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        self._open.append((tag, self._kind))
        names = {
            word for name, value in attrs if name in ("class", "id", "role") and value
            for word in re.split("[^a-z]+", value.lower())
        }
        if tag in NEVER_TEXT or (names & BOILERPLATE_NAMES and tag not in ("html", "body", *MAIN)):
            self._kind = _DROPPED
        elif tag in MAIN and self._kind != _DROPPED:
            self._kind = _ARTICLE

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._kind = self._open[i][1]
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self._kind != _DROPPED:
            self._parts.append(data)
        elif data.strip() and self._open and self._open[-1][0] not in ("script", "style", "template", "noscript"):
            # Kept apart, so that menus of one page can reveal those of another.
            self.blocks.append((_DROPPED, re.sub(r"\s+", " ", data).strip()))

    def finish(self) -> list[tuple[int, str]]:
        self.close()
        self._end_block()
        return self.blocks


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        articles, outside, kinds = [], [], []
        for html in batch.column(3):
            parser = PageBlocks()
            parser.feed(html.as_py() or "")
            blocks = parser.finish()
            marked = [text for kind, text in blocks if kind == _ARTICLE]
            articles.append("\n".join(marked) if marked else None)
            others = [(kind, text) for kind, text in blocks if kind != _ARTICLE]
            outside.append("\n".join(text for _, text in others))
            kinds.append([kind == _OUTSIDE for kind, _ in others])
        columns = [pa.array(articles, pa.string()), pa.array(outside, pa.string()), pa.array(kinds, pa.list_(pa.bool_()))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], *columns], names=["row", "page_id", "url", "article", "outside", "usable"]
        )


def _unique_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks outside of articles of which shared strings cover less than four fifths."""
    for batch in batches:
        texts = []
        for outside, usable, spans in zip(*[c.to_pylist() for c in batch.columns[1:]]):
            kept, at = [], 0
            covered = sorted((s["start"], s["stop"]) for s in spans or ())
            for block, use in zip(outside.split("\n") if outside else (), usable):
                size = len(block.encode())
                shared, reached = 0, at
                for start, stop in covered:
                    start, stop = max(start, reached), min(stop, at + size)
                    if stop > start:
                        shared, reached = shared + stop - start, stop
                if use and 5 * shared < 4 * size:
                    kept.append(block)
                at += size + 1
            texts.append("\n".join(kept))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "unique"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page."""
    page_id = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html").mapInArrow(
            _parsed,
            f"row long, page_id {page_id}, url string, article string, outside string, usable array<boolean>",
        ),
        "page-blocks",
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:]*://([^/?#]*)", 1))
    streams = parsed.filter("outside != ''").select("row", "outside", host.alias("host"))
    # A string counts as shared on all pages that have it: once looking back, once ahead.
    shared = repeated_spans(streams, "row", "outside", "host", across=True).unionByName(
        repeated_spans(streams.withColumn("row", -F.col("row")), "row", "outside", "host", across=True)
        .withColumn("doc_id", -F.col("doc_id"))
    )
    unmarked = parsed.filter("article IS NULL").select("row", "page_id", "url", "outside", "usable")
    spans = shared.groupBy(F.col("doc_id").alias("row")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    unique = unmarked.select("row", "outside", "usable").join(spans, "row", "left").mapInArrow(
        _unique_blocks, "row long, text string"
    )
    # Only pages without a marked article take part in the joins.
    return parsed.filter("article IS NOT NULL").select("page_id", "url", F.col("article").alias("text")).unionByName(
        unmarked.select("row", "page_id", "url").join(unique, "row").select("page_id", "url", "text")
    )


def main_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page with its length."""
    found = main_texts(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
