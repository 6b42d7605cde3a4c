"""Removing passages of 100 bytes or more that occur earlier in the corpus.

A byte is removed if it lies in a 100-byte string that also starts earlier: in a document
with a smaller id, or further ahead in the same document. Strings are judged on the
input. Matches never cross documents.

A suffix array of the whole corpus would have to hold every byte in one order. It is only
needed where texts repeat in part, so the work is divided by content:

1. Each 100-byte window belongs to the smallest hash among its 32-byte substrings.
   Consecutive windows with the same smallest substring are one run. Equal windows have
   equal substrings, so their runs meet under the same key.
2. Runs that occur again as a whole are decided at once: all but the first are removed.
   Copies within one batch are decided before the shuffle, which keeps the key of a very
   common passage small.
3. Runs that share their key but differ (where a repeated passage begins or ends) are cut
   from their texts and sorted in shards: a suffix array by induced sorting, in which equal
   windows are neighbours.
4. A key whose differing runs exceed a shard is divided further: each of its windows gets a
   key of its own. Of equal windows in a batch only the first travels on.

Rows of one key are compared as a sorted stream, so a task never holds a whole key in memory
unless its texts fit in a shard.

Defined results: null texts count as empty; texts under 100 bytes are kept; a null id ranks
behind every other; different texts with one id, or without an id, are documents of their own;
rows that repeat both id and text are one document; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.numbering import numbered
from farelake.llm.storage import stored
from farelake.llm.suffix_array import repeats_predecessor, suffix_array
from farelake.llm.tokens import prefix_hash, span_hash, text_slices
from farelake.sources.tables import table_path

LENGTH = 100
SEED = 32
SPAN = LENGTH - SEED + 1
SHARD_BYTES = 1 << 20
LAST_ID = 2**63 - 1
_PLACE_BITS = np.uint64(28)

RUNS = "key long, content long, doc_id long, start long, stop long"


def _window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``key, content, text, start, stop`` of the runs of windows in a slice of texts.

    Runs are cut where the leftmost place of the smallest substring changes.
    """
    nothing = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return (nothing,) * 5
    prefix = prefix_hash(data)
    places = np.arange(len(data) - SEED + 1)
    seeds = span_hash(prefix, places, places + SEED)
    # Hash and place in one number: the minimum is the leftmost smallest substring.
    lowest = (seeds >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    width = 1
    while 2 * width <= SPAN:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < SPAN:
        lowest = np.minimum(lowest[: len(lowest) - (SPAN - width)], lowest[SPAN - width :])
    owner = (lowest & np.uint64((1 << 28) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(owner)]
    inside = np.arange(len(owner)) + LENGTH <= offsets[text + 1]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first & inside)
    if len(starts) == 0:
        return (nothing,) * 5
    # A run ends with its last window, before the next run or the end of its text.
    bounds = np.append(np.flatnonzero(first), len(owner))
    stops = bounds[np.searchsorted(bounds, starts, side="right")] + LENGTH - 1
    stops = np.minimum(stops, offsets[text[starts] + 1])
    own = text[starts]
    return seeds[owner[starts]].astype(np.int64), span_hash(prefix, starts, stops).astype(np.int64), own, starts - offsets[own], stops - offsets[own]


def _first_and_later(key, content, doc, start, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of key and content, and which of them have an earlier equal run.

    With ``across`` a run only counts as repeated if the earlier one is in another text.
    """
    order = np.lexsort((start, doc, content, key))
    key, content, doc, start = key[order], content[order], doc[order], start[order]
    new = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))[: len(order)]
    leader = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, (doc != doc[leader]) | ((start != start[leader]) & (not across))


def _runs(across: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, scopes = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        for first, data, offsets in text_slices(batch.column(1)):
            key, content, text, start, stop = _window_runs(data, offsets)
            doc, key = ids[first + text], key ^ scopes[first + text]
            order, later = _first_and_later(key, content, doc, start, across)
            # Later copies are settled: they travel on under their own text's number, with content 0.
            key, content = np.where(later, doc[order], key[order]), np.where(later, 0, content[order] | 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (key, content, doc[order], start[order], stop[order])],
                names=["key", "content", "doc_id", "start", "stop"],
            )


class _Stream:
    """Compares sorted runs batch by batch and remembers only the rows that later ones need."""

    def __init__(self, across: bool) -> None:
        self.across = across
        # The first run of the latest content, and the last kept run if that is another one.
        self.held = [np.zeros(0, np.int64)] * 5
        # Whether the last kept run has a kept run of the same key before it.
        self.linked = False

    def next(self, columns: list[np.ndarray], last: bool = False) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """``(later, differing)``: runs with an earlier equal one, and first runs that share their key.

        Columns are ``key, content, doc, start, stop``, sorted by the first four.
        """
        before = len(self.held[0])
        key, content, doc, start, stop = columns = [np.concatenate(pair) for pair in zip(self.held, columns)]
        if len(key) == 0:
            return columns, columns
        new = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]))
        leader = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        later = (doc != doc[leader]) | ((start != start[leader]) & (not self.across))
        kept = np.flatnonzero(~later)
        # Of repeated rows one is enough.
        same = (key[kept[1:]] == key[kept[:-1]]) & (content[kept[1:]] == content[kept[:-1]]) & (doc[kept[1:]] == doc[kept[:-1]]) & (start[kept[1:]] == start[kept[:-1]])
        kept = kept[np.append(True, ~same)]
        alike = key[kept[1:]] == key[kept[:-1]]
        linked = np.append(self.linked, alike)
        differing = linked | np.append(alike, False)
        # The last kept run waits for its successor; a held run before it was given out already.
        differing[: max(0, before - 1)] = False
        if not last:
            differing[-1] = False
        rest = np.unique([leader[-1], kept[-1]])
        self.held, self.linked = [c[rest] for c in columns], bool(linked[-1])
        return [c[later] for c in columns], [c[kept[differing]] for c in columns]


def _compared(across: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle equal runs; input sorted by key, content, document and start.

    Key is null in settled rows of the result. A row without a document names a key whose
    differing runs exceed a shard.
    """
    stream = _Stream(across)
    current, size = 0, 0

    def rows(key: np.ndarray | None, *columns: np.ndarray) -> pa.RecordBatch:
        keys = pa.nulls(len(columns[0]), pa.int64()) if key is None else pa.array(key)
        return pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], names=["key", "doc_id", "start", "stop"])

    def settle(columns: list[np.ndarray], last: bool = False) -> Iterator[pa.RecordBatch]:
        nonlocal current, size
        done = columns[1] == 0
        later, (key, _, doc, start, stop) = stream.next([c[~done] for c in columns], last)
        yield rows(None, *[np.concatenate([c[done], own]) for c, own in zip(columns[2:], later[2:])])
        yield rows(key, doc, start, stop)
        if len(key):
            firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sizes = np.add.reduceat(stop - start, firsts)
            sizes[0] += size if key[0] == current else 0
            large = key[firsts][sizes > SHARD_BYTES]
            current, size = key[-1], sizes[-1]
            nothing = pa.nulls(len(large), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(large), nothing, nothing, nothing], names=["key", "doc_id", "start", "stop"])

    for batch in batches:
        yield from settle([c.to_numpy() for c in batch.columns])
    yield from settle([np.zeros(0, np.int64)] * 5, last=True)


def _cut_out(across: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every run. Runs of large keys become windows without a piece."""
    for batch in batches:
        key, start, stop, doc = [batch.column(i).to_numpy() for i in range(4)]
        texts, large = batch.column(4), batch.column(5).to_numpy(zero_copy_only=False)
        pieces, last, raw = [], None, b""
        for row, (own, first, end) in enumerate(zip(doc.tolist(), start.tolist(), stop.tolist())):
            if own != last:
                last, raw = own, (texts[row].as_py() or "").encode()
            pieces.append(raw[first:end])
        whole, divided = np.flatnonzero(~large), np.flatnonzero(large)
        yield _pieces(key[whole], doc[whole], start[whole], stop[whole], pa.array([pieces[i] for i in whole], pa.binary()))
        if len(divided):
            yield from _windows(key[divided], doc[divided], start[divided], [pieces[i] for i in divided], across)


def _pieces(key, doc, start, stop, piece: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*map(pa.array, (key, doc, start, stop)), piece], names=["key", "doc_id", "start", "stop", "piece"])


def _windows(key, doc, start, pieces: list[bytes], across: bool) -> Iterator[pa.RecordBatch]:
    """Every window under a key of its own. Later copies are settled, which an empty piece marks."""
    lengths = np.array([len(piece) for piece in pieces])
    counts = lengths - LENGTH + 1
    own = np.repeat(np.arange(len(pieces)), counts)
    within = np.arange(len(own)) - (np.cumsum(counts) - counts)[own]
    at = (np.cumsum(lengths) - lengths)[own] + within
    content = span_hash(prefix_hash(np.frombuffer(b"".join(pieces), np.uint8)), at, at + LENGTH).astype(np.int64)
    key, doc, start = key[own] ^ content, doc[own], start[own] + within
    order, later = _first_and_later(key, np.zeros_like(key), doc, start, across)
    first, done = order[~later], order[later]
    yield _pieces(key[first], doc[first], start[first], start[first] + LENGTH, pa.nulls(len(first), pa.binary()))
    settled = _spans(doc[done], start[done])
    # They travel under their own text's number, so that no task gets them all.
    yield _pieces(settled[0], *settled, pa.array([b""] * len(settled[0]), pa.binary()))


def _spans(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, stop``: neighbouring windows of one text become one span."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[: len(doc)]
    last = np.append(new[1:], True)[: len(doc)]
    return doc[new], start[new], start[last] + LENGTH


def _span_rows(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(stop)], names=["doc_id", "start", "stop"])


def _shards(across: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the windows of whole keys, shard by shard; input sorted by key, document and start."""
    stream = _Stream(across)
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(4)), -1).to_numpy()
        key, doc, start, stop = [c.to_numpy() for c in batch.columns[:4]]
        settled, single = length == 0, length < 0
        yield _span_rows(doc[settled], start[settled], stop[settled])
        if single.any():
            later, _ = stream.next([c[single] for c in (key, np.ones_like(key), doc, start, stop)])
            yield _span_rows(*_spans(later[2], later[3]))
        whole = batch.filter(pa.array(length > 0))
        for row in zip(*[whole.column(i).to_pylist() for i in (0, 1, 2, 4)]):
            if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                yield _repeated_windows(rows, across)
                rows, size = [], 0
            rows.append(row)
            size += len(row[3])
    if rows:
        yield _repeated_windows(rows, across)


def _repeated_windows(rows: list[tuple], across: bool) -> pa.RecordBatch:
    text = np.frombuffer(b"".join(row[3] for row in rows), np.uint8)
    lengths = np.array([len(row[3]) for row in rows])
    begins = np.cumsum(lengths) - lengths
    own = np.repeat(np.arange(len(rows)), lengths)
    doc, start = np.array([row[1] for row in rows]), np.array([row[2] for row in rows])
    order = suffix_array(text, depth=LENGTH)
    order = order[order + LENGTH <= (begins + lengths)[own[order]]]
    group = np.cumsum(~repeats_predecessor(text, order, LENGTH))
    window_doc, window_start = doc[own[order]], start[own[order]] + order - begins[own[order]]
    by_group, later = _first_and_later(group, np.zeros_like(group), window_doc, window_start, across)
    found = by_group[later]
    return _span_rows(*_spans(window_doc[found], window_start[found]))


def differing_pieces(compared: DataFrame, rows: DataFrame, across: bool) -> DataFrame:
    """``key, doc_id, start, stop, piece`` of the runs that share their key but differ."""
    # At most one key for each shard's worth of text.
    large = compared.filter("doc_id IS NULL").select("key", F.lit(True).alias("large")).distinct()
    return (
        compared.filter("key IS NOT NULL AND doc_id IS NOT NULL").join(F.broadcast(large), "key", "left").join(rows, "doc_id")
        .select("key", "start", "stop", "doc_id", "text", F.coalesce("large", F.lit(False)).alias("large"))
        .mapInArrow(partial(_cut_out, across), "key long, doc_id long, start long, stop long, piece binary")
    )


def compared_runs(docs: DataFrame, id_col: str, text_col: str, scope_col: str | None, across: bool) -> DataFrame:
    """``key, doc_id, start, stop``: settled runs without a key, differing runs with theirs, and large keys alone."""
    scope = F.xxhash64(scope_col) if scope_col else F.lit(0).cast("long")
    scoped = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)), text_col, scope)
    runs = scoped.mapInArrow(partial(_runs, across), RUNS).repartition("key").sortWithinPartitions("key", "content", "doc_id", "start")
    return stored(runs.mapInArrow(partial(_compared, across), "key long, doc_id long, start long, stop long"), "passage-runs")


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope_col: str | None = None, across: bool = False
) -> DataFrame:
    """``doc_id, start, stop``: byte spans to remove; they may touch and overlap.

    With ``scope_col`` only texts with the same value there are compared, and with
    ``across`` only different texts.
    """
    compared = compared_runs(docs, id_col, text_col, scope_col, across)
    pieces = differing_pieces(compared, _texts(docs, id_col, text_col), across)
    in_part = (
        pieces.repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(partial(_shards, across), "doc_id long, start long, stop long")
    )
    return compared.filter("key IS NULL").select("doc_id", "start", "stop").unionByName(in_part)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col(text_col).alias("text"))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            raw = (text.as_py() or "").encode()
            kept, at, removed, count = [], 0, 0, 0
            stop = -1
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if span[0] > stop:
                    count += 1
                    kept.append(raw[at : span[0]])
                    removed += span[1] - span[0]
                elif span[1] > stop:
                    removed += span[1] - stop
                stop = at = max(stop, span[1])
            kept.append(raw[at:])
            clean = b"".join(kept)
            out.append((len(raw), removed, count, hashlib.sha256(clean).hexdigest(), clean))
        columns = list(zip(*out)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its remaining bytes ``kept`` and how much was removed."""
    rows = numbered(docs, id_col, text_col).select(
        "number", F.col("row")[id_col].cast("long").alias("doc_id"), F.col("row")[text_col].alias("text")
    )
    spans = repeated_spans(rows, "number").groupBy(F.col("doc_id").alias("number")).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    return rows.join(spans, "number", "left").select("doc_id", "text", "spans").mapInArrow(
        _cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    return without_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents"))).drop("kept")
