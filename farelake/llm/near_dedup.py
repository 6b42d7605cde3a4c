"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is 0.75 or more. Finding such pairs takes tables in which similar
documents share a key. Here two small collections of ``GROUPS`` half keys are
computed, each from ``ROWS`` minimum hashes, and every combination of a half key of
the first with one of the second is a table: 144 tables from 48 minimum hashes
instead of the 576 that separate keys would take. A pair at similarity 0.75 is
missed by all tables with a probability of about 1 in 10,000.

Links are confirmed on the full shingle sets. All pairs of a table's bucket would
be too many for large groups of near copies, so buckets are worked off in steps:

* identical sets are one representative from the start;
* every bucket compares its members with the one of smallest id, its leader, and
  linked documents become one component;
* what is left are buckets with members in several components. Their texts are compared
  whenever they share one of their rarest shingles, which no two similar texts avoid.

So no link between different components of a bucket remains unchecked, and texts that are
merely alike, such as heavily edited copies, are told apart without comparing them all.

Defined results: a text with fewer than five words has its whole word sequence as
its only shingle; null texts and texts without words have an empty set and are
linked with nothing; a null id is never a link target and forms its own component;
rows that repeat an id are one document, compared by the last of its texts in binary order;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.components import connected_components, neighbour_labels
from farelake.llm.numbering import numbered
from farelake.llm.storage import stored
from farelake.llm.tokens import mix, shingle_hashes, word_hashes
from farelake.sources.tables import table_path

SHINGLE_WORDS = 5
GROUPS = 12
ROWS = 2
HASHES = 2 * GROUPS * ROWS
# Size of the table of shingle counts, as a power of two.
COUNT_BITS = 20

_random = np.random.default_rng(20)
_FLIP = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)
_FACTOR = _random.integers(0, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, words, of_text in word_hashes(batch.column(1)):
            rows = len(of_text) - 1
            sizes = np.zeros(rows, np.int64)
            digests = np.zeros((rows, 2), np.uint64)
            minima = np.zeros((rows, HASHES), np.uint64)
            for r in range(rows):
                shingles = np.unique(shingle_hashes(words[of_text[r] : of_text[r + 1]], SHINGLE_WORDS))
                sizes[r] = len(shingles)
                if len(shingles):
                    digests[r] = shingles.sum(), mix(shingles).sum()
                    minima[r] = _minima(shingles)
            signature = (mix(minima) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(first, rows),
                    pa.array(sizes),
                    pa.array(digests[:, 0].astype(np.int64)),
                    pa.array(digests[:, 1].astype(np.int64)),
                    pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * HASHES, signature.ravel()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


def _minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each hash function; long texts are worked off in pieces that fit the cache."""
    parts = [
        ((shingles[i : i + 2048, None] ^ _FLIP) * _FACTOR).min(axis=0) for i in range(0, len(shingles), 2048)
    ]
    return np.min(parts, axis=0)


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size, a 128-bit digest of the set and 48 minimum hashes of every document."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_signatures, SIGNATURE_SCHEMA)


def _half_key(signature: str, group: Column, side: Column) -> Column:
    at = (side * GROUPS + group) * ROWS
    return F.xxhash64(*[F.element_at(signature, (at + r + 1).cast("int")) for r in range(ROWS)])


def bucket_members(reps: DataFrame) -> DataFrame:
    """``bucket, doc_id, n_shingles`` for every table key that two documents can share.

    Half keys that only one document holds are dropped before keys are combined.
    """
    halves = reps.select(
        "doc_id", "n_shingles",
        F.explode(F.sequence(F.lit(0), F.lit(2 * GROUPS - 1))).alias("half"), "signature",
    ).select(
        "doc_id", "n_shingles", "half",
        _half_key("signature", F.col("half") % GROUPS, F.floor(F.col("half") / GROUPS)).alias("key"),
    )
    shared = halves.groupBy("half", "key").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    held = (
        halves.join(shared, ["half", "key"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_list(F.struct("half", "key")).alias("keys"))
    )
    first = F.filter("keys", lambda k: k["half"] < GROUPS)
    second = F.filter("keys", lambda k: k["half"] >= GROUPS)
    pairs = held.select("doc_id", "n_shingles", F.explode(first).alias("a"), second.alias("second")).select(
        "doc_id", "n_shingles", "a", F.explode("second").alias("b")
    )
    return pairs.select(F.xxhash64("a.half", "a.key", "b.half", "b.key").alias("bucket"), "doc_id", "n_shingles")


def _similar_size(a: str, b: str) -> Column:
    """Sets of very different sizes can't be similar enough."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * 75


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets have a similarity of 0.75 or more."""
    last_id, last = None, np.zeros(0, np.uint64)
    for batch in batches:
        left_ids, right_ids = batch.column(0), batch.column(2)
        keep = np.zeros(batch.num_rows, bool)
        for first, words, of_text in word_hashes(batch.column(3)):
            for r in range(len(of_text) - 1):
                row = first + r
                if left_ids[row].as_py() != last_id:
                    last_id = left_ids[row].as_py()
                    hashed = [h for _, h, _ in word_hashes(batch.column(1).slice(row, 1))]
                    last = np.unique(shingle_hashes(hashed[0], SHINGLE_WORDS))
                right = np.unique(shingle_hashes(words[of_text[r] : of_text[r + 1]], SHINGLE_WORDS))
                common = len(np.intersect1d(last, right, assume_unique=True))
                keep[row] = 100 * common >= 75 * (len(last) + len(right) - common)
        mask = pa.array(keep)
        yield pa.RecordBatch.from_arrays([left_ids.filter(mask), right_ids.filter(mask)], names=["a", "b"])


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts are similar enough, compared on their full sets."""
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "text_a", "b", "text_b").mapInArrow(_confirmed, "a long, b long")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Each bucket's members against the one of smallest id."""
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct("doc_id", "n_shingles")).alias("leader"), F.max("doc_id").alias("highest")
    ).filter("leader.doc_id != highest").select("bucket", "leader")
    return (
        members.join(leaders, "bucket")
        .filter((F.col("doc_id") != F.col("leader.doc_id")) & _similar_size("n_shingles", "leader.n_shingles"))
        .select(F.col("leader.doc_id").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
    )


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for _, words, of_text in word_hashes(batch.column(1)):
            sets = [np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS)) for a, b in zip(of_text, of_text[1:])]
            counts += np.bincount(_count_bucket(np.concatenate(sets)), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "holders"])


def _count_bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _rare_shingles(open_texts: DataFrame) -> DataFrame:
    """``bucket, doc_id, component, n_shingles, place`` for the rarest quarter of each text's shingles.

    Sets with a similarity of 0.75 share at least 75 % of either one's shingles. So with all
    shingles in one common order, they share one among the first ``n - ceil(0.75 n) + 1``.
    Any order is right; rare shingles first leaves the fewest texts to compare. The
    order comes from counts in a table of fixed size.
    """
    rows = open_texts.select("doc_id", "text").mapInArrow(_shingle_counts, "bucket long, holders long")
    totals = rows.groupBy("bucket").agg(F.sum("holders").alias("holders")).toArrow()
    holders = np.zeros(1 << COUNT_BITS, np.int32)
    holders[totals["bucket"].to_numpy()] = np.minimum(totals["holders"].to_numpy(), 2**31 - 1)
    shared = open_texts.sparkSession.sparkContext.broadcast(holders)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, of_text in word_hashes(batch.column(1)):
                chosen, sizes = [], []
                for a, b in zip(of_text, of_text[1:]):
                    shingles = np.unique(shingle_hashes(words[a:b], SHINGLE_WORDS))
                    order = np.argsort(shared.value[_count_bucket(shingles)], kind="stable")
                    chosen.append(shingles[order[: len(shingles) - -(-75 * len(shingles) // 100) + 1]])
                    sizes.append(len(shingles))
                lengths = [len(c) for c in chosen]
                own = np.repeat(np.arange(len(chosen)), lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(chosen).astype(np.int64)),
                        batch.column(0).take(pa.array(own + first)),
                        batch.column(2).take(pa.array(own + first)),
                        pa.array(np.array(sizes, np.int64)[own]),
                        pa.array(np.concatenate([np.arange(n) for n in lengths])),
                    ],
                    names=["bucket", "doc_id", "component", "n_shingles", "place"],
                )

    return open_texts.select("doc_id", "text", "component").mapInArrow(
        first_shingles, "bucket long, doc_id long, component long, n_shingles long, place long"
    )


def _open_pairs(members: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs in different components that can still be similar enough.

    Only texts in buckets with several components are looked at. Two texts meet at a rare
    shingle if enough shingles follow it in both: all that a pair shares comes after the first
    one it shares. In the smaller set that one is within the first seventh, since similar sets
    share six sevenths of it or more. So texts on one template, each with more than a seventh of its own,
    never meet at the template's shingles. Texts of the largest component don't meet each other.
    """
    buckets = members.join(labels, "doc_id")
    mixed = buckets.groupBy("bucket").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    ).filter("lowest != highest")
    open_labels = buckets.join(mixed, "bucket", "left_semi").select("doc_id", "component").distinct()
    rare = stored(_rare_shingles(stored(texts.join(open_labels, "doc_id"), "near-open")), "near-rare")
    main = (
        rare.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("members"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("members", "component")).alias("largest"))
        .filter("parts > 1").select("bucket", F.col("largest.component").alias("main"))
    )
    rows = rare.join(main, "bucket").select(
        "bucket", "doc_id", "component", "n_shingles", "place",
        (F.col("n_shingles") - F.col("place")).alias("rest"), (F.col("component") == F.col("main")).alias("in_main"),
    )
    smaller = rows.filter("place * 7 <= n_shingles").select(
        "bucket", "in_main", F.col("doc_id").alias("a"), F.col("component").alias("component_a"),
        F.col("n_shingles").alias("size_a"), F.col("rest").alias("rest_a"),
    )
    # Rows of the largest component only meet others; the others meet all.
    meets = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = rows.select(
        "bucket", F.explode(meets).alias("in_main"), F.col("doc_id").alias("b"), F.col("component").alias("component_b"),
        F.col("n_shingles").alias("size_b"), F.col("rest").alias("rest_b"),
    )
    return smaller.join(larger, ["bucket", "in_main"]).filter(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))))
        & (F.least("rest_a", "rest_b") * 175 >= (F.col("size_a") + F.col("size_b")) * 75)
    ).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document."""
    signed = stored(signatures(docs, id_col, text_col), "near-signatures")
    same = ["n_shingles", "set_a", "set_b"]
    filled = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "signature")).alias("first")
    sets = stored(
        filled.groupBy(*same).agg(first).select(*same, F.col("first.doc_id").alias("rep"), "first.signature"), "near-sets"
    )
    reps = sets.select(F.col("rep").alias("doc_id"), "n_shingles", "signature")
    members = stored(bucket_members(reps), "near-buckets")
    texts = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .join(members.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.max("text").alias("text")),
        "near-texts",
    )
    links = stored(confirmed_links(_leader_pairs(members), texts), "near-links")
    # These labels need not be final; they only save comparisons.
    labels = connected_components(links, neighbour_labels(links, members), passes=1)
    others = stored(confirmed_links(_open_pairs(members, labels, texts), texts), "near-links")
    labels = connected_components(links.unionByName(others), labels)
    of_set = sets.join(labels, sets["rep"] == labels["doc_id"], "left").select(
        *same, F.coalesce("component", "rep").alias("component_id")
    )
    result = signed.select("doc_id", *same).join(of_set, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, one of each group of near copies.

    Different texts with one id, or without an id, are judged apart.
    """
    rows = numbered(docs, id_col, text_col)
    verdicts = near_duplicates(rows.select("number", F.col("row")[text_col].alias("text")), "number", "text")
    dropped = stored(verdicts.filter("NOT kept").select(F.col("doc_id").alias("number")), "near-dropped")
    return rows.join(dropped, "number", "left_anti").select("row.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
