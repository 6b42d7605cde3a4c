"""Which filters remove which documents, for every order in which they can run.

Five filters are audited together. A document fails

- ``A`` with fewer than 50 words,
- ``B`` when fewer than 65 of 100 words are distinct,
- ``C`` when more than 5 of 100 characters are capital letters A-Z,
- ``D`` when it holds one of ``#$%&*|``,
- ``E`` when a document with a smaller id has the same text.

Repeated texts are found in two steps. A counting Bloom filter first clears the texts that
occur once: every text adds one to three counters, Spark adds up the counters that its tasks
found, and a text with a counter of one is unique for certain. Only the texts that may repeat
are shuffled, whole, to find the smallest id of each. The counters that reached two are kept as
bits. Their number follows the number of rows up to ``MAX_BLOCKS`` blocks of 4 KB (64 MB);
in larger tables the filter clears fewer texts, and the result stays the same.

The failed filters of a document are a five-bit mask. Counts per mask add up, so all 120 orders
follow from one small table of masks.

Defined results: a null text counts as empty, a null source as the empty string, and a null id as
larger than all others. Rows that share id and text don't make each other a repeat. A document
labelled several times is good or toxic if one of its labels says so. An empty table gives an
empty result. Columns other than ``doc_id``, ``text`` and ``source`` are ignored.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.sources.tables import read_table

FILTERS = "ABCDE"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = r"[#$%&*|]"

# A block holds 32,768 counters: what one bitmap of Spark's bitmap functions covers.
BLOCK_BITS = 15
COUNTERS_PER_ROW = 16
MAX_BLOCKS = 1 << 14
NO_ID = 2**63 - 1


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (null as the largest id), ``part``, ``text`` without nulls, and the text's hash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text.alias("text"),
        F.xxhash64(text).alias("hash"),
    )


def _block(blocks: int) -> Column:
    return F.pmod(F.col("hash"), F.lit(blocks)).cast("int")


def _counters() -> list[Column]:
    """A text's three counters in its block, from other bits of its hash than the block."""
    return [
        F.shiftrightunsigned("hash", 64 - BLOCK_BITS * (i + 1)).bitwiseAND((1 << BLOCK_BITS) - 1).cast("int")
        for i in range(3)
    ]


def block_count(rows: int) -> int:
    """The number of blocks for a table of so many rows, a power of two."""
    return min(MAX_BLOCKS, 1 << max(0, math.ceil(math.log2(max(rows, 1) * COUNTERS_PER_ROW)) - BLOCK_BITS))


def repeat_filter(texts: DataFrame, blocks: int) -> DataFrame:
    """``block, reached``: per block of counters a bitmap of those that counted two or more texts."""
    counted = (
        texts.select(_block(blocks).alias("block"), F.explode(F.array(*_counters())).alias("counter"))
        .groupBy("block", "counter").agg(F.count(F.lit(1)).alias("texts"))
    )
    return counted.filter("texts > 1").groupBy("block").agg(F.bitmap_construct_agg(F.col("counter")).alias("reached"))


def _reached(counter: Column) -> Column:
    """Whether the counter's bit is set in the bitmap ``reached``."""
    byte = F.conv(F.hex(F.substring(F.col("reached"), F.shiftright(counter, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, counter.bitwiseAND(7)) == 1


def with_possible_repeats(texts: DataFrame, seen: DataFrame, blocks: int) -> DataFrame:
    """Adds ``may_repeat``: false only for texts that occur once."""
    first, second, third = _counters()
    # At most MAX_BLOCKS bitmaps of 4 KB go to every executor.
    found = texts.withColumn("block", _block(blocks)).join(F.broadcast(seen), "block", "left")
    may_repeat = F.col("reached").isNotNull() & _reached(first) & _reached(second) & _reached(third)
    return found.withColumn("may_repeat", may_repeat).drop("block", "reached")


def _failed_by_text() -> Column:
    """The failed filters among A, B, C and D as a mask; A is the lowest bit."""
    text = F.col("text")
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("long") > MAX_CAPITAL_PERCENT * F.char_length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, mask``: the filters that each document fails."""
    blocks = block_count(docs.count())
    texts = _texts(docs)
    checked = with_possible_repeats(texts, repeat_filter(texts, blocks), blocks)
    first = (
        checked.filter("may_repeat").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", F.xxhash64("text").alias("hash"), F.lit(True).alias("is_first"))
    )
    repeats = F.col("may_repeat") & F.col("is_first").isNull()
    return (
        checked.select("doc_id", "part", "hash", "may_repeat", _failed_by_text().alias("mask"))
        .join(first, ["doc_id", "hash"], "left")
        .select("doc_id", "part", (F.col("mask") + repeats.cast("int") * 16).alias("mask"))
    )


def mask_counts(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, docs, good, toxic``: documents per mask, and those with either label."""
    known = (
        labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.bool_or(F.col("quality") == 1).alias("is_good"), F.bool_or(F.col("toxic") == 1).alias("is_toxic"))
    )
    return failed.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("is_good").alias("good"), F.count_if("is_toxic").alias("toxic")
    )


def _survivors(counts: DataFrame) -> DataFrame:
    """One row per part: a map from each set of filters to the counts of documents that pass them all."""
    passed = F.explode(F.filter(F.sequence(F.lit(0), F.lit(31)), lambda s: s.bitwiseAND(F.col("mask")) == 0))
    sums = counts.withColumn("filters", passed).groupBy("part", "filters").agg(
        *[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    )
    # At most 32 sets of filters to a part.
    entries = F.collect_list(F.struct("filters", F.struct("docs", "good", "toxic")))
    return sums.groupBy("part").agg(F.map_from_entries(entries).alias("left"))


def order_effects(counts: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, from the counts per mask."""
    orders = F.array(*[F.lit("".join(order)) for order in itertools.permutations(FILTERS)])
    steps = (
        _survivors(counts).select("part", "left", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    )

    def bits(letters: Column) -> Column:
        return sum((F.contains(letters, F.lit(f)).cast("int") * (1 << i) for i, f in enumerate(FILTERS)), F.lit(0))

    order, step = F.col("filter_order"), F.col("step")
    steps = steps.withColumns({
        "letter": F.substring(order, step, F.lit(1)),
        "before": bits(F.substring(order, F.lit(1), step - 1)),
    }).withColumn("own", bits(F.col("letter")))

    def left(filters: Column, count: str = "docs") -> Column:
        return F.coalesce(F.try_element_at("left", filters)[count], F.lit(0).cast("long"))

    before, own = F.col("before"), F.col("own")
    after, every = before.bitwiseOR(own), F.lit(31)
    removed = left(before) - left(after)
    effects = steps.select(
        "part", "filter_order", "step", "letter",
        left(after).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(own) - removed).alias("redundant"),
        (left(every - own) - left(every)).alias("unique_fails"),
        (left(before, "good") - left(after, "good")).alias("good_lost"),
        (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"),
    )
    # The 120 orders of one part and filter.
    orders_of_filter = Window.partitionBy("part", "letter")
    return effects.withColumn("shapley", F.sum("removed").over(orders_of_filter)).drop("letter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of each filter at each step of all orders, per part (the documents' source).

    ``removed`` counts what the step removes, ``redundant`` what its filter would remove but an
    earlier one did, ``unique_fails`` what only this filter removes, ``good_lost`` and
    ``toxic_lost`` the labelled documents removed, and ``shapley`` the filter's removals summed
    over all orders.
    """
    return order_effects(mask_counts(failed_filters(docs), labels))


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
