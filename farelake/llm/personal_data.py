"""Personal data in documents: fixed formats first, then identifiers found by their context.

Mail addresses, IP addresses, card and phone numbers in their usual formats are found by
patterns. They are the seeds of a bootstrap: the two words before an identifier are a
lexical pattern. Patterns and identifiers form a graph, in which scores are passed back
and forth: a pattern is as good as the share of its identifiers that are known, and an
identifier as good as its best pattern. Patterns that stay above ``MIN_SCORE`` with at least
``MIN_INSTANCES`` identifiers mark further identifiers that no format covers.

Everything is plain Spark SQL. Texts are read once; what follows works on the numbers and
addresses found.

Defined results: null and empty texts hold nothing; offsets count code points; repeated rows are
reported each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.storage import stored
from farelake.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
# Same matches as the plain formats, written so that long runs of word characters or
# digits are read once: a match can't begin inside a run unless the last one ended there.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Anything that could be an identifier: a word with an at sign or three digits in a row, or
# neighbouring words of digits, which are one number written with blanks. Matches begin where a
# word does, so that every word is read once, however long it is.
WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*?(?:@|[0-9]{3})[^\x20\x09-\x0D]*+"
_DIGIT_WORD = (
    r"(?![0-9]++\.[0-9]++\.[0-9]++\.[0-9])\(?[0-9](?:[().+/-]*+[0-9])*+\)?"
    r"(?=[.,;:!?]*+(?:[\x20\x09-\x0D]|\z))"
)
CANDIDATE = rf"(?<![^\x20\x09-\x0D])\+?{_DIGIT_WORD}(?:\x20++{_DIGIT_WORD})*+|{WORD}"
# The two words before the one in which an identifier begins.
LAST_WORDS = r"^[^\x20\x09-\x0D]*+(?:[\x20\x09-\x0D]++[^\x20\x09-\x0D]++){0,2}"
CONTEXT = r"^([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+[^\x20\x09-\x0D]*\z"
ROUNDS = 3
MIN_SCORE = 0.7
MIN_INSTANCES = 5

_SPANS = "array<struct<start:bigint,kind:int,stop:bigint,value:string,before:string>>"


def last_words(text: Column) -> Column:
    """The end of a text from the second last whole word on, with the word that may be unfinished."""
    return F.reverse(F.regexp_extract(F.reverse(text), LAST_WORDS, 0))


def located(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their offsets and the words before them, from the matches and what lies between."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("before"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("read"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["before"])
        stop = start + F.char_length(pair["value"])
        before = last_words(F.concat(state["read"], pair["before"]))
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"),
            pair["value"].alias("value"), before.alias("before"),
        )
        read = last_words(F.concat(before, pair["value"]))
        return F.struct(stop.alias("at"), read.alias("read"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pairs, empty, step, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number's check digit is right: every second digit from the right counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    counted = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(counted, F.lit(0), lambda total, d: total + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the fixed formats, in order of start and kind."""
    nothing = F.array().cast(_SPANS)
    emails = F.when(F.contains(text, F.lit("@")), located(text, EMAIL, 0)).otherwise(nothing)
    has_ip = text.rlike(r"[0-9]\.[0-9]")
    ips = F.filter(
        F.when(has_ip, located(text, IP, 1)).otherwise(nothing),
        lambda s: F.forall(F.split(s["value"], r"\."), lambda n: F.regexp_replace(n, "^0+(?=[0-9])", "").rlike(r"^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    )
    has_card = text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]")
    cards = F.filter(F.when(has_card, located(text, CARD, 2)).otherwise(nothing), lambda s: passes_luhn(s["value"]))
    phones = F.filter(
        F.when(text.rlike(r"\+[0-9]"), located(text, PHONE, 3)).otherwise(nothing),
        lambda s: F.char_length(_digits(s["value"])).between(9, 15),
    )
    return F.array_sort(F.concat(emails, ips, cards, phones))


def with_context(spans: Column) -> Column:
    """Spans with the two words before them instead of all text; other identifiers among these count as ``#``."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"), s["value"].alias("value"),
        F.lower(F.regexp_replace(F.regexp_extract(s["before"], CONTEXT, 1), WORD, "#")).alias("context"),
    ))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ","
    )


def count_of_kind(spans: Column, kind: int) -> Column:
    """How many spans are of the kind with this number."""
    # The function takes the span alone: Spark would pass a second argument the span's position.
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def trusted_patterns(candidates: DataFrame) -> DataFrame:
    """``context, kind, score`` of the patterns that stay reliable over all rounds.

    ``candidates`` has ``context, value`` and ``kind``, which is null for unknown values.
    """
    edges = stored(
        candidates.filter("context != ''").groupBy("context", "value").agg(F.max("kind").alias("kind")), "pattern-edges"
    )
    # Rare contexts can't qualify, and leaving them out keeps the graph small.
    support = edges.groupBy("context").agg(F.count(F.lit(1)).alias("instances")).filter(F.col("instances") >= MIN_INSTANCES)
    edges = stored(edges.join(support, "context"), "pattern-edges")
    known = edges.filter("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scores = known
    for _ in range(ROUNDS):
        patterns = stored(
            edges.drop("kind").join(scores, "value").groupBy("context", "kind")
            .agg((F.sum("score") / F.first("instances")).alias("score")), "pattern-scores",
        )
        reached = edges.drop("kind").join(patterns.filter(F.col("score") >= MIN_SCORE / 2), "context").groupBy("value", "kind").agg(F.max("score").alias("score"))
        scores = known.unionByName(reached).groupBy("value", "kind").agg(F.max("score").alias("score"))
    return patterns.filter(F.col("score") >= MIN_SCORE)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, spans`` for every row: spans of the fixed formats, and those with all others found."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.when(text.rlike("@|[0-9]{3}"), located(text, CANDIDATE, 0)).otherwise(F.array().cast(_SPANS))
    read = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
            with_context(base_spans(text)).alias("seeds"),
            with_context(F.filter(words, lambda s: s["value"].rlike("@|[0-9]{3}"))).alias("words"),
        ),
        "personal-data",
    )
    seeds = read.select(F.explode("seeds").alias("seed")).select("seed.context", "seed.value", "seed.kind")
    unknown = read.select("row", "seeds", F.explode("words").alias("word")).filter(
        ~F.exists("seeds", lambda s: (s["start"] < F.col("word.stop")) & (s["stop"] > F.col("word.start")))
    ).select("row", "word.start", F.regexp_replace("word.value", r"[.,;:!?]+$", "").alias("value"), "word.context")
    candidates = seeds.unionByName(unknown.select("context", "value", F.lit(None).cast("int").alias("kind")))
    # Of kinds with equal scores the first counts.
    best = F.max(F.struct("score", (-F.col("kind")).alias("kind")))["kind"]
    patterns = trusted_patterns(candidates).groupBy("context").agg((-best).alias("new_kind"))
    found = (
        unknown.join(patterns, "context")
        .groupBy("row").agg(F.collect_list(F.struct(
            "start", F.col("new_kind").alias("kind"), (F.col("start") + F.char_length("value")).alias("stop"), "value"
        )).alias("found"))
    )
    base = F.transform("seeds", lambda s: s.dropFields("context"))
    spans = F.when(F.col("found").isNull(), base).otherwise(F.array_sort(F.concat(base, "found")))
    return read.drop("words").join(found, "row", "left").select("doc_id", base.alias("base"), spans.alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    counts = [count_of_kind(F.col("base"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
