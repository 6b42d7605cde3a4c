"""Judging web addresses by rules and by the words in their host and path.

Rules name a host and the beginning of a path; the longest that fits decides. All other
addresses are judged by their words. Names such as ``freecasinobets`` are first split into
words by the Viterbi algorithm: of all ways to split a name, the one with the highest
product of word probabilities, which come from counts over all page titles and host names. A multinomial naive Bayes model then scores the words.

No address comes with a label. Hosts that contain one of the ``UNWANTED_WORDS`` are the
examples to block and all others the examples to allow; the model carries the verdict
over to addresses that only share other words with them.

Defined results: a null address or one without ``://`` has an empty host and path and is allowed;
repeated rows are reported each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import ChainMap
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.storage import stored
from farelake.sources.tables import table_path

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Words that mark a host as unwanted.
UNWANTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "gambling", "loans", "malware", "phishing", "pills",
    "poker", "porn", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)
# Sizes of the two tables that every task holds: the most frequent words of each. All other
# words are joined to the addresses that contain them.
DICTIONARY_WORDS = 50_000
MODEL_WORDS = 100_000
LONGEST_WORD = 24
HOSTS_OF_WORD = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is the address's host or a parent domain and whose path begins its path."""
    tests = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        tests.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*tests) if tests else F.lit(None).cast("string")


def word_costs(titles: DataFrame, hosts: DataFrame) -> tuple[dict[str, float], float, DataFrame | None]:
    """Negative log probabilities of the most frequent words, the highest of all words, and a table of the other words.

    Words are those of all titles, those that stand alone in the names of several hosts
    (``www``, ``blog``) and the unwanted words. The table has ``word, cost``; it is None if
    no words are left for it.
    """
    parts = (
        hosts.distinct().select(F.explode(F.regexp_extract_all("host", F.lit("[a-z]+"), F.lit(0))).alias("word"))
        .groupBy("word").count().filter(F.col("count") >= HOSTS_OF_WORD)
    )
    words = titles.select(F.explode(F.regexp_extract_all(F.lower("title"), F.lit("[a-z]+"), F.lit(0))).alias("word"))
    counts = stored(words.groupBy("word").count().unionByName(parts).groupBy("word").agg(F.sum("count").alias("count")), "dictionary")
    total = counts.agg(F.sum("count")).first()[0] or 0
    unwanted = F.col("word").isin(*UNWANTED_WORDS)
    usual = counts.filter((F.length("word") <= LONGEST_WORD) & ~unwanted)
    top = usual.orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    known = {row["word"]: row["count"] for row in [*top, *counts.filter(unwanted).collect()]}
    typical = max(1, total // 1000)
    known |= {word: max(known.get(word, 0), typical) for word in UNWANTED_WORDS}
    size = total + typical * len(UNWANTED_WORDS)
    others, lowest = None, min(known.values())
    if len(top) == DICTIONARY_WORDS:
        rest = usual.filter(_after(F.col("count"), top[-1]["count"], top[-1]["word"]))
        fewest = rest.agg(F.min("count")).first()[0]
        if fewest is not None:
            others, lowest = rest.select("word", (-F.log(F.col("count") / size)).alias("cost")), min(lowest, fewest)
    return {word: -math.log(count / size) for word, count in known.items()}, -math.log(lowest / size), others


def _after(count: Column, last_count: int, last_word: str) -> Column:
    """Whether a word comes after the given one in order of falling count and then of the alphabet."""
    return (count < last_count) | ((count == last_count) & (F.col("word") > last_word))


def words_inside(addresses: DataFrame, others: DataFrame) -> DataFrame:
    """``host, path, inside``: the words of ``others``, with their costs, that occur in an address."""
    names = F.array_distinct(F.regexp_extract_all(F.concat_ws(" ", "host", F.lower("path")), F.lit("[a-z]+"), F.lit(0)))
    named = addresses.distinct().select("host", "path", F.explode(names).alias("name"))
    pieces = F.flatten(F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda at: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - at + 1)), lambda n: F.substring(F.col("name"), at, n)
        ),
    ))
    inside = (
        named.select("name").distinct().select("name", F.explode(F.array_distinct(pieces)).alias("word")).join(others, "word")
        .groupBy("name").agg(F.collect_list(F.struct("word", "cost")).alias("inside"))
    )
    return named.join(inside, "name").groupBy("host", "path").agg(F.flatten(F.collect_list("inside")).alias("inside"))


def split_name(name: str, costs: Mapping[str, float], highest: float | None = None) -> list[str]:
    """The most probable split of a name into words; unknown letters stay together at a high price.

    ``highest`` is the highest cost of any word, by default that in ``costs``.
    """
    unknown = (max(costs.values(), default=0.0) if highest is None else highest) + 5.0
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            length = end - start
            # An unknown word costs more the longer it is, but less than as many single letters.
            cost = costs.get(name[start:end], unknown + 2.5 * length)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _segmenting(costs, highest: float) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = lru_cache(maxsize=100_000)(lambda name: split_name(name, costs.value, highest))
        for batch in batches:
            hosts, paths = [], []
            for host, path, inside in zip(*[c.to_pylist() for c in batch.columns[1:]]):
                split = usual
                if inside:
                    own = ChainMap({w["word"]: w["cost"] for w in inside}, costs.value)
                    split = partial(split_name, costs=own, highest=highest)
                hosts.append([w for part in re.findall("[a-z]+", host) for w in split(part)])
                paths.append([w for part in re.findall("[a-z]+", path.lower()) for w in split(part)])
            words = [pa.array(w, pa.list_(pa.string())) for w in (hosts, paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *words], names=["page_id", "host", "path", "host_words", "path_words"])

    return run


def judged_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score, words`` of every page's address."""
    spark = pages.sparkSession
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<title[^>]*>([^<]*)", 1)
    host, path = host_and_path(F.col("url"))
    costs, highest, others = word_costs(pages.select(title.alias("title")), pages.select(host.alias("host")))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    if others is None:
        addresses = addresses.withColumn("inside", F.lit(None).cast("array<struct<word:string,cost:double>>"))
    else:
        addresses = addresses.join(words_inside(addresses.select("host", "path"), others), ["host", "path"], "left")
    split = stored(
        addresses.select("page_id", "host", "path", "inside").mapInArrow(
            _segmenting(spark.sparkContext.broadcast(costs), highest),
            f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, "
            "host_words array<string>, path_words array<string>",
        ),
        "url-words",
    )
    words = F.concat("host_words", "path_words")
    unwanted = F.arrays_overlap("host_words", F.array(*map(F.lit, UNWANTED_WORDS)))
    counts = stored(
        split.select(F.coalesce(unwanted, F.lit(False)).alias("unwanted"), F.explode(words).alias("word"))
        .groupBy("word").agg(F.count_if("unwanted").alias("blocked"), F.count_if(~F.col("unwanted")).alias("allowed")),
        "url-counts",
    )
    totals = counts.agg(F.sum("blocked"), F.sum("allowed"), F.count(F.lit(1))).first()
    blocked, allowed, distinct = (t or 0 for t in totals)
    uses = F.col("blocked") + F.col("allowed")
    top = counts.orderBy(F.desc(uses), "word").limit(MODEL_WORDS).collect()
    odds = spark.sparkContext.broadcast({
        row["word"]: math.log((row["blocked"] + 1) / (blocked + distinct + 1)) - math.log((row["allowed"] + 1) / (allowed + distinct + 1))
        for row in top
    })

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [h + p for h, p in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())]
            scores = [sum(odds.value.get(word, 0.0) for word in own) for own in lists]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(scores, pa.float64()), pa.array([" ".join(own) for own in lists], pa.string())],
                names=["page_id", "host", "path", "score", "words"],
            )

    found = split.mapInArrow(scored, split.select("page_id", "host", "path").schema.add("score", "double").add("words", "string"))
    if distinct > len(top):
        # The same words make the same score, so the other words are added up once for each address.
        weight = F.log((F.col("blocked") + 1) / (blocked + distinct + 1)) - F.log((F.col("allowed") + 1) / (allowed + distinct + 1))
        others = counts.filter(_after(uses, top[-1]["blocked"] + top[-1]["allowed"], top[-1]["word"])).select("word", weight.alias("weight"))
        rest = (
            split.select("host", "path", words.alias("word")).distinct().withColumn("word", F.explode("word"))
            .join(others, "word").groupBy("host", "path").agg(F.sum("weight").alias("rest"))
        )
        found = found.join(rest, ["host", "path"], "left").withColumn("score", F.col("score") + F.coalesce("rest", F.lit(0.0)))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()]) if rules else F.lit(None)
    return found.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score", "words",
    )


def judged_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judged_urls(spark.read.parquet(table_path(tables_dir, "pages")))
