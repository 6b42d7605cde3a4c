"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source whose target exceeds its
size repeats whole documents: all documents are taken ``floor(target / size)``
times, and the rest is a sample without replacement. For the sample, document i
with inclusion probability p(i) draws a uniform number u(i) and is ranked by

    (u / (1 - u)) / (p / (1 - p))

and the lowest ranks are taken until the words wanted are reached. One more
document is added when that brings the source closer to its target.

No source is ranked as a whole: ranks are first counted in levels, and only the
level in which the target is reached is sorted. Everything is plain Spark SQL.

Defined results: null and empty texts have size 0 and never count towards a
target; a null source is a source of its own, last in order; documents with the
same id are drawn together; an empty table gives an empty result; a source
without words has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.storage import stored
from farelake.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
LEVELS = 8192


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order (null last) take the weights in turn and share
    all words. A target stops at ``max_copies`` times its source's size and the
    rest is shared again. That is the same as one common level L with
    ``target = min(cap, L * weight)``. With sources sorted by ``cap / weight``, running
    sums give the level that results if the first k sources are at their caps; L is
    the largest of those that leave the other sources below theirs. Windows run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("source").asc_nulls_last())
    by_ratio = everything.orderBy("ratio", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    level = (F.col("total") - F.col("capped")) / F.col("open_weight")
    return (
        by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("cap", F.col("source_size") * float(max_copies))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("capped", F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open_weight", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        # The tolerance absorbs rounding when every source is at its cap.
        .withColumn("level", F.max(F.when(level <= F.col("ratio") * (1 + 1e-12), level)).over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _rank_value(doc_id: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1) in the same order."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    odds = (uniform / (1 - uniform)) / (chance / (1 - chance))
    return odds / (1 + odds)


def _chance(preference: Column) -> Column:
    return F.col("sampled") / F.col("source_size") * preference / F.col("mean_preference")


def sampling_plan(
    sizes: DataFrame,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = 1,
) -> DataFrame:
    """One row per source: its target, its certain copies and where its sample ends.

    ``sizes`` has ``doc_id, source, size, preference``. The table has as many rows
    as there are sources.
    """
    targets = source_targets(sizes, weights, max_copies)
    means = sizes.groupBy("source").agg(
        F.coalesce(F.try_divide(F.sum(F.col("size") * F.col("preference")), F.sum("size")), F.lit(1.0)).alias(
            "mean_preference"
        )
    )
    plan = (
        targets.join(means, targets["source"].eqNullSafe(means["source"])).drop(means["source"])
        .withColumn(
            "copies",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0),
        )
        .withColumn("sampled", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size")))
    )
    plan = stored(plan, "mix-targets")

    drawn = (
        sizes.filter("size > 0").withColumnRenamed("source", "doc_source")
        .join(plan, F.col("doc_source").eqNullSafe(F.col("source")))
        .select(
            "source", "doc_id", "size", "sampled",
            _rank_value(F.col("doc_id"), _chance(F.col("preference")), seed).alias("rank"),
        )
        .withColumn("level", F.floor(F.col("rank") * LEVELS).cast("int"))
    )
    running = Window.partitionBy("source").orderBy("level")
    edge = (
        drawn.groupBy("source", "level").agg(F.sum("size").alias("words"), F.first("sampled").alias("sampled"))
        .withColumn("below", F.sum("words").over(running) - F.col("words"))
        .filter("below <= sampled AND below + words > sampled")
        .select(F.col("source").alias("edge_source"), F.col("level").alias("edge_level"), "below")
    )
    edge = stored(edge, "mix-edges")
    in_edge = (
        drawn.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("level") == F.col("edge_level")))
        .withColumn(
            "words",
            F.col("below") + F.sum("size").over(
                Window.partitionBy("edge_source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("words <= sampled")
        .groupBy("edge_source").agg(
            F.max(F.struct("rank", "doc_id")).alias("last"), F.max("words").alias("taken_words")
        )
        .withColumnRenamed("edge_source", "last_source")
    )
    cut = (
        plan.join(edge, plan["source"].eqNullSafe(F.col("edge_source")), "left")
        .join(in_edge, plan["source"].eqNullSafe(F.col("last_source")), "left")
        .select(
            *plan.columns,
            # Without an edge every document of the source is in the sample.
            F.coalesce("edge_level", F.when(F.col("sampled") > 0, LEVELS + 1).otherwise(-1)).alias("edge_level"),
            F.col("last.rank").alias("last_rank"),
            F.col("last.doc_id").alias("last_id"),
            (F.col("sampled") - F.coalesce("taken_words", "below", F.lit(0))).alias("missing"),
        )
    )
    cut = stored(cut, "mix-cuts")

    # What a source still lacks is filled with further documents, one of each size. There are no more
    # sizes than the longest document has words.
    options = (
        sizes.filter("size > 0 AND doc_id IS NOT NULL").withColumnRenamed("source", "doc_source")
        .join(cut, F.col("doc_source").eqNullSafe(F.col("source")))
        .filter((F.col("edge_level") >= 0) & (F.col("edge_level") <= LEVELS) & ~_sampled(seed) & (F.col("size") < 2 * F.col("missing")))
        .groupBy("source", "missing", "size").agg(F.min("doc_id").alias("doc_id"))
        .groupBy(F.col("source").alias("extra_source"), "missing")
        .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("options"))
        .select("extra_source", _filling(F.col("options"), F.col("missing")).alias("extra_ids"))
    )
    return stored(
        cut.join(options, cut["source"].eqNullSafe(F.col("extra_source")), "left").select(*cut.columns, "extra_ids"),
        "mix-plan",
    )


def _filling(options: Column, missing: Column) -> Column:
    """Ids of the documents that fill the gap: the longest that fit, one after the other, or a single one that is closer."""
    nothing = F.struct(missing.alias("left"), F.array().cast("array<bigint>").alias("ids"))

    def add(state: Column, option: Column) -> Column:
        taken = F.struct((state["left"] - option["size"]).alias("left"), F.concat(state["ids"], F.array(option["doc_id"])).alias("ids"))
        return F.when(option["size"] <= state["left"], taken).otherwise(state)

    filled = F.aggregate(options, nothing, add)
    longer = F.try_element_at(F.filter(options, lambda o: o["size"] > missing), F.lit(-1))
    return F.when(longer["size"] - missing < filled["left"], F.array(longer["doc_id"])).otherwise(filled["ids"])


def _sampled(seed: int) -> Column:
    """Whether a document joined with its source's plan lies before the end of the sample."""
    rank = _rank_value(F.col("doc_id"), _chance(F.col("preference")), seed)
    level = F.floor(rank * LEVELS).cast("int")
    before_last = (rank < F.col("last_rank")) | ((rank == F.col("last_rank")) & (F.col("doc_id") <= F.col("last_id")))
    return (level < F.col("edge_level")) | (
        (level == F.col("edge_level")) & F.coalesce(before_last, F.lit(False))
    )


def copies_taken(seed: int) -> Column:
    """Copies of a document joined with its source's plan."""
    chosen = _sampled(seed) | F.coalesce(F.array_contains("extra_ids", F.col("doc_id")), F.lit(False))
    return (F.col("copies") + F.coalesce(chosen, F.lit(False)).cast("long")).cast("long")


def document_sizes(docs: DataFrame, preference: str | None = None) -> DataFrame:
    """``doc_id, source, size, preference`` of every document, written once.

    ``preference`` names a positive column; a document with twice the value is
    about twice as likely to be sampled. Without it all documents are alike.
    """
    liking = F.greatest(F.lit(1e-9), F.coalesce(F.col(preference).cast("double"), F.lit(1e-9))) if preference else F.lit(1.0)
    return stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
            liking.alias("preference"),
        ),
        "mix-sizes",
    )


def mixed_sizes(
    docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_copies: int = MAX_COPIES,
    preference: str | None = None, seed: int = 1,
) -> DataFrame:
    """For every document its size, its source's size and target and the words the mix takes."""
    sizes = document_sizes(docs, preference)
    plan = sampling_plan(sizes, weights, max_copies, seed)
    return (
        sizes.withColumnRenamed("source", "doc_source")
        .join(plan, F.col("doc_source").eqNullSafe(F.col("source")))
        .select(
            "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(seed)).alias("taken"),
            "source", copies_taken(seed).alias("copies"),
        )
    )


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, max_copies: int = MAX_COPIES,
    preference: str | None = None, seed: int = 1,
) -> DataFrame:
    """The documents of the mix with all their columns and ``copies``, how often each is used.

    Documents meet only the plan, one row per source, so texts are not shuffled
    while that table is small enough to broadcast.
    """
    plan = sampling_plan(document_sizes(docs, preference), weights, max_copies, seed)
    liking = F.greatest(F.lit(1e-9), F.coalesce(F.col(preference).cast("double"), F.lit(1e-9))) if preference else F.lit(1.0)
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs["doc_id"].cast("long").alias("doc_id"), docs["source"].alias("doc_source"), liking.alias("preference"),
    )
    mixed = rows.join(plan, F.col("doc_source").eqNullSafe(F.col("source"))).withColumn("times", copies_taken(seed))
    kept = [c for c in docs.columns if c.lower() != "copies"]
    return mixed.filter("times > 0").select(*[F.col("row")[c].alias(c) for c in kept], F.col("times").alias("copies"))


def mixed_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default mix of all documents."""
    return mixed_sizes(spark.read.parquet(table_path(tables_dir, "documents")))
