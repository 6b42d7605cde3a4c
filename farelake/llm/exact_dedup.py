"""Exact deduplication of documents that is safe against very large groups of copies.

Texts are equal when they are identical after all ASCII white space is removed.
Copies are combined in three steps, each grouping on the full content and not
only on its digest:

1. every task combines the copies it reads (the map side of the first aggregation),
2. copies are merged per digest and salt, so that a text held by a third of all
   rows is merged by many tasks,
3. the few winners of the salts are combined into one group per text.

Of equal texts the row with the most code points in its original text stays,
then the one with the smallest id.

Defined results: a null text counts as empty; empty texts form one group; a null
id ranks behind every other id; rows that repeat both id and text are counted in
``group_size`` and share one verdict (:func:`drop_exact_duplicates` returns one of
them); an empty table gives an empty result; other columns are ignored here and
passed through by :func:`drop_exact_duplicates`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.tables import table_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A row's rank is its text length and, below that, its inverted id. One decimal
# holds both, which keeps the aggregation in Spark's hash aggregate.
ID_RANGE = "100000000000000000000"
MAX_ID = 2**63 - 1


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _rank(text: Column, doc_id: Column) -> Column:
    length = F.char_length(F.coalesce(text, F.lit(""))).cast("decimal(10,0)")
    inverted = F.lit(str(MAX_ID + 1)).cast("decimal(20,0)") - doc_id.cast("decimal(20,0)")
    scaled = (length * F.lit(ID_RANGE).cast("decimal(21,0)")).cast("decimal(37,0)")
    return (scaled + F.coalesce(inverted, F.lit(0)).cast("decimal(20,0)")).cast("decimal(38,0)")


def _ranked_id(rank: Column) -> Column:
    inverted = (rank % F.lit(ID_RANGE).cast("decimal(21,0)")).cast("decimal(21,0)")
    found = (F.lit(str(MAX_ID + 1)).cast("decimal(20,0)") - inverted).cast("long")
    return F.when(inverted != 0, found)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col)
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        normalised(text).alias("content"),
        _rank(text, F.col(id_col)).alias("rank"),
    ).withColumn("text_sha256", F.sha2("content", 256))


def copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16
) -> DataFrame:
    """One row per distinct text: ``text_sha256, check, keep_id, group_size``."""
    rows = _keyed(docs, id_col, text_col).withColumn("salt", F.spark_partition_id() % salts)
    salted = rows.groupBy("text_sha256", "content", "salt").agg(
        F.max("rank").alias("rank"), F.count(F.lit(1)).alias("rows")
    )
    groups = salted.groupBy("text_sha256", "content").agg(
        F.max("rank").alias("rank"), F.sum("rows").alias("group_size")
    )
    return groups.select(
        "text_sha256",
        F.xxhash64("content").alias("check"),
        _ranked_id(F.col("rank")).alias("keep_id"),
        "group_size",
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16
) -> DataFrame:
    """For every row the row that stays for its text.

    Rows find their group by SHA-256 and a second, independent 64-bit hash. The
    group side has one row per text, so a hot text only makes the other side
    uneven, which Spark splits at run time.
    """
    rows = _keyed(docs, id_col, text_col).select(
        "doc_id", "text_sha256", F.xxhash64("content").alias("check")
    )
    groups = copy_groups(docs, id_col, text_col, salts)
    return rows.join(groups, ["text_sha256", "check"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16
) -> DataFrame:
    """The rows that stay, with all their columns.

    The join key holds the id, so no key has more rows than an id repeats.
    """
    content = normalised(F.col(text_col))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(
        row,
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id_key"),
        F.sha2(content, 256).alias("text_sha256"),
        F.xxhash64(content).alias("check"),
    )
    keep = copy_groups(docs, id_col, text_col, salts).select(
        F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("id_key"), "text_sha256", "check"
    )
    keys = ["text_sha256", "check", "id_key"]
    return rows.join(keep, keys, "left_semi").dropDuplicates(keys).select("row.*")


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
