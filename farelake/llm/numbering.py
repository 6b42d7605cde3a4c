"""One number for each document, also where ids are missing or stand for several texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import stored


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, number``: every row as a struct of its columns, and the number of its document.

    Usually the number is the id. If ids are missing or shared by different texts, all documents
    are numbered anew in the order of their ids, those without one last, and texts of one
    id in the order of their hashes. Rows that repeat both id and text are one document.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[id_col].cast("long").alias("number"),
        F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("content"),
    )
    texts = rows.groupBy("number").agg(F.min("content").alias("lowest"), F.max("content").alias("highest"))
    if texts.filter("number IS NULL OR lowest != highest").isEmpty():
        return rows.select("row", "number")
    # In a sorted table these ids rise with the rows.
    order = rows.select("number", "content").distinct().orderBy(F.col("number").asc_nulls_last(), "content")
    numbers = stored(
        order.select(F.col("number").alias("old"), F.col("content").alias("of"), F.monotonically_increasing_id().alias("new")),
        "document-numbers",
    )
    found = rows.join(numbers, F.col("number").eqNullSafe(F.col("old")) & (F.col("content") == F.col("of")))
    return stored(found.select("row", F.col("new").alias("number")), "numbered-documents")
