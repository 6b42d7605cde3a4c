"""Token counting over a text column (the cluster smoke job)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximal runs of characters that are not Unicode whitespace.
WHITESPACE = r"(?U)\s+"


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """How often each whitespace-separated token occurs; case and punctuation kept.

    Tokens are counted with map-side partial aggregation, so frequent words
    are combined inside each task before the shuffle.
    """
    tokens = df.select(F.explode(F.split(F.col(text_col), WHITESPACE)).alias("word"))
    return tokens.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
