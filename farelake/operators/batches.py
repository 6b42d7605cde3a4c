"""Combining per-search batches of offers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def union_batches(spark: SparkSession, batches: Iterable[DataFrame | None], schema: T.StructType) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates and skipping failed (None) ones.

    With no batch at all the result is an empty DataFrame of ``schema``
    rather than an error.
    """
    result = spark.createDataFrame([], schema)
    for batch in batches:
        if batch is not None:
            result = result.unionByName(batch.select(*schema.names))
    return result
