"""Bounded, reproducible samples of labelled documents for fitting models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``limit`` labelled documents outside the held-out part.

    Rows without an id or a label are left out. A document labelled several times counts
    once, with its lowest label. The sample takes the smallest hashes of the ids.
    """
    ids = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(F.min(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(limit)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The sample's size is a parameter, so it can be sent to every task.
    return texts.join(F.broadcast(ids), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of consecutive segments along the first axis; ``starts`` has a closing entry."""
    if len(values) == 0:
        return np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    sums = np.add.reduceat(np.concatenate([values, np.zeros_like(values[:1])]), np.minimum(starts[:-1], len(values)), axis=0)
    sums[starts[1:] == starts[:-1]] = 0
    return sums
