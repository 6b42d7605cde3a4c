"""Cutting a table into key ranges of nearly equal size, for parallel readers.

Equal steps between the smallest and the largest key give uneven ranges where keys have gaps. Here
the cuts are quantiles of the key, from one pass over the key column with a sketch of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest error of a cut, as a share of all rows. A range lies between two cuts.
CUT_ERROR = 0.004


def key_ranges(table: DataFrame, key: str, ranges: int) -> list[str]:
    """Predicates that each select one range of an integer key, in rising order; every row fulfils exactly one.

    There are fewer than ``ranges`` when the table has fewer rows. Rows without a key are in the first range.
    """
    rows = table.count()
    parts = max(1, min(ranges, rows))
    found = table.approxQuantile(key, [i / parts for i in range(1, parts)], CUT_ERROR) if parts > 1 else []
    cuts = sorted({int(cut) for cut in found})
    if not cuts:
        return ["1 = 1"]
    between = [f"{key} > {low} AND {key} <= {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"({key} <= {cuts[0]} OR {key} IS NULL)", *between, f"{key} > {cuts[-1]}"]


def range_sizes(table: DataFrame, key: str, predicates: list[str]) -> DataFrame:
    """Reads the table range by range: ``range_no, first_id, last_id, rows`` of each."""
    reads = [
        table.where(predicate).agg(F.min(key).alias("first_id"), F.max(key).alias("last_id"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(number).alias("range_no"), "first_id", "last_id", "rows")
        for number, predicate in enumerate(predicates, 1)
    ]
    return reduce(DataFrame.unionByName, reads)
