"""The date-partitioned Parquet lake and incremental loading into it.

A lake table is a Parquet dataset partitioned by the run date's ``year``,
``month`` and ``day`` strings. Loads are append-only: the first load copies the
whole source, later loads copy only rows whose key is strictly above the
largest key already in the lake (the high-water mark), so a rerun or a restart
adds nothing. The key filter is a plain Column predicate, which Spark pushes
into the source (the Parquet scan, or the database's WHERE clause for JDBC).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.report import parse_run_date, with_run_date_partitions
from farelake.schemas import PARTITION_COLUMNS
from farelake.sinks.warehouse import write_partitions


def lake_schema(source_schema: T.StructType) -> T.StructType:
    """Source columns followed by the three partition strings."""
    fields = [f for f in source_schema.fields if f.name not in PARTITION_COLUMNS]
    return T.StructType(fields + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS])


def read_lake(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The lake table at ``path``, or None when it does not exist yet.

    Only a missing path counts as "no lake"; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def not_stored(rows: DataFrame, key: str, path: str) -> DataFrame:
    """The rows whose key is not stored at ``path`` yet."""
    stored = read_lake(rows.sparkSession, path, rows.schema)
    if stored is None:
        return rows
    return rows.join(stored.select(key).distinct(), key, "left_anti").select(*rows.columns)


def high_water_mark(lake: DataFrame | None, key: str) -> tuple[object | None, int]:
    """``(largest key, row count)`` of the lake; ``(None, 0)`` when absent or empty.

    One aggregation over a single column; the result is one row.
    """
    if lake is None:
        return None, 0
    row = lake.agg(F.max(key).alias("mark"), F.count(F.lit(1)).alias("rows")).first()
    return row["mark"], int(row["rows"])


def high_water_mark_frame(spark: SparkSession, lake: DataFrame | None, key: str, key_type: T.DataType) -> DataFrame:
    """The lake's mark and row count as a one-row DataFrame (``(NULL, 0)`` when absent)."""
    if lake is None:
        schema = T.StructType([T.StructField("mark", key_type, True), T.StructField("rows", T.LongType(), False)])
        return spark.createDataFrame([(None, 0)], schema)
    return lake.agg(F.max(key).alias("mark"), F.count(F.lit(1)).alias("rows"))


def rows_after_mark(df: DataFrame, key: str, mark: object | None) -> DataFrame:
    """Rows whose key is strictly above the mark; every row when there is no mark."""
    if mark is None:
        return df
    return df.where(F.col(key) > F.lit(mark))


def ingest_to_lake(
    spark: SparkSession,
    source: DataFrame | Callable[[object | None], DataFrame],
    lake_path: str,
    run_date: str | dt.date,
    key: str = "id",
) -> int:
    """Append the source rows above the lake's mark, tagged with the run date.

    ``source`` is a DataFrame (filtered here) or a function of the mark that
    returns the rows to load, for sources that filter on their side. Returns
    the mark the load resumed from. The run date is validated first.
    """
    parse_run_date(run_date)
    probe = source if isinstance(source, DataFrame) else source(None)
    schema = lake_schema(probe.schema)
    mark, _ = high_water_mark(read_lake(spark, lake_path, schema), key)
    rows = rows_after_mark(source, key, mark) if isinstance(source, DataFrame) else source(mark)
    write_partitions(with_run_date_partitions(rows, run_date), lake_path, mode="append")
    return mark
