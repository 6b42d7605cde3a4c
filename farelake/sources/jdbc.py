"""Relational tables over JDBC: whole-table reads, incremental reads and appends.

The database is addressed by a :class:`JdbcSource` the caller supplies (URL,
driver and credentials); no connection settings live in this package. Reads
can be split into parallel range queries on a numeric column, and incremental
reads express the mark as a Column filter that Spark pushes into the
database's WHERE clause.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.lake import rows_after_mark
from farelake.sources.ranges import key_ranges

_TABLE_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


@dataclass(frozen=True)
class JdbcSource:
    """Connection options of one database."""

    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def checked_table_name(table: str) -> str:
    """A plain (optionally schema-qualified) table name; anything else is rejected."""
    if not _TABLE_NAME.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table


@dataclass(frozen=True)
class ReadSplit:
    """Parallel read: ``num_partitions`` range queries over a numeric column."""

    column: str
    lower: int
    upper: int
    num_partitions: int


def jdbc_scan(
    spark: SparkSession,
    db: JdbcSource,
    table: str,
    split: ReadSplit | None = None,
    fetch_size: int = 1000,
) -> DataFrame:
    """Read a whole table, optionally as parallel range queries."""
    reader = spark.read.format("jdbc").options(**db.options())
    reader = reader.option("dbtable", checked_table_name(table)).option("fetchsize", str(fetch_size))
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", str(split.lower))
            .option("upperBound", str(split.upper))
            .option("numPartitions", str(split.num_partitions))
        )
    return reader.load()


def jdbc_range_scan(spark: SparkSession, db: JdbcSource, table: str, key: str, ranges: int, fetch_size: int = 1000) -> DataFrame:
    """Read a whole table in parallel ranges of nearly equal size, also where the keys have gaps.

    The key column is read once more to find the ranges.
    """
    keys = jdbc_scan(spark, db, table, fetch_size=fetch_size).select(key)
    properties = {k: v for k, v in db.options().items() if k != "url"} | {"fetchsize": str(fetch_size)}
    return spark.read.jdbc(db.url, checked_table_name(table), predicates=key_ranges(keys, key, ranges), properties=properties)


def jdbc_incremental_scan(
    spark: SparkSession,
    db: JdbcSource,
    table: str,
    key: str,
    mark: object | None,
    split: ReadSplit | None = None,
    fetch_size: int = 1000,
) -> DataFrame:
    """Rows with ``key`` strictly above ``mark`` (all rows without a mark), filtered in the database."""
    return rows_after_mark(jdbc_scan(spark, db, table, split, fetch_size), key, mark)


def jdbc_append(
    df: DataFrame,
    db: JdbcSource,
    table: str,
    batch_size: int = 1000,
    max_connections: int | None = None,
) -> None:
    """Append rows in batches; each task commits once, at most ``max_connections`` at a time."""
    writer = df.write.format("jdbc").options(**db.options()).option("dbtable", checked_table_name(table))
    writer = writer.option("batchsize", str(batch_size))
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    writer.mode("append").save()
