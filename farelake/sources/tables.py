"""Reading the input tables: one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A digest of the table's files, their sizes and times: it changes whenever the table does.

    Only the listing is read, no content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(tables_dir, name))
    listed = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    row = files.agg(F.count("path").alias("files"), F.sum(listed).alias("hashes")).first()
    return f"{row['files']}:{row['hashes']}"
