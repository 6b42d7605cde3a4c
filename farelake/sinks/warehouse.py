"""Storing partitioned tables that can be queried by name.

Reports and lake tables are Parquet datasets partitioned by the run date's
``year``/``month``/``day``. A rerun replaces only the partitions it writes
(dynamic partition overwrite), so history for other run dates stays. The
dataset is registered in the session catalog as an external table, so
``spark.table(name)`` and Spark SQL reach it with partition pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.schemas import PARTITION_COLUMNS


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str] = PARTITION_COLUMNS,
    mode: str = "replace_partitions",
    fmt: str = "parquet",
) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``.

    ``mode="replace_partitions"`` overwrites only the partitions present in
    ``df``; ``mode="append"`` adds files next to the existing ones.
    """
    writer = df.write.format(fmt).partitionBy(*partition_cols)
    if mode == "replace_partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    elif mode == "append":
        writer = writer.mode("append")
    else:
        raise ValueError("mode must be 'replace_partitions' or 'append'")
    writer.save(path)


def write_few_partitions(df: DataFrame, path: str, *columns: str, open_files: int = 16) -> None:
    """Write ``df`` to the new folder ``path``, partitioned by columns of few values.

    Each task keeps one file open per partition. Otherwise Spark sorts all rows of a task by those
    columns first, which takes memory or disk for every one of them. It still does so with the rows
    that are left when a task meets more than ``open_files`` partitions.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, str(open_files))
    try:
        df.write.partitionBy(*columns).parquet(path)
    finally:
        conf.set(key, before)


def replace_partition(df: DataFrame, path: str, values: dict[str, str], fmt: str = "parquet") -> None:
    """Replace the one partition that ``values`` name with the rows of ``df``, also when there are none."""
    folder = "/".join([path.rstrip("/"), *[f"{column}={value}" for column, value in values.items()]])
    df.drop(*values).write.format(fmt).mode("overwrite").save(folder)


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_cols: Sequence[str] = PARTITION_COLUMNS,
    fmt: str = "parquet",
    discover: bool = True,
) -> None:
    """Expose the dataset at ``path`` as catalog table ``name`` and sync its partitions.

    The schema is declared explicitly so partition values such as ``month=09``
    stay strings instead of being inferred as numbers. With ``discover=False`` the
    caller names the partitions.
    """
    if spark.catalog.tableExists(name):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if not location or _plain(location[0]["data_type"]) != _plain(path):
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_cols)
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING {fmt} PARTITIONED BY ({parts}) LOCATION '{location}'"
        )
    if discover:
        spark.catalog.recoverPartitions(name)


def _plain(path: str) -> str:
    return path.removeprefix("file:").rstrip("/")


def store_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    path: str,
    partition_cols: Sequence[str] = PARTITION_COLUMNS,
    mode: str = "replace_partitions",
    fmt: str = "parquet",
) -> DataFrame:
    """Write partitions, register the table by name and return it."""
    write_partitions(df, path, partition_cols, mode, fmt)
    register_table(spark, name, path, df.schema, partition_cols, fmt)
    return spark.table(name)
