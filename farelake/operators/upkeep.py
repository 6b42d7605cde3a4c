"""Keeping stored offer tables right and fast: resynchronisation with the source, and compaction.

Both work on a :class:`~farelake.sinks.versioned.VersionedTable` and write only the partitions that
need it. A stopped run leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.parsing import parse_mixed_date
from farelake.schemas import PARTITION_COLUMNS, RAW_COLUMNS
from farelake.session import new_work_dir
from farelake.sinks.versioned import NULL_PARTITION, VersionedTable, partition_name

# Compaction writes files of at most about this size: few to open, and still split between readers.
FILE_BYTES = 256 << 20


def observation_day_partitions(df: DataFrame) -> DataFrame:
    """``year``/``month``/``day`` strings of the parsed observation day (NULL when unparsable)."""
    day = parse_mixed_date("scraping_date")
    return df.withColumns({"year": F.date_format(day, "yyyy"), "month": F.date_format(day, "MM"), "day": F.date_format(day, "dd")})


def partition_of_row(columns: Collection[str] = PARTITION_COLUMNS) -> Column:
    """The name of the partition that a row belongs to, as versioned tables name it."""
    return F.concat_ws("/", *[F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(NULL_PARTITION))) for c in columns])


def in_partitions(names: Collection[str], column: str = "scraping_date") -> Column:
    """Whether an observation day, as stored text, belongs to one of the partitions named.

    A day has two spellings, so texts are compared. They are parsed only to find unreadable ones, if those are asked for.
    """
    unreadable = partition_name(dict.fromkeys(PARTITION_COLUMNS))
    days = [[value.partition("=")[2] for value in name.split("/")] for name in names if name != unreadable]
    found = F.coalesce(F.col(column).isin([text for y, m, d in days for text in (f"{y}-{m}-{d}", f"{d}/{m}/{y}")]), F.lit(False))
    return found | parse_mixed_date(column).isNull() if unreadable in names else found


def row_hash(columns: Collection[str]) -> Column:
    """A hash of the columns that can be summed up. It also takes in which ones are NULL, since hashes pass over NULLs."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")


def differing_partitions(one: DataFrame, other: DataFrame) -> list[str]:
    """Names of the partitions whose digests (``name, rows, hashes``) differ or exist on one side only."""
    digests = one.unionByName(other).groupBy("name", "rows", "hashes").count()
    return [row["name"] for row in digests.where("count = 1").select("name").distinct().collect()]


def changed_partitions(stored: DataFrame, source: DataFrame) -> list[str]:
    """Names of the partitions whose rows differ: at most one per day. Rows are summed up where they are read."""
    columns = [c for c in source.columns if c not in PARTITION_COLUMNS]
    digests = [
        rows.groupBy(partition_of_row().alias("name")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash(columns)).alias("hashes"))
        for rows in (stored, source)
    ]
    return differing_partitions(*digests)


def row_changes(stored: DataFrame, source: DataFrame, key: str = "id", columns: Collection[str] = RAW_COLUMNS) -> DataFrame:
    """``<key>, action, changed_columns``: what turns the stored rows into those of the source."""
    old, new = (side.select(key, F.struct(*columns).alias(name)) for side, name in ((stored, "old"), (source, "new")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(columns)
    ]))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.size("differing") > 0, "update")
    return (
        old.join(new, key, "full").withColumn("differing", differing).withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select(key, "action", F.when(F.col("action") == "update", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    )


def resync_with_source(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Bring a table of offers by observation day in line with its source; returns the rows that differed.

    An incremental load never sees corrected or deleted rows. Digests of every day find the days that
    differ; only their rows are compared and written again. A row whose day was corrected makes both days differ.
    """
    source = observation_day_partitions(source)
    days = changed_partitions(table.read(), source)
    current = source.where(in_partitions(days))
    changes = row_changes(table.read(days), current)
    path = new_work_dir(table.spark, "resync")
    changes.write.parquet(path)
    if days:
        table.replace(current, days)
    return table.spark.read.schema(changes.schema).parquet(path)


def stored_files(table: VersionedTable) -> DataFrame:
    """``year, month, day, rows, files, bytes`` per partition. Only the files' footers are read."""
    keys = table.partition_cols
    files = table.read().groupBy(*keys, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: VersionedTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files that many loads left; returns the files of each partition before and after.

    A partition is written again when it has more files than its size calls for, unless compaction wrote
    it last. Rows are dealt to as many tasks as there will be files, so that a large partition isn't written by one task.
    """
    # One row per partition.
    before = stored_files(table).withColumn("name", partition_of_row(table.partition_cols)).collect()
    packed = {name for name, partition in table.partitions().items() if partition.packed}
    wanted = {row["name"]: max(1, row["bytes"] // file_bytes) for row in before}
    chosen = {row["name"]: wanted[row["name"]] for row in before if row["files"] > wanted[row["name"]] and row["name"] not in packed}
    after = {row["name"]: row["files"] for row in before}
    if chosen:
        parts = table.spark.createDataFrame(list(chosen.items()), "name string, wanted int")
        rows = table.read(chosen).withColumn("name", partition_of_row(table.partition_cols)).join(F.broadcast(parts), "name")
        file = F.pmod(F.xxhash64(*[c for c in table.schema.names if c not in table.partition_cols]), F.col("wanted"))
        dealt = rows.withColumn("file", file).repartition(sum(chosen.values()), "name", "file")
        table.replace(dealt, chosen, packed=True)
        after.update(table.file_counts(chosen))
    keys = ", ".join(f"`{c}` string" for c in table.partition_cols)
    return table.spark.createDataFrame(
        [(*[row[c] for c in table.partition_cols], row["rows"], row["files"], after[row["name"]]) for row in before],
        f"{keys}, rows bigint, files_before bigint, files_after bigint",
    )
