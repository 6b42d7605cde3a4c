"""A stored fare report that follows its offers without being rebuilt.

The report is partitioned by observation day. Its groups keep what can be added up (smallest fare, sum of
fares, number of fares) and a digest of their offers. New offers are merged into the groups of their days
(:func:`add_offers`). Corrected and deleted offers can't be subtracted from a minimum; for them
:func:`refresh_report` compares the digests of each day with the source and builds only the differing days anew.
Readers (:func:`current_report`) never touch the offers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.parsing import parse_mixed_date, parse_price
from farelake.operators.typed import with_parsed
from farelake.operators.upkeep import differing_partitions, in_partitions, partition_of_row, row_hash
from farelake.schemas import PARTITION_COLUMNS, REPORT_KEYS
from farelake.session import new_work_dir, stored
from farelake.sinks.versioned import VersionedTable

# The stored texts that the report depends on.
SOURCE_COLUMNS = ("date_leave", "date_return", "company", "price", "scraping_date")

TOTALS = {"min_price": F.min, "price_sum": F.sum, "priced": F.sum, "offers": F.sum, "hashes": F.sum}

REPORT_SCHEMA = T.StructType([
    T.StructField("date_leave", T.DateType()), T.StructField("date_return", T.DateType()),
    T.StructField("company", T.StringType()), T.StructField("scraping_date", T.DateType()),
    T.StructField("min_price", T.LongType()), T.StructField("price_sum", T.DecimalType(38, 0)),
    T.StructField("priced", T.LongType()), T.StructField("offers", T.LongType()),
    T.StructField("hashes", T.DecimalType(38, 0)),
    *[T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS],
])


def report_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, REPORT_SCHEMA)


def _with_day(df: DataFrame) -> DataFrame:
    formats = dict(zip(PARTITION_COLUMNS, ("yyyy", "MM", "dd")))
    return df.withColumns({c: F.date_format("scraping_date", f) for c, f in formats.items()})


def _merged(groups: DataFrame) -> DataFrame:
    merged = _with_day(groups.groupBy(*REPORT_KEYS).agg(*[total(c).alias(c) for c, total in TOTALS.items()]))
    return merged.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA])


def fare_totals(offers: DataFrame) -> DataFrame:
    """The report's groups, as they are stored, of raw offers."""
    hashed = offers.select(*SOURCE_COLUMNS, row_hash(SOURCE_COLUMNS).alias("hashes"))
    parsed = {c: parse_mixed_date(c) for c in ("date_leave", "date_return", "scraping_date")} | {"price": parse_price("price")}
    typed = with_parsed(hashed, ["company", "hashes"], parsed, [*SOURCE_COLUMNS, "hashes"])
    return _merged(typed.withColumns({
        "min_price": F.col("price"), "price_sum": F.col("price").cast("decimal(19,0)"),
        "priced": F.col("price").isNotNull().cast("long"), "offers": F.lit(1).cast("long"),
    }))


def current_report(table: VersionedTable) -> DataFrame:
    """The fare report as stored: lowest and average fare per group."""
    return _with_average(table.read()).select(*REPORT_KEYS, "min_price", "avg_price")


def _with_average(groups: DataFrame) -> DataFrame:
    return groups.withColumn("avg_price", F.try_divide(F.col("price_sum").cast("double"), F.col("priced")))


def add_offers(table: VersionedTable, offers: DataFrame, label: str) -> bool:
    """Merge new offers into the report; only their days are read and written.

    ``label`` names the batch: merging it again changes nothing (and returns False).
    """
    new = fare_totals(offers)
    days = [row["name"] for row in new.select(partition_of_row().alias("name")).distinct().collect()]
    return table.replace(_merged(table.read(days).unionByName(new)), days, label=label)


def changed_groups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups that were added, removed or have another fare, with their values before and after."""
    values = F.struct("min_price", "avg_price")
    none = F.lit(None).cast("struct<min_price:bigint,avg_price:double>")
    sides = _with_average(old).select(*REPORT_KEYS, values.alias("old"), none.alias("new")).unionByName(
        _with_average(new).select(*REPORT_KEYS, none.alias("old"), values.alias("new"))
    )
    pairs = sides.groupBy(*REPORT_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *REPORT_KEYS, action.alias("action"),
        F.col("old.min_price").alias("old_min_price"), F.col("old.avg_price").alias("old_avg_price"), "new.min_price", "new.avg_price",
    )


def refresh_report(table: VersionedTable, offers: DataFrame) -> DataFrame:
    """Bring the report in line with all offers, whatever happened to them; returns the groups that changed."""
    # Each text of a day is parsed once, not once per offer.
    texts = offers.groupBy("scraping_date").agg(F.count(F.lit(1)).alias("offers"), F.sum(row_hash(SOURCE_COLUMNS)).alias("hashes"))
    by_day = _with_day(texts.withColumn("scraping_date", parse_mixed_date("scraping_date")))
    days = differing_partitions(*[
        groups.groupBy(partition_of_row().alias("name")).agg(F.sum("offers").alias("rows"), F.sum("hashes").alias("hashes"))
        for groups in (table.read(), by_day)
    ])
    # Offers of other days are left out before anything is parsed. The groups are stored, since they are read twice.
    current = stored(fare_totals(offers.where(in_partitions(days))), "report_groups")
    path = new_work_dir(table.spark, "report_changes")
    changes = changed_groups(table.read(days), current)
    changes.write.parquet(path)
    if days:
        table.replace(current, days)
    return table.spark.read.schema(changes.schema).parquet(path)
