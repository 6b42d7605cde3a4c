"""Jobs over file-shaped inputs: CSV snapshots, SQL dumps, exports and documents.

Jobs that load data write it (the offer store, quarantine, lake, airline list)
in the shared folder and return what they loaded. The dump's lake and the export keep their
folder, so a rerun replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.parsing import strip_currency_if_present
from farelake.operators.airlines import new_airlines
from farelake.operators.fares import null_safe_join
from farelake.operators.report import run_date_partition, with_run_date_partitions
from farelake.operators.text import word_count
from farelake.operators.typed import typed_offers
from farelake.schemas import KEYED_RAW_OFFER
from farelake.session import new_work_dir, table_dir
from farelake.sinks.files import csv_export, read_csv_export
from farelake.sinks.warehouse import replace_partition
from farelake.sources import snapshots, sqldump
from farelake.sources.lake import not_stored
from farelake.sources.tables import read_table

# The run date a dump is loaded into the lake under.
DUMP_RUN_DATE = "2025-09-01"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshot_lines")


def _dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_lines")


def backfill_from_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load snapshot records into the offer store; quarantine malformed lines. Files in the store add nothing."""
    lines, out = _lines(spark, tables_dir), table_dir(spark, "snapshot_backfill", tables_dir)
    for rows, path in ((snapshots.snapshot_rejects(lines), f"{out}/quarantine"), (snapshots.snapshot_records(lines), f"{out}/offers")):
        not_stored(rows, "file_name", path).write.mode("append").parquet(path)
    return spark.read.parquet(f"{out}/offers")


def snapshot_file_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.snapshot_file_checks(_lines(spark, tables_dir))


MATCH_KEYS = (
    "departure",
    "arrival",
    "company",
    "date_leave",
    "date_return",
    "depart_time",
    "arrive_time",
    "price",
    "scraping_date",
)


def snapshot_offers_missing_from_store(records: DataFrame, store: DataFrame) -> DataFrame:
    """Snapshot records with no stored offer of equal text and typed values (NULL equals NULL).

    The store side is reduced to its distinct match keys before the join, so
    repeated offers do not multiply the join.
    """
    typed_records = typed_offers(records, keys=("file_name", "line_no"))
    stored = typed_offers(store).select(*MATCH_KEYS).distinct().withColumn("_hit", F.lit(True))
    return (
        null_safe_join(typed_records, stored, MATCH_KEYS, "left")
        .where(F.col("_hit").isNull())
        .select("file_name", "line_no", "scraping_date")
    )


def snapshot_offers_missing_from_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = snapshots.snapshot_records(_lines(spark, tables_dir))
    return snapshot_offers_missing_from_store(records, read_table(spark, tables_dir, "flights"))


def load_sql_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the dump's offer and airline tuples and write them as tables."""
    lines = _dump(spark, tables_dir)
    out = new_work_dir(spark, "sql_dump")
    sqldump.dump_flights(lines).write.mode("overwrite").parquet(f"{out}/flights")
    sqldump.dump_companies(lines).write.mode("overwrite").parquet(f"{out}/companies")
    return spark.read.parquet(f"{out}/flights")


def dump_table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sqldump.dump_table_counts(_dump(spark, tables_dir))


def seed_airlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the dump's new airlines to a copy of the airline table and return the table."""
    existing = read_table(spark, tables_dir, "airlines").select("name", "code_name")
    incoming = sqldump.dump_companies(_dump(spark, tables_dir))
    table = new_work_dir(spark, "airlines")
    existing.write.parquet(table)
    new_airlines(spark.read.parquet(table), incoming).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def dump_to_lake(spark: SparkSession, lines: DataFrame, lake_path: str, run_date: str) -> DataFrame:
    """Load a dump's offers into the lake under the run date, replacing that partition."""
    rows = with_run_date_partitions(sqldump.dump_flights(lines), run_date)
    replace_partition(rows, lake_path, run_date_partition(run_date))
    return rows


def dump_to_lake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = table_dir(spark, "dump_lake", tables_dir)
    rows = dump_to_lake(spark, _dump(spark, tables_dir), lake, DUMP_RUN_DATE)
    return spark.read.schema(rows.schema).parquet(lake).select(*rows.columns)


def clean_export(raw: DataFrame) -> DataFrame:
    """The offer table with the currency symbol removed from prices, nothing else changed."""
    return raw.withColumn("price", strip_currency_if_present("price"))


def export_clean_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every stored offer as CSV and return the export as read back."""
    path = table_dir(spark, "all_flights_export", tables_dir)
    flights = read_table(spark, tables_dir, "flights").select(*KEYED_RAW_OFFER.names)
    csv_export(clean_export(flights), path)
    return read_csv_export(spark, path, KEYED_RAW_OFFER)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(read_table(spark, tables_dir, "documents"), "text")
