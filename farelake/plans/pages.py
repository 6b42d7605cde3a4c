"""Jobs over captured result pages and requested searches.

The full extraction run parses every page once, writes the parsed cards to the
shared folder (cutting the lineage so no output re-parses HTML), and derives
from that table the offers, the rejected cards, the damaged pages, the CSV
snapshots, the exhausted searches and the extraction counts.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import extraction, searches as search_ops
from farelake.operators.history import unified_offer_history
from farelake.operators.report import run_date_partition, with_run_date_partitions
from farelake.schemas import RAW_COLUMNS, to_display_names
from farelake.session import new_work_dir, table_dir
from farelake.sinks.files import CSV_OPTIONS
from farelake.sinks.versioned import VersionedTable, partition_name
from farelake.sinks.warehouse import write_few_partitions
from farelake.sources.lake import not_stored, read_lake
from farelake.sources.pages import page_cards
from farelake.sources.snapshots import snapshot_records
from farelake.sources.sqldump import dump_flights
from farelake.sources.tables import read_table

# Base address of the fare search site.
SEARCH_BASE_URL = "https://fares.example/travel/flights"


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "result_pages").select("page_id", "search_id", "attempt", "html")
    return page_cards(pages)


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "searches")


def extraction_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.extraction_counts(_parsed(spark, tables_dir))


def rejected_cards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.rejected_cards(_parsed(spark, tables_dir))


def exhausted_searches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.exhausted_searches(_parsed(spark, tables_dir), _searches(spark, tables_dir))


def capture_success_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.capture_success_by_day(_parsed(spark, tables_dir), _searches(spark, tables_dir))


def search_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.search_grid(_searches(spark, tables_dir))


def search_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.search_urls(_searches(spark, tables_dir), SEARCH_BASE_URL)


def invalid_searches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_ops.invalid_searches(_searches(spark, tables_dir))


# What an extraction run can write besides the offers.
SIDE_OUTPUTS = ("rejects", "damaged", "snapshots", "exhausted", "counts")


@dataclass(frozen=True)
class ExtractionRun:
    """Where one extraction run left its outputs."""

    cards: str
    offers: str
    rejects: str
    damaged: str
    snapshots: str
    exhausted: str
    counts: str


def run_extraction(
    spark: SparkSession, pages: DataFrame, searches: DataFrame, out_dir: str, outputs: Collection[str] = SIDE_OUTPUTS
) -> ExtractionRun:
    """Parse pages once and write offers, rejects, damaged pages, snapshots, exhausted searches and counts.

    Offers, rejects and damaged pages are added to those of earlier runs in ``out_dir``. Searches that already
    have offers and pages that are stored add nothing, so a rerun changes nothing. Only the
    snapshots of days with new offers are written. ``outputs`` names what is wanted besides the offers.
    """
    run = ExtractionRun(
        cards=new_work_dir(spark, "parsed_pages"),
        offers=f"{out_dir}/offers",
        rejects=f"{out_dir}/rejected_cards",
        damaged=f"{out_dir}/damaged_pages",
        snapshots=f"{out_dir}/daily_snapshots",
        exhausted=f"{out_dir}/exhausted_searches",
        counts=f"{out_dir}/extraction_counts",
    )
    page_cards(pages.select("page_id", "search_id", "attempt", "html")).write.parquet(run.cards)
    parsed = spark.read.parquet(run.cards)
    offers = not_stored(extraction.extract_offers(parsed, searches), "search_id", run.offers)
    if "snapshots" in outputs:
        # Before the offers are stored: a run that stops in between finds the same new offers again.
        write_daily_snapshots(_offers_of_changed_days(offers, run.offers), run.snapshots)
    offers.write.mode("append").parquet(run.offers)
    if "rejects" in outputs:
        not_stored(extraction.rejected_cards(parsed), "page_id", run.rejects).write.mode("append").parquet(run.rejects)
    if "damaged" in outputs:
        not_stored(extraction.damaged_pages(parsed), "page_id", run.damaged).write.mode("append").parquet(run.damaged)
    if "exhausted" in outputs:
        extraction.exhausted_searches(parsed, searches).write.mode("overwrite").parquet(run.exhausted)
    if "counts" in outputs:
        extraction.extraction_counts(parsed).write.mode("overwrite").parquet(run.counts)
    return run


def _offers_of_changed_days(new: DataFrame, path: str) -> DataFrame:
    """New and stored offers of the observation days that have new ones."""
    days = [row["scraping_date"] for row in new.select("scraping_date").distinct().collect()]
    stored = read_lake(new.sparkSession, path, new.schema)
    return new if stored is None else new.unionByName(stored.where(F.col("scraping_date").isin(days)))


def write_daily_snapshots(offers: DataFrame, root: str) -> None:
    """One CSV dataset per observation day, nine fields under their display headers.

    The day is partitioned on a copy, so every file keeps all nine fields and
    can be loaded back by position.
    """
    snap = offers.select(
        *[F.col(c).cast("string") if c == "scraping_date" else F.col(c) for c in RAW_COLUMNS],
        F.col("scraping_date").cast("string").alias("snapshot_date"),
    )
    (
        to_display_names(snap)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .options(**CSV_OPTIONS)
        .csv(root)
    )


def _extracted(spark: SparkSession, tables_dir: str, outputs: Collection[str]) -> DataFrame:
    """The lasting offer store of these tables, after extracting what it lacks."""
    store = table_dir(spark, "extraction", tables_dir)
    run = run_extraction(spark, read_table(spark, tables_dir, "result_pages"), _searches(spark, tables_dir), store, outputs)
    return spark.read.parquet(run.offers)


def extract_offers_from_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole extraction and return the offer store."""
    return _extracted(spark, tables_dir, SIDE_OUTPUTS).select(*extraction.OFFER_COLUMNS)


# The run date under which the page-based report is stored.
PAGE_REPORT_RUN_DATE = "2025-09-01"


def page_day_fare_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages to offers (appended to the store) to the fare report per day, stored by run date."""
    report = extraction.page_offer_report(_extracted(spark, tables_dir, ("rejects", "damaged")))
    dated = with_run_date_partitions(report, PAGE_REPORT_RUN_DATE)
    stored = VersionedTable(spark, table_dir(spark, "page_report", tables_dir), dated.schema)
    partition = partition_name(run_date_partition(PAGE_REPORT_RUN_DATE))
    stored.replace(dated, [partition])
    return stored.read([partition]).select(*report.columns)


def unified_offer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, snapshots, dump and page offers as one typed history table."""
    history = unified_offer_history(
        read_table(spark, tables_dir, "flights"),
        snapshot_records(read_table(spark, tables_dir, "snapshot_lines")),
        dump_flights(read_table(spark, tables_dir, "dump_lines")),
        _extracted(spark, tables_dir, ()),
    )
    path = new_work_dir(spark, "offer_history")
    write_few_partitions(history, path, "source")
    return spark.read.parquet(path).select(*history.columns)
