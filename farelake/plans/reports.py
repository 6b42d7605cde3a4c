"""Fare report jobs: compute, store under the run date, and read back by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.report import cheapest_airline, daily_fare_report, run_date_filter, run_date_partition
from farelake.schemas import DAILY_REPORT, REPORT_KEYS
from farelake.session import table_dir
from farelake.sinks.versioned import VersionedTable, partition_name
from farelake.sources.tables import read_table, table_state

# The run date the published reports are stored under.
REPORT_RUN_DATE = "2025-09-01"
# The observation day of the single-day refresh.
DAY_REFRESH_RUN_DATE = "2025-08-15"

ROUTE_REPORT_KEYS = ("departure", "arrival", *REPORT_KEYS)


def publish_report(
    spark: SparkSession,
    report: DataFrame,
    table: str,
    path: str,
    run_date: str,
    made_from: str | None = None,
) -> DataFrame:
    """Store a report under its run date (a rerun replaces it) and read it back by name.

    Readers see the earlier report until the new one is complete.
    """
    stored, partition = VersionedTable(spark, path, report.schema), partition_name(run_date_partition(run_date))
    stored.replace(report, [partition], made_from=made_from)
    return stored.publish(table, [partition]).where(run_date_filter(run_date)).select(*report.columns)


def daily_fare_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and average fare per leave date, return date, airline and day, for all history."""
    report = daily_fare_report(read_table(spark, tables_dir, "flights"), REPORT_RUN_DATE)
    path, state = table_dir(spark, "daily_report", tables_dir), table_state(spark, tables_dir, "flights")
    return publish_report(spark, report, "daily_report", path, REPORT_RUN_DATE, state)


def daily_fare_report_for_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report restricted to offers observed on the run date itself."""
    report = daily_fare_report(
        read_table(spark, tables_dir, "flights"), DAY_REFRESH_RUN_DATE, scope="run_date"
    )
    return publish_report(
        spark, report, "daily_report_for_day", table_dir(spark, "daily_report_for_day", tables_dir), DAY_REFRESH_RUN_DATE
    )


def route_fare_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with the route added to its key, for several scraped routes."""
    report = daily_fare_report(read_table(spark, tables_dir, "flights"), REPORT_RUN_DATE, keys=ROUTE_REPORT_KEYS)
    return publish_report(spark, report, "route_report", table_dir(spark, "route_report", tables_dir), REPORT_RUN_DATE)


def stored_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report of the run date. It is built only if there is none or the offers have changed since."""
    stored = VersionedTable(spark, table_dir(spark, "daily_report", tables_dir), DAILY_REPORT)
    partition = partition_name(run_date_partition(REPORT_RUN_DATE))
    found = stored.partitions().get(partition)
    if found is None or found.made_from != table_state(spark, tables_dir, "flights"):
        return daily_fare_report_job(spark, tables_dir)
    return stored.read([partition])


def report_cheapest_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard query: cheapest airline per travel dates and day, from the stored report."""
    return cheapest_airline(stored_daily_report(spark, tables_dir))
