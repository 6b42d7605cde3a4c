"""Command-line entry for the daily jobs, for ``spark-submit`` or ``python -m farelake.cli [--hive]``.

    report   --tables DIR --warehouse DIR --run-date YYYY-MM-DD [--scope all|run_date] [--by-route]
    ingest   --lake DIR --run-date YYYY-MM-DD (--source-parquet PATH | --jdbc-url URL --jdbc-table NAME)
    resync   --lake DIR --source-parquet PATH     (first run: full load)
    compact  --lake DIR
    export   --tables DIR --out DIR
    extract  --tables DIR --out DIR

Outputs go to the given folders, so a rerun for the same run date replaces
that date's report partition and an ingest resumes from the lake's mark.
Database credentials are read from the environment variables named by
``--jdbc-user-env`` and ``--jdbc-password-env``, never from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelake.operators.report import daily_fare_report, parse_run_date
from farelake.operators.upkeep import compact, resync_with_source
from farelake.plans.files import clean_export
from farelake.plans.pages import run_extraction
from farelake.plans.reports import ROUTE_REPORT_KEYS, publish_report
from farelake.schemas import KEYED_RAW_OFFER, LAKE_SCHEMA, REPORT_KEYS
from farelake.session import build_session
from farelake.sinks.files import csv_export
from farelake.sinks.versioned import VersionedTable
from farelake.sources.jdbc import JdbcSource, ReadSplit, jdbc_incremental_scan
from farelake.sources.lake import ingest_to_lake
from farelake.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelake", description="Airfare ETL jobs on Spark")
    parser.add_argument("--hive", action="store_true", help="register tables in the Hive metastore")
    sub = parser.add_subparsers(dest="command", required=True)

    report = sub.add_parser("report", help="store the daily fare report under the run date")
    report.add_argument("--tables", required=True)
    report.add_argument("--warehouse", required=True)
    report.add_argument("--run-date", required=True)
    report.add_argument("--scope", choices=("all", "run_date"), default="all")
    report.add_argument("--by-route", action="store_true", help="add the route to the report key")
    report.add_argument("--table", default="daily_report")

    ingest = sub.add_parser("ingest", help="append new offers to the date-partitioned lake")
    ingest.add_argument("--lake", required=True)
    ingest.add_argument("--run-date", required=True)
    ingest.add_argument("--key", default="id")
    src = ingest.add_mutually_exclusive_group(required=True)
    src.add_argument("--source-parquet")
    src.add_argument("--jdbc-url")
    ingest.add_argument("--jdbc-table", default="flights")
    ingest.add_argument("--jdbc-driver")
    ingest.add_argument(
        "--jdbc-split", nargs=3, type=int, metavar=("LOWER", "UPPER", "PARTITIONS"),
        help="read in parallel: so many range queries over the key between these values",
    )
    ingest.add_argument("--jdbc-user-env", default="FARELAKE_DB_USER")
    ingest.add_argument("--jdbc-password-env", default="FARELAKE_DB_PASSWORD")

    resync = sub.add_parser("resync", help="load new, corrected and deleted offers into a lake by observation day")
    resync.add_argument("--lake", required=True)
    resync.add_argument("--source-parquet", required=True)

    compacted = sub.add_parser("compact", help="merge the small files of a lake by observation day")
    compacted.add_argument("--lake", required=True)

    export = sub.add_parser("export", help="export the offer table as CSV without currency symbols")
    export.add_argument("--tables", required=True)
    export.add_argument("--out", required=True)

    extract = sub.add_parser("extract", help="turn captured result pages into offers and reports")
    extract.add_argument("--tables", required=True)
    extract.add_argument("--out", required=True)
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one job described by command-line arguments on ``spark``."""
    args = _parser().parse_args(list(argv))
    if args.command == "report":
        parse_run_date(args.run_date)
        keys = ROUTE_REPORT_KEYS if args.by_route else REPORT_KEYS
        raw = read_table(spark, args.tables, "flights")
        report = daily_fare_report(raw, args.run_date, keys=keys, scope=args.scope)
        publish_report(spark, report, args.table, f"{args.warehouse.rstrip('/')}/{args.table}", args.run_date)
    elif args.command == "ingest":
        parse_run_date(args.run_date)
        if args.source_parquet:
            source = spark.read.parquet(args.source_parquet)
        else:
            props = {
                k: v
                for k, v in (
                    ("user", os.environ.get(args.jdbc_user_env)),
                    ("password", os.environ.get(args.jdbc_password_env)),
                )
                if v
            }
            split = ReadSplit(args.key, *args.jdbc_split) if args.jdbc_split else None
            db = JdbcSource(url=args.jdbc_url, driver=args.jdbc_driver, properties=props)

            def source(mark):
                return jdbc_incremental_scan(spark, db, args.jdbc_table, args.key, mark, split)

        ingest_to_lake(spark, source, args.lake, args.run_date, key=args.key)
    elif args.command == "resync":
        offers = spark.read.parquet(args.source_parquet).select(*KEYED_RAW_OFFER.names)
        resync_with_source(VersionedTable(spark, args.lake, LAKE_SCHEMA), offers)
    elif args.command == "compact":
        compact(VersionedTable(spark, args.lake, LAKE_SCHEMA))
    elif args.command == "export":
        flights = read_table(spark, args.tables, "flights").select(*KEYED_RAW_OFFER.names)
        csv_export(clean_export(flights), args.out)
    elif args.command == "extract":
        pages = read_table(spark, args.tables, "result_pages")
        run_extraction(spark, pages, read_table(spark, args.tables, "searches"), args.out)


def main(argv: Sequence[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    spark = build_session(app_name="farelake", hive=_parser().parse_args(argv).hive)
    run(spark, argv)


if __name__ == "__main__":
    main()
