"""The command-line entry: report reruns, lake ingestion and export."""

from __future__ import annotations

import pytest

from farelake.cli import run
from farelake.schemas import KEYED_RAW_OFFER, LAKE_SCHEMA
from farelake.sinks.files import read_csv_export
from farelake.sinks.versioned import VersionedTable


def _tables(spark, folder):
    rows = [
        (1, "AAA", "BBB", "2025-07-10", "2025-07-12", "7:00", "9:00", "Air", "₫1,000", "2025-07-01"),
        (2, "AAA", "BBB", "2025-07-10", "2025-07-12", "8:00", "9:30", "Air", "N/A", "2025-07-01"),
    ]
    spark.createDataFrame(rows, KEYED_RAW_OFFER).write.parquet(f"{folder}/flights.parquet")


def test_report_rerun_and_export(spark, scratch_dir):
    _tables(spark, scratch_dir)
    for day in ("2025-09-01", "2025-09-01", "2025-09-02"):
        run(spark, ["report", "--tables", scratch_dir, "--warehouse", f"{scratch_dir}/wh", "--run-date", day,
                    "--table", "cli_report"])
    days = sorted(r.day for r in spark.table("cli_report").collect())
    assert days == ["01", "02"]
    run(spark, ["export", "--tables", scratch_dir, "--out", f"{scratch_dir}/export"])
    prices = sorted(r.price for r in read_csv_export(spark, f"{scratch_dir}/export", KEYED_RAW_OFFER).collect())
    assert prices == ["1,000", "N/A"]


def test_ingest_from_parquet_and_bad_date(spark, scratch_dir):
    _tables(spark, scratch_dir)
    args = ["ingest", "--lake", f"{scratch_dir}/lake", "--source-parquet", f"{scratch_dir}/flights.parquet"]
    run(spark, [*args, "--run-date", "2025-09-01"])
    run(spark, [*args, "--run-date", "2025-09-02"])
    assert spark.read.parquet(f"{scratch_dir}/lake").count() == 2
    with pytest.raises(ValueError):
        run(spark, [*args, "--run-date", "09/03/2025"])


def test_resync_loads_a_new_lake_and_compaction_keeps_it(spark, scratch_dir):
    _tables(spark, scratch_dir)
    lake = VersionedTable(spark, f"{scratch_dir}/lake", LAKE_SCHEMA)
    for _ in range(2):
        run(spark, ["resync", "--lake", lake.path, "--source-parquet", f"{scratch_dir}/flights.parquet"])
    run(spark, ["compact", "--lake", lake.path])
    assert sorted((r["id"], r["month"]) for r in lake.read().collect()) == [(1, "07"), (2, "07")] and len(lake.loads()) == 2


def test_a_rerun_without_offers_empties_its_report(spark, scratch_dir):
    _tables(spark, scratch_dir)
    args = ["--warehouse", f"{scratch_dir}/wh", "--run-date", "2025-07-01", "--scope", "run_date", "--table", "rerun_report"]
    run(spark, ["report", "--tables", scratch_dir, *args])
    assert spark.table("rerun_report").count() == 1
    spark.createDataFrame([], KEYED_RAW_OFFER).write.parquet(f"{scratch_dir}/none/flights.parquet")
    run(spark, ["report", "--tables", f"{scratch_dir}/none", *args])
    assert spark.table("rerun_report").count() == 0
