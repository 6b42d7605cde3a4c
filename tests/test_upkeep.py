"""Versioned tables, and keeping lakes and reports in line with their source."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelake.operators import upkeep
from farelake.operators.report import fare_report
from farelake.operators.report_refresh import add_offers, current_report, refresh_report, report_table
from farelake.operators.typed import fare_facts
from farelake.plans import reports
from farelake.schemas import KEYED_RAW_OFFER, LAKE_SCHEMA, PARTITION_COLUMNS
from farelake.sinks.versioned import VersionedTable, partition_name

JULY_1, JULY_2 = "year=2025/month=07/day=01", "year=2025/month=07/day=02"
NO_DAY = partition_name(dict.fromkeys(PARTITION_COLUMNS))


def _offers(spark, changes: dict | None = None, ids=range(1, 13)):
    """Offers of July 1 (odd ids) and 2, the last one with an unreadable day; ``changes`` sets prices, None deletes."""
    changes = changes or {}
    rows = [
        (i, "AAA", "BBB", "2025-07-10", "2025-07-12", "7:00", None, f"Air {i % 3}", changes.get(i, f"{i},000"),
         "?" if i == 12 else ("2025-07-02", "2025-07-01")[i % 2])
        for i in ids if changes.get(i, "") is not None
    ]
    return spark.createDataFrame(rows, KEYED_RAW_OFFER)


@pytest.fixture
def lake(spark, scratch_dir):
    return VersionedTable(spark, f"{scratch_dir}/a lake's", LAKE_SCHEMA)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_loads_are_stored_once_and_replace_whole_partitions(spark, lake):
    assert lake.read().count() == 0 and lake.partitions() == {}
    offers = upkeep.observation_day_partitions(_offers(spark))
    assert lake.append(offers, "first") and not lake.append(offers, "first")
    assert _rows(lake.read()) == _rows(offers)
    lake.replace(offers.where("id = 1"), [JULY_1])
    lake.replace(offers.limit(0), [JULY_2])
    assert sorted(r["id"] for r in lake.read().collect()) == [1, 12]
    with pytest.raises(ValueError):
        lake.replace(offers, [JULY_1])
    assert lake.read().count() == 2 and lake.read([JULY_1]).count() == 1


def test_a_failed_write_leaves_the_old_rows_readable(spark, lake):
    offers = upkeep.observation_day_partitions(_offers(spark))
    lake.append(offers)
    table = lake.publish("kept_offers")
    broken = offers.where("month = '07'").withColumn("price", F.when(F.col("id") < 9, "0").otherwise(F.raise_error(F.lit("stop")).cast("string")))
    with pytest.raises(Exception, match="stop"):
        lake.replace(broken, [JULY_1, JULY_2])
    assert _rows(lake.read()) == _rows(table) == _rows(offers)
    lake.replace(offers.limit(0), [JULY_1])
    assert _rows(lake.publish("kept_offers")) == _rows(offers.where("day = '02' OR day IS NULL"))


def test_resync_rewrites_only_days_that_differ(spark, lake):
    lake.append(upkeep.observation_day_partitions(_offers(spark, ids=range(1, 12))))
    before = lake.partitions()
    source = _offers(spark, {3: "9", 5: None}, ids=range(1, 12))
    changes = {r["id"]: (r["action"], r["changed_columns"]) for r in upkeep.resync_with_source(lake, source).collect()}
    assert changes == {3: ("update", ["price"]), 5: ("delete", [])}
    assert _rows(lake.read().select(source.columns)) == _rows(source)
    assert lake.partitions()[JULY_2] == before[JULY_2] and lake.partitions()[JULY_1] != before[JULY_1]
    loads = len(lake.loads())
    assert upkeep.resync_with_source(lake, source).count() == 0 and len(lake.loads()) == loads
    moved = source.withColumn("scraping_date", F.when(F.col("id") == 1, "2025-07-02").otherwise(F.col("scraping_date")))
    assert [tuple(r) for r in upkeep.resync_with_source(lake, moved).collect()] == [(1, "update", ["scraping_date"])]
    assert _rows(lake.read().select(source.columns)) == _rows(moved)


def test_null_and_empty_texts_differ(spark):
    one = upkeep.observation_day_partitions(_offers(spark, {1: ""}))
    other = one.withColumns({"price": F.when(F.col("id") != 1, F.col("price"))})
    assert upkeep.changed_partitions(one, other) == [JULY_1]
    shifted = one.withColumns({"depart_time": F.col("arrive_time"), "arrive_time": F.col("depart_time")})
    assert len(upkeep.changed_partitions(one, shifted)) == 3


@pytest.mark.parametrize("names", [[], [JULY_1], [JULY_2, NO_DAY], [NO_DAY]])
def test_days_are_found_in_both_spellings(spark, names):
    texts = ["2025-07-01", "01/07/2025", "2025-07-02", "02/07/2025", "07/02/2025", "2025-7-1", "?", "", None]
    days = upkeep.observation_day_partitions(spark.createDataFrame([(t,) for t in texts], "scraping_date string"))
    assert _rows(days.where(upkeep.in_partitions(names))) == _rows(days.where(upkeep.partition_of_row().isin(names)))


def test_loads_keep_a_file_open_per_day_instead_of_sorting(spark, lake, monkeypatch):
    settings, conf = [], type(spark.conf)
    monkeypatch.setattr(conf, "set", lambda self, key, value, put=conf.set: (settings.append((key, value)), put(self, key, value)))
    offers = upkeep.observation_day_partitions(_offers(spark))
    lake.append(offers)
    assert ("spark.sql.maxConcurrentOutputFileWriters", "100") in settings and _rows(lake.read()) == _rows(offers)


def test_compaction_keeps_rows_and_runs_once(spark, lake):
    offers = upkeep.observation_day_partitions(_offers(spark))
    for i in range(1, 13):
        lake.append(offers.where(F.col("id") == i))
    found = {r["day"]: (r["rows"], r["files_before"], r["files_after"]) for r in upkeep.compact(lake).collect()}
    assert found == {"01": (6, 6, 1), "02": (5, 5, 1), None: (1, 1, 1)}
    assert _rows(lake.read()) == _rows(offers)
    loads = len(lake.loads())
    assert all(r["files_before"] == r["files_after"] for r in upkeep.compact(lake).collect()) and len(lake.loads()) == loads


def test_compaction_counts_files_without_reading_them_again(spark, lake):
    offers = upkeep.observation_day_partitions(_offers(spark))
    july_1 = F.coalesce(F.col("day") == "01", F.lit(False))
    for rows in (offers.where(july_1 & (F.col("id") < 6)), offers.where(july_1 & (F.col("id") >= 6)), offers.where(~july_1)):
        lake.append(rows.coalesce(1))
    found = upkeep.compact(lake)
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    # Only the first day had more than one file.
    assert {(r["day"], r["files_before"], r["files_after"]) for r in found.collect()} == {("01", 2, 1), ("02", 1, 1), (None, 1, 1)}
    assert [len(load["replaced"]) for load in lake.loads()] == [0, 0, 0, 1] and _rows(lake.read()) == _rows(offers)


def test_large_partitions_are_compacted_into_several_files(spark, lake):
    offers = upkeep.observation_day_partitions(_offers(spark, ids=range(1, 4000)))
    for remainder in range(4):
        lake.append(offers.where(F.col("id") % 4 == remainder))
    files = {r["day"]: r["files_after"] for r in upkeep.compact(lake, file_bytes=20_000).collect()}
    assert 1 < files["01"] < 4 and _rows(lake.read()) == _rows(offers)


def _rebuilt(offers):
    return _rows(fare_report(fare_facts(offers)))


def test_report_follows_its_offers(spark, scratch_dir):
    report = report_table(spark, f"{scratch_dir}/report")
    offers = _offers(spark)
    for low, high in ((0, 5), (5, 12)):
        batch = offers.where((F.col("id") > low) & (F.col("id") <= high))
        assert add_offers(report, batch, f"to {high}") and not add_offers(report, batch, f"to {high}")
        assert _rows(current_report(report)) == _rebuilt(offers.where(F.col("id") <= high))
    july_2 = report.partitions()[JULY_2]
    changed = _offers(spark, {1: None, 3: "N/A", 7: None})
    assert {r["action"] for r in refresh_report(report, changed).collect()} == {"delete", "update"}
    assert _rows(current_report(report)) == _rebuilt(changed) and report.partitions()[JULY_2] == july_2
    loads = len(report.loads())
    assert refresh_report(report, changed).count() == 0 and len(report.loads()) == loads


def test_a_refresh_reads_the_offers_twice(spark, scratch_dir):
    """Once to find the days that differ, once to build them anew."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    offers, report = _offers(spark), report_table(spark, f"{scratch_dir}/report")
    refresh_report(report, offers.mapInArrow(counted, offers.schema))
    assert read.value == 2 * 12 and _rows(current_report(report)) == _rebuilt(offers)


def test_dashboard_reads_only_the_stored_report(spark, scratch_dir):
    _offers(spark).write.parquet(f"{scratch_dir}/flights.parquet")
    first = _rows(reports.report_cheapest_airline_job(spark, scratch_dir))
    again = reports.report_cheapest_airline_job(spark, scratch_dir)
    assert _rows(again) == first and "flights" not in again._jdf.queryExecution().toString()
    _offers(spark, {2: "1"}).write.mode("overwrite").parquet(f"{scratch_dir}/flights.parquet")
    assert _rows(reports.report_cheapest_airline_job(spark, scratch_dir)) != first
