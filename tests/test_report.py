"""The daily fare report: values, storage under the run date, and its plan."""

from __future__ import annotations

import datetime as dt

import pytest

from farelake.operators.report import cheapest_airline, daily_fare_report, run_date_filter
from farelake.schemas import KEYED_RAW_OFFER
from farelake.sinks.warehouse import store_table


def _offer(i, dl, dr, company, price, sd):
    return (i, "HCM", "HAN", dl, dr, "08:00", "10:10", company, price, sd)


# Invented offers on one route: mixed date formats, a price sorting wrongly as
# text, a repeated row, missing-price forms and an airline without any price.
SMALL = [
    _offer(1, "03/04/2024", "10/04/2024", "Alder Air", "9,000,000", "01/03/2024"),
    _offer(2, "2024-04-03", "2024-04-10", "Alder Air", "₫12,000,000", "2024-03-01"),
    _offer(3, "2024-04-03", "2024-04-10", "Alder Air", "₫12,000,000", "2024-03-01"),
    _offer(4, "2024-04-03", "2024-04-10", "Alder Air", " N/A", "2024-03-01"),
    _offer(5, "03/04/2024", "10/04/2024", "Birch Jet", "N/A", "01/03/2024"),
    _offer(6, "2024-04-03", "2024-04-10", "Birch Jet", None, "2024-03-01"),
]


@pytest.fixture
def small(spark):
    return spark.createDataFrame(SMALL, KEYED_RAW_OFFER)


def test_small_report(small):
    rows = {r["company"]: r for r in daily_fare_report(small, "2024-03-02").collect()}
    assert set(rows) == {"Alder Air", "Birch Jet"}
    alder = rows["Alder Air"]
    assert (alder.date_leave, alder.date_return, alder.scraping_date) == (
        dt.date(2024, 4, 3),
        dt.date(2024, 4, 10),
        dt.date(2024, 3, 1),
    )
    assert alder.min_price == 9_000_000 and alder.avg_price == 11_000_000.0
    assert rows["Birch Jet"].min_price is None and rows["Birch Jet"].avg_price is None
    assert (alder.year, alder.month, alder.day) == ("2024", "03", "02")


def test_null_keys_form_their_own_group(spark):
    df = spark.createDataFrame(
        [_offer(1, None, "2024-04-10", None, "5", "2024-03-01"), _offer(2, None, "2024-04-10", None, "7", "2024-03-01")],
        KEYED_RAW_OFFER,
    )
    rows = daily_fare_report(df, "2024-03-02").collect()
    assert len(rows) == 1 and rows[0].min_price == 5 and rows[0].avg_price == 6.0


def test_scope_run_date_keeps_only_that_day(small):
    assert daily_fare_report(small, "2024-03-01", scope="run_date").count() == 2
    assert daily_fare_report(small, "2024-03-02", scope="run_date").count() == 0


@pytest.mark.parametrize("bad", ["2024-3-1", "01/03/2024", "2024-02-30", "", None])
def test_run_date_is_validated(small, bad):
    with pytest.raises(ValueError):
        daily_fare_report(small, bad)


def test_rerun_replaces_only_its_partition_and_is_queryable(spark, small, scratch_dir):
    path = f"{scratch_dir}/report"
    store_table(spark, daily_fare_report(small, "2024-03-01"), "test_daily_report", path)
    store_table(spark, daily_fare_report(small, "2024-03-02"), "test_daily_report", path)
    store_table(spark, daily_fare_report(small, "2024-03-02"), "test_daily_report", path)
    counts = {
        r["day"]: r["n"]
        for r in spark.sql("SELECT day, COUNT(*) AS n FROM test_daily_report GROUP BY day").collect()
    }
    assert counts == {"01": 2, "02": 2}
    pruned = spark.table("test_daily_report").where(run_date_filter("2024-03-02"))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    best = cheapest_airline(pruned).collect()
    assert [(r.company, r.min_price, r.airlines_priced) for r in best] == [("Alder Air", 9_000_000, 1)]


def test_report_plan_prunes_columns_and_shuffles_once(spark, scratch_dir):
    path = f"{scratch_dir}/flights"
    spark.createDataFrame(SMALL, KEYED_RAW_OFFER).write.parquet(path)
    report = daily_fare_report(spark.read.parquet(path), "2024-03-02")
    plan = report._jdf.queryExecution().executedPlan().toString()
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "depart_time" not in read_schema and "departure" not in read_schema
    physical = report._jdf.queryExecution().sparkPlan().toString()
    assert physical.count("Exchange") <= 1
    assert "BatchEvalPython" not in physical and "ArrowEvalPython" not in physical
    day_filter = daily_fare_report(spark.read.parquet(path), "2024-03-01", scope="run_date")
    assert day_filter.count() == 2


def test_a_rerun_keeps_the_partitions_of_other_run_dates(spark, data_root):
    from farelake.operators.report import daily_fare_report
    from farelake.plans import reports
    from farelake.session import table_dir
    from farelake.sources.tables import read_table

    tables = f"{data_root}/sf0.001"
    other = daily_fare_report(read_table(spark, tables, "flights"), "2025-01-31")
    reports.publish_report(spark, other, "daily_report", table_dir(spark, "daily_report", tables), "2025-01-31")
    for _ in range(2):
        count = reports.daily_fare_report_job(spark, tables).count()
    stored = spark.table("daily_report").groupBy("year", "month", "day").count().collect()
    assert len(stored) == 2 and {r["count"] for r in stored} == {count}


def test_a_rerun_without_rows_empties_its_partition(spark, scratch_dir):
    from farelake.sinks.warehouse import replace_partition

    rows = spark.createDataFrame([(1, "01"), (2, "01")], "price long, day string")
    for day, part in (("01", rows), ("02", rows), ("01", rows.limit(0))):
        replace_partition(part, scratch_dir + "/t", {"day": day})
    assert [tuple(r) for r in spark.read.parquet(scratch_dir + "/t").groupBy("day").count().collect()] == [(2, 2)]


def test_day_report_filters_days_in_the_scan(spark, data_root):
    from farelake.operators.report import daily_fare_report

    raw = spark.read.parquet(f"{data_root}/sf0.001/flights.parquet")
    plan = daily_fare_report(raw, "2025-08-15", scope="run_date")._jdf.queryExecution().executedPlan().toString()
    assert "In(scraping_date" in plan


def test_quarantined_rows_keep_their_texts(spark):
    from farelake.operators.typed import validated_offers
    from farelake.schemas import KEYED_RAW_OFFER

    good = (1, "AAA", "BBB", "2025-07-10", "2025-07-12", "7:00", "9:00", "Air", "1,000", "2025-07-01")
    rows = spark.createDataFrame([good, (2, *good[1:3], "soon", *good[4:])], KEYED_RAW_OFFER)
    found = {r.id: r for r in validated_offers(rows).collect()}
    assert found[1].valid and found[1].stored_date_leave is None
    assert not found[2].valid and found[2].date_leave is None and found[2].stored_date_leave == "soon"
