"""Each query agrees with its independently written DuckDB reference SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from farelake.operators import reference_sql as ref
from farelake.plans import analytics, files, pages, reports

from tests.compare import difference

TABLES = ("flights", "airlines", "searches", "result_pages", "snapshot_lines", "dump_lines", "documents", "watched_offers")

CASES = {
    "fare_history_periods": (analytics.fare_history_periods_job, ref.FARE_HISTORY_PERIODS_SQL),
    "booking_rule_backtest": (analytics.booking_rule_backtest_job, ref.BOOKING_RULE_BACKTEST_SQL),
    "typed_offers": (analytics.typed_offers_job, ref.TYPED_OFFERS_SQL),
    "daily_fare_report": (reports.daily_fare_report_job, ref.DAILY_FARE_REPORT_SQL),
    "daily_fare_report_for_day": (reports.daily_fare_report_for_day_job, ref.DAILY_FARE_REPORT_FOR_DAY_SQL),
    "route_fare_report": (reports.route_fare_report_job, ref.ROUTE_FARE_REPORT_SQL),
    "report_cheapest_airline": (reports.report_cheapest_airline_job, ref.REPORT_CHEAPEST_AIRLINE_SQL),
    "cheapest_offer_per_search_day": (
        analytics.cheapest_offer_per_search_day_job,
        ref.CHEAPEST_OFFER_PER_SEARCH_DAY_SQL,
    ),
    "top_k_cheapest_offers": (analytics.top_k_cheapest_offers_job, ref.TOP_K_CHEAPEST_OFFERS_SQL),
    "fare_trend_by_days_ahead": (analytics.fare_trend_by_days_ahead_job, ref.FARE_TREND_BY_DAYS_AHEAD_SQL),
    "day_over_day_fare_change": (analytics.day_over_day_fare_change_job, ref.DAY_OVER_DAY_FARE_CHANGE_SQL),
    "airline_price_rank": (analytics.airline_price_rank_job, ref.AIRLINE_PRICE_RANK_SQL),
    "route_daily_summary": (analytics.route_daily_summary_job, ref.ROUTE_DAILY_SUMMARY_SQL),
    "unpriced_share_by_airline": (analytics.unpriced_share_by_airline_job, ref.UNPRICED_SHARE_BY_AIRLINE_SQL),
    "lowest_fare_calendar": (analytics.lowest_fare_calendar_job, ref.LOWEST_FARE_CALENDAR_SQL),
    "weekday_fare_pivot": (analytics.weekday_fare_pivot_job, ref.WEEKDAY_FARE_PIVOT_SQL),
    "fare_rollup": (analytics.fare_rollup_job, ref.FARE_ROLLUP_SQL),
    "fare_by_stay_length": (analytics.fare_by_stay_length_job, ref.FARE_BY_STAY_LENGTH_SQL),
    "repair_noon_midnight": (analytics.repair_noon_midnight_job, ref.REPAIR_NOON_MIDNIGHT_SQL),
    "flight_duration_stats": (analytics.flight_duration_stats_job, ref.FLIGHT_DURATION_STATS_SQL),
    "departure_hour_profile": (analytics.departure_hour_profile_job, ref.DEPARTURE_HOUR_PROFILE_SQL),
    "search_fare_asof": (analytics.search_fare_asof_job, ref.SEARCH_FARE_ASOF_SQL),
    "search_offer_yield": (analytics.search_offer_yield_job, ref.SEARCH_OFFER_YIELD_SQL),
    "fare_drop_alerts": (analytics.fare_drop_alerts_job, ref.FARE_DROP_ALERTS_SQL),
    "fare_outliers": (analytics.fare_outliers_job, ref.FARE_OUTLIERS_SQL),
    "airline_market_share": (analytics.airline_market_share_job, ref.AIRLINE_MARKET_SHARE_SQL),
    "weekly_fare_index": (analytics.weekly_fare_index_job, ref.WEEKLY_FARE_INDEX_SQL),
    "fare_percentiles_exact": (analytics.fare_percentiles_exact_job, ref.FARE_PERCENTILES_EXACT_SQL),
    "route_observation_gaps": (analytics.route_observation_gaps_job, ref.ROUTE_OBSERVATION_GAPS_SQL),
    "raw_format_profile": (analytics.raw_format_profile_job, ref.RAW_FORMAT_PROFILE_SQL),
    "duplicate_offers": (analytics.duplicate_offers_job, ref.DUPLICATE_OFFERS_SQL),
    "distinct_offers": (analytics.distinct_offers_job, ref.DISTINCT_OFFERS_SQL),
    "late_arrivals": (analytics.late_arrivals_job, ref.LATE_ARRIVALS_SQL),
    "unparsed_price_texts": (analytics.unparsed_price_texts_job, ref.UNPARSED_PRICE_TEXTS_SQL),
    "merge_offers_latest": (analytics.merge_offers_latest_job, ref.MERGE_OFFERS_LATEST_SQL),
    "validate_offers": (analytics.validate_offers_job, ref.VALIDATE_OFFERS_SQL),
    "invalid_searches": (pages.invalid_searches_job, ref.INVALID_SEARCHES_SQL),
    "search_grid": (pages.search_grid_job, ref.SEARCH_GRID_SQL),
    "search_urls": (pages.search_urls_job, ref.SEARCH_URLS_SQL),
    "route_reachability": (analytics.route_reachability_job, ref.ROUTE_REACHABILITY_SQL),
    "flexible_date_savings": (analytics.flexible_date_savings_job, ref.FLEXIBLE_DATE_SAVINGS_SQL),
    "airline_price_followers": (analytics.airline_price_followers_job, ref.AIRLINE_PRICE_FOLLOWERS_SQL),
    "word_count": (files.word_count_job, ref.WORD_COUNT_SQL),
    "export_clean_offers": (files.export_clean_offers_job, ref.EXPORT_CLEAN_OFFERS_SQL),
    "backfill_from_snapshots": (files.backfill_from_snapshots_job, ref.BACKFILL_FROM_SNAPSHOTS_SQL),
    "load_sql_dump": (files.load_sql_dump_job, ref.LOAD_SQL_DUMP_SQL),
    "dump_to_lake": (files.dump_to_lake_job, ref.DUMP_TO_LAKE_SQL),
    "dump_table_counts": (files.dump_table_counts_job, ref.DUMP_TABLE_COUNTS_SQL),
    "snapshot_file_checks": (files.snapshot_file_checks_job, ref.SNAPSHOT_FILE_CHECKS_SQL),
}


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = _duck(folder).execute(sql)
    cols = [d[0] for d in expected.description]
    assert got.columns == cols, f"{name}: columns {got.columns} != {cols}"
    diff = difference([tuple(r) for r in got.collect()], expected.fetchall())
    assert not diff, f"{name}: {diff}"


def test_a_further_day_of_fare_history_equals_a_rebuild(spark, folder):
    from farelake.functions.parsing import parse_mixed_date
    from farelake.operators.trips import fare_history_periods

    offers = spark.read.parquet(os.path.join(folder, "watched_offers.parquet"))
    earlier = fare_history_periods(offers.where(parse_mixed_date("scraping_date") < "2025-07-20"))
    rebuilt = fare_history_periods(offers)
    grown = fare_history_periods(offers, earlier).select(rebuilt.columns)
    assert sorted(grown.collect(), key=str) == sorted(rebuilt.collect(), key=str)
