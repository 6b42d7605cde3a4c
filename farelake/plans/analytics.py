"""Fare analytics and data-quality jobs over the table folder.

Each job reads the ``flights`` offer store (and the airline list or searches
where needed), applies one operator and returns the result; Spark prunes the
scan to the columns the operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import airlines as air
from farelake.operators import approx, fares, models, network, quality, trips
from farelake.operators.typed import fare_facts, repaired_clocks, typed_offers, validated_offers
from farelake.session import new_work_dir, table_dir
from farelake.sinks.warehouse import write_few_partitions
from farelake.sources import ranges
from farelake.sources.tables import read_table, table_path


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flights")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_facts(_flights(spark, tables_dir))


def typed_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored offer with typed dates, fare and padded clocks."""
    return typed_offers(_flights(spark, tables_dir))


def repair_noon_midnight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clocks with hours 00 and 12 swapped back, and trip durations."""
    return repaired_clocks(_flights(spark, tables_dir))


def validate_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every stored offer; valid rows go to the typed table, the rest to quarantine.

    One pass writes both, partitioned by ``valid``: ``valid=true`` is the
    typed offer table and ``valid=false`` the quarantine with its problems.
    """
    out = new_work_dir(spark, "validated_offers")
    checked = validated_offers(_flights(spark, tables_dir))
    write_few_partitions(checked, out, "valid")
    stored = spark.read.schema(checked.schema).parquet(out)
    return stored.select("id", "valid", "problems")


def cheapest_offer_per_search_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.cheapest_offer_per_search_day(_facts(spark, tables_dir))


def top_k_cheapest_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.top_k_cheapest_offers(_facts(spark, tables_dir), k=5)


def fare_trend_by_days_ahead_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_trend_by_days_ahead(_facts(spark, tables_dir))


def day_over_day_fare_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.day_over_day_fare_change(_facts(spark, tables_dir))


def airline_price_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.airline_price_rank(_facts(spark, tables_dir))


def route_daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.route_daily_summary(_facts(spark, tables_dir))


def unpriced_share_by_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.unpriced_share_by_airline(_facts(spark, tables_dir))


def lowest_fare_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.lowest_fare_calendar(_facts(spark, tables_dir))


def weekday_fare_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.weekday_fare_pivot(_facts(spark, tables_dir))


def fare_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_rollup(_facts(spark, tables_dir))


def fare_by_stay_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_by_stay_length(_facts(spark, tables_dir))


def flight_duration_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.flight_duration_stats(_flights(spark, tables_dir))


def departure_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.departure_hour_profile(_flights(spark, tables_dir))


def search_fare_asof_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    searches = read_table(spark, tables_dir, "searches")
    return fares.search_fare_asof(searches, _facts(spark, tables_dir))


def search_offer_yield_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.search_offer_yield(read_table(spark, tables_dir, "searches"), _facts(spark, tables_dir))


def fare_drop_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_drop_alerts(_facts(spark, tables_dir))


def fare_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_outliers(_facts(spark, tables_dir))


def airline_market_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.airline_market_share(_facts(spark, tables_dir))


def weekly_fare_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.weekly_fare_index(_facts(spark, tables_dir))


def fare_percentiles_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.fare_percentiles_exact(_facts(spark, tables_dir))


def route_observation_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fares.route_observation_gaps(_facts(spark, tables_dir))


def approx_fare_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_fare_quantiles(_facts(spark, tables_dir))


def approx_distinct_itineraries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_itineraries(_facts(spark, tables_dir))


def sample_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 1% Bernoulli sample drawn straight from the scan.

    The scan is not spread over the cores first, so which rows are drawn
    depends only on the input files and the seed, not on the cluster size.
    """
    raw = spark.read.parquet(table_path(tables_dir, "flights"))
    return approx.sample_offers(raw, fraction=0.01, seed=42)


def approx_top_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_routes(_flights(spark, tables_dir), min_share=0.05)


def raw_format_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_format_profile(_flights(spark, tables_dir))


def duplicate_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_offers(_flights(spark, tables_dir))


def distinct_offers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.distinct_offers(_flights(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(_flights(spark, tables_dir))


def unparsed_price_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unparsed_price_texts(_flights(spark, tables_dir))


def merge_offers_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every stored offer into the lasting table keyed by offer identity."""
    offers = typed_offers(_flights(spark, tables_dir))
    return quality.merge_offers(offers, table_dir(spark, "merged_offers", tables_dir))


def unknown_airlines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.unknown_airlines(_flights(spark, tables_dir), read_table(spark, tables_dir, "airlines"))


def offers_with_airline_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.offers_with_airline_codes(_flights(spark, tables_dir), read_table(spark, tables_dir, "airlines"))


def canonical_airline_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return air.canonical_airline_names(_flights(spark, tables_dir), read_table(spark, tables_dir, "airlines"))


def route_reachability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.route_reachability(_flights(spark, tables_dir))


def cheapest_connection_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.cheapest_connection_paths(_facts(spark, tables_dir))


def fare_prediction_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the fare model, save the fitted pipeline for scoring, return its metrics."""
    model, metrics = models.train_fare_model(_flights(spark, tables_dir))
    if model is not None:
        model.write().overwrite().save(new_work_dir(spark, "fare_model"))
    return metrics


def price_drop_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_drop_forecast(_flights(spark, tables_dir))


def fare_level_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fare_level_clusters(_flights(spark, tables_dir))


def offer_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.offer_anomaly_scores(_flights(spark, tables_dir))


def fare_history_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged fare of the offers searched daily, stored as a table."""
    path = table_dir(spark, "fare_history", tables_dir)
    periods = trips.fare_history_periods(read_table(spark, tables_dir, "watched_offers"))
    periods.write.mode("overwrite").parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def booking_rule_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.booking_rule_backtest(read_table(spark, tables_dir, "watched_offers"))


def flexible_date_savings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.flexible_date_savings(_flights(spark, tables_dir))


def airline_price_followers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.airline_price_followers(read_table(spark, tables_dir, "watched_offers"))


# Parallel readers of the offer source.
READ_RANGES = 16


def parallel_read_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id ranges in which the offer source is read, with the rows that each gave."""
    offers = _flights(spark, tables_dir)
    return ranges.range_sizes(offers, "id", ranges.key_ranges(offers, "id", READ_RANGES))
