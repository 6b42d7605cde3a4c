"""Sketches, sampling, merging and learned models, checked against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from farelake.operators import approx, fares
from farelake.operators.typed import fare_facts
from farelake.sources.tables import read_table


@pytest.fixture(scope="module")
def flights(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "flights").cache()


def test_approx_quantiles_within_rank_bound(flights):
    facts = fare_facts(flights)
    exact = {(r.departure, r.arrival): r for r in fares.fare_percentiles_exact(facts).collect()}
    ranks = {}
    for r in fares.price_ranks(facts, ("departure", "arrival")).collect():
        ranks.setdefault((r.departure, r.arrival), []).append((r.price, r._lo, r._hi))
    for r in approx.approx_fare_quantiles(facts).collect():
        key = (r.departure, r.arrival)
        n = exact[key].offers
        assert r.offers == n
        for q in (10, 50, 90):
            target = math.ceil(q * n / 100)
            lo, hi = next((a, b) for p, a, b in ranks[key] if p == r[f"p{q}"])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_itineraries_close_to_exact(flights):
    facts = fare_facts(flights)
    keys = list(approx.ITINERARY)
    exact = {
        r.scraping_date: r.n
        for r in facts.dropna(subset=[*keys, "scraping_date"])
        .groupBy("scraping_date")
        .agg(F.count_distinct(*keys).alias("n"))
        .collect()
    }
    got = approx.approx_distinct_itineraries(facts).collect()
    close = sum(abs(r.itineraries - exact[r.scraping_date]) <= 0.05 * exact[r.scraping_date] for r in got)
    assert close >= 0.95 * len(got) and all(r.itineraries <= r.rows for r in got)


def test_sample_is_reproducible_and_sized(flights):
    n = flights.count()
    a = {r.id for r in approx.sample_offers(flights).collect()}
    b = {r.id for r in approx.sample_offers(flights).collect()}
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_top_routes_are_the_heavy_hitters(flights):
    rows = flights.dropna(subset=["departure", "arrival"])
    n = rows.count()
    exact = {(r.departure, r.arrival): r["count"] for r in rows.groupBy("departure", "arrival").count().collect()}
    got = {(r.departure, r.arrival): r.est_offers for r in approx.approx_top_routes(flights).collect()}
    assert {k for k, c in exact.items() if c >= 0.051 * n} <= set(got)
    assert all(exact[k] >= 0.049 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def _watched_trips(spark, routes: int, days: int):
    """Invented fares that fall every day on odd routes and rise on even ones; some are zero."""
    day = F.expr("date_add(date'2025-07-02', cast(id % {0} as int))".format(days))
    route = F.floor(F.col("id") / days)
    fare = F.when(F.col("id") % 97 == 0, 0).otherwise(
        3_000_000 + route * 100 + F.when(route % 2 == 1, -1).otherwise(1) * (F.col("id") % days) * 50_000
    )
    return spark.range(routes * days).select(
        "id", F.format_string("R%04d", route).alias("departure"), F.lit("HUB").alias("arrival"),
        F.lit("2025-09-01").alias("date_leave"), F.lit("2025-09-08").alias("date_return"),
        F.lit("08:00").alias("depart_time"), F.lit("09:00").alias("arrive_time"), F.lit("Air").alias("company"),
        fare.cast("long").cast("string").alias("price"), day.cast("string").alias("scraping_date"),
    )
