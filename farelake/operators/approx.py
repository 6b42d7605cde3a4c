"""Sketch-based and sampled views of the offer store, for large histories.

All of them are one-pass aggregations whose partial state is bounded
(quantile summaries, HyperLogLog registers, per-route counters) and merges on
the reduce side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROUTE = ("departure", "arrival")


def approx_fare_quantiles(
    facts: DataFrame, percents: tuple[int, ...] = (10, 50, 90), accuracy: int = 1000
) -> DataFrame:
    """Approximate fare percentiles per route (rank error about ``n / accuracy``)."""
    priced = facts.dropna(subset=["price"])
    qs = F.percentile_approx("price", [p / 100 for p in percents], accuracy)
    return (
        priced.groupBy(*ROUTE)
        .agg(F.count(F.lit(1)).alias("offers"), qs.alias("_q"))
        .select(*ROUTE, "offers", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(percents)])
    )


ITINERARY = ("departure", "arrival", "date_leave", "date_return", "company", "depart_time")


def approx_distinct_itineraries(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per observation day, the row count and a HyperLogLog++ estimate of distinct itineraries."""
    rows = facts.dropna(subset=[*ITINERARY, "scraping_date"])
    est = F.approx_count_distinct(F.struct(*ITINERARY), rsd)
    return (
        rows.groupBy("scraping_date")
        .agg(F.count(F.lit(1)).alias("rows"), est.alias("_est"))
        .select("scraping_date", "rows", F.least("_est", "rows").alias("itineraries"))
    )


def sample_offers(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept with probability ``fraction``, decided by a hash of its id and the seed.

    The same seed gives the same rows however the table is stored or split.
    """
    return raw.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000)) < F.lit(round(fraction * 1_000_000)))


def approx_top_routes(raw: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Routes carrying at least ``min_share`` of all offers, in one pass over the rows.

    Counting is a map-side combined aggregation whose state is one counter
    per route, so the counts are exact; the total comes from the (small)
    aggregated result rather than a second scan.
    """
    counts = (
        raw.dropna(subset=list(ROUTE)).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("est_offers"))
    )
    total = F.sum("est_offers").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .withColumn("share", F.col("est_offers") / F.col("_n"))
        .where(F.col("share") >= min_share)
        .drop("_n")
    )
