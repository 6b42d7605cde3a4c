"""The daily fare report: lowest and average fare per travel dates, airline and day.

The report is one hash aggregation (partial aggregation on the map side, one
exchange on the group key). Prices are parsed before aggregating, so fares
compare as numbers, and the mean is the exact bigint sum divided by the count,
which does not depend on how rows are split between tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.operators.typed import fare_facts
from farelake.schemas import PARTITION_COLUMNS, REPORT_KEYS


def exact_mean(price: Column | str) -> Column:
    """Mean of the non-NULL values, from a sum that can't overflow; NULL when there are none."""
    price = F.col(price) if isinstance(price, str) else price
    return F.try_divide(F.sum(price.cast("decimal(19,0)")).cast("double"), F.count(price)).cast("double")


def parse_run_date(run_date: str | dt.date) -> dt.date:
    """Validate a run date given as ``yyyy-MM-dd`` text (or a date)."""
    if isinstance(run_date, dt.date):
        return run_date
    try:
        parsed = dt.date.fromisoformat(run_date)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"run date must be yyyy-MM-dd, got {run_date!r}") from exc
    if parsed.isoformat() != run_date:
        raise ValueError(f"run date must be yyyy-MM-dd, got {run_date!r}")
    return parsed


def with_run_date_partitions(df: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Set constant, zero-padded ``year``, ``month``, ``day`` strings of the run date."""
    return df.withColumns({column: F.lit(value) for column, value in run_date_partition(run_date).items()})


def run_date_partition(run_date: str | dt.date) -> dict[str, str]:
    """The run date's partition: its value for each partition column."""
    d = parse_run_date(run_date)
    return dict(zip(PARTITION_COLUMNS, (f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}")))


def fare_report(facts: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """``min_price`` and ``avg_price`` per group of typed offers.

    NULL key values form their own group; groups without any parsed price keep
    a row with NULL measures. Repeated rows count again.
    """
    return facts.groupBy(*keys).agg(
        F.min("price").alias("min_price"),
        exact_mean("price").alias("avg_price"),
    )


def daily_fare_report(
    raw: DataFrame,
    run_date: str | dt.date,
    keys: Sequence[str] = REPORT_KEYS,
    scope: str = "all",
) -> DataFrame:
    """The report for a run date, with its ``year``/``month``/``day`` partition columns.

    ``scope="all"`` aggregates the whole history; ``scope="run_date"`` keeps
    only offers observed on the run date, a cheap daily refresh whose filter
    runs before the shuffle.
    """
    if scope not in ("all", "run_date"):
        raise ValueError("scope must be 'all' or 'run_date'")
    d = parse_run_date(run_date)
    if scope == "run_date":
        # Both spellings of the day, as stored text, so that the scan skips other days.
        raw = raw.where(F.col("scraping_date").isin(d.isoformat(), d.strftime("%d/%m/%Y")))
    facts = fare_facts(raw)
    if scope == "run_date":
        facts = facts.where(F.col("scraping_date") == F.lit(d))
    return with_run_date_partitions(fare_report(facts, keys), d)


def cheapest_airline(report: DataFrame) -> DataFrame:
    """Per observation day and travel dates, the airline(s) with the lowest fare.

    Reads rows of a stored report; ties keep one row per tied company.
    ``airlines_priced`` counts the report rows of the date triple with a fare.
    """
    triple = ("scraping_date", "date_leave", "date_return")
    priced = report.where(F.col("min_price").isNotNull()).dropna(subset=list(triple))
    w = Window.partitionBy(*triple)
    return (
        priced.select(*triple, "company", "min_price")
        .withColumn("_best", F.min("min_price").over(w))
        .withColumn("airlines_priced", F.count(F.lit(1)).over(w))
        .where(F.col("min_price") == F.col("_best"))
        .select(*triple, "company", "min_price", "airlines_priced")
    )


def run_date_filter(run_date: str | dt.date) -> Column:
    """Predicate selecting one run date's report partition (pruned at scan time)."""
    d = parse_run_date(run_date)
    return (
        (F.col(PARTITION_COLUMNS[0]) == f"{d.year:04d}")
        & (F.col(PARTITION_COLUMNS[1]) == f"{d.month:02d}")
        & (F.col(PARTITION_COLUMNS[2]) == f"{d.day:02d}")
    )
