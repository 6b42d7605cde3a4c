"""Requested searches: their grid, their URLs and their validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.functions.parsing import parse_iso_date

SEARCH_KEY = ("observed_on", "departure", "arrival", "date_leave", "date_return")
DAY_ROUTE = ("observed_on", "departure", "arrival")


def search_grid(searches: DataFrame) -> DataFrame:
    """Every leave date x return date of a day's route, flagged when actually requested.

    The grid is an equi-join of the distinct leave dates and the distinct
    return dates of each (day, route); its size is exactly the result's.
    """
    leaves = searches.select(*DAY_ROUTE, "date_leave").distinct()
    returns = searches.select(*DAY_ROUTE, "date_return").distinct()
    requests = searches.groupBy(*SEARCH_KEY).agg(F.count(F.lit(1)).alias("requests"))
    return (
        leaves.join(returns, list(DAY_ROUTE))
        .join(requests, list(SEARCH_KEY), "left")
        .select(
            *SEARCH_KEY,
            F.col("requests").isNotNull().alias("requested"),
            F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        )
    )


def search_query_text() -> F.Column:
    """The free-text query of a search, destination first."""
    return F.format_string(
        "Flights to %s from %s on %s through %s",
        F.col("arrival"),
        F.col("departure"),
        F.col("date_leave"),
        F.col("date_return"),
    )


def percent_encode(c: F.Column) -> F.Column:
    """Percent-encode everything but ``A-Z a-z 0-9 - _ . ~`` from UTF-8 bytes.

    Spark's ``url_encode`` is form encoding: it writes a space as ``+``, keeps
    ``*`` and encodes ``~``. Those three differences are fixed afterwards; a
    literal ``+`` in the input was already encoded as ``%2B``.
    """
    encoded = F.url_encode(c)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def search_urls(searches: DataFrame, base_url: str) -> DataFrame:
    """The fare-search URL of every search."""
    return searches.select(
        "search_id",
        F.concat(F.lit(base_url), F.lit("?q="), percent_encode(search_query_text())).alias("url"),
    )


def invalid_searches(searches: DataFrame) -> DataFrame:
    """Searches with a bad date, a return before leaving, travel in the past or a repeat."""
    leave = parse_iso_date("date_leave")
    ret = parse_iso_date("date_return")
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*SEARCH_KEY))
    flagged = searches.select(
        "search_id",
        (leave.isNull() | ret.isNull()).alias("bad_date"),
        F.coalesce(ret < leave, F.lit(False)).alias("return_before_leave"),
        F.coalesce(leave < F.col("observed_on"), F.lit(False)).alias("leave_in_past"),
        (repeats > 1).alias("repeated"),
    )
    return flagged.where(
        F.col("bad_date") | F.col("return_before_leave") | F.col("leave_in_past") | F.col("repeated")
    )
