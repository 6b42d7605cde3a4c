"""From parsed result pages to offers, rejects, counts and capture health.

Input is the output of :func:`farelake.sources.pages.page_cards`: one row per
captured page with an array of raw card texts. Card checks are Spark
expressions (higher-order functions over the array for per-page counts), and
the choice of each search's attempt is one window keyed by search id, so
every step stays distributed.

A card is complete when its departure and arrival read as ``h:mm AM|PM``
(optional ``+N`` after) and it has an airline and a price element. Checks run
in a fixed order; the first failure is the card's reject reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.functions.parsing import (
    PRICE_UNAVAILABLE,
    clock_24h,
    page_clock_day_offset,
    page_clock_ok,
    parse_iso_date,
    parse_price,
)
from farelake.operators.report import exact_mean

MAX_ATTEMPTS = 5

SEARCH_COLUMNS = ("departure", "arrival", "date_leave", "date_return")

OFFER_COLUMNS = (
    "search_id",
    "attempt",
    "card_pos",
    "departure",
    "arrival",
    "date_leave",
    "date_return",
    "depart_time",
    "arrive_time",
    "day_offset",
    "company",
    "price",
    "scraping_date",
)


def _passes(card: Column) -> tuple[Column, Column, Column, Column]:
    """Cumulative checks of one card: departure, then arrival, airline, price."""
    dep = card["departure_text"].isNotNull() & page_clock_ok(card["departure_text"])
    arr = dep & card["arrival_text"].isNotNull() & page_clock_ok(card["arrival_text"])
    air = arr & card["airline_text"].isNotNull()
    price = air & card["price_text"].isNotNull()
    return dep, arr, air, price


def reject_reason(card: Column) -> Column:
    """The first failing check of a card, or NULL when the card is complete."""
    dep, arr = card["departure_text"], card["arrival_text"]
    return (
        F.when(dep.isNull(), F.lit("missing_departure"))
        .when(~page_clock_ok(dep), F.lit("bad_departure_time"))
        .when(arr.isNull(), F.lit("missing_arrival"))
        .when(~page_clock_ok(arr), F.lit("bad_arrival_time"))
        .when(card["airline_text"].isNull(), F.lit("missing_airline"))
        .when(card["price_text"].isNull(), F.lit("missing_price"))
    )


def reject_text(card: Column) -> Column:
    """Text of the element that failed (NULL when the element is missing)."""
    return (
        F.when(card["departure_text"].isNull() | ~page_clock_ok(card["departure_text"]), card["departure_text"])
        .when(card["arrival_text"].isNull() | ~page_clock_ok(card["arrival_text"]), card["arrival_text"])
        .otherwise(F.lit(None).cast("string"))
    )


def extraction_counts(parsed_pages: DataFrame) -> DataFrame:
    """Per page: cards, and how many pass each cumulative check.

    Each card's checks are evaluated once (into an array of flags) and the
    four counts are taken from those flags.
    """
    flags = F.transform(
        "cards",
        lambda c: F.struct(*[p.alias(n) for n, p in zip(("d", "a", "l", "p"), _passes(c))]),
    )

    def count(name: str) -> Column:
        return F.size(F.filter("_flags", lambda f: f[name])).cast("bigint")

    return parsed_pages.withColumn("_flags", flags).select(
        "page_id",
        "search_id",
        "attempt",
        F.size("cards").cast("bigint").alias("cards"),
        count("d").alias("departures"),
        count("a").alias("arrivals"),
        count("l").alias("airlines"),
        count("p").alias("prices"),
    )


def page_card_rows(parsed_pages: DataFrame) -> DataFrame:
    """One row per card with its page keys, raw texts and check result."""
    return parsed_pages.select("page_id", "search_id", "attempt", F.explode("cards").alias("c")).select(
        "page_id",
        "search_id",
        "attempt",
        "c.*",
        reject_reason(F.col("c")).alias("reject_reason"),
    )


def rejected_cards(parsed_pages: DataFrame) -> DataFrame:
    """Every card that cannot become an offer, with its first failing check."""
    cards = parsed_pages.select("page_id", "search_id", "attempt", F.explode("cards").alias("c"))
    return (
        cards.select(
            "page_id",
            "search_id",
            "attempt",
            F.col("c.card_pos").alias("card_pos"),
            reject_reason(F.col("c")).alias("reject_reason"),
            reject_text(F.col("c")).alias("raw_text"),
        ).where(F.col("reject_reason").isNotNull())
    )


def _complete_cards_in_limit(parsed_pages: DataFrame, max_attempts: int) -> DataFrame:
    return (
        page_card_rows(parsed_pages)
        .where(F.col("reject_reason").isNull() & F.col("attempt").between(1, max_attempts))
        .drop("reject_reason")
    )


def chosen_cards(parsed_pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Complete cards of each search's first attempt (within the limit) that has one."""
    w = Window.partitionBy("search_id")
    first = F.min(F.struct("attempt", "page_id")).over(w)
    return (
        _complete_cards_in_limit(parsed_pages, max_attempts)
        .withColumn("_first", first)
        .where((F.col("attempt") == F.col("_first.attempt")) & (F.col("page_id") == F.col("_first.page_id")))
        .drop("_first")
    )


def _trim_all(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def offers_from_cards(cards: DataFrame, searches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nine-column offers (plus keys) from chosen cards and their searches.

    ``keep`` names extra card columns to carry along, such as ``page_id``.
    """
    price = F.col("price_text")
    return cards.join(searches.select("search_id", *SEARCH_COLUMNS, "observed_on"), "search_id").select(
        *keep,
        "search_id",
        "attempt",
        "card_pos",
        *SEARCH_COLUMNS,
        clock_24h("departure_text").alias("depart_time"),
        clock_24h("arrival_text").alias("arrive_time"),
        page_clock_day_offset("arrival_text").alias("day_offset"),
        _trim_all(F.col("airline_text")).alias("company"),
        F.when(price != PRICE_UNAVAILABLE, F.substring(price, 2, 2147483647)).alias("price"),
        F.col("observed_on").alias("scraping_date"),
    )


def extract_offers(parsed_pages: DataFrame, searches: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Offers of each search's first attempt that yields a complete card."""
    return offers_from_cards(chosen_cards(parsed_pages, max_attempts), searches)


def search_capture_state(parsed_pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per captured search: chosen attempt (or NULL), pages in the limit, and all pages."""
    in_limit = F.col("attempt").between(1, max_attempts)
    complete = F.exists("cards", lambda c: _passes(c)[3])
    return parsed_pages.groupBy("search_id").agg(
        F.min(F.when(in_limit & complete, F.col("attempt"))).alias("chosen_attempt"),
        F.count_if(in_limit).alias("attempts_tried"),
        F.count(F.lit(1)).alias("pages"),
    )


def exhausted_searches(
    parsed_pages: DataFrame, searches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Searches without a complete card in attempts 1..limit, including never captured ones."""
    state = search_capture_state(parsed_pages, max_attempts)
    return (
        searches.join(state, "search_id", "left")
        .where(F.col("chosen_attempt").isNull())
        .select(
            "search_id",
            "observed_on",
            *SEARCH_COLUMNS,
            F.coalesce(F.col("attempts_tried"), F.lit(0)).cast("bigint").alias("attempts_tried"),
        )
    )


def damaged_pages(parsed_pages: DataFrame) -> DataFrame:
    """Pages that were cut short or can't be parsed, for the quarantine."""
    return parsed_pages.where(F.col("fault").isNotNull()).select("page_id", "search_id", "attempt", F.col("fault").alias("reason"))


def recovered_captures(parsed_pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per captured search the first attempt that gives offers when damaged pages don't count.

    ``used_attempt`` is NULL, and ``offers`` 0, when no attempt within the limit does. An attempt
    captured twice gives the offers of both pages.
    """
    usable = F.col("fault").isNull() & F.col("attempt").between(1, max_attempts)
    complete = F.size(F.filter("cards", lambda c: _passes(c)[3]))
    attempts = parsed_pages.groupBy("search_id", "attempt").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("fault") == "cut_short").alias("cut_pages"),
        F.sum(F.when(usable, complete)).alias("offers"),
    )
    first = F.min(F.when(F.col("offers") > 0, F.struct("attempt", "offers")))
    return attempts.groupBy("search_id").agg(
        F.sum("pages").alias("pages"), F.sum("cut_pages").alias("cut_pages"), first.alias("first")
    ).select("search_id", "pages", "cut_pages", F.col("first.attempt").alias("used_attempt"), F.coalesce("first.offers", F.lit(0)).cast("long").alias("offers"))


def capture_success_by_day(
    parsed_pages: DataFrame, searches: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Per search day: searches that succeeded first time, after retries, not at all, or never ran."""
    state = search_capture_state(parsed_pages, max_attempts)
    chosen = F.col("chosen_attempt")
    pages = F.coalesce(F.col("pages"), F.lit(0))
    return (
        searches.select("search_id", "observed_on")
        .join(state, "search_id", "left")
        .groupBy("observed_on")
        .agg(
            F.count(F.lit(1)).alias("searches"),
            F.count_if(chosen == 1).alias("first_try"),
            F.count_if(chosen.between(2, max_attempts)).alias("after_retry"),
            F.count_if(chosen.isNull() & (pages > 0)).alias("exhausted"),
            F.count_if(pages == 0).alias("never_captured"),
            F.sum(pages).cast("bigint").alias("pages"),
        )
    )


def page_offer_report(offers: DataFrame) -> DataFrame:
    """Fare report over extracted offers, with the offer count per group."""
    return (
        offers.select(
            parse_iso_date("date_leave").alias("date_leave"),
            parse_iso_date("date_return").alias("date_return"),
            "company",
            "scraping_date",
            parse_price("price").alias("price"),
        )
        .groupBy("date_leave", "date_return", "company", "scraping_date")
        .agg(
            F.min("price").alias("min_price"),
            exact_mean("price").alias("avg_price"),
            F.count(F.lit(1)).alias("offers"),
        )
    )


def stamp_context(offers: DataFrame, observed_on, search_columns: dict | None = None) -> DataFrame:
    """Put one run-wide observation day (and optional constant search fields) on every offer."""
    stamped = offers.withColumn("scraping_date", F.lit(observed_on).cast("date"))
    for name, value in (search_columns or {}).items():
        stamped = stamped.withColumn(name, F.lit(value))
    return stamped
