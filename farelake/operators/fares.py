"""Fare analytics over offers with typed dates and prices (see ``fare_facts``).

Routes (departure, arrival) and companies compare exactly as stored text.
Every operator is a declarative DataFrame plan. Group statistics are
map-side combined aggregations, joined back to the offers where needed (one
row per group, which adaptive execution broadcasts when small or skew-splits
when hot). Windows run over already aggregated rows, or carry a group limit
that Spark applies before the shuffle, so a route or airline holding a large
share of the offers never lands row by row in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.functions.parsing import clock_minutes, parse_iso_date, parse_price, repair_noon_midnight
from farelake.operators.report import exact_mean
from farelake.operators.typed import with_parsed, with_repaired_clocks

ROUTE = ("departure", "arrival")
TRAVEL_DATES = ("date_leave", "date_return")
ROUTE_DATES = (*ROUTE, *TRAVEL_DATES)

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _priced(facts: DataFrame, *required: str) -> DataFrame:
    return facts.dropna(subset=["price", *required])


def null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; key columns are taken from the left."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def cheapest_offer_per_search_day(facts: DataFrame) -> DataFrame:
    """Every offer at the lowest fare of its route, travel dates and day; ties kept.

    The per-group minimum and count are a map-side combined aggregation, joined
    back to the offers: one row per group, which adaptive execution broadcasts
    when small or skew-splits when a group is hot. No group is sorted in a
    single task.
    """
    group = (*ROUTE_DATES, "scraping_date")
    priced = _priced(facts, *TRAVEL_DATES, "scraping_date")
    best = priced.groupBy(*group).agg(
        F.min("price").alias("_min"), F.count(F.lit(1)).alias("offers_in_group")
    )
    return (
        null_safe_join(priced, best, group)
        .where(F.col("price") == F.col("_min"))
        .select(
            "id", *ROUTE, *TRAVEL_DATES, "scraping_date", "company", "depart_time", "price", "offers_in_group"
        )
    )


def top_k_cheapest_offers(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cheapest offers per route and day, by price then id.

    The ``rank <= k`` filter over ``row_number`` lets Spark insert a partial
    group limit before the exchange, so each task ships at most ``k`` rows per
    group however large a route's day is.
    """
    w = Window.partitionBy(*ROUTE, "scraping_date").orderBy("price", "id")
    return (
        _priced(facts, "scraping_date")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            *ROUTE, "scraping_date", "rank", "id", "company", *TRAVEL_DATES, "depart_time", "price"
        )
    )


def fare_trend_by_days_ahead(facts: DataFrame) -> DataFrame:
    """Fare statistics by route and days between observation and departure."""
    return (
        _priced(facts, "date_leave", "scraping_date")
        .withColumn("days_ahead", F.date_diff("date_leave", "scraping_date"))
        .groupBy(*ROUTE, "days_ahead")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            exact_mean("price").alias("avg_price"),
        )
    )


def daily_min_fares(facts: DataFrame) -> DataFrame:
    """Lowest fare per route, travel dates and observation day."""
    return (
        _priced(facts, *TRAVEL_DATES, "scraping_date")
        .groupBy(*ROUTE_DATES, "scraping_date")
        .agg(F.min("price").alias("min_price"))
    )


def day_over_day_fare_change(facts: DataFrame) -> DataFrame:
    """Change of the lowest fare against the previous day the same search was seen."""
    w = Window.partitionBy(*ROUTE_DATES).orderBy("scraping_date")
    change = F.col("min_price") - F.col("prev_min_price")
    return (
        daily_min_fares(facts)
        .withColumn("prev_scraping_date", F.lag("scraping_date").over(w))
        .withColumn("prev_min_price", F.lag("min_price").over(w))
        .withColumn("change", change)
        .withColumn("change_pct", F.try_divide(F.col("change"), F.col("prev_min_price")) * F.lit(100.0))
    )


def airline_price_rank(facts: DataFrame) -> DataFrame:
    """Dense rank of airlines by their lowest fare per route, travel dates and day."""
    group = (*ROUTE_DATES, "scraping_date")
    per_airline = (
        _priced(facts, "company", *TRAVEL_DATES, "scraping_date")
        .groupBy(*group, "company")
        .agg(F.min("price").alias("min_price"))
    )
    w = Window.partitionBy(*group)
    return per_airline.withColumn(
        "price_rank", F.dense_rank().over(w.orderBy("min_price"))
    ).withColumn("companies", F.count(F.lit(1)).over(w))


def route_daily_summary(facts: DataFrame) -> DataFrame:
    """Offer volume, availability and fare statistics per route and day."""
    return facts.groupBy(*ROUTE, "scraping_date").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"),
        F.count_distinct("company").alias("airlines"),
        F.count_distinct("date_leave", "date_return").alias("searches"),
    )


def unpriced_share_by_airline(facts: DataFrame) -> DataFrame:
    """Share of offers without a parsable fare, per airline and day."""
    return (
        facts.groupBy("company", "scraping_date")
        .agg(F.count(F.lit(1)).alias("offers"), F.count_if(F.col("price").isNull()).alias("unpriced"))
        .withColumn("unpriced_share", F.col("unpriced") / F.col("offers"))
    )


def lowest_fare_calendar(facts: DataFrame) -> DataFrame:
    """Lowest fare ever seen per route and travel dates, when and from whom.

    Offers are first reduced to one row per day and company (map-side
    combined), so the window that finds each search's best fare runs over a
    few rows per day rather than over every offer.
    """
    per_day = (
        _priced(facts, *TRAVEL_DATES, "scraping_date")
        .groupBy(*ROUTE_DATES, "scraping_date", "company")
        .agg(F.min("price").alias("_m"))
    )
    at_best = F.col("_m") == F.col("_best")
    return (
        per_day.withColumn("_best", F.min("_m").over(Window.partitionBy(*ROUTE_DATES)))
        .groupBy(*ROUTE_DATES)
        .agg(
            F.min("_m").alias("best_price"),
            F.min(F.when(at_best, F.col("scraping_date"))).alias("first_seen"),
            F.array_sort(F.collect_set(F.when(at_best, F.col("company")))).alias("best_companies"),
            F.count_distinct("scraping_date").alias("days_observed"),
        )
    )


def iso_weekday_index(d: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return (F.dayofweek(d) + 5) % 7


def weekday_fare_pivot(facts: DataFrame) -> DataFrame:
    """Lowest fare per route for each weekday of departure, one column per weekday.

    The pivot values are listed up front, so Spark needs no extra pass to
    discover them.
    """
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), iso_weekday_index(F.col("date_leave")) + 1)
    return (
        _priced(facts, "date_leave")
        .withColumn("_wd", names)
        .groupBy(*ROUTE)
        .pivot("_wd", list(WEEKDAYS))
        .agg(F.min("price"))
    )


def fare_rollup(facts: DataFrame) -> DataFrame:
    """Fare totals per route and airline, per route, and overall, in one pass.

    Levels come from ``grouping_id``, so a NULL inside a grouping set stays a
    real value of that level.
    """
    levels = {0: "route_airline", 1: "route", 7: "all"}
    level = F.element_at(F.create_map(*[F.lit(x) for kv in levels.items() for x in kv]), F.col("_gid"))
    return (
        _priced(facts)
        .groupingSets([[*ROUTE, "company"], list(ROUTE), []], *ROUTE, "company")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            exact_mean("price").alias("avg_price"),
            F.grouping_id().alias("_gid"),
        )
        .select(level.alias("level"), *ROUTE, "company", "offers", "min_price", "max_price", "avg_price")
    )


def fare_by_stay_length(facts: DataFrame) -> DataFrame:
    """Lowest and average fare per route by nights between leave and return."""
    return (
        _priced(facts, *TRAVEL_DATES)
        .withColumn("stay_days", F.date_diff("date_return", "date_leave"))
        .groupBy(*ROUTE, "stay_days")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.min("price").alias("min_price"),
            exact_mean("price").alias("avg_price"),
        )
    )


def flight_duration_stats(raw: DataFrame) -> DataFrame:
    """Flight duration per route and airline after repairing noon and midnight.

    ``overnight`` counts arrivals on a later day, by the day marker or by the
    clock wrapping past midnight.
    """
    wraps = clock_minutes(F.col("arrive_time")) < clock_minutes(F.col("depart_time"))
    return (
        with_repaired_clocks(raw)
        .where(F.col("duration_minutes").isNotNull())
        .groupBy(*ROUTE, "company")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.min("duration_minutes").alias("min_minutes"),
            F.max("duration_minutes").alias("max_minutes"),
            exact_mean("duration_minutes").alias("avg_minutes"),
            F.count_if((F.col("arrive_day_offset") > 0) | wraps).alias("overnight"),
        )
    )


def departure_hour_profile(raw: DataFrame) -> DataFrame:
    """Offers and fares by route and repaired hour of departure."""
    parsed = {
        "hour": F.substring(repair_noon_midnight("depart_time"), 1, 2).try_cast("int"),
        "price": parse_price("price"),
    }
    return (
        with_parsed(raw, ROUTE, parsed, [*ROUTE, *parsed])
        .where(F.col("hour").isNotNull())
        .groupBy(*ROUTE, "hour")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.count("price").alias("priced"),
            F.min("price").alias("min_price"),
            exact_mean("price").alias("avg_price"),
        )
    )


def search_fare_asof(searches: DataFrame, facts: DataFrame) -> DataFrame:
    """As-of join: per search, the stored fares of the latest day not after the search day.

    Daily fare groups and searches are unioned on the join key (route and
    travel dates) and ordered by day, a day's fares before a search of the
    same day; a running ``last(..., ignorenulls)`` carries the latest fare day
    forward to each search. One exchange, and no pairing of searches with
    every earlier day.
    """
    daily = (
        _priced(facts, *TRAVEL_DATES, "scraping_date")
        .groupBy(*ROUTE_DATES, "scraping_date")
        .agg(F.min("price").alias("_min"), F.count(F.lit(1)).alias("_n"))
        .select(
            *ROUTE_DATES,
            F.col("scraping_date").alias("_day"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("bigint").alias("search_id"),
            F.lit(None).cast("date").alias("observed_on"),
            F.struct(F.col("scraping_date").alias("d"), "_min", "_n").alias("_fare"),
        )
    )
    asks = searches.select(
        *ROUTE,
        parse_iso_date("date_leave").alias("date_leave"),
        parse_iso_date("date_return").alias("date_return"),
        F.col("observed_on").alias("_day"),
        F.lit(1).alias("_kind"),
        "search_id",
        "observed_on",
        F.lit(None).cast("struct<d:date,_min:bigint,_n:bigint>").alias("_fare"),
    )
    w = (
        Window.partitionBy(*ROUTE_DATES)
        .orderBy("_day", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fare = F.last("_fare", ignorenulls=True).over(w)
    return (
        daily.unionByName(asks)
        .withColumn("_asof", fare)
        .where(F.col("_kind") == 1)
        .select(
            "search_id",
            "observed_on",
            F.col("_asof.d").alias("asof_date"),
            F.col("_asof._min").alias("asof_min_price"),
            F.col("_asof._n").alias("offers_on_day"),
            F.date_diff("observed_on", F.col("_asof.d")).alias("days_stale"),
        )
    )


def with_previous_day_fare(facts: DataFrame) -> DataFrame:
    """Priced offers with the lowest fare of the previous observation day.

    ``prev_date`` is the latest earlier day with priced offers for the same
    route and travel dates. Daily minima are aggregated first (one row per
    search and day), the previous day comes from a window over those few rows,
    and the result is joined back to the offers, so a hot search is never
    sorted row by row in one task.
    """
    priced = _priced(facts, *TRAVEL_DATES, "scraping_date")
    w = Window.partitionBy(*ROUTE_DATES).orderBy("scraping_date")
    previous = (
        priced.groupBy(*ROUTE_DATES, "scraping_date")
        .agg(F.min("price").alias("_day_min"))
        .select(
            *ROUTE_DATES,
            "scraping_date",
            F.lag("scraping_date").over(w).alias("prev_date"),
            F.lag("_day_min").over(w).alias("prev_min_price"),
        )
    )
    return null_safe_join(priced, previous, (*ROUTE_DATES, "scraping_date"))


def fare_drop_alerts(facts: DataFrame) -> DataFrame:
    """Offers at least ten percent under the previous day's lowest fare."""
    return (
        with_previous_day_fare(facts)
        .where(F.col("prev_min_price").isNotNull() & (F.col("price").cast("decimal(19,0)") * 10 <= F.col("prev_min_price").cast("decimal(19,0)") * 9))
        .select(
            "id",
            *ROUTE_DATES,
            "scraping_date",
            "company",
            "price",
            "prev_date",
            "prev_min_price",
            (F.try_divide(F.col("prev_min_price") - F.col("price"), F.col("prev_min_price")) * F.lit(100.0)).alias(
                "drop_pct"
            ),
        )
    )


def price_ranks(facts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Cumulative counts over the distinct prices of each group.

    Rows are first counted per (group, price) with map-side combining, so the
    ordered window runs over distinct fares, whose number per group is bounded
    by the fare range rather than by the number of offers. Columns: the keys,
    ``price``, ``_lo`` and ``_hi`` (1-based rank range the price occupies) and
    ``_n`` (priced rows of the group).
    """
    counts = _priced(facts).groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.partitionBy(*keys).orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counts.withColumn("_hi", F.sum("_c").over(ordered))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    )


def nearest_rank(n: Column, percent: int) -> Column:
    """1-based nearest rank ``ceil(percent / 100 * n)`` in exact integer arithmetic."""
    return F.floor((n * percent + 99) / 100).cast("bigint")


def fare_percentiles_exact(facts: DataFrame, percents: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """Exact nearest-rank fare percentiles per route."""
    ranked = price_ranks(facts, ROUTE)
    aggs = [F.max("_n").alias("offers")]
    for p in percents:
        pos = nearest_rank(F.col("_n"), p)
        aggs.append(F.min(F.when((F.col("_lo") <= pos) & (pos <= F.col("_hi")), F.col("price"))).alias(f"p{p}"))
    return ranked.groupBy(*ROUTE).agg(*aggs)


def fare_outliers(facts: DataFrame) -> DataFrame:
    """Offers priced above three times or below a third of their airline's route median.

    The lower median (position ``ceil(n/2)``) comes from the distinct-price
    ranks; the per-group medians are one row per route and airline, and AQE
    broadcasts them when they are small enough.
    """
    keys = (*ROUTE, "company")
    pos = nearest_rank(F.col("_n"), 50)
    medians = (
        price_ranks(facts, keys)
        .where((F.col("_lo") <= pos) & (pos <= F.col("_hi")))
        .select(*keys, F.col("price").alias("group_median"))
    )
    joined = null_safe_join(_priced(facts), medians, keys)
    return joined.where(
        (F.col("price") > F.col("group_median") * 3) | (F.col("price") * 3 < F.col("group_median"))
    ).select("id", *keys, "price", "group_median", F.try_divide(F.col("price"), F.col("group_median")).alias("ratio"))


def airline_market_share(facts: DataFrame) -> DataFrame:
    """Each airline's share of a route's offers (and priced offers) per month."""
    month_group = (*ROUTE, "month")
    per_airline = (
        facts.dropna(subset=["company", "scraping_date"])
        .withColumn("month", F.date_format("scraping_date", "yyyy-MM"))
        .groupBy(*month_group, "company")
        .agg(F.count(F.lit(1)).alias("offers"), F.count("price").alias("priced_offers"))
    )
    w = Window.partitionBy(*month_group)
    return per_airline.withColumn("share", F.col("offers") / F.sum("offers").over(w)).withColumn(
        "priced_share", F.try_divide(F.col("priced_offers"), F.sum("priced_offers").over(w)).cast("double")
    )


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, iso_weekday_index(d))


def weekly_fare_index(facts: DataFrame) -> DataFrame:
    """Per route and week: mean, low and high of the daily lowest fares."""
    daily = (
        _priced(facts, "scraping_date")
        .groupBy(*ROUTE, "scraping_date")
        .agg(F.min("price").alias("daily_min"))
    )
    return (
        daily.withColumn("week_start", week_start(F.col("scraping_date")))
        .groupBy(*ROUTE, "week_start")
        .agg(
            F.count(F.lit(1)).alias("days"),
            exact_mean("daily_min").alias("fare_index"),
            F.min("daily_min").alias("low"),
            F.max("daily_min").alias("high"),
        )
    )


def route_observation_gaps(facts: DataFrame) -> DataFrame:
    """Days strictly inside a route's observed span on which it has no offer.

    Works on the distinct (route, day) pairs: each pair of consecutive
    observed days more than one day apart expands into its missing days.
    """
    days = facts.dropna(subset=[*ROUTE, "scraping_date"]).select(*ROUTE, "scraping_date").distinct()
    w = Window.partitionBy(*ROUTE).orderBy("scraping_date")
    return (
        days.withColumn("_next", F.lead("scraping_date").over(w))
        .withColumn("gap_days", (F.date_diff("_next", "scraping_date") - 1).cast("int"))
        .where(F.col("gap_days") > 0)
        .select(
            *ROUTE,
            F.explode(F.sequence(F.date_add("scraping_date", 1), F.date_sub("_next", 1))).alias("missing_day"),
            "gap_days",
        )
    )


def search_offer_yield(searches: DataFrame, facts: DataFrame) -> DataFrame:
    """Per requested search: the offers stored for its route, travel dates and search day.

    A scraping-completeness check from the store's side: ``offers`` and
    ``priced`` count the stored rows (0 when none), ``min_price`` is their
    lowest fare. Store rows are aggregated per search key first, so the join
    is one row per search against one row per key.
    """
    stored = (
        facts.dropna(subset=[*ROUTE_DATES, "scraping_date"])
        .groupBy(*ROUTE_DATES, "scraping_date")
        .agg(
            F.count(F.lit(1)).alias("offers"),
            F.count("price").alias("priced"),
            F.min("price").alias("min_price"),
        )
    )
    asked = searches.select(
        "search_id",
        "observed_on",
        *ROUTE,
        parse_iso_date("date_leave").alias("date_leave"),
        parse_iso_date("date_return").alias("date_return"),
        F.col("observed_on").alias("scraping_date"),
    )
    return asked.join(stored, [*ROUTE_DATES, "scraping_date"], "left").select(
        "search_id",
        "observed_on",
        F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
        F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"),
        "min_price",
    )
