"""Fares of trips that are searched again every day.

Offers are first reduced to one fare per day, so the ordered windows run over at most one
row per flight or trip and observation day.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.operators.report import exact_mean
from farelake.operators.typed import fare_facts, typed_offers

FLIGHT = ("departure", "arrival", "date_leave", "date_return", "company", "depart_time")
TRIP = ("departure", "arrival", "date_leave", "date_return")


def fare_history_periods(raw: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Periods of unchanged fare for every flight; days on which it was not seen do not end one.

    With ``earlier`` periods, only offers observed after their last day are read, and the
    result equals a rebuild from all offers.
    """
    offers = typed_offers(raw).where("scraping_date IS NOT NULL")
    if earlier is not None:
        last = earlier.agg(F.max("valid_to")).first()[0]
        offers = offers if last is None else offers.where(F.col("scraping_date") > F.lit(last))
    pieces = offers.groupBy(*FLIGHT, F.col("scraping_date").alias("valid_from")).agg(F.min("price").alias("price"))
    pieces = pieces.withColumns({"valid_to": F.col("valid_from"), "days_seen": F.lit(1).cast("long")})
    if earlier is not None:
        pieces = pieces.unionByName(earlier.select(pieces.columns))
    in_order = Window.partitionBy(*FLIGHT).orderBy("valid_from")
    goes_on = F.col("price").eqNullSafe(F.lag("price").over(in_order)) & (F.row_number().over(in_order) > 1)
    numbered = pieces.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_period", F.sum("_new").over(in_order))
    periods = numbered.groupBy(*FLIGHT, "_period").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"),
        F.min("price").alias("price"), F.sum("days_seen").alias("days_seen"),
    )
    latest = F.max("_period").over(Window.partitionBy(*FLIGHT))
    return periods.withColumn("is_current", F.col("_period") == latest).drop("_period")


def booking_rule_backtest(raw: DataFrame) -> DataFrame:
    """What simple booking rules would have paid per route, against buying on the first day."""
    offers = fare_facts(raw).dropna(subset=["price", *TRIP, "scraping_date"]).where("scraping_date <= date_leave")
    daily = offers.groupBy(*TRIP, "scraping_date").agg(F.min("price").alias("fare"))
    before = F.lag("fare").over(Window.partitionBy(*TRIP).orderBy("scraping_date"))
    bought = daily.withColumn("_before", before).groupBy(*TRIP).agg(
        F.min_by("fare", "scraping_date").alias("first_day"),
        F.min(F.when(F.col("fare") < F.col("_before"), F.struct("scraping_date", "fare")))["fare"].alias("_drop"),
        F.max_by("fare", "scraping_date").alias("last_day"),
        F.min("fare").alias("lowest"),
    ).withColumn("first_drop", F.coalesce("_drop", "last_day"))
    rules = ("first_day", "first_drop", "last_day", "lowest")
    paid = bought.groupBy("departure", "arrival").agg(
        F.count(F.lit(1)).alias("trips"), *[exact_mean(rule).alias(rule) for rule in rules]
    )
    each = F.inline(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("avg_fare")) for rule in rules]))
    saving = F.try_divide(F.col("first_day") - F.col("avg_fare"), F.col("first_day")) * 100.0
    return paid.select("departure", "arrival", "trips", "first_day", each).select(
        "departure", "arrival", "rule", "trips", "avg_fare", saving.alias("saving_pct")
    )


# Shifts of leave and return date by up to two days: the nearest first, then the earliest dates.
DATE_SHIFTS = sorted(
    itertools.product(range(-2, 3), repeat=2), key=lambda days: (abs(days[0]) + abs(days[1]), *days)
)


def flexible_date_savings(raw: DataFrame) -> DataFrame:
    """What leaving or returning up to two days earlier or later would save, per trip and observation day.

    Every trip offers its lowest fare to the 25 trips around it, itself included; each trip then
    takes the best offer. That is one aggregation and no join. A fare and the number of its shift are packed into one number.
    """
    offers = fare_facts(raw).dropna(subset=["price", *TRIP, "scraping_date"])
    fares = offers.groupBy(*TRIP, "scraping_date").agg(F.min("price").alias("fare"))
    shifts = F.array(*[
        F.struct(F.lit(i).alias("no"), F.lit(leave).alias("leave"), F.lit(back).alias("back")) for i, (leave, back) in enumerate(DATE_SHIFTS)
    ])
    offered = fares.select("*", F.explode(shifts).alias("shift")).select(
        "departure", "arrival", F.date_sub("date_leave", F.col("shift.leave")).alias("date_leave"),
        F.date_sub("date_return", F.col("shift.back")).alias("date_return"), "scraping_date",
        F.when(F.col("shift.no") == 0, F.col("fare")).alias("own"),
        (F.col("fare").cast("decimal(19,0)") * 32 + F.col("shift.no")).cast("decimal(22,0)").alias("option"),
    )
    best = offered.groupBy(*TRIP, "scraping_date").agg(
        F.min("own").alias("min_price"), F.count(F.lit(1)).cast("int").alias("options"), F.min("option").alias("best")
    ).where(F.col("min_price").isNotNull())
    shift = F.element_at(shifts, (F.col("best") % 32).cast("int") + 1)
    best_price = F.floor(F.col("best") / 32).cast("long")
    return best.select(
        *TRIP, "scraping_date", "min_price", "options", best_price.alias("best_price"),
        F.date_add("date_leave", shift["leave"]).alias("best_leave"), F.date_add("date_return", shift["back"]).alias("best_return"),
        (F.col("min_price") - best_price).alias("saving"),
    )


def airline_price_followers(raw: DataFrame) -> DataFrame:
    """How often an airline moves its fare for a trip the day after another airline did, and in which direction."""
    offers = fare_facts(raw).dropna(subset=["price", "company", *TRIP, "scraping_date"])
    daily = offers.groupBy(*TRIP, "company", F.col("scraping_date").alias("day")).agg(F.min("price").alias("fare"))
    in_order = Window.partitionBy(*TRIP, "company").orderBy("day")
    changes = daily.withColumns({
        "direction": F.signum(F.col("fare") - F.lag("fare").over(in_order)).cast("int"), "before": F.lag("day").over(in_order),
    }).where(F.date_add("before", 1) == F.col("day"))
    leaders = changes.where("direction <> 0").select(*TRIP, "day", F.col("company").alias("leader"), F.col("direction").alias("led"))
    # A change from one day to the next is matched with the other airline's change up to the first of these days.
    followers = changes.select(*TRIP, F.col("before").alias("day"), F.col("company").alias("follower"), "direction")
    pairs = leaders.join(followers, [*TRIP, "day"]).where("leader <> follower").groupBy("leader", "follower").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(F.col("direction") == F.col("led")).alias("followed"),
        F.count_if(F.col("direction") == -F.col("led")).alias("opposed"),
    )
    return pairs.withColumn("follow_share", F.col("followed") / F.col("moves"))
