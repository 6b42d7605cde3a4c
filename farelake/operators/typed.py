"""The typed offer layer and the checks that guard it.

Raw offers are nine nullable strings whose formats changed between scraper
eras (day-first or ISO dates, padded or unpadded clocks, prices with or without
a currency symbol). The typed layer parses every era into one set of types
using native Column expressions only, so it is a narrow projection that fuses
with the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.parsing import (
    clock_day_offset,
    pad_clock,
    parse_mixed_date,
    parse_price,
    repair_noon_midnight,
    trip_minutes,
)
from farelake.schemas import MAX_LENGTHS, RAW_COLUMNS


def with_parsed(df: DataFrame, keep: Sequence[str], parsed: dict[str, Column], order: Sequence[str]) -> DataFrame:
    """Columns ``keep`` as they are plus ``parsed`` values, in ``order``.

    The parsed values come out of a one-row generator. A filter on them (say,
    "price is not NULL") then runs on the computed values instead of being
    inlined below the projection, which would parse every text twice and, for
    a small table spread over the cluster, before the spreading exchange.
    Pass-through columns stay outside the generator, so unused ones are still
    pruned from the scan and filters on them still reach it.
    """
    values = F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in parsed.items()])))
    return df.select(*keep, values).select(*order)


def _typed_values() -> dict[str, Column]:
    return {
        "date_leave": parse_mixed_date("date_leave"),
        "date_return": parse_mixed_date("date_return"),
        "depart_time": pad_clock("depart_time"),
        "arrive_time": pad_clock("arrive_time"),
        "arrive_day_offset": clock_day_offset("arrive_time"),
        "price": parse_price("price"),
        "scraping_date": parse_mixed_date("scraping_date"),
    }


TYPED_COLUMNS = (
    "departure",
    "arrival",
    "date_leave",
    "date_return",
    "depart_time",
    "arrive_time",
    "arrive_day_offset",
    "company",
    "price",
    "scraping_date",
)


def typed_offers(raw: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """One typed row per raw row: dates, bigint price, padded ``HH:mm`` clocks.

    ``keys`` are carried through unchanged. Text columns (route, company) are
    kept exactly as stored. Clock hours are not repaired here; see
    :func:`repaired_clocks`.
    """
    return with_parsed(raw, [*keys, "departure", "arrival", "company"], _typed_values(), [*keys, *TYPED_COLUMNS])


def fare_facts(raw: DataFrame) -> DataFrame:
    """Offers with typed dates and price, other columns as stored text.

    This is the input of the fare analytics: routes, companies and clock text
    compare exactly as stored, while dates and fares compare as values.
    """
    parsed = {
        "date_leave": parse_mixed_date("date_leave"),
        "date_return": parse_mixed_date("date_return"),
        "price": parse_price("price"),
        "scraping_date": parse_mixed_date("scraping_date"),
    }
    keep = ["id", "departure", "arrival", "depart_time", "arrive_time", "company"]
    order = ["id", "departure", "arrival", "date_leave", "date_return", "depart_time", "arrive_time",
             "company", "price", "scraping_date"]
    return with_parsed(raw, keep, parsed, order)


def with_repaired_clocks(raw: DataFrame) -> DataFrame:
    """Raw offers with clock hours 00 and 12 swapped back, plus the trip duration.

    ``depart_time`` and ``arrive_time`` become padded, repaired ``HH:mm`` (NULL
    when unreadable); ``arrive_day_offset`` is the ``+N`` marker of the stored
    arrival (0 without one); ``duration_minutes`` adds a day per offset and one
    more when the arrival still precedes the departure.
    """
    dep = repair_noon_midnight("depart_time")
    arr = repair_noon_midnight("arrive_time")
    offset = clock_day_offset("arrive_time")
    parsed = {"depart_time": dep, "arrive_time": arr, "arrive_day_offset": offset}
    keep = [c for c in raw.columns if c not in ("depart_time", "arrive_time")]
    clocks = with_parsed(raw, keep, parsed, [*raw.columns, "arrive_day_offset"])
    # From the parsed clocks: as part of the same projection it would parse the texts once per use.
    both = F.col("depart_time").isNotNull() & F.col("arrive_time").isNotNull()
    duration = F.when(both, trip_minutes("depart_time", "arrive_time", "arrive_day_offset")).cast("int")
    return clocks.withColumn("duration_minutes", duration)


def repaired_clocks(raw: DataFrame) -> DataFrame:
    """Per offer id: repaired clocks, arrival day offset and trip duration."""
    return with_repaired_clocks(raw).select(
        "id", "depart_time", "arrive_time", "arrive_day_offset", "duration_minutes"
    )


def validation_columns(parsed: dict[str, Column] | None = None) -> tuple[Column, Column]:
    """``(valid, problems)`` expressions over the raw offer columns.

    ``problems`` is the sorted list of failed checks; ``valid`` is true when
    nothing fails except ``no_price``: an unavailable fare is a legitimate offer.
    ``parsed`` may supply already parsed values (keys as in the typed layer)
    so the texts are not parsed a second time.
    """
    parsed = parsed or _typed_values()
    dl, dr, sd = parsed["date_leave"], parsed["date_return"], parsed["scraping_date"]
    null_field = F.greatest(*[F.col(c).isNull() for c in RAW_COLUMNS])
    too_long = F.greatest(*[F.length(c) > n for c, n in MAX_LENGTHS.items()])
    bad_date = F.greatest(
        *[F.col(c).isNotNull() & p.isNull() for c, p in (("date_leave", dl), ("date_return", dr), ("scraping_date", sd))]
    )
    bad_time = F.greatest(
        *[F.col(c).isNotNull() & parsed[c].isNull() for c in ("depart_time", "arrive_time")]
    )
    checks = [
        ("null_field", null_field),
        ("too_long", F.coalesce(too_long, F.lit(False))),
        ("bad_date", bad_date),
        ("bad_time", bad_time),
        ("no_price", parsed["price"].isNull()),
        ("return_before_leave", F.coalesce(dr < dl, F.lit(False))),
        ("observed_after_leave", F.coalesce(sd > dl, F.lit(False))),
    ]
    problems = F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])))
    valid = F.size(F.filter(problems, lambda p: p != "no_price")) == 0
    return valid, problems


def validate_offers(raw: DataFrame) -> DataFrame:
    """Every raw offer with ``valid`` and the sorted list of checks it fails."""
    valid, problems = validation_columns()
    return raw.select("id", valid.alias("valid"), problems.alias("problems"))


def validated_offers(raw: DataFrame) -> DataFrame:
    """Typed offers together with ``valid`` and ``problems``, parsing every text once.

    Rows that fail a check also keep their texts as they were stored, in ``stored_<column>``.
    """
    names = {k: f"_typed_{k}" for k in _typed_values()}
    both = with_parsed(
        raw,
        ["id", *RAW_COLUMNS],
        {names[k]: v for k, v in _typed_values().items()},
        ["id", *RAW_COLUMNS, *names.values()],
    )
    valid, problems = validation_columns({k: F.col(v) for k, v in names.items()})
    typed = [F.col(names[c]).alias(c) if c in names else F.col(c) for c in TYPED_COLUMNS]
    texts = [F.when(~F.col("valid"), F.col(c)).alias(f"stored_{c}") for c in RAW_COLUMNS if c in names]
    checked = both.withColumns({"valid": valid, "problems": problems})
    return checked.select("id", "valid", "problems", *typed, *texts)
