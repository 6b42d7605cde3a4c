"""Column -> Column functions: text parsing and airline-name folding."""

from farelake.functions.parsing import (
    clock_24h,
    clock_day_offset,
    pad_clock,
    page_clock_day_offset,
    page_clock_ok,
    parse_iso_date,
    parse_mixed_date,
    parse_price,
    price_sentinel_to_null,
    repair_noon_midnight,
    strip_currency_if_present,
    strip_currency_symbol,
    strip_day_marker,
    trip_minutes,
)

__all__ = [
    "clock_24h",
    "clock_day_offset",
    "pad_clock",
    "page_clock_day_offset",
    "page_clock_ok",
    "parse_iso_date",
    "parse_mixed_date",
    "parse_price",
    "price_sentinel_to_null",
    "repair_noon_midnight",
    "strip_currency_if_present",
    "strip_currency_symbol",
    "strip_day_marker",
    "trip_minutes",
]
