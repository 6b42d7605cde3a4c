"""Column expressions that turn scraped offer text into typed values.

Every function maps Column -> Column using Spark's built-in expressions, so it
runs inside whole-stage code generation on the executors; NULL in gives NULL
out. Parsing is strict: text that does not fully match a known format becomes
NULL instead of being guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A fare: optional horizontal spaces (no-break ones included), one optional
# currency symbol (Unicode category Sc), then digits that are either plain or
# grouped in threes by commas, then optional spaces.
PRICE_PATTERN = r"^\h*\p{Sc}?(\d{1,3}(?:,\d{3})*+|\d++)\h*\z"

# Dates with two-digit day and month and a four-digit year other than 0000
# (the Gregorian calendar has no year zero).
ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
DAY_FIRST_DATE_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}\z"

# A stored 24-hour clock: H:mm or HH:mm, optionally followed by " +N" days.
STORED_CLOCK_PATTERN = r"^(\d{1,2}):(\d{2})(?: \+(\d+))?\z"

# A clock as shown on a result page: h:mm with an hour from 1 to 12, any whitespace,
# AM or PM, and an optional "+N" day marker after it.
PAGE_CLOCK_PATTERN = r"^[\s\h]*(0?[1-9]|1[0-2]):([0-5]\d)[\s\h]*(AM|PM)[\s\h]*(?:\+(\d+))?[\s\h]*\z"

# The text a result page shows instead of a fare.
PRICE_UNAVAILABLE = "Price unavailable"

# The exact missing-price marker the offer store uses.
NOT_AVAILABLE = "N/A"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: ColumnLike) -> Column:
    """Fare text of any era to a whole-unit bigint; anything else is NULL.

    Accepts ``6,007,200``, ``₫6,007,200`` and ``6007200`` with surrounding
    spaces. Sentinels, fractions, negatives, bad grouping and overflow give NULL.
    """
    digits = F.regexp_extract(_col(c), PRICE_PATTERN, 1)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("bigint")


def parse_mixed_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` text naming a real day to a date.

    The regular expression fixes the shape; the date cast then rejects days
    that do not exist (``31/02/2024``). A day-first text is rearranged to ISO
    order first, which avoids a date formatter per row.
    """
    c = _col(c)
    day_first_as_iso = F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date")).when(
        c.rlike(DAY_FIRST_DATE_PATTERN), day_first_as_iso.try_cast("date")
    )


def parse_iso_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text naming a real day to a date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def _stored_clock_parts(c: Column) -> tuple[Column, Column, Column, Column]:
    # One regular expression checks the shape; plain string functions then cut
    # the parts out of the validated text.
    shaped = c.rlike(STORED_CLOCK_PATTERN)
    hour = F.substring_index(c, ":", 1).try_cast("int")
    minute = F.substring(F.substring_index(c, ":", -1), 1, 2).try_cast("int")
    offset = F.when(F.contains(c, F.lit("+")), F.substring_index(c, "+", -1)).otherwise(F.lit(""))
    ok = shaped & (hour <= 23) & (minute <= 59)
    return ok, hour, minute, offset


def pad_clock(c: ColumnLike) -> Column:
    """Stored ``H:mm``/``HH:mm`` (optional `` +N``) to ``HH:mm``, hour unchanged."""
    ok, hour, minute, _ = _stored_clock_parts(_col(c))
    return F.when(ok, F.concat(_two_digits(hour), F.lit(":"), _two_digits(minute)))


def clock_day_offset(c: ColumnLike) -> Column:
    """N of a stored `` +N`` suffix, 0 without one, NULL when the clock is unreadable."""
    ok, _, _, offset = _stored_clock_parts(_col(c))
    return F.when(ok, F.coalesce(F.nullif(offset, F.lit("")).try_cast("int"), F.lit(0)))


def strip_day_marker(c: ColumnLike) -> Column:
    """Remove any trailing ``+N`` day marker (and the spaces before it)."""
    return F.regexp_replace(_col(c), r"\h*\+\d+\h*$", "")


def repair_noon_midnight(c: ColumnLike) -> Column:
    """Undo the scraper defect that swapped hours 00 and 12; pads the result.

    Applying it twice gives back the padded input.
    """
    ok, hour, minute, _ = _stored_clock_parts(_col(c))
    fixed = F.when(hour == 0, F.lit(12)).when(hour == 12, F.lit(0)).otherwise(hour)
    return F.when(ok, F.concat(_two_digits(fixed), F.lit(":"), _two_digits(minute)))


def clock_minutes(c: ColumnLike) -> Column:
    """Minutes since midnight of an ``HH:mm`` text."""
    c = _col(c)
    return (F.substring(c, 1, 2).try_cast("int") * 60 + F.substring(c, 4, 2).try_cast("int"))


def trip_minutes(depart: ColumnLike, arrive: ColumnLike, day_offset: ColumnLike) -> Column:
    """Duration from two ``HH:mm`` clocks and the arrival's day offset.

    Arrival minus departure plus 1440 per offset day, plus one more day when
    the result is still negative (an arrival after midnight).
    """
    raw = clock_minutes(depart)
    minutes = clock_minutes(arrive) - raw + F.lit(1440) * _col(day_offset)
    return F.when(minutes < 0, minutes + 1440).otherwise(minutes)


def page_clock_ok(c: ColumnLike) -> Column:
    """True when a page clock reads as ``h:mm AM|PM`` with an optional ``+N``."""
    return F.coalesce(_col(c).rlike(PAGE_CLOCK_PATTERN), F.lit(False))


def clock_24h(c: ColumnLike) -> Column:
    """12-hour page clock to a true 24-hour ``HH:mm``; unreadable text is NULL.

    ``12:10 AM`` is ``00:10`` and ``12:50 PM`` is ``12:50``.
    """
    hour, minute, half = (F.regexp_extract(_col(c), PAGE_CLOCK_PATTERN, i) for i in (1, 2, 3))
    # Unreadable text has no hour, which makes the whole clock NULL.
    hour24 = hour.try_cast("int") % 12 + F.when(half == "PM", F.lit(12)).otherwise(F.lit(0))
    return F.concat(_two_digits(hour24), F.lit(":"), minute)


def page_clock_day_offset(c: ColumnLike) -> Column:
    """N of a page clock's ``+N`` marker, 0 without one, NULL when unreadable."""
    c = _col(c)
    n = F.regexp_extract(c, PAGE_CLOCK_PATTERN, 4)
    return F.when(page_clock_ok(c), F.coalesce(F.nullif(n, F.lit("")).try_cast("int"), F.lit(0)))


def price_sentinel_to_null(c: ColumnLike, sentinel: str = PRICE_UNAVAILABLE) -> Column:
    """The exact sentinel text becomes NULL."""
    return F.nullif(_col(c), F.lit(sentinel))


def strip_currency_symbol(c: ColumnLike) -> Column:
    """Drop the first character, whatever it is (fresh page text only)."""
    return F.substring(_col(c), 2, 2147483647)


def strip_currency_if_present(c: ColumnLike) -> Column:
    """Drop the first character unless it is an ASCII digit or the text is ``N/A``.

    NULL and empty text pass through, ``' N/A'`` becomes ``'N/A'``.
    """
    c = _col(c)
    keep = (c == NOT_AVAILABLE) | c.rlike("^[0-9]") | (c == "")
    return F.when(c.isNull() | keep, c).otherwise(F.substring(c, 2, 2147483647))
