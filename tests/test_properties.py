"""Parsing undoes every era's formatting, checked on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.functions import parsing as P

SPACES = st.sampled_from(["", " ", "\u00a0", "\u202f", "  "])


@st.composite
def price_texts(draw):
    value = draw(st.integers(min_value=0, max_value=10**15))
    grouped = draw(st.booleans())
    body = f"{value:,}" if grouped else str(value)
    symbol = draw(st.sampled_from(["", "₫", "$", "€"]))
    return f"{draw(SPACES)}{symbol}{body}{draw(SPACES)}", value


@st.composite
def date_texts(draw):
    day = draw(st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)))
    iso = draw(st.booleans())
    return (day.isoformat() if iso else day.strftime("%d/%m/") + f"{day.year:04d}"), day


@st.composite
def clock_texts(draw):
    hour, minute = draw(st.integers(0, 23)), draw(st.integers(0, 59))
    padded = draw(st.booleans())
    offset = draw(st.sampled_from([None, 1, 2, 3]))
    text = f"{hour:02d}:{minute:02d}" if padded else f"{hour}:{minute:02d}"
    if offset is not None:
        text += f" +{offset}"
    return text, f"{hour:02d}:{minute:02d}", offset or 0


@settings(max_examples=4, deadline=None)
@given(st.lists(price_texts(), min_size=1, max_size=300))
def test_prices_round_trip(spark, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(P.parse_price("t")).collect()]
    assert got == [v for _, v in cases]


@settings(max_examples=4, deadline=None)
@given(st.lists(date_texts(), min_size=1, max_size=300))
def test_dates_round_trip(spark, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(P.parse_mixed_date("t")).collect()]
    assert got == [d for _, d in cases]


@settings(max_examples=4, deadline=None)
@given(st.lists(clock_texts(), min_size=1, max_size=300))
def test_clocks_round_trip(spark, cases):
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    got = [tuple(r) for r in df.select(P.pad_clock("t"), P.clock_day_offset("t")).collect()]
    assert got == [(p, o) for _, p, o in cases]
    repaired_twice = df.select(P.repair_noon_midnight(P.repair_noon_midnight(F.col("t")))).collect()
    assert [r[0] for r in repaired_twice] == [p for _, p, _ in cases]
