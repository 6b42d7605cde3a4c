"""Scalar parsing: prices, dates and clock times of every scraper era."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.functions import parsing as P
from farelake.functions.names import fold_name


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


PRICE_CASES = [
    ("₫6,007,200", 6007200),
    ("6,007,200", 6007200),
    ("6007200", 6007200),
    ("\u00a06,007,200\u202f", 6007200),
    ("N/A", None),
    (" N/A", None),
    ("Price unavailable", None),
    ("$12.50", None),
    ("-5", None),
    ("1,2,3", None),
    ("12,34", None),
    ("", None),
    (None, None),
    ("99999999999999999999", None),
    ("₫ 5", None),
]


def test_parse_price(spark):
    got = _one(spark, [c[0] for c in PRICE_CASES], P.parse_price)
    assert got == [c[1] for c in PRICE_CASES]


DATE_CASES = [
    ("05/02/2024", dt.date(2024, 2, 5)),
    ("2024-02-05", dt.date(2024, 2, 5)),
    ("31/02/2024", None),
    ("5/2/2024", None),
    ("2024-2-5", None),
    ("2024-02-05x", None),
    (" 2024-02-05", None),
    ("", None),
    (None, None),
]


def test_parse_mixed_date(spark):
    got = _one(spark, [c[0] for c in DATE_CASES], P.parse_mixed_date)
    assert got == [c[1] for c in DATE_CASES]


def test_parse_iso_date_rejects_day_first(spark):
    assert _one(spark, ["05/02/2024", "2024-02-05"], P.parse_iso_date) == [None, dt.date(2024, 2, 5)]


PAGE_CLOCK_CASES = [
    ("6:00 AM", "06:00", 0),
    ("6:00\u202fAM", "06:00", 0),
    ("6:00\u00a0AM", "06:00", 0),
    ("2:50 PM", "14:50", 0),
    ("12:10 AM", "00:10", 0),
    ("12:50 PM", "12:50", 0),
    ("1:45 AM+1", "01:45", 1),
    ("1:45 PM+2", "13:45", 2),
    ("6 PM", None, None),
    ("x:30 PM", None, None),
    ("13:00 PM", None, None),
    ("", None, None),
]


def test_page_clock(spark):
    values = [c[0] for c in PAGE_CLOCK_CASES]
    assert _one(spark, values, P.clock_24h) == [c[1] for c in PAGE_CLOCK_CASES]
    assert _one(spark, values, P.page_clock_day_offset) == [c[2] for c in PAGE_CLOCK_CASES]


def test_page_clocks_are_checked_by_one_regular_expression(spark):
    texts = [f"{h}:{m:02d} {half}" for h in ("0", "1", "9", "12", "13", "00", "01", "012", "99") for m in (0, 59, 60) for half in ("AM", "PM")]
    good = [t for t in texts if t.split(":")[0] in ("1", "9", "12", "01") and ":60" not in t]
    clocks = spark.createDataFrame([(t,) for t in [*texts, "", None]], "t string").select("t", P.page_clock_ok("t").alias("ok"), P.clock_24h("t").alias("at"))
    found = clocks.collect()
    assert [r.t for r in found if r.ok] == good and [r.t for r in found if r.at is not None] == good
    plan = clocks.select("ok")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_extract" not in plan


STORED_CLOCK_CASES = [
    ("8:05", "08:05", 0, "08:05"),
    ("12:10", "12:10", 0, "00:10"),
    ("00:50", "00:50", 0, "12:50"),
    ("23:35", "23:35", 0, "23:35"),
    ("13:45 +2", "13:45", 2, "13:45"),
    ("24:00", None, None, None),
    ("7:60", None, None, None),
    ("7:5", None, None, None),
    ("13:45+2", None, None, None),
    (None, None, None, None),
]


def test_stored_clock_pad_offset_and_repair(spark):
    values = [c[0] for c in STORED_CLOCK_CASES]
    assert _one(spark, values, P.pad_clock) == [c[1] for c in STORED_CLOCK_CASES]
    assert _one(spark, values, P.clock_day_offset) == [c[2] for c in STORED_CLOCK_CASES]
    assert _one(spark, values, P.repair_noon_midnight) == [c[3] for c in STORED_CLOCK_CASES]


def test_repair_twice_is_padding(spark):
    values = [f"{h}:{m:02d}" for h in range(24) for m in (0, 7, 59)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(P.repair_noon_midnight(P.repair_noon_midnight(F.col("v"))), P.pad_clock("v")).collect()
    assert all(a == b for a, b in rows)


CURRENCY_CASES = [
    ("₫6,007,200", "6,007,200", "6,007,200"),
    ("6,007,200", ",007,200", "6,007,200"),
    ("N/A", "/A", "N/A"),
    (" N/A", "N/A", "N/A"),
    ("x", "", ""),
    ("", "", ""),
    (None, None, None),
]


def test_currency_strippers(spark):
    values = [c[0] for c in CURRENCY_CASES]
    assert _one(spark, values, P.strip_currency_symbol) == [c[1] for c in CURRENCY_CASES]
    assert _one(spark, values, P.strip_currency_if_present) == [c[2] for c in CURRENCY_CASES]


def test_price_sentinel(spark):
    assert _one(spark, ["Price unavailable", "₫1", None], P.price_sentinel_to_null) == [None, "₫1", None]


@pytest.mark.parametrize(
    "text, both, right",
    [
        ("Hải Âu Air", "hai au air", "hai au air"),
        ("  COBALT AIRWAYS ", "cobalt airways", "  cobalt airways"),
        ("Straße", "strasse", "strasse"),
        (None, None, None),
    ],
)
def test_fold_name(text, both, right):
    assert fold_name(text, "both") == both
    assert fold_name(text, "right") == right


def test_day_markers_are_stripped(spark):
    texts = ["13:45 +2", "8:00+1 ", "8:00", "+1 8:00", "", None]
    assert _one(spark, texts, P.strip_day_marker) == ["13:45", "8:00", "8:00", "+1 8:00", "", None]
