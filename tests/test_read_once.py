"""Jobs read and parse the stored texts once, and only those that they need."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from farelake.operators import fares
from farelake.sources.pages import PAGES_AT_ONCE, parsed_batches


@pytest.fixture(scope="module")
def offers(spark):
    """Made-up offers of eight routes, observed on ten days."""
    rows = [
        (i, f"C{i % 8}", "HAN", "2025-09-20", "2025-09-25", "0:15", "9:30", f"Air {i % 3}", str(1000 + i * 37 % 400), f"2025-08-{10 + i // 80:02d}")
        for i in range(800)
    ]
    names = "departure arrival date_leave date_return depart_time arrive_time company price scraping_date".split()
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{n} string" for n in names))


def test_the_departure_profile_does_not_read_arrivals(spark, offers, tmp_path):
    path = os.path.join(tmp_path, "flights.parquet")
    offers.write.parquet(path)
    profile = fares.departure_hour_profile(spark.read.parquet(path))
    assert "arrive_time" not in profile._jdf.queryExecution().executedPlan().toString()
    assert {(r.hour, r.offers, r.priced) for r in profile.collect()} == {(12, 100, 100)}


def test_a_large_batch_of_pages_is_parsed_in_parts():
    count = 2 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(count)), "html": ["<html></html>"] * count})
    parts = list(parsed_batches(iter([batch]), ["page_id"]))
    assert [part.num_rows for part in parts] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    assert [i for part in parts for i in part.column("page_id").to_pylist()] == list(range(count))
