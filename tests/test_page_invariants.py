"""Page outputs agree with each other on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelake.operators import extraction
from farelake.sources.pages import page_cards
from farelake.sources.tables import read_table


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    pages = read_table(spark, folder, "result_pages").select("page_id", "search_id", "attempt", "html")
    parsed = page_cards(pages).cache()
    return parsed, read_table(spark, folder, "searches")


def test_counts_rejects_and_choices_agree(tables):
    parsed, searches = tables
    counts = extraction.extraction_counts(parsed)
    bad = counts.where(
        (F.col("cards") < F.col("departures"))
        | (F.col("departures") < F.col("arrivals"))
        | (F.col("arrivals") < F.col("airlines"))
        | (F.col("airlines") < F.col("prices"))
    )
    assert bad.count() == 0
    totals = counts.agg(F.sum("cards"), F.sum("prices")).first()
    assert extraction.rejected_cards(parsed).count() == totals[0] - totals[1]

    offers = extraction.extract_offers(parsed, searches)
    per_search = offers.groupBy("search_id").agg(F.countDistinct("attempt").alias("n"), F.max("attempt").alias("a"))
    assert per_search.where((F.col("n") != 1) | (F.col("a") > extraction.MAX_ATTEMPTS)).count() == 0
    with_offers = per_search.count()
    exhausted = extraction.exhausted_searches(parsed, searches).count()
    assert with_offers + exhausted == searches.count()

    health = extraction.capture_success_by_day(parsed, searches).agg(
        *[F.sum(c).alias(c) for c in ("searches", "first_try", "after_retry", "exhausted", "never_captured", "pages")]
    ).first()
    assert health["first_try"] + health["after_retry"] + health["exhausted"] + health["never_captured"] == health["searches"]
    assert health["first_try"] + health["after_retry"] == with_offers
    assert health["pages"] == parsed.join(searches.select("search_id"), "search_id").count()
