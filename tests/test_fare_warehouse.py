"""Warehouse keys last, tell routes and airlines apart, and repeated loads add nothing."""

from __future__ import annotations

from farelake.operators.fare_warehouse import fare_warehouse, load_offers, named_fares
from farelake.schemas import KEYED_RAW_OFFER

COMPANIES = ["Hai Âu Air", "HAI AU AIR", "Cobalt", None, "cobalt ", "Heron Air"]


def _offers(spark, count):
    rows = [
        (i, ("AAA", "aaa", None)[i % 3], "BBB", "2025-07-10", "2025-07-12", "7:00", "9:00", COMPANIES[i % 6],
         f"₫{i},000" if i % 4 else "N/A", "2025-07-01" if i % 5 else "?")
        for i in range(1, count + 1)
    ]
    return spark.createDataFrame(rows, KEYED_RAW_OFFER)


def test_two_loads_keep_their_keys(spark, scratch_dir):
    airlines = spark.createDataFrame([("Hải Âu Air", "HA"), ("Hai Au Air", "H2")], "name string, code_name string")
    warehouse = fare_warehouse(spark, f"{scratch_dir}/warehouse")
    load_offers(warehouse, _offers(spark, 0), airlines, 0)
    load_offers(warehouse, _offers(spark, 4), airlines, 1)
    before = {r["id"]: r for r in named_fares(warehouse).collect()}
    load_offers(warehouse, _offers(spark, 24), airlines, 2)
    loads = len(warehouse.fares.loads())
    load_offers(warehouse, _offers(spark, 24), airlines, 3)
    found = {r["id"]: r for r in named_fares(warehouse).collect()}
    assert len(found) == 24 and len(warehouse.fares.loads()) == loads == 2
    assert all(found[i] == before[i] for i in range(1, 5)) and found[5]["load_no"] == 2
    assert [found[i]["route_key"] for i in range(1, 7)] == [1, None, 3, 1, None, 3]
    assert [found[i]["airline_key"] for i in range(1, 7)] == [1, 2, None, 2, 5, 1]
    assert [found[i]["airline_name"] for i in range(1, 7)] == ["Hai Au Air", "Cobalt", None, "Cobalt", "Heron Air", "Hai Au Air"]
    assert found[4]["price"] is None and found[6]["price"] == 6000 and found[5]["scraping_date"] is None
    assert warehouse.routes.read().count() == 2 and warehouse.airlines.read().count() == 3
