"""Physical plans: filters reach the scan, no Python in parsing, limits before shuffles."""

from __future__ import annotations

from farelake.operators.fares import top_k_cheapest_offers
from farelake.operators.typed import fare_facts, typed_offers
from farelake.schemas import KEYED_RAW_OFFER
from farelake.sources.lake import rows_after_mark


def _flights(spark, path, n=200):
    rows = [
        (i, "AAA", "BBB", "2025-07-10", "2025-07-12", "7:00", "9:00", "Air", f"{1000 + i % 17:,}", "2025-07-01")
        for i in range(n)
    ]
    spark.createDataFrame(rows, KEYED_RAW_OFFER).write.parquet(path)
    return spark.read.parquet(path)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_read_pushes_the_mark_into_the_scan(spark, scratch_dir):
    raw = _flights(spark, f"{scratch_dir}/flights")
    plan = _plan(rows_after_mark(raw, "id", 150))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,150)]" in plan
    assert rows_after_mark(raw, "id", 150).count() == 49


def test_parsing_stays_in_the_jvm(spark, scratch_dir):
    raw = _flights(spark, f"{scratch_dir}/flights")
    for df in (typed_offers(raw), fare_facts(raw)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Generate" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, scratch_dir):
    raw = _flights(spark, f"{scratch_dir}/flights")
    top = top_k_cheapest_offers(fare_facts(raw), k=5)
    plan = top._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
    assert [r["rank"] for r in top.orderBy("rank").collect()] == [1, 2, 3, 4, 5]
