"""Incremental loads into the date-partitioned lake, and dump loads."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from farelake.plans.files import dump_to_lake
from farelake.schemas import KEYED_RAW_OFFER
from farelake.sources.lake import high_water_mark, ingest_to_lake, lake_schema, read_lake


def _source(spark, ids):
    rows = [(i, "AAA", "BBB", "2025-07-01", "2025-07-05", "7:00", "9:00", "Air", None if i % 2 else "1,000", "2025-06-30") for i in ids]
    return spark.createDataFrame(rows, KEYED_RAW_OFFER)


def _lake(spark, path):
    return read_lake(spark, path, lake_schema(KEYED_RAW_OFFER))


def test_ingestion_sequence(spark, scratch_dir):
    lake = f"{scratch_dir}/flights"
    assert _lake(spark, lake) is None
    ingest_to_lake(spark, _source(spark, []), lake, "2024-03-01")
    assert high_water_mark(_lake(spark, lake), "id") == (None, 0)
    ingest_to_lake(spark, _source(spark, [1, 2, 3]), lake, "2024-03-01")
    ingest_to_lake(spark, _source(spark, [1, 2, 3, 4, 5]), lake, "2024-03-02")
    ingest_to_lake(spark, _source(spark, [1, 2, 3, 4, 5]), lake, "2024-03-02")
    ingest_to_lake(spark, _source(spark, [1, 2, 3, 4, 5, 6]), lake, "2024-03-02")
    ingest_to_lake(spark, _source(spark, [0, 1, 2, 3, 4, 5, 6]), lake, "2024-03-03")
    rows = sorted((r.id, r.year, r.month, r.day) for r in _lake(spark, lake).collect())
    assert rows == [(1, "2024", "03", "01"), (2, "2024", "03", "01"), (3, "2024", "03", "01")] + [
        (i, "2024", "03", "02") for i in (4, 5, 6)
    ]
    assert high_water_mark(_lake(spark, lake), "id") == (6, 6)
    stored = {r.id: r.price for r in _lake(spark, lake).collect()}
    assert stored[1] is None and stored[2] == "1,000"


def test_bad_run_date_fails_before_reading(spark, scratch_dir):
    with pytest.raises(ValueError):
        ingest_to_lake(spark, _source(spark, [1]), f"{scratch_dir}/lake", "2024-3-1")


def test_unreadable_lake_is_not_taken_as_absent(spark, scratch_dir):
    path = f"{scratch_dir}/not_parquet"
    spark.createDataFrame([("x",)], "v string").write.text(path)
    with pytest.raises(Exception) as err:
        _lake(spark, path).collect()
    assert not isinstance(err.value, AnalysisException) or "PATH_NOT_FOUND" not in str(err.value)


def test_dump_to_lake_rerun_replaces_partition(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(1, "INSERT INTO `flights` VALUES ('A','B','d','d','t','t','c','1','s'),('A','B','d','d','t','t','c',NULL,'s');")],
        "line_no bigint, line string",
    )
    lake = f"{scratch_dir}/dump_lake"
    rows = dump_to_lake(spark, lines, lake, "2025-09-01")
    dump_to_lake(spark, lines, lake, "2025-09-01")
    dump_to_lake(spark, lines, lake, "2025-09-02")
    days = sorted(r.day for r in spark.read.schema(rows.schema).parquet(lake).collect())
    assert days == ["01", "01", "02", "02"]


def test_several_incremental_loads_equal_one_full_load(spark, scratch_dir):
    ids = list(range(1, 31))
    full, parts = f"{scratch_dir}/full", f"{scratch_dir}/parts"
    ingest_to_lake(spark, _source(spark, ids), full, "2024-03-01")
    for upto, day in ((7, "2024-03-01"), (19, "2024-03-02"), (30, "2024-03-03")):
        ingest_to_lake(spark, _source(spark, ids[:upto]), parts, day)
        ingest_to_lake(spark, _source(spark, ids[:upto]), parts, day)
    cols = KEYED_RAW_OFFER.names
    one = sorted(tuple(r) for r in _lake(spark, full).select(*cols).collect())
    many = sorted(tuple(r) for r in _lake(spark, parts).select(*cols).collect())
    assert one == many and len(many) == 30
