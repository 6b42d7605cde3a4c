"""Parallel read ranges are balanced whatever the keys look like."""

from __future__ import annotations

import pytest

from farelake.sources.ranges import key_ranges, range_sizes


@pytest.mark.parametrize("rows", [0, 1, 3, 15, 17, 500, 20000])
def test_ranges_are_balanced_over_gaps(spark, rows):
    # Half of the ids lie close together, the others far apart.
    keys = spark.range(rows).selectExpr(f"IF(id < {rows // 2}, id, id * 1000000007) AS id").orderBy("id", ascending=False)
    found = range_sizes(keys, "id", key_ranges(keys, "id", 16)).collect()
    assert len(found) == max(1, min(16, rows)) and sum(r["rows"] for r in found) == rows
    assert all(abs(r["rows"] - rows / len(found)) <= 0.01 * rows + 1 for r in found)
    assert all(a["last_id"] < b["first_id"] for a, b in zip(found, found[1:]))


def test_rows_without_a_key_are_read_once(spark):
    keys = spark.sql("SELECT * FROM VALUES (1L), (NULL), (2L), (NULL), (9L) AS t(id)")
    assert sum(r["rows"] for r in range_sizes(keys, "id", key_ranges(keys, "id", 3)).collect()) == 5
