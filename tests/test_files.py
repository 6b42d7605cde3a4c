"""CSV snapshot lines, SQL dump tuples, airline seeding and the CSV export round trip."""

from __future__ import annotations

import pytest

from farelake.operators.airlines import DuplicateAirlineError, seed_airlines
from farelake.plans.files import clean_export
from farelake.schemas import DISPLAY_HEADERS, KEYED_RAW_OFFER
from farelake.sinks.files import csv_export, read_csv_export
from farelake.sources import sqldump

HEADER = ",".join(DISPLAY_HEADERS)
GOOD = 'AAA,BBB,2025-07-16,2025-07-19,7:00,9:59,Nimbus Jet,"5,513,500",2025-07-02'


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


DUMP = [
    (1, "-- dump"),
    (2, "INSERT INTO `companies` VALUES ('Baie d\\'Or Air',NULL),('Cobalt Airways','CB');"),
    (
        3,
        "INSERT INTO `flights` VALUES ('AAA','BBB','2025-07-16','2025-07-19','7:00','9:59','A),(B','1,000','2025-07-02'),"
        "('AAA','BBB','2025-07-16','2025-07-19','7:00','9:59','Back\\\\slash\\nNew\\tTab\\0','N/A',NULL);",
    ),
    (4, "INSERT INTO `other` VALUES (1,2);"),
]


def test_dump_tuples_and_counts(spark):
    lines = spark.createDataFrame(DUMP, "line_no bigint, line string")
    flights = sqldump.dump_flights(lines).orderBy("tuple_pos").collect()
    assert [(r.line_no, r.tuple_pos) for r in flights] == [(3, 1), (3, 2)]
    assert flights[0].company == "A),(B" and flights[0].price == "1,000"
    assert flights[1].company == "Back\\slash\nNew\tTab\u0000" and flights[1].scraping_date is None
    companies = sqldump.dump_companies(lines).collect()
    assert [(r.name, r.code_name) for r in companies] == [("Baie d'Or Air", None), ("Cobalt Airways", "CB")]
    counts = {r.table_name: r for r in sqldump.dump_table_counts(lines).collect()}
    assert (counts["flights"].tuples, counts["flights"].null_values) == (2, 1)
    assert (counts["companies"].insert_lines, counts["companies"].null_values) == (1, 1)
    assert counts["other"].tuples == 1


def test_seed_airlines(spark):
    existing = spark.createDataFrame([("Hải Âu Air", "HA"), ("Cobalt Airways", "CB")], "name string, code_name string")
    incoming = spark.createDataFrame(
        [("Hai Au Air", "XX"), ("COBALT AIRWAYS  ", None), ("Lumen Regional", "LR")], "name string, code_name string"
    )
    seeded = {r.name: r.code_name for r in seed_airlines(existing, incoming).collect()}
    assert seeded == {"Hải Âu Air": "HA", "Cobalt Airways": "CB", "Lumen Regional": "LR"}
    twice = spark.createDataFrame([("Lumen Regional", "LR"), ("lumen regional", "LX")], "name string, code_name string")
    with pytest.raises(DuplicateAirlineError):
        seed_airlines(existing, twice)


def test_export_round_trip_keeps_nulls_empties_and_spaces(spark, scratch_dir):
    rows = [
        (1, "AAA", "BBB", "d", "d", "t", "t", "Say, \"hi\"", "₫6,007,200", "s"),
        (2, None, "", " x ", "d", "t", "t", "c", " N/A", "s"),
        (3, "AAA", "BBB", "d", "d", "t", "t", "c", None, "s"),
        (4, "AAA", "BBB", "d", "d", "t", "t", "c", "", "s"),
        (5, "AAA", "BBB", "d", "d", "t", "t", "line\nbreak", "x", "s"),
    ]
    df = clean_export(spark.createDataFrame(rows, KEYED_RAW_OFFER))
    csv_export(df, f"{scratch_dir}/export")
    csv_export(df, f"{scratch_dir}/export")
    back = read_csv_export(spark, f"{scratch_dir}/export", KEYED_RAW_OFFER)
    assert sorted(back.collect()) == sorted(df.collect())
    prices = {r.id: r.price for r in back.collect()}
    assert prices == {1: "6,007,200", 2: "N/A", 3: None, 4: "", 5: ""}


def test_union_batches_skips_failures_and_handles_none(spark):
    from farelake.operators.batches import union_batches
    from farelake.schemas import RAW_OFFER

    one = spark.createDataFrame([tuple("x" * 9)], RAW_OFFER)
    assert union_batches(spark, [None, one, one], RAW_OFFER).count() == 2
    assert union_batches(spark, [], RAW_OFFER).count() == 0


def test_csv_columns_are_named_by_the_header(spark, scratch_dir):
    from farelake.sinks.files import csv_header_scan

    spark.createDataFrame([('a,b,"c d"',), ("1,,007",), ('x,"y,z",',)], "value string").coalesce(1).write.text(f"{scratch_dir}/csv")
    found = csv_header_scan(spark, f"{scratch_dir}/csv")
    assert found.columns == ["a", "b", "c d"] and {t for _, t in found.dtypes} == {"string"}
    assert [tuple(r) for r in found.collect()] == [("1", None, "007"), ("x", "y,z", None)]


def test_snapshot_offers_in_the_store_are_not_missing(spark):
    from farelake.plans.files import snapshot_offers_missing_from_store
    from farelake.schemas import RAW_COLUMNS

    offer = ("AAA", "BBB", "2025-07-10", "2025-07-12", "07:00", None, "Air", "1,000", "2025-07-02")
    other_format = ("AAA", "BBB", "10/07/2025", "12/07/2025", "7:00", None, "Air", "₫1,000", "02/07/2025")
    columns = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    store = spark.createDataFrame([(1, *other_format), (2, *other_format)], f"id long, {columns}")
    records = spark.createDataFrame(
        [("f", 2, *offer), ("f", 3, *offer[:7], "1,001", offer[8]), ("f", 4, *offer[:6], "AIR", *offer[7:])], f"file_name string, line_no int, {columns}"
    )
    assert sorted(r["line_no"] for r in snapshot_offers_missing_from_store(records, store).collect()) == [3, 4]


def test_export_is_cut_into_files_of_limited_size(spark, scratch_dir):
    import glob

    # Invented texts; one holds a line break.
    rows = [(i, "a\nb" if i == 3 else f" {i}") for i in range(7)]
    df = spark.createDataFrame(rows, "id long, text string").coalesce(1)
    csv_export(df, f"{scratch_dir}/export", rows_per_file=3)
    assert len(glob.glob(f"{scratch_dir}/export/*.csv")) == 3
    assert sorted(tuple(r) for r in read_csv_export(spark, f"{scratch_dir}/export", df.schema).collect()) == rows


def test_few_partitions_are_written_whole_and_the_setting_stays(spark, scratch_dir):
    from farelake.sinks.warehouse import write_few_partitions

    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = [(i, (True, False, None)[i % 3]) for i in range(10)]
    write_few_partitions(spark.createDataFrame(rows, "id long, valid boolean").coalesce(1), f"{scratch_dir}/parts", "valid")
    assert sorted(tuple(r) for r in spark.read.schema("id long, valid boolean").parquet(f"{scratch_dir}/parts").collect()) == rows
    assert spark.conf.get(key) == before
