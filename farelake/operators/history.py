"""One typed offer history across every source, tagged with its origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.parsing import parse_mixed_date, parse_price
from farelake.operators.typed import typed_offers

HISTORY_COLUMNS = (
    "source",
    "source_key",
    "departure",
    "arrival",
    "date_leave",
    "date_return",
    "depart_time",
    "arrive_time",
    "arrive_day_offset",
    "company",
    "price",
    "scraping_date",
)


def _typed(df: DataFrame, source: str, key) -> DataFrame:
    tagged = df.withColumns({"source": F.lit(source), "source_key": key})
    return typed_offers(tagged, keys=("source", "source_key"))


def unified_offer_history(
    store: DataFrame, snapshot_records: DataFrame, dump_rows: DataFrame, page_offers: DataFrame
) -> DataFrame:
    """Every offer of every source, typed alike, one row per source row.

    Keys: store ``id``; snapshot ``file_name#line_no``; dump ``line_no#tuple_pos``;
    page ``search_id#card_pos``. Page offers already carry 24-hour clocks and
    their day offset.
    """
    store_rows = _typed(store, "store", F.col("id").cast("string"))
    snap_rows = _typed(
        snapshot_records, "snapshot", F.concat_ws("#", "file_name", F.col("line_no").cast("string"))
    )
    dump_typed = _typed(
        dump_rows, "dump", F.concat_ws("#", F.col("line_no").cast("string"), F.col("tuple_pos").cast("string"))
    )
    page_rows = page_offers.select(
        F.lit("page").alias("source"),
        F.concat_ws("#", F.col("search_id").cast("string"), F.col("card_pos").cast("string")).alias("source_key"),
        "departure",
        "arrival",
        parse_mixed_date("date_leave").alias("date_leave"),
        parse_mixed_date("date_return").alias("date_return"),
        "depart_time",
        "arrive_time",
        F.col("day_offset").alias("arrive_day_offset"),
        "company",
        parse_price("price").alias("price"),
        "scraping_date",
    )
    return store_rows.unionByName(snap_rows).unionByName(dump_typed).unionByName(page_rows)
