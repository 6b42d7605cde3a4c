"""Column names, display headers and schemas of the offer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The nine text columns of a stored offer, in storage order.
RAW_COLUMNS = (
    "departure",
    "arrival",
    "date_leave",
    "date_return",
    "depart_time",
    "arrive_time",
    "company",
    "price",
    "scraping_date",
)

# Display headers used by the daily CSV snapshots, in the same order.
DISPLAY_HEADERS = (
    "Departure City",
    "Arrival City",
    "Date Leave",
    "Date Return",
    "Departure Time",
    "Arrival Time",
    "Company",
    "Price",
    "Scraping Date",
)

STORAGE_TO_DISPLAY = dict(zip(RAW_COLUMNS, DISPLAY_HEADERS))

# Largest stored length, in characters, of each raw column.
MAX_LENGTHS = {
    "departure": 5,
    "arrival": 5,
    "date_leave": 10,
    "date_return": 10,
    "depart_time": 10,
    "arrive_time": 10,
    "company": 30,
    "price": 15,
    "scraping_date": 10,
}

RAW_OFFER = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

KEYED_RAW_OFFER = T.StructType([T.StructField("id", T.LongType(), True), *RAW_OFFER.fields])

TYPED_OFFER = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("departure", T.StringType(), True),
        T.StructField("arrival", T.StringType(), True),
        T.StructField("date_leave", T.DateType(), True),
        T.StructField("date_return", T.DateType(), True),
        T.StructField("depart_time", T.StringType(), True),
        T.StructField("arrive_time", T.StringType(), True),
        T.StructField("arrive_day_offset", T.IntegerType(), True),
        T.StructField("company", T.StringType(), True),
        T.StructField("price", T.LongType(), True),
        T.StructField("scraping_date", T.DateType(), True),
    ]
)

PARTITION_COLUMNS = ("year", "month", "day")

# Stored offers with the partition of their observation day.
LAKE_SCHEMA = T.StructType(
    KEYED_RAW_OFFER.fields + [T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS]
)

REPORT_KEYS = ("date_leave", "date_return", "company", "scraping_date")

DAILY_REPORT = T.StructType(
    [
        T.StructField("date_leave", T.DateType(), True),
        T.StructField("date_return", T.DateType(), True),
        T.StructField("company", T.StringType(), True),
        T.StructField("scraping_date", T.DateType(), True),
        T.StructField("min_price", T.LongType(), True),
        T.StructField("avg_price", T.DoubleType(), True),
        *[T.StructField(c, T.StringType(), True) for c in PARTITION_COLUMNS],
    ]
)


def to_display_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename storage columns to display headers (or any mapping), keeping order."""
    mapping = mapping or STORAGE_TO_DISPLAY
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def to_storage_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename display headers back to storage column names."""
    mapping = mapping or STORAGE_TO_DISPLAY
    inverse = {v: k for k, v in mapping.items()}
    return df.withColumnsRenamed({k: v for k, v in inverse.items() if k in df.columns})
