"""CSV exports that read back exactly.

Spark's CSV writer trims leading and trailing spaces and writes NULL and the
empty string the same way unless told otherwise. These options keep both
apart (NULL as an empty field, empty text as ``""``) and keep spaces, so a
read with the same options and the table's schema gives back the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, an unquoted empty field is NULL and a quoted one the empty string;
# the NUL character as null marker keeps Spark from also turning "" into NULL.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}

# Texts may hold line breaks, so one task reads a whole file: about 80 MB for this many offers.
ROWS_PER_FILE = 1_000_000


def csv_export(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as one CSV dataset with a header, replacing the previous export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`csv_export` with its table schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def csv_header_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose first line names the columns; every value stays a string."""
    return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
