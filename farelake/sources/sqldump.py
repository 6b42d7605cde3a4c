"""Rows of a relational dump's multi-row ``INSERT`` statements.

A dump is read as lines; only lines starting with ``INSERT INTO `name` VALUES``
carry rows. Tuples and values are cut out with regular expressions and
unescaped with a single pass over escape tokens, all in Spark expressions, so
a dump of any size is split across tasks by line.

Values are ``NULL`` (unquoted) or single-quoted strings in which a backslash
escapes the next character: ``\\n`` newline, ``\\t`` tab, ``\\0`` NUL, and any
other escaped character stands for itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.schemas import RAW_COLUMNS

INSERT_PATTERN = r"^INSERT INTO `([^`]+)` VALUES "
# One parenthesised tuple; quoted strings may hold commas, parentheses and "),(".
TUPLE_PATTERN = r"\(((?:'(?:[^'\\]|\\.)*+'|[^'()])*+)\)"
# One value with the comma before it (the tuple is given a leading comma).
VALUE_PATTERN = r",\s*('(?:[^'\\]|\\.)*+'|[^,']*+)"
# Escape sequences and the runs of plain characters between them.
ESCAPE_TOKEN_PATTERN = r"\\[\s\S]|[^\\]+"

# What an escaped character stands for, where it is not the character itself.
ESCAPES = {"n": "\n", "t": "\t", "0": "\u0000"}

COMPANY_COLUMNS = ("name", "code_name")


def insert_lines(lines: DataFrame, table: str | None = None) -> DataFrame:
    """Lines holding ``INSERT`` statements, with ``table_name`` and ``tuples`` (array of texts)."""
    name = F.regexp_extract("line", INSERT_PATTERN, 1)
    body = F.regexp_replace("line", INSERT_PATTERN, "")
    found = lines.where(F.col("line").rlike(INSERT_PATTERN)).withColumn("table_name", name)
    if table is not None:
        found = found.where(F.col("table_name") == table)
    return found.withColumn("tuples", F.regexp_extract_all(body, F.lit(TUPLE_PATTERN), 1))


def _unescape(quoted: Column) -> Column:
    inner = F.substring(quoted, 2, F.length(quoted) - 2)
    tokens = F.regexp_extract_all(inner, F.lit(ESCAPE_TOKEN_PATTERN), 0)

    def decode(tok: Column) -> Column:
        escaped = F.substring(tok, 2, 1)
        chosen = F.coalesce(
            *[F.when(escaped == k, F.lit(v)) for k, v in ESCAPES.items()],
            escaped,
        )
        return F.when(tok.startswith("\\"), chosen).otherwise(tok)

    return F.array_join(F.transform(tokens, decode), "")


def tuple_values(tuple_text: Column) -> Column:
    """The values of one tuple's text as strings (NULL for an unquoted ``NULL``)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), tuple_text), F.lit(VALUE_PATTERN), 1)
    return F.transform(
        raw,
        lambda v: F.when(v.startswith("'"), _unescape(v)).when(F.trim(v) == "NULL", F.lit(None)).otherwise(F.trim(v)),
    )


def dump_rows(lines: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``line_no``, ``tuple_pos`` (from 1) and the tuple's values bound by position to ``columns``."""
    tuples = insert_lines(lines, table).select(
        "line_no", F.posexplode("tuples").alias("_pos", "_tuple")
    )
    values = F.col("_values")
    return tuples.select(
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("tuple_pos"),
        tuple_values(F.col("_tuple")).alias("_values"),
    ).select("line_no", "tuple_pos", *[values[i].alias(c) for i, c in enumerate(columns)])


def dump_flights(lines: DataFrame) -> DataFrame:
    """Offer rows of the dump's ``flights`` inserts, nine text columns."""
    return dump_rows(lines, "flights", RAW_COLUMNS)


def dump_companies(lines: DataFrame) -> DataFrame:
    """Airline rows of the dump's ``companies`` inserts: ``name``, ``code_name``."""
    return dump_rows(lines, "companies", COMPANY_COLUMNS)


def dump_table_counts(lines: DataFrame) -> DataFrame:
    """Per table inserted into: insert lines, tuples, unquoted NULLs, longest line, line span."""
    found = insert_lines(lines).withColumn(
        "_nulls",
        F.aggregate(
            F.transform("tuples", lambda t: F.size(F.filter(tuple_values(t), lambda v: v.isNull()))),
            F.lit(0).cast("bigint"),
            lambda acc, n: acc + n,
        ),
    )
    return found.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("insert_lines"),
        F.sum(F.size("tuples")).cast("bigint").alias("tuples"),
        F.sum("_nulls").cast("bigint").alias("null_values"),
        F.max(F.length("line")).cast("int").alias("max_line_chars"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
