"""farelake: airfare analytics on Apache Spark.

Raw flight offers arrive as text from several places (a relational store,
daily CSV snapshots, SQL dumps and captured search-result pages). This
package turns them into one typed layer, loads them into a date-partitioned
Parquet lake and publishes fare reports, all as plain DataFrame and Column
functions that run on stock Spark.

Layout:

- ``functions``: Column -> Column parsers for prices, dates, clock times and
  airline names.
- ``sources`` / ``sinks``: readers and writers (Parquet tables, JDBC, CSV,
  SQL dumps, captured HTML pages, the lake and the report warehouse).
- ``operators``: DataFrame -> DataFrame analytics over typed offers.
- ``plans``: end-to-end jobs over a folder of tables, one per published
  result, each taking ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the ingestion, report,
  extraction and alert jobs.
- ``cli``: command-line entry for the daily report, ingest, export and
  extraction runs (``python -m farelake.cli --help``).
"""

__version__ = "0.1.0"
