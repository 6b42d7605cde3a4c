"""From raw documents to a training mix.

``STAGES`` run in order. Each takes ``(spark, docs, tables_dir)`` and returns the
documents it keeps; its result is written as Parquet and read again as the next stage's
``docs``, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.decontamination import drop_contaminated
from farelake.llm.exact_dedup import drop_exact_duplicates
from farelake.llm.mixing import mix_documents
from farelake.llm.near_dedup import drop_near_duplicates
from farelake.llm.quality import drop_low_quality
from farelake.llm.storage import stored
from farelake.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target shares; adds ``copies``."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_clean_of_benchmarks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``<tables_dir>/documents.parquet``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
