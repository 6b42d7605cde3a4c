"""Spark session settings and the shared working folder for written tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every farelake job relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and dates are computed in UTC.
# Arrow batches of 2,000 rows keep a batch of captured pages (up to ~15 KB
# each) to about 30 MB in a Python worker.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "farelake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Create or reuse a session with farelake's recommended settings.

    ``hive=True`` uses the cluster's Hive metastore as the catalog, so stored
    reports stay registered by name for dashboards after the job ends.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or the checkpoint
    folder already set on the SparkContext). Jobs never fall back to a
    machine-local temporary folder, since executors on other hosts could not
    read it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions have no SparkContext; the setting suffices.
        context = None
    if not path and context is not None:
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/farelake/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later plans see the table's true size.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The lasting folder of a published table that is derived from ``tables_dir``.

    Every run finds the partitions that earlier runs stored.
    """
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/farelake/tables/{source}/{name}"
