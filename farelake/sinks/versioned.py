"""Partitioned tables whose partitions are replaced in one step.

Overwriting a partition in place deletes files before the new ones are complete: a job that stops
then loses rows. A :class:`VersionedTable` never changes a file. Every load writes a new folder

    <path>/data/load=<unique name>/year=.../month=.../day=.../*.parquet

and becomes visible by one small record under ``<path>/loads``, which names the folders that it adds
and the partitions whose earlier folders it replaces. Readers see the state before or after a
load, never between; what an interrupted job left in ``data`` is not read. A load with a label is
stored once, however often a restarted job repeats it.

One job writes to a table at a time; any number may read. Replaced folders stay on disk until the
site's own clean-up removes them: a reader may still use them.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import PARTITION_COLUMNS
from farelake.sinks.warehouse import register_table, write_few_partitions

LOAD_RECORD = "load_no long, label string, made_from string, packed boolean, folders array<string>, replaced array<string>"


# Partitions that one task writes side by side, about three months of days.
OPEN_FILES = 100

# The folder name that Spark gives a partition value that is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_name(values: dict[str, str | None]) -> str:
    """The name of the partition with these values, such as ``year=2025/month=09/day=01``."""
    return "/".join(f"{column}={NULL_PARTITION if value is None else value}" for column, value in values.items())


@dataclass(frozen=True)
class Partition:
    """Where a partition's rows are, and what its last load said about itself (see :meth:`VersionedTable.replace`)."""

    folders: tuple[str, ...]
    packed: bool
    made_from: str | None


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table at ``path``, partitioned by string columns. ``schema`` names all its columns."""

    spark: SparkSession
    path: str
    schema: T.StructType
    partition_cols: tuple[str, ...] = PARTITION_COLUMNS

    def loads(self) -> list[T.Row]:
        """The records of all loads, oldest first: folder names, no data."""
        try:
            return self.spark.read.schema(LOAD_RECORD).json(f"{self.path}/loads").orderBy("load_no").collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise

    def partitions(self) -> dict[str, Partition]:
        """The current partitions by name."""
        current: dict[str, Partition] = {}
        for load in self.loads():
            for name in load["replaced"]:
                current.pop(name, None)
            for folder in load["folders"]:
                name = folder.partition("/")[2]
                earlier = current[name].folders if name in current else ()
                current[name] = Partition((*earlier, f"{self.path}/data/{folder}"), load["packed"] and not earlier, load["made_from"])
        return current

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """The current rows, of all partitions or only of those named."""
        chosen = [p for name, p in self.partitions().items() if names is None or name in names]
        return self._read([folder for p in chosen for folder in p.folders])

    def file_counts(self, names: Collection[str]) -> dict[str, int]:
        """How many data files each of the partitions named has. Folders are listed, no file is opened."""
        folders = [unquote(f).rpartition("/")[0] for f in self.read(names).inputFiles()]
        return Counter(folder.rpartition("/load=")[2].partition("/")[2] for folder in folders)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = T.StructType([*self.schema.fields, T.StructField("load", T.StringType())])
        return self.spark.read.schema(stored).option("basePath", f"{self.path}/data").parquet(*folders).drop("load")

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        """Add rows to their partitions. False, and nothing is done, if a load of this label is stored."""
        return self._store(rows, (), label)

    def replace(
        self, rows: DataFrame, names: Collection[str], label: str | None = None, made_from: str | None = None, packed: bool = False
    ) -> bool:
        """Let ``rows`` take the place of everything in the partitions named, also where there are none.

        False, and nothing is done, if a load of this label is stored. ``made_from`` describes the state of the
        rows' source, and ``packed`` says that they are few large files; both are kept for later runs.
        """
        return self._store(rows, names, label, made_from, packed)

    def _store(
        self, rows: DataFrame, replaced: Collection[str], label: str | None, made_from: str | None = None, packed: bool = False
    ) -> bool:
        loads = self.loads()
        if label is not None and any(load["label"] == label for load in loads):
            return False
        root, load = f"{self.path}/data", f"load={uuid.uuid4().hex}"
        write_few_partitions(rows.select(*self.schema.names), f"{root}/{load}", *self.partition_cols, open_files=OPEN_FILES)
        files = self._read([f"{root}/{load}"]).inputFiles()
        folders = sorted({load + unquote(f).rpartition("/")[0].rpartition(load)[2] for f in files})
        if replaced and not {f.partition("/")[2] for f in folders} <= set(replaced):
            raise ValueError("rows lie outside the partitions that they replace")
        number = loads[-1]["load_no"] + 1 if loads else 1
        record = {
            "load_no": number, "label": label, "made_from": made_from, "packed": packed, "folders": folders, "replaced": sorted(replaced),
        }
        # One file with one record, which Spark moves into place when it is complete.
        self.spark.range(1, numPartitions=1).select(F.lit(json.dumps(record))).write.mode("append").text(f"{self.path}/loads")
        return True

    def publish(self, name: str, changed: Collection[str] | None = None) -> DataFrame:
        """Make the current partitions available to SQL as table ``name``, and return it.

        Only for tables whose partitions are replaced, not appended to: the catalog keeps one
        folder per partition. Each partition moves to its new folder in one statement; ``changed``
        names those that may have moved since the last call.
        """
        register_table(self.spark, name, f"{self.path}/data", self.schema, self.partition_cols, discover=False)
        known = {row["partition"] for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        current = self.partitions()
        for partition in known - set(current):
            self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({_values(partition)})")
        added = [f"PARTITION ({_values(p)}) LOCATION {_quoted(_folder(current[p]))}" for p in current if p not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        for partition in known & set(current if changed is None else changed) & set(current):
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({_values(partition)}) SET LOCATION {_quoted(_folder(current[partition]))}")
        return self.spark.table(name)


def _folder(partition: Partition) -> str:
    (folder,) = partition.folders
    return folder


def _values(partition: str) -> str:
    return ", ".join(f"`{column}` = {_quoted(value)}" for column, _, value in (part.partition("=") for part in partition.split("/")))


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
