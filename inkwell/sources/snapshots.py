"""Snapshot storage: every change to a table is written as a new version.

Parquet files are immutable and Spark will not overwrite a table it is still
reading, so a mutation never rewrites data in place. ``SnapshotStore.commit``
writes each table of one logical change to a fresh version folder and then
writes a small commit record; readers resolve the committed versions, so
several tables written together (invoice headers and their lines) become
visible at once, and a failed write leaves the previous state in force.

A commit either replaces a table (``mode="replace"``: the version holds the
whole next snapshot) or appends to it (``mode="append"``: the version holds
only new rows, so posting one invoice writes one invoice). A table reads as
its newest replacing version (or the given base) plus every later append.
Many small appends make reads slow, so ``compact`` merges them into one version
with few files, whose record names the versions it stands for. Their files stay,
so a reader that has begun with them ends with the same rows.
All I/O goes through Spark's readers and writers, so the store works on any
file system Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RECORD = "version string, mode string, tables array<string>, covers array<string>"


class SnapshotStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_folder(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def commit(self, tables: dict[str, DataFrame], mode: str = "replace", parallel: int = 4, covers: list[str] | None = None) -> str:
        """Write all tables of one change, then publish them together.

        The tables are independent Spark jobs, so up to ``parallel`` of them
        are submitted at once and share the cluster's cores; the commit
        record is written only after every table was written, and any failed
        write raises before it. An append that ``covers`` earlier ones takes
        their place.
        """
        if mode not in ("replace", "append"):
            raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        folder = self._version_folder(version)

        def write(item: tuple[str, DataFrame]) -> None:
            name, df = item
            df.write.mode("errorifexists").parquet(f"{folder}/{name}")

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            for _ in pool.map(write, tables.items()):
                pass
        record = self.spark.createDataFrame([(version, mode, sorted(tables), covers or [])], _RECORD)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{version}")
        return version

    def versions(self) -> DataFrame:
        """Committed versions, one row each, with their mode and tables."""
        try:
            return self.spark.read.schema(_RECORD).json(f"{self.root}/commits/*")
        except AnalysisException:
            return self.spark.createDataFrame([], _RECORD)

    def _plan(self, table: str) -> tuple[str | None, list[str]]:
        """The newest replacing version of ``table`` and the appends after it.
        Only commit records (one small row per commit) reach the driver."""
        rows = (self.versions().where(F.array_contains("tables", table))
                .select("version", "mode", "covers").orderBy("version").collect())
        covered = {v for row in rows for v in row["covers"] or []}
        replace, appends = None, []
        for row in rows:
            if row["mode"] == "replace":
                replace, appends = row["version"], []
            elif row["version"] not in covered:
                appends.append(row["version"])
        return replace, appends

    def _appended(self, table: str, appends: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self._version_folder(v)}/{table}" for v in appends])

    def compact(self, table: str, schema: T.StructType) -> str | None:
        """Merge the appends to ``table`` since it was last replaced; None if there is
        nothing to merge. The rows are dealt into files of Spark's advisory partition
        size. Appends made meanwhile stay as they are."""
        _, appends = self._plan(table)
        return self.commit({table: self._appended(table, appends, schema).hint("rebalance")}, "append", covers=appends) if len(appends) > 1 else None

    def read(self, table: str, version: str | None = None, base: DataFrame | None = None) -> DataFrame:
        """A table as of ``version`` (a replacing version read alone), or its
        current state: newest replacing version, or ``base`` when it was never
        replaced, plus every later append."""
        if version is not None:
            return self.spark.read.parquet(f"{self._version_folder(version)}/{table}")
        replace, appends = self._plan(table)
        if replace is not None:
            current = self.spark.read.parquet(f"{self._version_folder(replace)}/{table}")
        elif base is not None:
            current = base
        else:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return current.unionByName(self._appended(table, appends, current.schema)) if appends else current


def write_by_month(df: DataFrame, folder: str, month: str) -> None:
    """Write ``df`` to ``folder`` in a partition per ``month``. Months that ``df`` has rows of
    are replaced, and the files of all others stay untouched. Large months get several
    files and small ones one, as rows are dealt by their number, not by month alone."""
    df.hint("rebalance", month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(month).parquet(folder)


def write_new(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet and return what was written."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)
