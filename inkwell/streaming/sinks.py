"""A keyed table that streaming jobs upsert absolute values into.

No transactional table format is assumed, so the table is a log of batch
folders: ``base/`` holds the values before the stream started and
``batches/batch=<id>/`` the rows a micro-batch updated. ``foreachBatch``
writes each batch to its own folder in overwrite mode, so a batch replayed
after a failure replaces its earlier attempt instead of adding to it. The
current table is, for every key, the row of its newest batch: one grouped
aggregation over the log.

So that reading the table does not grow with the life of the stream, the
log is compacted every few batches: the newest row per key of all batches
before batch ``b`` is written once to ``compacted/upto=<b>``, and a read then
takes that folder plus the batches from ``b`` on. Compaction only folds
batches that are already committed, so a replayed batch rewrites the same
compacted folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedLog:
    def __init__(self, folder: str, key: Sequence[str], schema: T.StructType):
        self.folder = folder.rstrip("/")
        self.key = list(key)
        self.schema = schema

    @property
    def base_folder(self) -> str:
        return f"{self.folder}/base"

    def batch_folder(self, batch_id: int) -> str:
        return f"{self.folder}/batches/batch={int(batch_id)}"

    def has_base(self, spark: SparkSession) -> bool:
        """Whether the base was written to its end: a crash leaves a folder
        without the marker that Spark's writers add last."""
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{self.base_folder}/_SUCCESS")
        return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)

    def write_base(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.base_folder)

    def write_batch(self, df: DataFrame, batch_id: int, compact_every: int = 20) -> None:
        """Write one batch's rows; every ``compact_every`` batches, first fold
        the batches before this one."""
        if batch_id > 0 and batch_id % compact_every == 0:
            self.compact(df.sparkSession, batch_id)
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.batch_folder(batch_id))

    def _read(self, spark: SparkSession, path: str, batch: int | None) -> DataFrame | None:
        try:
            with_batch = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
            df = spark.read.schema(with_batch if batch is None else self.schema)
            df = df.parquet(path)
            df.limit(0).collect()
        except AnalysisException:
            return None
        return df if batch is None else df.withColumn("batch", F.lit(batch).cast("long"))

    def _compacted(self, spark: SparkSession, limit: int | None) -> tuple[DataFrame | None, object]:
        """The newest compaction with upto <= ``limit`` (as rows tagged with
        batch upto - 1), and the first batch it does not cover (0 when there
        is none)."""
        try:
            with_upto = T.StructType(list(self.schema.fields) + [T.StructField("upto", T.LongType())])
            folded = spark.read.schema(with_upto).parquet(f"{self.folder}/compacted")
            folded.limit(0).collect()
        except AnalysisException:
            return None, F.lit(0)
        if limit is not None:
            folded = folded.where(F.col("upto") <= F.lit(limit))
        upto = F.coalesce(folded.agg(F.max("upto")).scalar(), F.lit(0))
        rows = folded.where(F.col("upto") == upto).withColumn("batch", (F.col("upto") - 1).cast("long"))
        return rows.drop("upto"), upto

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold every batch before ``upto`` into one row per key, starting
        from an earlier compaction (never the folder being written)."""
        latest = self._latest(spark, False, upto, upto - 1)
        latest.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.folder}/compacted/upto={int(upto)}")

    def read(self, spark: SparkSession, include_base: bool = True, before_batch: int | None = None) -> DataFrame:
        """Latest row per key, optionally ignoring batches from ``before_batch`` on."""
        return self._latest(spark, include_base, before_batch, before_batch)

    def _latest(self, spark: SparkSession, include_base: bool, before_batch: int | None,
                fold_limit: int | None) -> DataFrame:
        schema = T.StructType(list(self.schema.fields))
        parts = []
        if include_base:
            parts.append(self._read(spark, self.base_folder, -1))
        folded, upto = self._compacted(spark, fold_limit)
        parts.append(folded)
        batches = self._read(spark, f"{self.folder}/batches", None)
        if batches is not None:
            batches = batches.where(F.col("batch") >= upto)
            if before_batch is not None:
                batches = batches.where(F.col("batch") < F.lit(before_batch))
        parts.append(batches)
        parts = [p for p in parts if p is not None]
        if not parts:
            return spark.createDataFrame([], schema)
        log = parts[0]
        for p in parts[1:]:
            log = log.unionByName(p)
        values = [c for c in schema.fieldNames() if c not in self.key]
        latest = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return latest.select(*self.key, *[F.col(f"_v.{c}").alias(c) for c in values])
