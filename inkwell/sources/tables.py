"""Loading the extracts and the cleaned views every report starts from."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.sources.schemas import KEYS, SCHEMAS


#: Session settings that let the number of tasks follow the size of the tables. Without them a
#: task is given some 30 million invoice lines, as these take about 4 bytes each when stored,
#: and a shuffle has the same few partitions however large the tables.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


class SchemaMismatch(ValueError):
    """Raised when a stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def bound_tasks(spark: SparkSession) -> None:
    """Apply ``TASK_SIZES`` to the session, except for settings it already has."""
    for name, value in TASK_SIZES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_table(spark: SparkSession, root: str, name: str, verify: bool = False) -> DataFrame:
    """Read a table with its declared schema, in tasks of bounded size (``bound_tasks``).

    With ``verify`` the stored schema (from the Parquet footers, no data scan)
    is compared with the declared one first, and any missing column or changed
    type raises ``SchemaMismatch``.
    """
    bound_tasks(spark)
    path = table_path(root, name)
    schema = SCHEMAS[name]
    if verify:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        wrong = [
            f"{f.name}: declared {f.dataType.simpleString()}, stored "
            + (stored[f.name].simpleString() if f.name in stored else "missing")
            for f in schema.fields
            if stored.get(f.name) != f.dataType
        ]
        if wrong:
            raise SchemaMismatch(f"{name} does not match its declared schema: " + "; ".join(wrong))
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The bookstore's tables, read lazily from a folder or given as DataFrames.

    ``Tables.load(spark, root)`` reads ``root/<name>.parquet`` on first use;
    ``Tables(frames)`` wraps DataFrames built elsewhere (for example a small
    hand-made fixture). Attribute access returns the raw table.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, spark: SparkSession | None = None,
                 root: str | None = None):
        self._frames = dict(frames or {})
        self._spark = spark
        self._root = root

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark=spark, root=root)

    @property
    def root(self) -> str | None:
        return self._root

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._root is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A bundle identical to this one except for one table."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(frames, spark=self._spark, root=self._root)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop exact repeats of a table whose rows are identified by its key.

    Rows that agree on the key are exact copies, so deduplicating on the key
    (a hash shuffle on the key columns only) keeps every distinct row.
    """
    return df.dropDuplicates(list(KEYS[table]))


def books(t: Tables) -> DataFrame:
    """One catalog row per book_id."""
    return distinct_rows(t.book_catalog, "book_catalog")


def sales_lines(t: Tables, header_filter: Column | None = None, header_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct sales lines that have a header, with the header's sale_date.

    ``header_filter`` restricts the headers before the join (a date range on
    sale_date reaches the Parquet scan as a pushed filter). The lines are
    deduplicated after the join, where they are already hash-partitioned on
    sale_id, so the deduplication adds no shuffle of its own.
    """
    headers = t.sale_headers
    if header_filter is not None:
        headers = headers.where(header_filter)
    headers = headers.select("sale_id", "sale_date", *[c for c in header_columns if c != "sale_date"])
    return t.sale_details.join(headers, "sale_id").dropDuplicates(["sale_id", "line_no"])


def purchase_lines(t: Tables, header_filter: Column | None = None,
                   header_columns: tuple[str, ...] = ()) -> DataFrame:
    """Distinct purchase lines that have a header, with the header's purchase_date."""
    headers = t.purchase_headers
    if header_filter is not None:
        headers = headers.where(header_filter)
    headers = headers.select("purchase_id", "purchase_date",
                             *[c for c in header_columns if c != "purchase_date"])
    return t.purchase_details.join(headers, "purchase_id").dropDuplicates(["purchase_id", "line_no"])
