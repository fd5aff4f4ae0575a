"""Structured Streaming twins of the maintenance jobs.

Each job reads a change feed as a file stream with its declared schema,
drops repeated deliveries with streaming deduplication on (change_id, sign),
and keeps its result in a folder with a checkpoint, so it can be stopped
and restarted at any batch boundary without losing or double counting rows.

Totals are kept as stateful sums of signed deltas per key (the state holds
one row per key). Signed sums commute, so rows that arrive late are counted
like any other and no watermark is needed, and nothing is ever dropped. A
``foreachBatch`` sink turns the running deltas of the keys a batch updated
into absolute values (snapshot base + running delta) and writes them to the
batch's own folder of a ``KeyedLog``; replaying a batch rewrites the same
folder. Units per invoice are the exception: they must follow the last image
of each line, so that job keeps the last image per line key instead and
recounts the invoices each batch touches. Row-level outputs (stamped lines, the ingested feed) go to Parquet
file sinks, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from inkwell.functions.dates import hour_start, month_start
from inkwell.functions.money import amount
from inkwell.sources.schemas import SCHEMAS, TOTAL_MONEY
from inkwell.sources.tables import Tables, books, distinct_rows
from inkwell.streaming.sinks import KeyedLog


DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A change feed as a stream: ``path`` is a folder of Parquet files or a
    glob matching them; each trigger takes at most ``max_files_per_trigger``
    new files."""
    reader = spark.readStream.schema(SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def distinct_feed(stream: DataFrame) -> DataFrame:
    """Repeated deliveries dropped; the state keeps one small row per change image."""
    return stream.dropDuplicates(["change_id", "sign"])


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB: on the executors' disks, with
    only the latest changes written to the checkpoint, instead of in memory. A query
    keeps what it was first started with, so running ones aren't affected."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _start(df: DataFrame, folder: str, mode: str, available_now: bool, foreach=None, fmt: str | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(foreach) if foreach is not None else writer.format(fmt).option("path", f"{folder}/data")
    with _state_on_disk(df.sparkSession):
        return writer.start()


def _null_safe_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_b_{k}") for k in key], *[c for c in right.columns if c not in key])
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_b_{k}" for k in key])


def _running_totals(spark: SparkSession, deltas: DataFrame, key: Sequence[str], values: dict[str, T.DataType],
                    log: KeyedLog, folder: str, available_now: bool, with_base: bool) -> StreamingQuery:
    """Stateful sums of ``deltas`` per key, upserted as absolute values."""
    key = list(key)
    sums = deltas.groupBy(*key).agg(*[F.sum(v).alias(v) for v in values])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out = batch
        if with_base:
            base = spark.read.schema(log.schema).parquet(log.base_folder).select(
                *key, *[F.col(v).alias(f"_base_{v}") for v in values])
            out = _null_safe_join(batch, base, key)
            out = out.withColumns({v: F.coalesce(F.col(f"_base_{v}"), F.lit(0)) + F.coalesce(F.col(v), F.lit(0))
                                   for v in values})
        log.write_batch(out.select(*key, *[F.col(v).cast(t).alias(v) for v, t in values.items()]), batch_id)

    return _start(sums, folder, "update", available_now, foreach=upsert)


def _schema(fields: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


# --- supplier totals ---------------------------------------------------------------------------

SUPPLIER_TOTALS = {"total_units": T.LongType(), "total_amount": TOTAL_MONEY}


def _supplier_rows(t: Tables, lines: DataFrame) -> DataFrame:
    """Signed units and value of purchase-line images, with the supplier of
    the invoice header and the book's current purchase price."""
    headers = t.purchase_headers.where(F.col("supplier_id").isNotNull()).select("purchase_id", "supplier_id")
    prices = books(t).select("book_id", F.col("purchase_price").alias("_price"))
    return lines.join(headers, "purchase_id").join(prices, "book_id", "left").select(
        "supplier_id",
        (F.col("sign") * F.coalesce("qty", F.lit(0))).cast("long").alias("total_units"),
        F.coalesce(amount(F.col("sign") * F.col("qty"), "_price"), F.lit(0)).cast(TOTAL_MONEY).alias("total_amount"),
    )


def supplier_totals_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/totals", ["supplier_id"], _schema({"supplier_id": T.StringType(), **SUPPLIER_TOTALS}))


def run_supplier_totals(spark: SparkSession, t: Tables, feed_path: str, folder: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Supplier purchase totals from the snapshot lines (the base, written on
    the first run) and the purchase-line change feed."""
    log = supplier_totals_log(folder)
    if not log.has_base(spark):
        snapshot = distinct_rows(t.purchase_details, "purchase_details").withColumn("sign", F.lit(1))
        base = _supplier_rows(t, snapshot).groupBy("supplier_id").agg(
            *[F.sum(v).cast(dt).alias(v) for v, dt in SUPPLIER_TOTALS.items()])
        log.write_base(base)
    feed = distinct_feed(read_feed(spark, feed_path, "purchase_detail_changes", max_files_per_trigger))
    return _running_totals(spark, _supplier_rows(t, feed), ["supplier_id"], SUPPLIER_TOTALS, log, folder,
                           available_now, with_base=True)


def read_supplier_totals(spark: SparkSession, folder: str) -> DataFrame:
    return supplier_totals_log(folder).read(spark)


# --- customer invoice counts -------------------------------------------------------------------

COUNT = {"invoice_count": T.LongType()}


def customer_counts_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/counts", ["customer_id"], _schema({"customer_id": T.LongType(), **COUNT}))


def run_customer_invoice_counts(spark: SparkSession, t: Tables, feed_path: str, folder: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True) -> StreamingQuery:
    """Net invoices per customer: snapshot headers as the base, plus the sum of
    signs of the header feed's images."""
    log = customer_counts_log(folder)
    if not log.has_base(spark):
        base = (t.sale_headers.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).cast("long").alias("invoice_count")))
        log.write_base(base)
    feed = distinct_feed(read_feed(spark, feed_path, "sale_header_changes", max_files_per_trigger))
    deltas = feed.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("sign").cast("long").alias("invoice_count"))
    return _running_totals(spark, deltas, ["customer_id"], COUNT, log, folder, available_now, with_base=True)


def read_customer_invoice_counts(spark: SparkSession, folder: str) -> DataFrame:
    return customer_counts_log(folder).read(spark)


# --- employee monthly invoices -----------------------------------------------------------------

def employee_months_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/counts", ["employee_id", "month"],
                    _schema({"employee_id": T.StringType(), "month": T.DateType(), **COUNT}))


def run_employee_monthly_invoices(spark: SparkSession, t: Tables, feed_path: str, folder: str,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True) -> StreamingQuery:
    """Net sales invoices per (employee, sale month), NULL employee included."""
    log = employee_months_log(folder)
    if not log.has_base(spark):
        base = (t.sale_headers.groupBy("employee_id", month_start("sale_date").alias("month"))
                .agg(F.count(F.lit(1)).cast("long").alias("invoice_count")))
        log.write_base(base)
    feed = distinct_feed(read_feed(spark, feed_path, "sale_header_changes", max_files_per_trigger))
    deltas = feed.select("employee_id", month_start("sale_date").alias("month"),
                         F.col("sign").cast("long").alias("invoice_count"))
    return _running_totals(spark, deltas, ["employee_id", "month"], COUNT, log, folder, available_now,
                           with_base=True)


def read_employee_monthly_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return employee_months_log(folder).read(spark)


# --- invoice item counts -----------------------------------------------------------------------

ITEMS = {"item_count": T.LongType()}


def invoice_items_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/items", ["sale_id"], _schema({"sale_id": T.LongType(), **ITEMS}))


LINE_IMAGES = {"present": T.BooleanType(), "qty": T.LongType()}


def invoice_lines_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/lines", ["sale_id", "line_no"],
                    _schema({"sale_id": T.LongType(), "line_no": T.IntegerType(), **LINE_IMAGES}))


def run_invoice_item_counts(spark: SparkSession, t: Tables, feed_path: str, folder: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Units per sales invoice for the invoices the line feed touches, after
    the feed is applied in ascending change_id.

    The stream keeps, per line key, only its last image (the state holds one
    small row per touched line). Each micro-batch records the last images of
    the lines it updated in a line log, then recounts the invoices those lines
    belong to: snapshot lines the feed never touched, plus the last images
    that are present. Recounting from images instead of adding signed deltas
    stays exact when an old image in the feed does not match the snapshot
    row it replaces. Only the touched invoices' snapshot lines are read (a
    semi join against the batch's few invoice ids).
    """
    lines_log = invoice_lines_log(folder)
    items_log = invoice_items_log(folder)
    snapshot = distinct_rows(t.sale_details, "sale_details").select(
        "sale_id", "line_no", F.coalesce("qty", F.lit(0)).cast("long").alias("qty"))
    feed = distinct_feed(read_feed(spark, feed_path, "sale_detail_changes", max_files_per_trigger))
    last = feed.groupBy("sale_id", "line_no").agg(F.max_by(
        F.struct((F.col("sign") == 1).alias("present"), F.col("qty").cast("long").alias("qty")),
        F.struct("change_id", "sign")).alias("_last"))

    def recount(batch: DataFrame, batch_id: int) -> None:
        lines_log.write_batch(batch.select("sale_id", "line_no", "_last.present", "_last.qty"), batch_id)
        touched = batch.select("sale_id").distinct()
        images = lines_log.read(spark, include_base=False, before_batch=batch_id + 1).join(
            touched, "sale_id", "left_semi")
        kept = (snapshot.join(touched, "sale_id", "left_semi")
                .join(images.select("sale_id", "line_no"), ["sale_id", "line_no"], "left_anti"))
        present = images.where(F.col("present")).select("sale_id", F.coalesce("qty", F.lit(0)).alias("qty"))
        units = kept.select("sale_id", "qty").unionByName(present).groupBy("sale_id").agg(
            F.sum("qty").alias("_units"))
        counts = touched.join(units, "sale_id", "left").select(
            "sale_id", F.coalesce("_units", F.lit(0)).cast("long").alias("item_count"))
        items_log.write_batch(counts, batch_id)

    return _start(last, folder, "update", available_now, foreach=recount)


def read_invoice_item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Only the invoices the feed touched."""
    return invoice_items_log(folder).read(spark, include_base=False)


# --- daily net units per book ------------------------------------------------------------------

NET_UNITS = {"net_units": T.LongType()}


def daily_book_units_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/units", ["change_day", "book_id"],
                    _schema({"change_day": T.DateType(), "book_id": T.StringType(), **NET_UNITS}))


def run_daily_book_net_units(spark: SparkSession, feed_path: str, folder: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Net units changed per book per commit day; late rows count in their own day."""
    feed = distinct_feed(read_feed(spark, feed_path, "sale_detail_changes", max_files_per_trigger))
    deltas = feed.where(F.col("book_id").isNotNull()).select(
        F.to_date("change_ts").alias("change_day"), "book_id",
        (F.col("sign") * F.coalesce("qty", F.lit(0))).cast("long").alias("net_units"))
    return _running_totals(spark, deltas, ["change_day", "book_id"], NET_UNITS, daily_book_units_log(folder),
                           folder, available_now, with_base=False)


def read_daily_book_net_units(spark: SparkSession, folder: str) -> DataFrame:
    return daily_book_units_log(folder).read(spark, include_base=False)


# --- stock levels ------------------------------------------------------------------------------

STOCK = {"stock_qty": T.LongType()}


def stock_levels_log(folder: str) -> KeyedLog:
    return KeyedLog(f"{folder}/levels", ["book_id"], _schema({"book_id": T.StringType(), **STOCK}))


def run_stock_levels(spark: SparkSession, t: Tables, sales_path: str, purchases_path: str, folder: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Every book's stock: the catalog's, less what the sales feed adds and plus what the
    purchase feed adds. Both feeds are one query with one checkpoint, so a batch takes
    rows of both or of neither. Unknown stock stays unknown."""
    log = stock_levels_log(folder)
    if not log.has_base(spark):
        log.write_base(books(t).select("book_id", F.col("stock_qty").cast("long").alias("stock_qty")))

    def movements(path: str, feed: str, direction: int) -> DataFrame:
        rows = distinct_feed(read_feed(spark, path, feed, max_files_per_trigger)).where(F.col("book_id").isNotNull())
        return rows.select("book_id", (F.col("sign") * F.coalesce("qty", F.lit(0)) * direction).cast("long").alias("moved"))

    moved = movements(sales_path, "sale_detail_changes", -1).unionByName(movements(purchases_path, "purchase_detail_changes", 1))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        base = spark.read.schema(log.schema).parquet(log.base_folder)
        log.write_batch(batch.join(base, "book_id").select("book_id", (F.col("stock_qty") + F.col("moved")).alias("stock_qty")), batch_id)

    return _start(moved.groupBy("book_id").agg(F.sum("moved").alias("moved")), folder, "update", available_now, foreach=upsert)


def read_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return stock_levels_log(folder).read(spark)


# --- hourly change counts ----------------------------------------------------------------------

CHANGE_IMAGES = {"has_new": T.BooleanType(), "has_old": T.BooleanType(), "change_ts": T.TimestampNTZType()}


def change_images_log(folder: str, feed: str) -> KeyedLog:
    return KeyedLog(f"{folder}/{feed}", ["change_id"], _schema({"change_id": T.LongType(), **CHANGE_IMAGES}))


def run_change_images(spark: SparkSession, feed_path: str, feed: str, folder: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Which images each change of one feed has, kept per change_id, with its
    own checkpoint per feed."""
    stream = distinct_feed(read_feed(spark, feed_path, feed, max_files_per_trigger))
    images = stream.groupBy("change_id").agg(
        F.max(F.col("sign") == 1).alias("has_new"),
        F.max(F.col("sign") == -1).alias("has_old"),
        F.min("change_ts").alias("change_ts"))
    log = change_images_log(folder, feed)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)

    return _start(images, f"{folder}/{feed}", "update", available_now, foreach=upsert)


def hourly_change_counts(spark: SparkSession, folder: str, feeds: Sequence[str]) -> DataFrame:
    """Inserts (only a new image), updates (both) and deletes (only an old
    image) per feed per commit hour."""
    out = None
    for feed in feeds:
        changes = change_images_log(folder, feed).read(spark, include_base=False)
        counted = changes.groupBy(F.lit(feed).alias("feed"), hour_start("change_ts").alias("hour")).agg(
            F.sum((F.col("has_new") & ~F.col("has_old")).cast("long")).alias("inserts"),
            F.sum((F.col("has_new") & F.col("has_old")).cast("long")).alias("updates"),
            F.sum((~F.col("has_new") & F.col("has_old")).cast("long")).alias("deletes"))
        out = counted if out is None else out.unionByName(counted)
    return out


# --- row-level sinks ---------------------------------------------------------------------------

def run_line_prices(spark: SparkSession, t: Tables, feed_path: str, folder: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Every new line image stamped with its book's current sale price,
    appended to a Parquet table (stateless apart from the deduplication)."""
    feed = distinct_feed(read_feed(spark, feed_path, "sale_detail_changes", max_files_per_trigger))
    prices = books(t).select("book_id", F.col("sale_price").alias("unit_price"))
    stamped = feed.where(F.col("sign") == 1).join(prices, "book_id", "left").select(
        "sale_id", "line_no", "book_id", "qty", "change_id", "unit_price")
    return _start(stamped, folder, "append", available_now, fmt="parquet")


def run_new_sales(spark: SparkSession, t: Tables, headers_path: str, lines_path: str, folder: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """New invoices joined to their new lines, whichever arrives first and however late the
    other. Images that wait for their partner are therefore kept for good, on disk."""
    known = t.sale_headers.select("sale_id")
    new = lambda path, feed: distinct_feed(read_feed(spark, path, feed, max_files_per_trigger)).where(F.col("sign") == 1)
    headers = new(headers_path, "sale_header_changes").join(known, "sale_id", "left_anti").select(
        F.col("change_id").alias("header_change_id"), "sale_id", "sale_date", "employee_id", "customer_id", "channel")
    lines = new(lines_path, "sale_detail_changes").select(F.col("change_id").alias("line_change_id"), "sale_id", "line_no", "book_id", "qty")
    return _start(headers.join(lines, "sale_id").select(*NEW_SALES.fieldNames()), folder, "append", available_now, fmt="parquet")


def run_ingest(spark: SparkSession, feed_path: str, feed: str, folder: str,
               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """A change feed appended once per (change_id, sign) to a Parquet table."""
    stream = distinct_feed(read_feed(spark, feed_path, feed, max_files_per_trigger))
    return _start(stream, folder, "append", available_now, fmt="parquet")


def read_sink(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/data")


LINE_PRICES = _schema({
    "sale_id": T.LongType(), "line_no": T.IntegerType(), "book_id": T.StringType(), "qty": T.IntegerType(),
    "change_id": T.LongType(), "unit_price": T.DecimalType(19, 4),
})


NEW_SALES = _schema({
    "header_change_id": T.LongType(), "line_change_id": T.LongType(), "sale_id": T.LongType(), "line_no": T.IntegerType(),
    "sale_date": T.DateType(), "employee_id": T.StringType(), "customer_id": T.LongType(), "channel": T.StringType(),
    "book_id": T.StringType(), "qty": T.IntegerType(),
})
