"""Streaming jobs converge to their batch results across restarts and replays."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from inkwell.plans.sql_checks import load_check_sql
from inkwell.sources.schemas import SCHEMAS
from inkwell.sources.tables import Tables, read_table
from inkwell.streaming import jobs as S
from tests.compare import assert_same

CHECKS = load_check_sql()


def split_feed(spark, root: str, feed: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` folders of files in change_id order, each
    part repeating a few rows of the previous one (a redelivery)."""
    scratch = tempfile.mkdtemp(prefix="inkwell-feed-")
    df = read_table(spark, root, feed)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("change_id", "sign")))
    folders = []
    for p in range(1, parts + 1):
        folder = f"{scratch}/part{p}"
        chunk = ranked.where(F.col("_part") == p)
        if p > 1:
            chunk = chunk.unionByName(ranked.where(F.col("_part") == p - 1).limit(5))
        chunk.drop("_part").repartition(2).write.parquet(folder)
        folders.append(folder)
    return folders


HOURLY = ("sale_header_changes", "sale_detail_changes", "purchase_detail_changes")


def _hourly(spark, t, paths, out):
    for feed, path in zip(HOURLY, paths):
        S.run_change_images(spark, path, feed, out, 1).awaitTermination()


#: The feeds that each job reads, how it's run over their paths, and how its result is read.
STREAMS = {
    "stream_customer_invoice_counts": (
        ("sale_header_changes",), lambda spark, t, paths, out: S.run_customer_invoice_counts(spark, t, *paths, out, 1).awaitTermination(),
        S.read_customer_invoice_counts),
    "stream_employee_monthly_invoices": (
        ("sale_header_changes",), lambda spark, t, paths, out: S.run_employee_monthly_invoices(spark, t, *paths, out, 1).awaitTermination(),
        S.read_employee_monthly_invoices),
    "stream_daily_book_net_units": (
        ("sale_detail_changes",), lambda spark, t, paths, out: S.run_daily_book_net_units(spark, *paths, out, 1).awaitTermination(),
        S.read_daily_book_net_units),
    "stream_hourly_change_counts": (HOURLY, _hourly, lambda spark, out: S.hourly_change_counts(spark, out, HOURLY)),
    "stream_line_prices": (
        ("sale_detail_changes",), lambda spark, t, paths, out: S.run_line_prices(spark, t, *paths, out, 1).awaitTermination(),
        lambda spark, out: S.read_sink(spark, out, S.LINE_PRICES)),
    "ingest_change_feed": (
        ("sale_detail_changes",), lambda spark, t, paths, out: S.run_ingest(spark, *paths, "sale_detail_changes", out, 1).awaitTermination(),
        lambda spark, out: S.read_sink(spark, out, SCHEMAS["sale_detail_changes"])),
    "stream_stock_levels": (
        ("sale_detail_changes", "purchase_detail_changes"),
        lambda spark, t, paths, out: S.run_stock_levels(spark, t, *paths, out, 1).awaitTermination(), S.read_stock_levels),
    "stream_new_sales": (
        ("sale_header_changes", "sale_detail_changes"),
        lambda spark, t, paths, out: S.run_new_sales(spark, t, *paths, out, 1).awaitTermination(),
        lambda spark, out: S.read_sink(spark, out, S.NEW_SALES)),
}


def _stage(folders: list[str], upto: int) -> str:
    """A folder of links to the files of the first ``upto`` parts, so the
    stream sees new files arrive between runs."""
    target = os.path.join(os.path.dirname(folders[0]), "stream")
    os.makedirs(target, exist_ok=True)
    for i, folder in enumerate(folders[:upto]):
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                link = os.path.join(target, f"p{i}-{name}")
                if not os.path.exists(link):
                    os.symlink(os.path.join(folder, name), link)
    return target


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_supplier_totals_survive_restarts(spark, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    t = Tables.load(spark, root)
    folders = split_feed(spark, root, "purchase_detail_changes", 3)
    out = tempfile.mkdtemp(prefix="inkwell-stream-")
    for upto in (1, 2, 3):    # stop and restart from the checkpoint after each part
        S.run_supplier_totals(spark, t, _stage(folders, upto), out, max_files_per_trigger=1).awaitTermination()
    assert_same(S.read_supplier_totals(spark, out), root, CHECKS["stream_supplier_totals"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invoice_item_counts_survive_a_replayed_batch(spark, scale):
    from tests.conftest import data_dir
    root = f"{data_dir()}/{scale}"
    t = Tables.load(spark, root)
    folders = split_feed(spark, root, "sale_detail_changes", 3)
    out = tempfile.mkdtemp(prefix="inkwell-stream-")
    S.run_invoice_item_counts(spark, t, _stage(folders, 2), out, max_files_per_trigger=1).awaitTermination()
    # forget that the last batch committed, as if the job died after writing
    # its output: the restart runs that batch again over the same files
    commits = f"{out}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    S.run_invoice_item_counts(spark, t, _stage(folders, 3), out, max_files_per_trigger=1).awaitTermination()
    assert_same(S.read_invoice_item_counts(spark, out), root, CHECKS["stream_invoice_item_counts"])


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_restart_and_replay_change_nothing(spark, sf_small, name):
    """Stopped after half of each feed and made to forget its last commit, a job ends with the same rows."""
    feeds, run, read = STREAMS[name]
    t, out = Tables.load(spark, sf_small), tempfile.mkdtemp(prefix="inkwell-stream-")
    parts = [split_feed(spark, sf_small, feed, 2) for feed in feeds]
    run(spark, t, [_stage(folders, 1) for folders in parts], out)
    for commits in glob.glob(f"{out}/**/_checkpoint/commits", recursive=True):
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for path in (f"{commits}/{last}", f"{commits}/.{last}.crc"):
            if os.path.exists(path):
                os.remove(path)
    run(spark, t, [_stage(folders, 2) for folders in parts], out)
    assert_same(read(spark, out), sf_small, CHECKS[name])


def test_state_is_kept_on_disk(spark, sf_small):
    out = tempfile.mkdtemp(prefix="inkwell-stream-")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    S.run_ingest(spark, f"{sf_small}/sale_detail_changes.parquet*", "sale_detail_changes", out).awaitTermination()
    assert "RocksDBStateStoreProvider" in open(f"{out}/_checkpoint/offsets/0").read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
