"""The keyed sink of the streaming jobs: newest row per key, with compaction."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from inkwell.streaming.sinks import KeyedLog

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _log(spark, batches: list[list[tuple]], compact_every: int) -> KeyedLog:
    log = KeyedLog(tempfile.mkdtemp(prefix="inkwell-log-"), ["k"], SCHEMA)
    log.write_base(spark.createDataFrame([("a", 0), ("z", 0)], SCHEMA))
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, SCHEMA), i, compact_every=compact_every)
    return log


def _expected(batches: list[list[tuple]], upto: int, with_base: bool) -> dict:
    out = {"a": 0, "z": 0} if with_base else {}
    for rows in batches[:upto]:
        out.update(dict(rows))
    return out


BATCHES = [[("a", i), (f"k{i % 4}", i)] + ([("b", None)] if i == 5 else []) for i in range(11)]


@pytest.mark.parametrize("compact_every", [1, 3, 100])
def test_newest_row_per_key_with_and_without_compaction(spark, compact_every):
    log = _log(spark, BATCHES, compact_every)
    for with_base in (True, False):
        got = {r.k: r.v for r in log.read(spark, include_base=with_base).collect()}
        assert got == _expected(BATCHES, len(BATCHES), with_base)
    for before in (1, 3, 4, 7, 10):
        got = {r.k: r.v for r in log.read(spark, include_base=False, before_batch=before).collect()}
        assert got == _expected(BATCHES, before, False)


def test_rewriting_a_batch_at_a_compaction_point_is_idempotent(spark):
    log = _log(spark, BATCHES[:7], compact_every=3)
    # the batch that triggered a compaction runs again, as after a restart
    log.write_batch(spark.createDataFrame(BATCHES[6], SCHEMA), 6, compact_every=3)
    got = {r.k: r.v for r in log.read(spark, include_base=False).collect()}
    assert got == _expected(BATCHES, 7, False)
