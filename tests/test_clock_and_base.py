"""Hours that don't depend on the session's time zone, stream bases that a
crash left unfinished, and segments that follow the value of purchases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from inkwell.functions.dates import hour_start
from inkwell.streaming.sinks import KeyedLog


def test_hour_start_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2016-03-27 02:15:10.5' AS t").select(hour_start("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.h == dt.datetime(2016, 3, 27, 2)


def test_unfinished_base_does_not_count(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType())])
    log = KeyedLog(str(tmp_path), ["id"], schema)
    assert not log.has_base(spark)
    (tmp_path / "base" / "_temporary" / "0").mkdir(parents=True)
    assert not log.has_base(spark)
    log.write_base(spark.range(3))
    assert log.has_base(spark)
