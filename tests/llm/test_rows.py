"""Helpers for rows and texts."""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from inkwell.llm.rows import lower_ascii


def test_only_ascii_letters_are_put_in_lower_case(spark):
    every = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    df = spark.createDataFrame([(c,) for c in every if not "a" <= c <= "z"] + [(None,), ("",), ("ABC xYZ",), ("Éa A",)], "text string")
    changed = df.select("text", lower_ascii(F.col("text")).alias("lowered")).where("NOT text <=> lowered").collect()
    assert {r.text: r.lowered for r in changed} == {chr(c): chr(c + 32) for c in range(65, 91)} | {"ABC xYZ": "abc xyz", "Éa A": "Éa a"}
