"""Telling rows that a join can't match, so that they need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.contamination import is_set, print_bits


def may_match(ids: DataFrame, key: Column) -> Column:
    """True for every ``key`` that is in the only column of ``ids``, and for a few per
    cent of the others. It takes at most a megabyte; with many millions of ids it is true
    for more of the others, so what is true still has to be joined."""
    number = lambda c: F.xxhash64(c.cast("long"))
    return is_set(print_bits(ids.select(number(F.col(ids.columns[0])).alias("print")).distinct()), number(key))
