"""Money arithmetic and the labelled-text rendering of report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkwell.sources.schemas import TOTAL_MONEY


def amount(qty: str | Column, price: str | Column) -> Column:
    """qty x price as an exact DECIMAL(38,4); NULL when either side is NULL."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast("long") * p).cast(TOTAL_MONEY)


def zero_if_null(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def whole_units(price: str | Column) -> Column:
    """A price rounded to a whole number, halves away from zero, as BIGINT."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(p, 0).cast("long")


def value_text(col: str | Column, dtype: T.DataType) -> Column:
    """Render a report value: positive values as plain digits (money with
    exactly two decimals, no grouping); NULL, zero and negative values as '0'."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.DecimalType):
        text = c.cast(T.DecimalType(38, 2)).cast("string")
    else:
        text = c.cast("string")
    return F.when(c > 0, text).otherwise(F.lit("0"))
