"""Small column and table helpers shared by the modules of this package."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters beyond A to Z that may change when put in lower case: capitals, title
#: case, and in blocks that gain letters over time, anything.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^A-Z]]"
WHITE_SPACE = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed(df: DataFrame) -> DataFrame:
    """The table with each row in one struct column ``row``, so that helper
    columns beside it can't clash with the table's own names."""
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))


def unpacked(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once per row, however often
    ``use`` mentions it inside lambdas."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are.

    ``lower`` is many times faster, and does the same where no other capitals occur."""
    return F.when(text.rlike(OTHER_CAPITALS), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def uniform(*keys: Column, seed: int = 0) -> Column:
    """A repeatable number in (0, 1) for each distinct key."""
    return (F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
