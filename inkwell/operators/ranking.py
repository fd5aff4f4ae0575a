"""Top-k selections: a global top n, ties at the top, and top n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, metric: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``metric`` (NULL last), ties broken by
    ``key`` ascending (NULL last). Planned as TakeOrderedAndProject: each task
    keeps its own n best rows and only those reach the final merge, so no
    full sort or single-partition shuffle of the input happens."""
    return df.orderBy(F.desc_nulls_last(metric), F.asc_nulls_last(key)).limit(int(n))


def ties_at_top(df: DataFrame, metric: str) -> DataFrame:
    """Rows whose ``metric`` equals the largest non-NULL value; when every value
    is NULL, all rows tie. The maximum is a scalar subquery (a distributed
    partial/final aggregate), so the rows are filtered in place without a
    global window."""
    best = df.agg(F.max(metric)).scalar()
    return df.where(F.when(best.isNull(), F.lit(True)).otherwise(F.col(metric) == best))


def top_n_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (row_number, so ranks are
    unique). Spark plans the ``rank <= n`` filter as a WindowGroupLimit below
    the shuffle, so each task forwards at most n rows per group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= int(n))
