"""What a change feed says about the past of a table's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkwell.operators.mutations import distinct_changes


def row_history(snapshot: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Every version of every row, numbered from 1, with the time in which it held.

    The snapshot's row comes first, then the new images by change; a version ends
    with the next change that has any image of its key."""
    first = snapshot.dropDuplicates([key]).withColumn("sign", F.lit(1))
    in_order = Window.partitionBy(key).orderBy(F.asc_nulls_first("change_id"), "sign")
    is_version = F.col("sign") == 1
    kept = [c for c in snapshot.columns if c != key]
    return (
        distinct_changes(feed).unionByName(first, allowMissingColumns=True)
        .withColumn("version", F.count(F.when(is_version, 1)).over(in_order).cast("int"))
        .withColumn("valid_to", F.lead("change_ts").over(in_order)).where(is_version)
        .select(key, "version", *kept, F.col("change_ts").alias("valid_from"), "valid_to")
    )


def audited_images(snapshot: DataFrame, feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """The feed with a ``verdict`` on each image: whether the row that it removes is
    there (else 'missing') and alike (else 'different'), and whether the key of a
    row that it adds is free (else 'exists')."""
    key = list(key)
    row = F.struct(*[c for c in snapshot.columns if c not in key])
    in_order = Window.partitionBy(*key).orderBy("change_id", "sign")
    stored = snapshot.dropDuplicates(key).select(*key, row.alias("_stored"))
    images = distinct_changes(feed).withColumn("_last", F.lag(F.struct("sign", row.alias("row"))).over(in_order))
    # The image before decides; the first of a key meets the snapshot's row.
    before = F.when(F.col("_last").isNull(), F.col("_stored")).when(F.col("_last.sign") == 1, F.col("_last.row"))
    verdict = (
        F.when(F.col("sign") == 1, F.when(F.col("_before").isNotNull(), "exists").otherwise("ok"))
        .when(F.col("_before").isNull(), "missing").when(~F.col("_before").eqNullSafe(row), "different").otherwise("ok")
    )
    return images.join(stored, key, "left").withColumn("_before", before).select(*feed.columns, verdict.alias("verdict"))
