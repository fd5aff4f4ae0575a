"""Table mutations as snapshot-to-snapshot transformations.

Each function returns the next snapshot of a table as a lazy DataFrame; the
caller writes it to a new location (see ``inkwell.sources.snapshots``).
Conditions follow SQL: a row whose condition is NULL is neither updated nor
deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(df: DataFrame, columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Add nullable columns, NULL in every existing row; existing columns keep
    their values."""
    return df.withColumns({name: F.lit(None).cast(dtype) for name, dtype in columns if name not in df.columns})


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows; columns the rows lack are NULL. Row columns are cast to
    the table's types."""
    aligned = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in df.schema.fields
    ])
    return df.unionByName(aligned)


def _holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``cond`` holds; every assignment sees the old row."""
    return df.withColumns({
        name: F.when(_holds(cond), value.cast(df.schema[name].dataType)).otherwise(F.col(name))
        for name, value in assignments.items()
    })


def update_from(df: DataFrame, source: DataFrame, on: Sequence[str], assignments: Mapping[str, str]) -> DataFrame:
    """Update the rows that match ``source`` on ``on`` (``source`` must be
    unique on it): ``assignments`` maps a target column to a source column.
    Unmatched rows keep their values."""
    src = source.select(*on, *[F.col(c).alias(f"_src_{c}") for c in assignments.values()],
                        F.lit(True).alias("_matched"))
    joined = df.join(src, list(on), "left")
    out = joined.withColumns({
        target: F.when(F.col("_matched"), F.col(f"_src_{c}").cast(df.schema[target].dataType))
        .otherwise(F.col(target))
        for target, c in assignments.items()
    })
    return out.select(*df.columns)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~_holds(cond))


def cascade_delete(parent: DataFrame, child: DataFrame, on: Sequence[str],
                   cond: Column) -> tuple[DataFrame, DataFrame]:
    """Delete the parent rows matching ``cond`` and every child row that
    belongs to one of them. Returns (parent, child) next snapshots, to be
    written together."""
    doomed = parent.where(_holds(cond)).select(*on)
    return delete_where(parent, cond), child.join(doomed, list(on), "left_anti")


def change_set(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed row images that turn ``before`` into ``after``: +1 for rows only
    in ``after``, -1 for rows only in ``before``, comparing whole rows with
    NULLs equal (as multisets). An update that changes nothing gives no row.

    Both snapshots are tagged +1/-1, unioned and summed per whole row, which
    is one shuffle of each side; rows with a non-zero net are emitted as many
    times as their net count."""
    cols = before.columns
    tagged = (after.select(*cols).withColumn("_n", F.lit(1))
              .unionByName(before.select(*cols).withColumn("_n", F.lit(-1))))
    net = tagged.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return net.select(*cols, F.explode(F.array_repeat(F.signum("_n").cast("int"), F.abs("_n").cast("int")))
                      .alias("sign"))


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows equal in (change_id, sign) are copies."""
    return feed.dropDuplicates(["change_id", "sign"])


def _last_images(feed: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The last image of every key the feed touches (repeated
    deliveries don't matter): within one change_id the -1 image comes before the +1 image."""
    return feed.groupBy(*key).agg(
        F.max_by(F.struct(F.col("sign").alias("_sign"), *values), F.struct("change_id", "sign")).alias("_last"))


def apply_changes(snapshot: DataFrame, feed: DataFrame, key: Sequence[str],
                  from_feed: str | None = None) -> DataFrame:
    """The next snapshot after a change feed.

    In ascending change_id, a -1 image removes the row with its key and a +1
    image adds its row (within one change_id the -1 comes first). So each key
    the feed touches ends as its last image: present with that image if the
    image is +1, absent if it is -1. Keys the feed does not touch keep their
    snapshot row. Only the (small) feed is grouped by key; the snapshot meets
    it in one anti join on the key, on which both sides are already
    partitioned after deduplication. With ``from_feed``, a boolean column of
    that name tells whether the row's present image came from the feed.
    """
    key = list(key)
    cols = snapshot.columns
    last = _last_images(feed, key, [c for c in cols if c not in key])
    kept = snapshot.dropDuplicates(key).join(last.select(*key), key, "left_anti")
    changed = last.where(F.col("_last._sign") == 1).select(
        *[F.col(c) if c in key else F.col(f"_last.{c}").alias(c) for c in cols])
    if from_feed is None:
        return kept.unionByName(changed)
    return kept.withColumn(from_feed, F.lit(False)).unionByName(changed.withColumn(from_feed, F.lit(True)))


def effective_changes(snapshot: DataFrame, feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """The exact difference a change feed makes to a snapshot, as signed
    images: -1 for the snapshot row of every key the feed touches, +1 for the
    key's final image when it is present. Adding these to any total over the
    snapshot gives the total over the next snapshot, even when an old image
    in the feed does not match the row it replaces. Only snapshot rows of
    touched keys are read (a semi join on the key)."""
    key = list(key)
    cols = snapshot.columns
    last = _last_images(feed, key, [c for c in cols if c not in key])
    removed = snapshot.join(last.select(*key), key, "left_semi").dropDuplicates(key).withColumn("sign", F.lit(-1))
    added = last.where(F.col("_last._sign") == 1).select(
        *[F.col(c) if c in key else F.col(f"_last.{c}").alias(c) for c in cols]).withColumn("sign", F.lit(1))
    return removed.unionByName(added)
