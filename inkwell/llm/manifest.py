"""A manifest that proves which rows a dataset holds: a Merkle tree of their digests.

The digest of a row covers its columns. The rows of one group (such as a source)
are put in order, every ``FANOUT`` neighbours are hashed into one parent, and so
on up to one root per group; the roots of the groups are hashed into one in the
same way. Whoever has a row and the digests beside its path to the top can
recompute the root, and any change to the row gives another one.

Each level is one pass of windows: lag and lead columns at fixed offsets, masked
by a row's place in its run and by the run's length, hold its siblings, and the
first row of a run hashes them into the parent. A level has a sixteenth of the
rows of the one below. Windows span blocks of neighbouring positions, not whole
groups, so a group with a large share of all rows is spread over many tasks.

Rows whose order column is null come first, ties are ordered by digest, and
repeated rows are leaves of their own. Null is a group too, the first one. An
empty table gives an empty manifest. Other columns of the input are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.rows import lower_ascii, read_table
from inkwell.plans.workspace import checkpointed

FANOUT = 16
#: Neighbouring positions that one window spans; a multiple of the fanout.
BLOCK = 4096

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"


def joined_digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows are written alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return joined_digest(*map(field, values))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their position ``at`` in their tree and its number of leaves ``n``.

    Sorting by ranges deals large trees over many tasks. A row's number within its
    task then only needs the count of the tree's rows in the tasks before it."""
    order = ["tree", "key", "digest"]
    sorted_rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = checkpointed(sorted_rows.withColumn("number", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("number", 33)
    parts = rows.groupBy("tree", task.alias("task")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = checkpointed(
        parts.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n")), "manifest-parts")
    return rows.withColumn("task", task).join(parts, ["tree", "task"]).withColumn("at", F.col("number") + F.col("shift")).drop("task", "number", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests of the earlier and the later nodes of their run."""
    slot = F.pmod("at", F.lit(FANOUT))
    length = F.least(F.lit(FANOUT), F.col("n") - F.col("at") + slot)
    block = Window.partitionBy("tree", F.floor(F.col("at") / BLOCK)).orderBy("at")
    before = [F.when(slot >= k, F.lag("digest", k).over(block)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("digest", k).over(block)) for k in range(1, FANOUT)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, name, at, n, digest) of every level, the last with one node per tree."""
    levels, most = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        first = _with_siblings(levels[-1]).where(F.pmod("at", F.lit(FANOUT)) == 0)
        digest = F.when(F.col("n") == 1, F.col("digest")).otherwise(joined_digest(F.col("digest"), F.col("after")))
        levels.append(checkpointed(first.select(
            "tree", "name", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"), digest.alias("digest")), "manifest-level"))
        most = -(-most // FANOUT)
    return levels


def _descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest level with the siblings on their way up, and with what
    ``tops`` (tree, path, ...) says about their tree."""

    def step(above: DataFrame, nodes: DataFrame) -> DataFrame:
        above = above.drop("name", "n", "digest", "row").withColumnsRenamed({"tree": "above_tree", "at": "above_at", "path": "above_path"})
        # A tree that has ended below the highest one passes levels without being hashed.
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast(PATH))
        beside = _with_siblings(nodes).join(above, (F.col("tree") == F.col("above_tree")) & (F.floor(F.col("at") / FANOUT) == F.col("above_at")))
        return beside.withColumn("path", F.concat(own, "above_path")).drop("before", "after", "above_tree", "above_at", "above_path")

    top = levels[-1].join(tops, "tree")
    return reduce(step, reversed(levels[:-1]), top)


def manifest(leaves: DataFrame) -> DataFrame:
    """(row, subroot, root, path) for ``leaves`` (row, name, key, digest): ``name`` tells
    the group, ``key`` the order within it, and ``row`` is kept as it is. ``path`` has the
    digests before and after the node for every hash from the leaf to the root."""
    levels = _levels(_placed(leaves.withColumn("tree", field(F.col("name")))))
    groups = levels[-1].select(F.lit("").alias("tree"), "name", F.col("name").alias("key"), "digest", F.col("tree").alias("row"))
    upper = _levels(_placed(groups))
    top = upper[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    ends = upper[-1].select("tree", F.array().cast(PATH).alias("path"))
    tops = checkpointed(_descended(upper, ends).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest-tops")
    return _descended(levels, tops).select("row", "subroot", root.alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, beside: joined_digest(beside["before"], node, beside["after"]))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings on a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by source, checked against copies of which
    every fifth or so has its text in lower case: such a copy is only verified
    if that changes nothing."""
    docs = read_table(spark, root, "documents")
    columns = [F.col(c) for c in DOCUMENT_COLUMNS]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    presented = F.when(altered, row_digest(*columns[:-1], lower_ascii(F.col("text")))).otherwise(F.col("leaf"))
    leaves = docs.withColumn("leaf", row_digest(*columns)).select(
        F.struct("doc_id", presented.alias("presented")).alias("row"), F.col("source").alias("name"), F.col("doc_id").alias("key"), F.col("leaf").alias("digest"))
    leaves = leaves.withColumn("row", F.col("row").withField("leaf", F.col("digest")))
    proven = manifest(leaves).withColumn("folded_root", folded(F.col("row.presented"), F.col("path")))
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
