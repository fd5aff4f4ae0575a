"""Mixing sources to target weights.

Each source gets a share of the words of the whole mix. A source that has
fewer words than its target is repeated: complete epochs first, then a part
of one more. Which documents that part takes is drawn by Efraimidis-Spirakis
sampling: every document gets an exponential key scaled by its quality weight,
and the source's documents are taken in key order until their sizes add up to
the rest of the target.

A source can hold a large part of all documents, so no task ever sorts one
whole source. Keys are cut into intervals of a few thousand documents; sizes
are summed per interval, then over the (few) intervals of a source, and
documents are sorted only inside their interval.

Null text has size 0 and is never taken. Null sources form one source, sorted
last. Ties of keys are broken by id, and equal rows share both. Reruns give the
same mix, as keys are hashes of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.rows import packed, read_table, uniform, word_count
from inkwell.plans.workspace import checkpointed

#: Weights given to the sources in order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
DOCS_PER_INTERVAL = 5000


def quality_weight(text: Column) -> Column:
    """Between 0.1 and 1: less for text with many of the marks of markup and lists."""
    marks = F.length(text) - F.length(F.translate(text, "#*$%&|<>!", ""))
    return F.greatest(F.lit(0.1), 1 - 4 * F.coalesce(F.try_divide(marks, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """One row per source: its size and its target in words.

    Targets share the total by weight; none exceeds ``most_epochs`` times the
    source's size, and what is cut goes to the others by weight. In order of
    size per weight the cut sources come first, so running sums give the level
    at which the rest is filled. One row per source passes through one task.
    """
    everywhere = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "source_no")
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("mean_weight"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("total") - F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("share").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("share", F.get(cycle, F.col("source_no") % len(weights)))
        .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("room", F.col("most") / F.col("share"))
        .withColumn("total", F.sum("source_size").over(everywhere).cast("double"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everywhere))
        .withColumn("target", F.least("most", F.col("share") * F.coalesce("level", F.lit(0.0))))
        .select("source", "source_no", "source_size", "n_docs", "mean_weight", "target")
    )


def mixed(docs: DataFrame, most_epochs: int = MOST_EPOCHS, seed: int = 7) -> DataFrame:
    """``docs`` (source, doc_id, size, weight, and more) with its source's
    figures and ``copies``, how often the mix takes the document."""
    targets = checkpointed(source_targets(docs, most_epochs=most_epochs), "mix-targets")
    key = -F.log(uniform(F.col("doc_id"), seed=seed)) / F.col("weight")
    intervals = F.ceil(F.col("n_docs") / DOCS_PER_INTERVAL)
    keyed = (
        docs.withColumnRenamed("source", "own_source")
        .join(targets, F.col("own_source").eqNullSafe(F.col("source")))
        .drop("own_source")
        .withColumn("key", key)
        # Were all weights equal, this would spread the keys evenly.
        .withColumn("interval", F.floor(intervals * (1 - F.exp(-F.col("key") * F.col("mean_weight")))))
    )
    before = Window.partitionBy("source_no").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("source_no", "interval").agg(F.sum("size").alias("interval_size")).select(
        "source_no", "interval", F.coalesce(F.sum("interval_size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source_no", "interval").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    # The document on the border is taken when that brings the sum nearer to the target.
    reached = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    return (
        keyed.join(starts, ["source_no", "interval"])
        .withColumn("epochs", epochs)
        .withColumn("copies", (F.col("epochs") + F.when((F.col("size") > 0) & (reached <= rest), 1).otherwise(0)).cast("int"))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("copies")).otherwise(0))
    )


def sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), quality_weight(F.col("text")).alias("weight"))


def mix_of_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, one row per copy taken."""
    sizes = checkpointed(sized(docs), "mix-sizes")
    copies = mixed(sizes).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = packed(docs).join(copies, F.col("row.doc_id") == copies["doc_id"])
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the standard mix takes."""
    sizes = checkpointed(sized(read_table(spark, root, "documents")), "mix-sizes")
    return mixed(sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
