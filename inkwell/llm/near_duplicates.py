"""Near-duplicate documents by min-max hashing.

A text is the set of its word shingles. Under every permutation both the
smallest and the largest hash of the set are kept: two signature values for one
evaluation, each equal between two sets with a probability that is their
Jaccard similarity. Bands of the signature put similar sets into common
buckets; every link is then confirmed on the full sets.

Buckets are not expanded into pairs. Equal sets are one class from the start.
In each bucket all members are compared with its hub only, the member with the
most company over all bands: for edited copies of one text that is the text
with the fewest edits, and it links nearly all of them. What stays apart is
then compared with the rest of its bucket in blocks, so that large buckets are
spread over many tasks and no link between different texts is lost.

With 30 bands of 5 values, a pair at similarity 0.8 shares no band in one of
150,000 cases, at 0.9 in one of 10**11.

Null or empty texts have no shingles and are linked with nothing. Repeated
rows of one id count once. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.batches import text_slices
from inkwell.llm.components import components
from inkwell.llm.membership import may_match
from inkwell.llm.rows import packed, read_table, unpacked
from inkwell.llm.text_hash import mixed, shingle_sets
from inkwell.plans.workspace import checkpointed

BANDS, ROWS = 30, 5
SIMILARITY_PERCENT = 80
BLOCK = 1000


def min_max_signature(values: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """``length`` signature values of every non-empty set ``values[first[i]:first[i+1]]``."""
    sets = first[:-1][np.diff(first) > 0]
    out = np.zeros((len(sets), length), np.uint64)
    if len(sets):
        factors = mixed(np.arange(1, length // 2 + 1, dtype=np.uint64)) | np.uint64(1)
        for k, factor in enumerate(factors):
            permuted = values * factor  # an odd factor permutes the 64-bit numbers
            permuted ^= permuted >> np.uint64(32)
            out[:, 2 * k] = np.minimum.reduceat(permuted, sets)
            out[:, 2 * k + 1] = np.maximum.reduceat(permuted, sets)
    return out


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One number per band: equal when all values of the band are."""
    n, length = signature.shape
    keys = np.repeat(np.arange(length // rows, dtype=np.uint64)[None, :], n, axis=0)
    for r in range(rows):
        keys = mixed(keys + signature[:, r::rows][:, : keys.shape[1]])
    return keys


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            values, first = shingle_sets(texts, width)
            size = np.diff(first)
            keys = band_keys(min_max_signature(values, first, BANDS * ROWS), ROWS)
            total = lambda v: np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(v)))[first])
            set_keys = np.stack((total(mixed(values)), total(mixed(values ^ np.uint64(0x5DEECE66D)))), axis=1)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array(size, pa.int64()), _lists(set_keys.ravel(), np.arange(len(size) + 1) * 2),
                _lists(keys.ravel(), np.concatenate(([0], np.cumsum(np.where(size > 0, BANDS, 0)))))],
                names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_shingles long, set_key array<long>, bands array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of every document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([ids, _lists(*shingle_sets(texts, width))], names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(work, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= SIMILARITY_PERCENT * union).select("a", "b")


def _block_links(apart: pa.Table, members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For every set in ``apart`` one similar member of each other component.

    The members' shingles are sorted once; looking up a set's shingles then
    gives its intersection with all members together."""
    column = lambda t, name: t[name].combine_chunks().to_numpy(zero_copy_only=False)
    lists = members["shingles"].combine_chunks()
    flat, size = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], np.repeat(np.arange(len(size)), size)[order]
    ids, labels = column(members, "id"), column(members, "component")
    found_a, found_b = [], []
    own_ids, own_labels, own_sets = column(apart, "id"), column(apart, "component"), apart["shingles"].combine_chunks()
    for i, label in enumerate(own_labels):
        mine = own_sets[i].values.to_numpy()
        low, high = np.searchsorted(flat, mine), np.searchsorted(flat, mine, side="right")
        n = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        common = np.bincount(owner[at], minlength=len(size))
        similar = np.flatnonzero((100 * common >= SIMILARITY_PERCENT * (size + len(mine) - common)) & (labels != label))
        _, one = np.unique(labels[similar], return_index=True)
        found_a.append(np.full(len(one), own_ids[i]))
        found_b.append(ids[similar[one]])
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return join(found_a), join(found_b)


def links_of_the_rest(members: DataFrame, hubs: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links missed by the hubs: members of a bucket outside the component of
    its hub are compared with all others there, block by block."""
    named = labels.withColumnRenamed("component", "label")
    label = F.coalesce("label", "id")
    placed = members.join(named, "id", "left").select("key", "id", label.alias("component"))
    hub = hubs.select("key", F.col("hub").alias("id")).join(named, "id", "left").select("key", "id", label.alias("hub_component"))
    placed = placed.join(hub.withColumnRenamed("id", "hub"), "key")
    placed = placed.where("id <> hub").withColumn("apart", F.col("component") != F.col("hub_component"))
    open_keys = placed.groupBy("key").agg(
        F.count_if("apart").alias("n_apart"), F.count(F.lit(1)).alias("n")).where("n_apart > 0 AND n > 1")
    placed = placed.join(open_keys, "key")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK)
    block = lambda n: F.pmod(F.xxhash64("id"), blocks(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    asked = placed.where("apart").withColumn("row", block("n_apart")).withColumn("col", every("n")).withColumn("asked", F.lit(True))
    there = placed.withColumn("col", block("n")).withColumn("row", every("n_apart")).withColumn("asked", F.lit(False))
    columns = ["key", "row", "col", "asked", "id", "component"]
    tasks = asked.select(columns).union(there.select(columns)).join(sets, "id")

    def work(group: pa.Table) -> pa.Table:
        mask = group["asked"]
        a, b = _block_links(group.filter(mask), group.filter(pa.compute.invert(mask)))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return tasks.groupBy("key", "row", "col").applyInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document: the smallest
    id that links of enough similarity reach, and whether it is the document's own."""
    docs = docs.select("doc_id", "text")
    signed = checkpointed(signatures(docs, width).where("doc_id IS NOT NULL"), "near-signatures")
    classes = signed.where("n_shingles > 0").groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("class_id"))
    classed = checkpointed(
        signed.join(classes, ["n_shingles", "set_key"], "left").withColumn("class_id", F.coalesce("class_id", "doc_id")), "near-classes")

    banded = classed.where("doc_id = class_id AND n_shingles > 0").select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = checkpointed(banded.join(shared, "key"), "near-members")
    company = members.groupBy("id").agg(F.sum("company").alias("all_company"))
    hubs = members.join(company, "id").groupBy("key").agg(
        F.max_by(F.struct("id", "n"), F.struct("all_company", -F.col("id"))).alias("hub")).select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n"))
    hubs = checkpointed(hubs, "near-hubs")

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = checkpointed(full_sets(docs.join(wanted, "doc_id", "left_semi"), width).dropDuplicates(["id"]), "near-sets")
    alike_in_size = 100 * F.least("n", "hub_n") >= SIMILARITY_PERCENT * F.greatest("n", "hub_n")
    pairs = members.join(hubs, "key").where((F.col("id") != F.col("hub")) & alike_in_size).select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
    links = checkpointed(confirmed(pairs, sets), "near-links")
    rest = checkpointed(links_of_the_rest(members, hubs, components(links), sets), "near-links")
    labels = components(links.union(rest)).withColumnRenamed("id", "class_id")
    return (
        classed.join(labels, "class_id", "left")
        .withColumn("component_id", F.coalesce("component", "class_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its own columns. Of rows
    that repeat an id and its text, one stays.

    Only rows that may be dropped are shuffled, to meet their verdicts, and only those
    with a repeated id are compared with each other."""
    verdicts = checkpointed(near_duplicates(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")), "near-verdicts")
    rows = packed(docs).withColumn("id", F.col("row.doc_id"))
    open_ids = verdicts.where("id IS NOT NULL AND NOT (kept AND rows = 1)").select("id")
    in_doubt = F.col("id").isNull() | may_match(open_ids, F.col("id"))
    doubtful = rows.where(in_doubt).join(verdicts, "id", "left").where("kept OR id IS NULL")
    once = doubtful.where("rows > 1 OR id IS NULL").withColumn("digest", F.sha2("row.text", 256)).dropDuplicates(["id", "digest"])
    return unpacked(rows.where(~in_doubt).select("row").union(doubtful.where("rows = 1").select("row")).union(once.select("row")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document, on two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), width=2)
