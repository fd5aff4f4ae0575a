"""Finding benchmark text inside documents, by winnowing.

A document is contaminated where it holds ``WIDTH`` consecutive words of a benchmark
item. Both sides are reduced to fingerprints first: of the hashes of ``GRAM``
consecutive words, the smallest in every window of ``WIDTH`` words is kept. Equal
windows keep equal hashes, so every shared span of ``WIDTH`` words shares a
fingerprint, while a document has only some two for every seven words.

Windows whose fingerprint the benchmark may have, by a small table of bits, are joined
with the benchmark's on the fingerprint and on the hashes of their first and last
``GRAM`` words, 128 bits that cover the whole window. Overlapping hits are then made one
span. Texts are read once and never shuffled: windows travel as numbers.

A benchmark whose windows have up to ``BROADCAST`` entries in all is sent to every executor. A larger one
is joined by shuffling, with every fingerprint spread over ``SALTS`` tasks, so a
phrase that a third of all documents have doesn't meet in one.

An item shorter than ``WIDTH`` words is one window; for every such length in the
benchmark, all runs of as many words are looked up. Words are runs of digits, letters
and characters beyond ASCII; A to Z count as lower case. Null and wordless texts have
none and match nothing. Items without an id taint documents but aren't listed.
Repeated documents have a row each, repeated items are listed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkwell.llm.rows import bind, lower_ascii, read_table
from inkwell.plans.workspace import checkpointed

WIDTH, GRAM = 10, 5
BROADCAST = 1_000_000
SALTS = 16

WINDOW = ["width", "print", "first", "last"]
RANGES = "array<struct<begin: int, end: int>>"

SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"


def plain_words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _each(n: Column, use) -> Column:
    """``use(i)`` for every i from 0 to ``n`` - 1."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), use)).otherwise(F.array())


def grams(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words."""
    run = lambda hashes: _each(F.size(hashes) - length + 1, lambda i: F.xxhash64(*[hashes[i + k] for k in range(length)]))
    return bind(F.transform(words, lambda word: F.xxhash64(word)), run)


def least_grams(hashes: Column) -> Column:
    """The fingerprint of every window of ``WIDTH`` words."""
    span = WIDTH - GRAM + 1
    return _each(F.size(hashes) - span + 1, lambda i: F.least(*[hashes[i + k] for k in range(span)]))


def print_bits(prints: DataFrame) -> tuple[Column, int]:
    """A constant array of bits that are set for the fingerprints in ``prints``, and for a
    few per cent of all others unless the benchmark is very large."""
    size = min(max(12, prints.count().bit_length() + 4), 23)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(print, {64 - size}) & 63))")
    words = prints.groupBy(F.shiftrightunsigned("print", 70 - size).alias("at")).agg(F.bit_or(bit)).collect()  # at most 2**17
    bits = dict(map(tuple, words))
    return F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(1 << (size - 6)))), ",").cast("array<long>"), size


def is_set(bits: tuple[Column, int], value: Column) -> Column:
    array, size = bits
    return F.getbit(array[F.shiftrightunsigned(value, 70 - size).cast("int")], F.shiftrightunsigned(value, 64 - size).bitwiseAND(63).cast("int")) == 1


def _chosen(prints: Column, bits: tuple[Column, int] | None, window) -> Column:
    places = F.when(F.size(prints) > 0, F.sequence(F.lit(0), F.size(prints) - 1)).otherwise(F.array())
    return F.transform(F.filter(places, lambda i: is_set(bits, prints[i])) if bits else places, window)


def windows(words: Column, widths: list[int], bits: tuple[Column, int] | None = None) -> Column:
    """The windows of a text whose fingerprints are in ``bits``, or all: their width,
    fingerprint, start, and the hashes of their first and last words."""
    entry = lambda width, start, value, first, last: F.struct(
        F.lit(width).alias("width"), value.alias("print"), start.alias("start"), first.alias("first"), last.alias("last"))
    full = lambda hashes: bind(least_grams(hashes), lambda least: _chosen(
        least, bits, lambda i: entry(WIDTH, i, least[i], hashes[i], hashes[i + WIDTH - GRAM])))
    short = lambda width: bind(grams(words, width), lambda hashes: _chosen(hashes, bits, lambda i: entry(width, i, hashes[i], hashes[i], hashes[i])))
    return F.concat(bind(grams(words, GRAM), full), *[short(width) for width in widths if width < WIDTH])


def _joined(found: DataFrame, known: DataFrame, small: bool) -> DataFrame:
    if small:
        return found.join(F.broadcast(known), WINDOW)
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    return found.withColumn("salt", F.pmod(F.xxhash64("row_id"), F.lit(SALTS))).join(known.withColumn("salt", salts), [*WINDOW, "salt"])


def benchmark_windows(items: DataFrame) -> tuple[DataFrame, list[int]]:
    """(width, print, first, last, items) of every window of the benchmark, and the widths."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
    split = checkpointed(split.where(F.size("words") > 0).withColumn("own", F.least(F.size("words"), F.lit(WIDTH))), "benchmark-words")
    widths = sorted(row[0] for row in split.select("own").distinct().collect())  # at most WIDTH values
    every = split.select("item_id", "own", F.explode(windows(F.col("words"), widths)).alias("window")).select("item_id", "own", "window.*")
    found = every.where("width = own").groupBy(*WINDOW).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return checkpointed(found, "benchmark-windows"), widths


def _merged(hits: DataFrame) -> DataFrame:
    """(row_id, hits): the words that windows cover, as ranges that neither overlap nor touch."""
    row = Window.partitionBy("row_id").orderBy("start", "end")
    reached = F.max("end").over(row.rowsBetween(Window.unboundedPreceding, -1))
    opened = hits.select("row_id", "start", (F.col("start") + F.col("width")).alias("end")).withColumn(
        "opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    ranges = opened.withColumn("range", F.sum("opens").over(row)).groupBy("row_id", "range").agg(F.min("start").alias("begin"), F.max("end").alias("end"))
    return ranges.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("hits"))


def contamination(docs: DataFrame, items: DataFrame, broadcast: int = BROADCAST) -> DataFrame:
    """(doc_id, n_words, hits, items) for every row of ``docs`` (doc_id, text): the ranges
    of words [begin, end) that ``items`` (item_id, text) have too, and whose they are."""
    known, widths = benchmark_windows(items)
    entries = known.agg(F.sum(F.size("items") + 1)).first()[0] or 0
    small = entries <= broadcast
    bits = print_bits(known.select("print").distinct())
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), plain_words(F.col("text")).alias("words"))
    found = words.select(
        "doc_id", "row_id", F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(windows(F.col("words"), widths, bits)).alias("nr", "window"))
    # Every document keeps an entry, so that a single pass over the texts gives both results.
    found = checkpointed(found.select("doc_id", "row_id", "n_words", F.coalesce(F.col("nr") == 0, F.lit(True)).alias("is_first"), "window.*"), "contamination-prints")
    hits = checkpointed(_joined(found.where("width IS NOT NULL"), known, small).select("row_id", "start", "width", "items"), "contamination-hits")
    listed = hits.groupBy("row_id").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    rows = found.where("is_first").select("row_id", "doc_id", "n_words")
    return rows.join(_merged(hits), "row_id", "left").join(listed, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("hits", F.array().cast(RANGES)).alias("hits"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
