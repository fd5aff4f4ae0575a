"""Removing passages that occur more than once, anywhere in the collection.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere is
removed. For texts that are to stay readable, ``deduplicated_texts`` removes whole
words instead: those covered by ``WORDS`` consecutive ones that also stand elsewhere.
It runs the same search on texts written as one number of ``WORD_BYTES`` per word. Strings are compared through a suffix order with common prefixes, built
column by column: one symbol of every text is inserted per round, from right to
left, which sorts all suffixes that start there by sorting one column of symbols.

A round per byte of the longest document would be far too many, so the texts
are first cut into fragments of bounded length such that equal strings always
meet. In every string of this length the smallest hash of a quarter of it
is its anchor; neighbouring strings mostly share one. A fragment is what the
strings of one anchor cover, with the anchor in a fixed column, so equal strings
lie in the same columns of fragments with the same anchor.

* Anchors that occur once have no repeated string; most text ends there.
* Equal fragments are repeated as a whole; they are counted, not compared.
* The rest, at the edges of copied passages, is compared column by column, many
  anchors together.
* An anchor with more different fragments than fit one task (a passage quoted
  all over the collection) has its strings counted by hash instead.

Null text counts as empty. Texts shorter than ``LENGTH`` are never changed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.batches import text_slices
from inkwell.llm.membership import may_match
from inkwell.llm.rows import packed, read_table, unpacked
from inkwell.llm.text_hash import hashed_words, mixed, prefix_hashes, spans
from inkwell.plans.workspace import checkpointed

LENGTH = 400
WORDS, WORD_BYTES = 50, 4
#: Fragments compared in one task; each is less than two strings long.
FRAGMENTS = 20_000

WORD = re.compile(r"[^ \t-\r]+")
RANGE = "doc_id long, lo int, hi int"


def anchored(data: np.ndarray, text_ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The fragments of texts that lie one after another in ``data``.

    For each: its anchor's position, the first and the last start of its
    strings, and hashes of the anchor and of the fragment."""
    hashes, size = prefix_hashes(data), length // 4
    n = len(data) - size + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(n)
    # The position in the lower half makes the first of equal hashes the smallest.
    least = (spans(hashes, at, at + size) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, covered = length - size + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        covered += step
    start = np.arange(len(least))
    inside = start + length <= text_ends[np.searchsorted(text_ends, start, side="right")] if len(start) else start.astype(bool)
    start = start[inside]
    anchor = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) != 0)
    lo, hi = start[new], start[np.append(new[1:], len(start)) - 1] if len(new) else start[new]
    anchor = anchor[new]
    place = mixed((anchor - lo).astype(np.uint64) << np.uint64(32) | (hi - lo).astype(np.uint64))
    return anchor, lo, hi, spans(hashes, anchor, anchor + size), spans(hashes, lo, hi + length) ^ place


def fragments(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, lo, hi, at, anchor, fragment) of every document; ``copies`` tells
    how often the document has the fragment, whose later places come as rows
    without anchor."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
            ends = np.cumsum([len(t or b"") for t in texts])
            at, lo, hi, anchor, fragment = anchored(data, ends, length)
            owner = np.searchsorted(ends, lo, side="right")
            begin = (ends - [len(t or b"") for t in texts])[owner]
            order = np.lexsort((lo, fragment, owner))
            same = np.zeros(len(order), bool)
            same[1:] = (fragment[order][1:] == fragment[order][:-1]) & (owner[order][1:] == owner[order][:-1])
            later = np.zeros(len(order), bool)
            later[order] = same
            copies = np.ones(len(order), np.int32)
            firsts = np.flatnonzero(~same)
            copies[order[firsts]] = np.diff(np.append(firsts, len(order)))
            # Runs of later places, as in a line said over and over, become one row.
            joins = np.zeros(len(order), bool)
            joins[1:] = later[1:] & later[:-1] & (lo[1:] == hi[:-1] + 1) & (owner[1:] == owner[:-1])
            keep = np.flatnonzero(~joins)
            last = np.append(keep[1:], len(order)) - 1 if len(keep) else keep
            column = lambda values, kind: pa.array(values, kind, mask=later[keep])
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(owner[keep])), pa.array((lo - begin)[keep], pa.int32()), pa.array((hi[last] - begin[keep]), pa.int32()),
                pa.array((at - begin)[keep], pa.int32()), column(anchor.view(np.int64)[keep], pa.int64()),
                column(fragment.view(np.int64)[keep], pa.int64()), pa.array(copies[keep])],
                names=["doc_id", "lo", "hi", "at", "anchor", "fragment", "copies"])

    return docs.select("doc_id", "text").mapInArrow(work, f"{RANGE}, at int, anchor long, fragment long, copies int")


def repeated_starts(columns: np.ndarray, first: int, length: int = LENGTH) -> np.ndarray:
    """Which suffixes share their first ``length`` symbols with another one that
    starts in the same column.

    ``columns[c]`` has symbol ``c`` of every text, 0 where a text has none. The
    result covers the columns before ``first``. ``order`` holds the texts sorted
    by what follows the current column, ``common`` the length of the prefix that
    each shares with the one before it.
    """
    width, n = columns.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    found = np.zeros((first, n), bool)
    for c in range(width - 1, -1, -1):
        symbols = columns[c][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        # Two neighbours with the same symbol share one more than all that lay between them.
        between = np.empty(2 * (n - 1), np.int64)
        between[0::2], between[1::2] = moved[:-1] + 1, moved[1:] + 1
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] != 0)
        shared = np.zeros(n + 1, np.int32)
        picked = np.flatnonzero(same)
        if len(picked):
            ranges = np.stack((between[0::2][picked], between[1::2][picked]), axis=1).ravel()
            shared[picked + 1] = np.minimum.reduceat(common, ranges)[0::2] + 1
        common = shared
        if c < first:
            found[c, order] = np.maximum(common[:-1], common[1:]) >= length
    return found


def _runs(found: np.ndarray, lo: np.ndarray, shift: np.ndarray, ids: np.ndarray) -> pa.Table:
    """Ranges of starts from a table of flags (text, column)."""
    edge = np.diff(found.astype(np.int8), prepend=0, append=0, axis=1)
    row, begin = np.nonzero(edge == 1)
    _, end = np.nonzero(edge == -1)
    return pa.table({"doc_id": pa.array(ids[row], pa.int64()), "lo": pa.array(begin + shift[row], pa.int32()), "hi": pa.array(end - 1 + shift[row], pa.int32())})


def _compared(group: pa.Table, length: int) -> pa.Table:
    """Repeated starts of a collection of fragments, their anchors in one column."""
    column = lambda name: group[name].combine_chunks().to_numpy(zero_copy_only=False)
    ids, lo, hi, at = column("doc_id"), column("lo"), column("hi"), column("at")
    before = length - length // 4
    columns = np.zeros((len(ids), before + length), np.uint16)
    for i, text in enumerate(group["bytes"]):
        piece = np.frombuffer(text.as_buffer(), np.uint8)
        from_column = before - (at[i] - lo[i])
        columns[i, from_column : from_column + len(piece)] = piece.astype(np.uint16) + 1
    found = repeated_starts(np.ascontiguousarray(columns.T), before + 1, length).T
    return _runs(found, lo, at - before, ids)


def _counted(pieces: DataFrame, length: int) -> DataFrame:
    """The same for fragments whose anchor has too many: every string is hashed and counted."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, lo, text in zip(*[batch[name].to_pylist() for name in ("doc_id", "lo", "bytes")]):
                start = np.arange(len(text) - length + 1)
                key = spans(prefix_hashes(np.frombuffer(text, np.uint8)), start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), doc_id)), pa.array(start + lo, pa.int32()), pa.array(key)], names=["doc_id", "lo", "key"])

    strings = pieces.select("doc_id", "lo", "bytes").mapInArrow(work, "doc_id long, lo int, key long")
    repeated = strings.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return strings.join(repeated, "key").select("doc_id", "lo", F.col("lo").alias("hi"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, lo, hi): ranges of positions where repeated strings of ``length`` bytes start."""
    placed = checkpointed(fragments(docs, length), "passage-fragments")
    anchors = placed.where("anchor IS NOT NULL")
    shared = anchors.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor")
    shared = checkpointed(anchors.join(shared, "anchor", "left_semi"), "passage-shared")
    # One fragment stands for all that are equal to it, also towards different ones.
    distinct = checkpointed(shared.groupBy("anchor", "fragment").agg(
        F.sum("copies").alias("n"), F.min(F.struct("doc_id", "lo", "hi", "at")).alias("place")), "passage-distinct")
    whole = shared.join(distinct.where("n > 1").select("anchor", "fragment"), ["anchor", "fragment"], "left_semi")

    variants = distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("variants"), F.min("n").alias("least")).where("variants > 1 AND least = 1")
    wanted = distinct.join(variants, "anchor").select("place.*", "anchor", "variants").groupBy("doc_id").agg(
        F.collect_list(F.struct("lo", "hi", "at", "anchor", "variants")).alias("parts"))
    cut = F.substring(F.col("text").cast("binary"), F.col("lo") + 1, F.col("hi") - F.col("lo") + length)
    pieces = checkpointed(
        docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", F.inline("parts"))
        .withColumn("bytes", cut).drop("text"), "passage-pieces")
    tasks = -(-pieces.count() // FRAGMENTS) or 1
    compared = (
        pieces.where(F.col("variants") <= FRAGMENTS).withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
        .groupBy("task").applyInArrow(lambda group: _compared(group, length), RANGE))
    counted = _counted(pieces.where(F.col("variants") > FRAGMENTS), length)
    ranges = lambda df: df.select("doc_id", "lo", "hi")
    return ranges(whole).union(ranges(placed.where("anchor IS NULL"))).union(compared).union(counted)


def _cut_out(text: bytes, ranges: list[dict]) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the removed spans, merged and in order."""
    removed: list[list[int]] = []
    for lo, hi in sorted((r["lo"], r["hi"] + LENGTH) for r in ranges):
        if removed and lo <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], hi)
        else:
            removed.append([lo, hi])
    edges = [0, *(x for span in removed for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(span) for span in removed]


def without_repeats(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(row, remaining, removed): every row of ``docs``, the bytes of its text that
    are left, and the spans (begin, end) that were removed."""
    ranges = checkpointed(ranges, "passage-ranges").groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))

    @F.arrow_udf("struct<remaining: binary, removed: array<struct<begin: int, end: int>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = (_cut_out(t.as_py() or b"", r.as_py() or []) for t, r in zip(texts, found))
        return pa.array([{"remaining": left, "removed": [{"begin": a, "end": b} for a, b in removed]} for left, removed in rows], pa.struct([
            ("remaining", pa.binary()), ("removed", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))]))

    joined = packed(docs).join(ranges, F.col("row.doc_id") == ranges["doc_id"], "left")
    result = cut.asNondeterministic()(F.col("row.text").cast("binary"), F.col("ranges"))
    return joined.select("row", result.alias("result")).select("row", "result.*")


def word_codes(docs: DataFrame) -> DataFrame:
    """``docs`` with texts written as a number of ``WORD_BYTES`` for every word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            words, first = hashed_words(texts, lower=False)
            codes = words.astype(np.uint32)
            coded = [codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(coded, pa.binary())], names=["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, text binary")


def _without_words(text: str, ranges: list[dict], length: int) -> str:
    """``text`` without the words that lie wholly in ranges of repeated codes."""
    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    kept, at = [], 0
    for lo, hi in sorted((-(-r["lo"] // WORD_BYTES), (r["hi"] + length) // WORD_BYTES) for r in ranges):
        begin, end = words[lo][0], words[hi][0] if hi < len(words) else len(text)
        kept.append(text[at : max(at, begin)])
        at = max(at, end)
    return "".join([*kept, text[at:]])


def deduplicated_texts(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with texts that have lost every passage of ``words`` words or more that
    also stands elsewhere, with the white space after it. Other texts stay as they are,
    and nearly all of them where they are."""
    length = words * WORD_BYTES
    found = checkpointed(repeated_ranges(word_codes(docs), length), "passage-ranges")
    ranges = found.groupBy("doc_id").agg(F.collect_list(F.struct("lo", "hi")).alias("ranges"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([None if t is None else _without_words(t, r, length) for t, r in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    row = F.col("row")
    may_lose = F.coalesce(may_match(found.select("doc_id"), row["doc_id"]), F.lit(False))
    joined = packed(docs).where(may_lose).join(ranges, row["doc_id"] == ranges["doc_id"], "left")
    # Only texts that lose something are sent to Python.
    left = joined.select("row", F.col("ranges").isNotNull().alias("is_cut"), cut(F.when(F.col("ranges").isNotNull(), row["text"]), F.col("ranges")).alias("left"))
    text = F.when(F.col("is_cut"), F.col("left")).otherwise(row["text"])
    changed = row.withField("text", text)
    if "n_chars" in docs.columns:
        size = F.length("left").cast(docs.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", F.when(F.col("is_cut"), size).otherwise(row["n_chars"]))
    return unpacked(packed(docs).where(~may_lose).union(left.select(changed.alias("row"))))


def passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from every document, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(docs, repeated_ranges(docs)).select(
        "row.doc_id", F.octet_length(F.coalesce("row.text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.begin).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"))
