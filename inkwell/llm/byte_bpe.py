"""Byte-level BPE encoding and decoding.

A split pattern cuts the text into pieces that are encoded separately. Short
pieces are merged directly. A long piece (a page of letters without a space) is
a tree: its halves are encoded first, and two neighbours are joined by encoding
the bytes around their border again, in a window that grows until the tokens
next to it are stable. They are when each of the two pairs of tokens at the
window's ends encodes to itself, since a sequence of tokens is the encoding of
its bytes exactly if that holds for all pairs of neighbours. So the work grows
with the length of a piece, not with its square, and any part of the tree can be
encoded anywhere. Decoding concatenates.

Null text counts as empty and has no tokens. Every text decodes to its own bytes.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.llm.rows import packed, read_table

#: The vocabulary's own way to cut text: contractions, then words, numbers and marks with the
#: space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_BYTES = 64
MOST_CACHED = 400_000
NO_RANK = 1 << 40


class Encoder(dict):
    """Maps a piece of text to its tokens; pieces seen before are looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.pieces = regex.compile(PATTERN).findall

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= MOST_CACHED:
            self.clear()
        data = piece.encode()
        whole = self.ranks.get(data)
        tokens = (whole,) if whole is not None else tuple(map(self.ranks.__getitem__, self.tree(data)))
        if len(data) <= LEAF_BYTES:
            self[piece] = tokens
        return tokens

    def encode(self, text: str) -> np.ndarray:
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.pieces(text))), np.int32)

    def merged(self, data: bytes) -> list[bytes]:
        """Neighbours are merged in the order of their ranks, left to right."""
        parts = [data[i : i + 1] for i in range(len(data))]
        return self._merged_one_by_one(parts) if len(parts) <= 4 * LEAF_BYTES else self._merged_by_rank(parts)

    def _merged_one_by_one(self, parts: list[bytes]) -> list[bytes]:
        rank = self.ranks.get
        pairs = [rank(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) < NO_RANK:
            i = pairs.index(lowest)
            new = parts[i] = parts[i] + parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + new, NO_RANK)
            if i < len(pairs):
                pairs[i] = rank(new + parts[i + 1], NO_RANK)
        return parts

    def _merged_by_rank(self, parts: list[bytes]) -> list[bytes]:
        """Merges all pairs of the lowest rank in one pass. Only text that repeats
        a few characters needs long windows, and it has few different pairs."""
        rank = self.ranks.get
        while len(parts) > 1:
            pairs = [rank(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest == NO_RANK:
                break
            out, i = [], 0
            while i < len(parts):
                step = 2 if i < len(pairs) and pairs[i] == lowest else 1
                out.append(b"".join(parts[i : i + step]))
                i += step
            parts = out
        return parts

    def tree(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self.merged(data)
        middle = len(data) // 2
        return self.joined(self.tree(data[:middle]), self.tree(data[middle:]))

    def joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        width = 1
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            window = self.merged(b"".join(left[a:] + right[:b]))
            if (a == 0 or self._stable(left[a - 1], window[0])) and (b == len(right) or self._stable(window[-1], right[b])):
                return left[:a] + window + right[b:]
            width *= 2

    def _stable(self, a: bytes, b: bytes) -> bool:
        return self.merged(a + b) == [a, b]


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary: a base64 token and its rank, which is its id, on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def coder(spark: SparkSession, path: str):
    """Two functions on columns: text to token ids, and ids to the text's bytes.

    The vocabulary, some 50,000 entries, is read once and sent to the executors."""
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = Encoder(ranks.value)
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        tokens = {rank: token for token, rank in ranks.value.items()}
        return pa.array([b"".join(map(tokens.__getitem__, row.values.to_numpy())) for row in ids], pa.binary())

    # Spark evaluates a column once if it may differ each time, else once per use.
    return encode.asNondeterministic(), decode.asNondeterministic()


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(row, ids, decoded): every document, its tokens, and the bytes they stand for."""
    encode, decode = coder(docs.sparkSession, _vocabulary(path))
    return packed(docs).withColumn("ids", encode("row.text")).withColumn("decoded", decode("ids"))


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text."""
    return encoded_documents(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join("ids", " ").cast("binary")).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))
