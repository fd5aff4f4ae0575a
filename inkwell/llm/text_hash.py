"""Hashes of words and word shingles, computed for a whole batch of texts at a
time with numpy instead of word by word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: ASCII letters in lower case; other bytes as they are.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CHUNK = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


_POWERS: dict[bool, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """At least the first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    if inverse not in _POWERS or len(_POWERS[inverse]) < n:
        table = np.full(max(_CHUNK, 1 << n.bit_length()), pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
        table[0] = 1
        _POWERS[inverse] = np.multiply.accumulate(table)
    return _POWERS[inverse]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``h`` such that ``(h[j] - h[i]) * base**-i`` is the hash of ``data[i:j]``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data))[: len(data)], out=out[1:])
    return out


def spans(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]`` from the prefix hashes of ``data``."""
    return mixed((hashes[end] - hashes[start]) * powers(len(hashes), True)[start])


def hashed_words(texts: Sequence[bytes | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin
    (one more entry than texts). Words lie between ASCII white space."""
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    found, starts = [], []
    at = 0
    while at < len(data):
        end = min(at + _CHUNK, len(data))
        while not IS_SPACE[data[end - 1]]:  # a part ends with white space, so it cuts no word
            more = IS_SPACE[data[end : end + _CHUNK]]
            end += int(more.argmax()) + 1 if more.any() else len(more)
        part = data[at:end]
        space = IS_SPACE[part]
        edge = np.diff(space.astype(np.int8), prepend=1)
        start, stop = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        found.append(spans(prefix_hashes(LOWER[part] if lower else part), start, stop))
        starts.append(start + at)
        at = end
    firsts = np.searchsorted(np.concatenate(starts), np.concatenate(([0], text_ends))) if starts else np.zeros(1, np.int64)
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), firsts


def shingle_sets(texts: Sequence[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``width`` words of every text as sorted hashes,
    and where each text's set begins. A text with fewer words has one shingle,
    all its words; a text without words has none."""
    words, first = hashed_words(texts)
    counts = np.diff(first)
    shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), shingles)
    begin = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(len(owner)) - begin[owner] + first[owner]
    value = np.zeros(len(owner), np.uint64)
    for k in range(width):
        inside = at + k < first[owner + 1]
        following = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else value
        value = np.where(inside, mixed(value + following + np.uint64(k + 1)), value)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(len(counts) + 1))
