"""Arrow batches of texts in slices of bounded size.

Spark sends a fixed number of rows per batch; with long texts among them,
work that needs many times a text's size is better done on a few at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19


def text_slices(batches: Iterable[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, list[bytes | None]]]:
    """Ids (first column) and texts (second column) as UTF-8, so many rows at a
    time that their texts have about ``most`` bytes; a longer text comes alone."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1).cast(pa.binary())
        ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(texts), 0)))
        at = 0
        while at < len(ids):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield ids.slice(at, end - at), texts.slice(at, end - at).to_pylist()
            at = end
