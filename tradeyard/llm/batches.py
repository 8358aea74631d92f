"""Cutting Arrow batches of documents into pieces of bounded text size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of the batches whose ``column`` holds about ``most_bytes``, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        size = np.frombuffer(texts.buffers()[1], dtype=np.int32, count=texts.offset + len(texts) + 1)[texts.offset :] if len(texts) else [0]
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(size, int(size[begin]) + most_bytes, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
