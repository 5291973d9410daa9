"""Texts of an Arrow batch as one array of UTF-8 bytes, for numpy to work on many at once."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time; intermediate arrays take some tens of times as much.
SLICE_BYTES = 1 << 20


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, ends) for runs of rows; a null is an empty text.

    `ends` has one more entry than rows: row k lies at bytes[ends[k]:ends[k + 1]].
    A run has about `most` bytes, or one longer text.
    """
    whole = pc.fill_null(texts.cast(pa.large_string()), "")
    _, places, data = whole.buffers()
    at = np.frombuffer(places, np.int64)[whole.offset : whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(whole):
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield first, every[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches so that a text column has about `most` bytes in each, whatever the row lengths.

    Python processes outlive their tasks, so free memory is handed back after the last batch.
    """
    batch = None
    for batch in batches:
        if not len(batch):
            yield batch
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(first, last - first)
            first = last
    del batch
    release_memory()


def release_memory() -> None:
    """Hand this process's free memory back to the machine; C libraries other than glibc do so by themselves."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
