"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target slice size for text processing, independent of Spark's batch size.
SLICE_BYTES = 4 << 20


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def chunk_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose total size, excluding each range's last item, is below `limit`."""
    return pairwise(run_offsets(offsets_of(sizes)[:-1] // limit).tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so each slice holds about `SLICE_BYTES` of a text or list column."""
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
            sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        for start, stop in chunk_ranges_by_size(sizes, SLICE_BYTES):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer `key_cols` so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_offsets(combined, key_cols)[-2])
        pending = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from pending


def group_offsets(
    batch: pa.RecordBatch | pa.Table, key_cols: Sequence[str]
) -> np.ndarray:
    return run_offsets(*columns_to_numpy(batch, *key_cols))


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, *columns: str
) -> list[np.ndarray]:
    return [np.asarray(batch.column(name)) for name in columns]


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts` and their boundary offsets."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
