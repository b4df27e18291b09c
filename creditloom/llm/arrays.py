"""NumPy and Arrow idioms for working on many short runs at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`arange(start, start + size)` for every pair, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds, as in `bounds_of`, of the runs over which none of the columns changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def iter_batch_slices(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose sizes add up to `total`, give or take one item."""
    for first, end in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // total).tolist()
    ):
        yield slice(first, end)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists, one list after the other."""
    return _combine_chunks(lists).flatten().to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The number of elements of each list."""
    return _combine_chunks(lists).value_lengths().to_numpy()


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """One list for each stretch of `values` between two `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """One row per distinct key, under `name`, with each column's values for it as a list."""
    order = np.argsort(keys, kind="stable")
    bounds = find_run_offsets(keys[order])
    lists = {
        label: to_list_array(values[order], bounds) for label, values in columns.items()
    }
    return pa.table({name: keys[order[bounds[:-1]]], **lists})


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, one text after the other, and the bounds of each."""
    texts = _combine_chunks(texts.cast(pa.large_binary()))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """One binary value for each stretch of `data` between two `bounds`, counted in elements."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
