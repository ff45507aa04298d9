"""NumPy and Arrow helpers shared by the tasks of several operators.

A ragged array is a flat array of values with ``offsets``: row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` on large arrays."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array containing each row's bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Read the bytes of a string or binary column as a ragged array. Nulls become empty rows."""
    column = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow list column to a ragged array. The column must not contain nulls."""
    column = combine_chunks(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous Arrow array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc retain it, and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component, given edges (``src``, ``dst``).

    Tasks use this to emit at most one edge per node, regardless of how many edges they found.
    """
    root = np.arange(num_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
