"""Conversions between nested Arrow arrays and flat NumPy arrays.

A flat array is paired with row ``offsets``: row ``i`` is ``items[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's items into a single binary value."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def lists(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def python_values(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_items(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the row sizes, return each item's row index and its position within that row."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
