"""Vectorized conversions between Arrow columns and flat NumPy buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_buffer_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as one contiguous byte buffer, along with their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the buffer slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def binary_from_numbers(values: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each element of a numeric array."""
    data = np.ascontiguousarray(values).view(np.uint8)
    return binary_from_offsets(data, np.arange(len(values) + 1) * values.itemsize)


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy ascending, non-overlapping ranges of a buffer into a binary array."""
    with_gaps = binary_from_offsets(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(2 * np.arange(len(starts)))


def join(*columns: pa.Array) -> pa.Array:
    """Concatenate the bytes of columns row by row, treating nulls as empty."""
    parts = [part.cast(pa.large_binary()) for part in (*columns, pa.scalar(b""))]
    return pc.binary_join_element_wise(*parts, null_handling="replace")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive slice sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a rows x width matrix; null elements become NaN."""
    return (
        pc.list_flatten(column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as float32 bytes, so that Spark transfers it as a single value."""
    data = np.ascontiguousarray(matrix, "<f4").view(np.uint8)
    return binary_from_offsets(
        data.ravel(), np.arange(len(matrix) + 1) * data.shape[1]
    ).cast(pa.binary())


def unpack_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` into a float32 matrix."""
    return (
        to_buffer_and_offsets(column.combine_chunks())[0]
        .view("<f4")
        .reshape(len(column), -1)
    )
