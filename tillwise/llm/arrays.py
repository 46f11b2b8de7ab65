"""NumPy views of Arrow batches, for the work that runs inside tasks.

Ragged data is a flat array plus ``bounds``: item ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths) -> np.ndarray:
    """The bounds of items of these lengths, laid back to back."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each flat position, the item that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def count_per_item(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def factorize(values: np.ndarray) -> np.ndarray:
    """Numbers from 0, in order of first appearance, that are equal exactly where the values are."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``dense_codes`` of pairs of numbers between 0 and 2**31."""
    return factorize(first.astype(np.int64) << 31 | second)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of strings or binaries. A null is empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The reverse of ``flat_bytes``, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def concat_per_item(parts: pa.Array, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """One binary for each item of consecutive parts."""
    data, part_bounds = flatten_bytes(parts)
    return to_binary_array(data, part_bounds[bounds])


def python_values(values: pa.Array) -> list:
    """``to_pylist`` for strings and binaries, several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slice_by_size(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """All items in consecutive runs whose sizes add up to ``limit`` at most. A larger item is a run of its own."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
