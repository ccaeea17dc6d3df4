"""Arrow batches as flat NumPy arrays, for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null binary values end to end, and the offsets that bound each value."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``. The bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in lists end to end, and the offsets that bound each list. Null is empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """The inverse of ``flat_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def gather_and_concat(
    entries: pa.ListArray, numbers: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each stretch of ``numbers`` between ``offsets``, the entries that it names, joined."""
    values, bounds = flatten_list_array(entries.take(numbers))
    return build_list_array(values, bounds[offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, then the running total of ``lengths``."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the stretch between ``offsets`` that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def changes(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before; the first always does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def iter_chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of consecutive items of at most ``limit`` in all. A larger item stands alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Non-null binary values in ``slabs`` of at most ``limit`` bytes."""
    for rows in iter_chunk_slices(flatten_binary_array(texts)[1], limit):
        yield texts[rows]
