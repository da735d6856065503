"""Helpers for ragged NumPy arrays, stored as values and offsets, and their Arrow equivalents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text per batch within a task. Intermediate arrays use about 20x as much memory.
BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of true runs in ``mask``, split at ``boundaries``."""
    same_run = np.zeros(len(mask) + 1, bool)
    same_run[1:-1] = mask[1:] & mask[:-1]
    same_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~same_run[:-1]),
        np.flatnonzero(mask & ~same_run[1:]) + 1,
    )


def iter_chunk_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield list index ranges that each cover at most ``limit`` values, or one oversized list."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a string array without nulls."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one byte string per list."""
    byte_offsets = pa.array(
        offsets.astype(np.int64, copy=False) * values.itemsize, pa.int32()
    )
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        if batch.num_rows:
            for start, end in iter_chunk_bounds(
                byte_buffers(batch["text"])[0], max_bytes
            ):
                yield batch.slice(start, end - start)
