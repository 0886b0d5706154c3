"""Executor-side NumPy helpers for ragged arrays: many documents' values in one flat array, segmented by ``offsets``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Approximate number of bytes of a group's rows that a task buffers before merging them.
PORTION_BYTES = 32 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit ``keys`` with the SplitMix64 finalizer, a bijection with full avalanche."""
    keys = (keys ^ (keys >> 30)) * _MULTIPLIERS[0]
    keys = (keys ^ (keys >> 27)) * _MULTIPLIERS[1]
    return keys ^ (keys >> 31)


def hash_to_range(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(num_buckets)`` using their upper 32 bits, preserving order."""
    return (((keys >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the position of each value within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (a sum by default), returning zero for empty segments."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty] = reduced
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and every value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal ``values``, and the run offsets."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.append(starts, len(values))


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the number of occurrences of each."""
    distinct_keys, offsets = run_length_encode(np.sort(keys))
    return distinct_keys, offsets[1:] - offsets[:-1]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the sum of ``counts`` for each."""
    order = np.argsort(keys)
    distinct_keys, offsets = run_length_encode(keys[order])
    return distinct_keys, np.diff(sizes_to_offsets(counts[order])[offsets])


def find_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment to an Arrow list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of Arrow lists and the length of each list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment to raw bytes, which Spark transfers much faster than an array column."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def from_blobs(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize ``blobs`` into one flat array of ``dtype``."""
    chunks = blobs.chunks if isinstance(blobs, pa.ChunkedArray) else [blobs]
    return np.frombuffer(
        b"".join(b"".join(chunk.to_pylist()) for chunk in chunks), dtype
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of about ``target_bytes`` each."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)
