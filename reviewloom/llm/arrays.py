"""NumPy helpers for hashing and ragged arrays (variable-length segments in one flat array)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio. It is odd, so multiplication by it is invertible modulo 2^64.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def salt(seeds: np.ndarray) -> np.ndarray:
    """Derive 64-bit salts from small integers, to be added to hashes before mixing."""
    return seeds.astype(np.uint64) * GOLDEN_RATIO_64


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero. This converts segment lengths to offsets."""
    sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=sums[1:])
    return sums


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.diff(prefix_sums(values)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each segment."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each totalling less than `limit` excluding its last item."""
    chunk_ids = prefix_sums(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a fixed-size Arrow binary value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )


def segments_as_lists(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment of 64-bit values to an int64 list, as Spark has no unsigned types."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), hashes.ravel().view(np.int64)
    )
