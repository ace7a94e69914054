"""Vectorized hashing and grouping for numpy arrays. Hashes are int64 and deterministic across machines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [256**num_bytes - 1 for num_bytes in range(9)], np.uint64
).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to int64 values."""
    mixed = values.view(np.uint64) + _INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def combine(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with another value. The result is order-sensitive."""
    return mix64(hashes * _INCREMENT.view(np.int64) + values)


def hash_tuples(fields: Iterable[np.ndarray]) -> np.ndarray:
    """Compute a row-wise hash across equal-length int64 arrays."""
    first, *rest = fields
    return reduce(combine, rest, mix64(first))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the byte ranges ``data[start:end]``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    lengths = ends - starts
    hashes = combine(
        lengths, int64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra_chunks)
    offsets = 8 * (positions_within_groups(num_extra_chunks) + 1)
    chunks = (
        int64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        combine(mix64(chunks), offsets), sizes_to_offsets(num_extra_chunks)[:-1]
    )
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to one of ``num_buckets`` equal-width ranges of the uint64 space."""
    shift = np.uint64(32)
    return (((hashes.view(np.uint64) >> shift) * np.uint64(num_buckets)) >> shift).view(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for contiguous groups of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode without sorting. Return one index per distinct value and the code of each element."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices totalling about ``target_size``; only a slice's last item can push it over."""
    starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
