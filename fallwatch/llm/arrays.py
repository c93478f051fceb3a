"""NumPy helpers for ragged arrays and 64-bit hashes."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range. Ranges must be sorted."""
    starts = np.maximum(starts, np.append(0, stops)[:-1])
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, stops - starts)] = True
    return mask


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def balanced_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices of similar total weight, each at most ``budget`` plus the weight of its last item."""
    offsets = lengths_to_offsets(weights)
    num_slices = max(1, -(-int(offsets[-1]) // budget))
    boundaries = np.searchsorted(
        offsets[:-1], np.arange(num_slices) * (offsets[-1] / num_slices)
    )
    for start, stop in pairwise([*boundaries.tolist(), len(weights)]):
        if start < stop:
            yield slice(start, stop)


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys and return them with their original indices.

    NumPy's sort is four times as fast as argsort, so each key's high bits are packed with its index and sorted as
    one value. A second pass fixes the few keys that truncation leaves out of order.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys.view(np.uint64) >> dropped_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        fixup_order = np.argsort(keys, kind="stable")
        return keys[fixup_order], order[fixup_order]
    return keys, order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize non-negative 64-bit keys into sorted unique values and each key's index into them."""
    keys, order = sort_with_indices(keys)
    is_new = run_starts(keys)
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return keys.compress(is_new), codes


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Return each row's zero-based dense rank, ordered by the given non-negative integer columns."""
    codes = columns[0].astype(np.int64, copy=False)
    for column in columns[1:]:
        if (int(codes.max(initial=0)) + 1) * (
            int(column.max(initial=0)) + 1
        ) >= 1 << 63:
            codes = factorize_rows(codes).astype(np.int64)
            column = factorize_rows(column)
        codes = codes * (int(column.max(initial=0)) + 1) + column
    return factorize_keys(codes)[1]


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code. Codes must be contiguous from 0."""
    indices = np.empty(codes.max(initial=-1) + 1, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False)
        state += _GOLDEN_GAMMA
        for multiplier in _MIX_MULTIPLIERS:
            state ^= state >> 30
            state *= multiplier
        state ^= state >> 31
    return state


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of 64-bit hashes, in time independent of ``window_size``."""
    num_windows = len(hashes) - window_size + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    powers, inverse_powers = _hash_base_powers(1 << len(hashes).bit_length())
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=prefix_sums[1:])
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * inverse_powers[
        :num_windows
    ]


def rolling_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


@lru_cache(maxsize=2)
def _hash_base_powers(count: int) -> list[np.ndarray]:
    bases = _GOLDEN_GAMMA, np.uint64(pow(int(_GOLDEN_GAMMA), -1, 1 << 64))
    return [np.cumprod(np.full(count, base)) for base in bases]
