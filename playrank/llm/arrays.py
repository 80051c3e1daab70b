"""NumPy utilities for ragged arrays: many short sequences concatenated into one flat array.

`offsets` has one more entry than there are sequences: sequence `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np

# The constants of the SplitMix64 generator: its increment and the two multipliers of its finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ROLLING_HASH_BASE = 0xD1342543DE82EF95


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each of `positions` in the flat array."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_new(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs that begin where `is_run_start` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of `width` 64-bit values, in O(log width) passes."""
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    for bit in bin(width)[3:]:
        doubled = hashes[:-current_width] * np.uint64(
            pow(_ROLLING_HASH_BASE, current_width, 2**64)
        )
        doubled += hashes[current_width:]
        hashes, current_width = doubled, 2 * current_width
        if bit == "1":
            hashes = hashes[:-1]
            hashes *= np.uint64(_ROLLING_HASH_BASE)
            hashes += values[current_width:]
            current_width += 1
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values, in O(log width) passes."""
    if len(values) < width:
        return values[:0]
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    row_prefix = rows.astype(np.int64) << 32
    starts = np.sort(row_prefix + starts)
    ends = np.sort(row_prefix + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
