"""Vectorized suffix sorting using polynomial hash comparisons.

With precomputed prefix hashes, hashing any substring takes two lookups. A binary search over these hashes finds the
longest common prefix (LCP) of two suffixes, and the next byte determines their order. A bottom-up mergesort uses this
comparator. The result is verified against the raw bytes, and the sort is retried with another base on a hash collision.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playrank.llm.arrays import is_new, concat_ranges, run_offsets

# Odd bases for the polynomial hash modulo 2**64, tried in order.
HASH_BASES = (
    0xD1342543DE82EF95,
    0xAF251AF3B0F025B5,
    0xB564EF22EC7AECE5,
    0xF7C2EBC08F67F2B5,
)


def sort_suffixes(
    strings: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    depth: int,
    bases: tuple[int, ...] = HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array for selected suffixes of the rows of a byte matrix.

    `starts` are indices into the flattened matrix, each at least `depth` bytes from the end of its row. Suffixes are
    compared on their first `depth` bytes, and only within a run of equal `group_ids`. Returns the sort order as indices
    into `starts`, and the LCP length of each sorted suffix with its predecessor in the same group.
    """
    offsets = run_offsets(is_new(group_ids))
    successor_idx = np.flatnonzero(~is_new(group_ids))
    prefixes = sliding_window_view(strings.ravel(), depth)
    for base in bases:
        order = _mergesort(
            _HashedStrings(strings, depth, base),
            starts + starts // strings.shape[1],
            offsets,
        )
        previous = prefixes[starts[order[successor_idx - 1]]]
        current = prefixes[starts[order[successor_idx]]]
        mismatch = np.arange(len(successor_idx)), (previous != current).argmax(axis=1)
        if (previous[mismatch] <= current[mismatch]).all():
            lcp = np.zeros(len(starts), np.int64)
            lcp[successor_idx] = np.where(
                previous[mismatch] == current[mismatch], depth, mismatch[1]
            )
            return order, lcp
    raise RuntimeError("the suffixes' hashes collide under every base")


class _HashedStrings:
    """The rows of a byte matrix, each padded by one byte, with the exclusive prefix hash at every position."""

    def __init__(self, strings: np.ndarray, depth: int, base: int):
        self.depth = depth
        self.data = np.pad(strings, ((0, 0), (0, 1))).ravel()
        prefix_hashes = np.zeros((strings.shape[1] + 1, len(strings)), np.uint64)
        for i, column in enumerate(strings.T):
            prefix_hashes[i + 1] = prefix_hashes[i] * np.uint64(base) + column
        self.prefixes = prefix_hashes.T.ravel()
        # Binary search step sizes. They sum to `depth - 1`, and every smaller length is the sum of some subset.
        self.steps, remaining = [], depth - 1
        while remaining:
            self.steps.append(
                (
                    (remaining + 1) // 2,
                    np.uint64(pow(base, (remaining + 1) // 2, 2**64)),
                )
            )
            remaining //= 2

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `left` suffix sorts before its `right` suffix, comparing the byte after their LCP."""
        hash_diff = self.prefixes[left] - self.prefixes[right]
        left, right = left.copy(), right.copy()
        for step, power in self.steps:
            next_hash_diff = self.prefixes[step:][left] - self.prefixes[step:][right]
            is_match = next_hash_diff == hash_diff * power
            hash_diff += (next_hash_diff - hash_diff) * is_match
            advance = is_match * step
            left += advance
            right += advance
        return self.data[left] < self.data[right]


def _mergesort(
    strings: _HashedStrings, starts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Mergesort each group bottom-up, placing each suffix of a right run by binary search in its left run."""
    sizes = np.diff(offsets)
    order, width = np.arange(len(starts)), 1
    while (unsorted := sizes > width).any():
        positions = concat_ranges(offsets[:-1][unsorted], sizes[unsorted])
        local_idx = concat_ranges(0, sizes[unsorted])
        right_idx = np.flatnonzero(local_idx & width)
        left_starts = right_idx - local_idx[right_idx] % (2 * width)
        suffix_ids = order[positions]
        suffixes = starts[suffix_ids]
        right_suffixes = suffixes[right_idx]
        insert_pos = left_starts.copy()
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_pos += step * ~strings.is_less(
                right_suffixes, suffixes[insert_pos + step - 1]
            )
        from_right = np.zeros(len(positions), bool)
        from_right[right_idx - width + insert_pos - left_starts] = True
        if from_right.sum() == len(right_idx):
            # Otherwise a hash collision gave two suffixes the same position, which the caller's verification catches.
            order[positions[from_right]], order[positions[~from_right]] = (
                suffix_ids[right_idx],
                suffix_ids[local_idx & width == 0],
            )
        width *= 2
    return order
