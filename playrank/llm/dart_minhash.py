"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each possible element has a weight-by-time plane divided into unit regions. A region's hash generates a
Poisson-distributed number of darts, each with a weight, a time and a signature coordinate. A dart hits a set if its
weight is below the element's weight in that set. The signature keeps the earliest hit per coordinate, so the
probability that two signatures agree in a coordinate equals the sets' weighted Jaccard similarity. The cost is the size
of the set plus about `size * log(size)` darts for a signature of length `size`, instead of their product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playrank.llm.arrays import (
    GOLDEN_RATIO_64,
    is_new,
    mix64,
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    sums,
)
from playrank.llm.texts import Words, hash_slices, utf8_bytes

_EMPTY = np.iinfo(np.uint64).max
_REGION_BATCH_SIZE = 2**15

# The low bits of a dart's hash encode its weight within its region, and the remaining bits encode its time.
_WEIGHT_BITS = 20

# Poisson(1) CDF scaled to 16 bits: a region whose 16-bit hash is below threshold n has at most n darts.
_POISSON_THRESHOLDS = np.cumsum(
    [2**16 / math.e / math.factorial(count) for count in range(8)]
)


@dataclass(frozen=True)
class WeightedSets:
    """Each text's distinct shingle hashes in ascending order, with their weights. No set is empty."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, n_words: int) -> "WeightedSets":
        """Build sets of shingles of `n_words` normalised words, weighted by `1 + log(count)`.

        A shorter text becomes a single shingle. A text with no words uses its raw bytes as the shingle.
        """
        words = Words.normalised(texts)
        counts = words.counts()
        padded_offsets = counts_to_offsets(np.maximum(counts, n_words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
        if (no_words := counts == 0).any():
            data, bounds = utf8_bytes(texts)
            padded[padded_offsets[:-1][no_words]] = hash_slices(
                data, bounds[:-1][no_words], np.diff(bounds)[no_words]
            )

        n_shingles = np.diff(padded_offsets) - n_words + 1
        shingles = mix64(
            rolling_hashes(padded, n_words)[
                concat_ranges(padded_offsets[:-1], n_shingles)
            ]
        )
        offsets = counts_to_offsets(n_shingles)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = is_new(shingles)
        is_first[offsets[:-1]] = True
        runs = run_offsets(is_first)
        return cls(
            shingles[is_first],
            1 + np.log(np.diff(runs)),
            np.searchsorted(runs, offsets),
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return sums(self.weights, self.offsets)

    def signatures(self, size: int) -> np.ndarray:
        """Return one row per set with the earliest hit time in each of `size` coordinates. Times identify the darts."""
        totals, strips = self.totals(), _Strips(self)
        min_times = np.full((len(totals), size), _EMPTY)
        elapsed = np.zeros(len(totals), np.int64)

        # Generate darts until every coordinate is hit: first the expected number needed, then in small increments.
        pending_sets = np.arange(len(totals))
        n_darts = size * math.log(2 * size)
        while len(pending_sets):
            durations = np.ceil(n_darts / totals).astype(np.int64)
            for chunk in slice_by_size(
                (durations * strips.counts)[pending_sets], _REGION_BATCH_SIZE
            ):
                for set_ids, darts, hit_times in strips.throw(
                    pending_sets[chunk], elapsed, durations
                ):
                    coordinates = ((darts * GOLDEN_RATIO_64 >> 32) * size >> 32).view(
                        np.int64
                    )
                    np.minimum.at(
                        min_times.reshape(-1), set_ids * size + coordinates, hit_times
                    )
            elapsed += durations
            pending_sets = pending_sets[min_times[pending_sets].max(axis=1) == _EMPTY]
            n_darts = 2 * size
        return min_times

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """Return one row per set with a hash of each LSH band of `rows` coordinates."""
        signatures = (
            self.signatures(bands * rows)
            + np.arange(bands * rows, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return mix64(signatures).reshape(-1, bands, rows).sum(axis=2).view(np.int64)


class _Strips:
    """Set elements split into unit-weight strips along the time axis. Darts can miss only in an element's last strip."""

    def __init__(self, sets: WeightedSets):
        n_strips = np.ceil(sets.weights).astype(np.int64)
        levels = concat_ranges(0, n_strips)
        self.hashes = mix64(
            np.repeat(sets.elements, n_strips) + levels.astype(np.uint64)
        )
        self.covered = (
            (np.repeat(sets.weights, n_strips) - levels).clip(max=1) * 2**_WEIGHT_BITS
        ).astype(np.uint64)
        self.offsets = counts_to_offsets(n_strips)[sets.offsets]
        self.counts = np.diff(self.offsets)
        bin_widths = np.diff([0, *_POISSON_THRESHOLDS.round(), 2**16]).astype(np.int64)
        self.darts_by_hash = np.repeat(
            np.arange(len(bin_widths), dtype=np.uint8), bin_widths
        )

    def throw(
        self, set_ids: np.ndarray, elapsed: np.ndarray, durations: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each dart's set id, hash and time for the given sets' next time interval. Misses have time `_EMPTY`."""
        strips = concat_ranges(self.offsets[set_ids], self.counts[set_ids])
        owner_ids = np.repeat(set_ids, self.counts[set_ids])
        times = concat_ranges(elapsed[owner_ids], durations[owner_ids]).view(np.uint64)
        strips = np.repeat(strips, durations[owner_ids])
        owner_ids = np.repeat(owner_ids, durations[owner_ids])
        region_hashes = mix64(self.hashes[strips] + times * GOLDEN_RATIO_64)
        n_darts = self.darts_by_hash[(region_hashes >> 48).view(np.int64)]
        for dart_index in range(n_darts.max()):
            active = np.flatnonzero(n_darts > dart_index)
            darts = mix64(region_hashes[active] + np.uint64(dart_index + 1))
            hit_times = (times[active] << (64 - _WEIGHT_BITS)) | (darts >> _WEIGHT_BITS)
            hit_times[
                (darts & (2**_WEIGHT_BITS - 1)) >= self.covered[strips[active]]
            ] = _EMPTY
            yield owner_ids[active], darts, hit_times


class Similarities:
    """Exact weighted Jaccard similarity between sets: the sum of minimum weights over the sum of maximum weights."""

    def __init__(self, sets: WeightedSets):
        self._sets = sets
        self._totals = sets.totals()
        self._sizes = np.diff(sets.offsets)
        distinct, self._columns = np.unique(sets.elements, return_inverse=True)
        self._dense = np.zeros(len(distinct))

    def to(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the similarity of the query set to each candidate set."""
        offsets = self._sets.offsets
        weights = self._sets.weights
        sizes = self._sizes[candidates]
        query_slice = slice(offsets[query], offsets[query + 1])
        candidate_indices = concat_ranges(offsets[candidates], sizes)
        self._dense[self._columns[query_slice]] = weights[query_slice]
        intersection = sums(
            np.minimum(
                self._dense[self._columns[candidate_indices]],
                weights[candidate_indices],
            ),
            counts_to_offsets(sizes),
        )
        self._dense[self._columns[query_slice]] = 0
        return (
            intersection
            / (self._totals[query] + self._totals[candidates] - intersection)
        ).round(12)
