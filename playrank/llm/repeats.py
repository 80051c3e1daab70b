"""Prefilter a corpus to the text spans that may contain a repeat, with no false negatives.

Each window of `length` bytes or words selects a substring as its anchor, based only on its content (the mod-minimizer
of Groot Koerkamp and Pibiri, 2024). Equal windows have equal anchors, and adjacent windows usually share one. Anchors
are shuffled only as hashes. A window with a unique anchor cannot be repeated, so only the remaining windows are passed
to exact matching. Hash collisions only add false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    GOLDEN_RATIO_64,
    is_new,
    merge_spans,
    mix64,
    counts_to_offsets,
    find_row_indices,
    concat_ranges,
    rolling_hashes,
    sliding_min,
)
from playrank.llm.exchange import (
    FRAME_SCHEMA,
    PACKED_SCHEMA,
    Exchange,
    compute_bucket_count,
    compress_texts,
    rebatch_records,
    decompress_blocks,
)
from playrank.llm.texts import Words, binary_array, blocks, hash_slices, utf8_bytes

# Bytes of source text per bucket, and the number of anchors that a task combines map-side before the shuffle.
BUCKET_BYTES = 2**22
COMBINED_ANCHORS = 2**19

_ANCHOR_DTYPE = np.dtype(
    [("hash", "u8"), ("doc_id", "i8"), ("start", "i4"), ("count", "i4")]
)
_SHUFFLE_ANCHOR_DTYPE = np.dtype(
    [
        ("hash", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("count", "i4"),
        ("repeated", "?"),
    ]
)


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows with the same anchor. All positions are relative to the start of the first text."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of `length` units within a text. Units are UTF-8 bytes, or verbatim words if `of_words` is set."""

    length: int
    of_words: bool = False

    def __post_init__(self):
        if self.length < 2:
            raise ValueError("a window needs a length of at least 2")

    @property
    def seed_length(self) -> int:
        """The length of the short substrings whose minimum hash determines the anchor."""
        return max(1, self.length // 6)

    @property
    def reach(self) -> int:
        """The number of possible anchor start positions in a window, and so the maximum number of windows per run."""
        return (self.length + 1 - self.seed_length) // 2

    @property
    def anchor_length(self) -> int:
        return self.seed_length + self.reach

    def runs(self, units: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Assign every window to exactly one anchor run. The texts are given as bytes or word hashes."""
        sort_keys = (
            rolling_hashes(units.astype(np.uint64), self.seed_length) * GOLDEN_RATIO_64
        )
        sort_keys &= np.uint64(2**64 - 2**32)
        sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
        anchors = sliding_min(sort_keys, 2 * self.reach).astype(np.int32)
        anchors -= (
            anchors >= np.arange(self.reach, self.reach + len(anchors), dtype=np.int32)
        ) * np.int32(self.reach)

        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_boundary = np.zeros(len(units) + 1, bool)
        is_boundary[: len(anchors)] = is_new(anchors)
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = find_row_indices(offsets, boundaries[:-1])
        in_bounds = boundaries[:-1] < window_ends[rows]
        starts = boundaries[:-1][in_bounds]
        anchors = anchors[starts].astype(np.int64)
        anchor_bytes = np.full(len(starts), self.anchor_length * units.itemsize)
        hashes = hash_slices(
            units.view(np.uint8), anchors * units.itemsize, anchor_bytes
        )
        return AnchorRuns(
            rows[in_bounds], starts, np.diff(boundaries)[in_bounds], anchors, hashes
        )

    def with_candidates(self, texts: DataFrame, n_buckets: int) -> DataFrame:
        """Attach `candidates`, the runs with a non-unique anchor, to each text using `join_entry_lists`."""
        exchange = Exchange(_SHUFFLE_ANCHOR_DTYPE, n_buckets)

        def pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in rebatch_records(
                map(self._anchors, blocks(batches, 2**17)), COMBINED_ANCHORS
            ):
                yield exchange.packs(*_combine_anchors(records))

        packed = texts.filter(F.col("doc_id").isNotNull()).mapInArrow(
            pack_anchors, PACKED_SCHEMA
        )
        shared_runs = exchange.per_bucket(
            packed, _find_shared_runs, "doc_id long, start int, count int"
        )
        return join_entry_lists(texts, shared_runs, "candidates")

    def stretches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split `with_candidates` output into `doc_id, variant, start, text` rows, one per run of candidate windows.

        `text` is binary, with single spaces between words, and `start` is the offset in units within the document.
        """
        for block in decompress_blocks(
            (batch.filter(batch["candidates"].is_valid()) for batch in batches), 2**20
        ):
            rows, runs = flatten_entry_lists(block["candidates"])
            words = Words.verbatim(block["text"]) if self.of_words else None
            data, offsets = (
                (None, words.offsets) if words else utf8_bytes(block["text"])
            )
            rows, starts, ends = merge_spans(
                rows, runs["start"], runs["start"] + runs["count"]
            )
            # Rows with the same id also receive each other's candidates, which may extend past the end of the text.
            sizes = np.minimum(ends + self.length - 1, np.diff(offsets)[rows]) - starts
            rows, starts, sizes = (
                column[sizes >= self.length] for column in (rows, starts, sizes)
            )
            indices = concat_ranges(offsets[rows] + starts, sizes)
            text = (
                words.joined(indices, counts_to_offsets(sizes))
                if words
                else binary_array(counts_to_offsets(sizes), data[indices])
            )
            spans = (
                block.select(["doc_id", "variant"])
                .take(rows)
                .append_column("start", pa.array(starts, pa.int32()))
            )
            yield spans.append_column("text", text.view(pa.binary()))

    def _anchors(self, block: pa.RecordBatch) -> np.ndarray:
        words = Words.verbatim(block["text"]) if self.of_words else None
        units, offsets = (
            (words.hashes(), words.offsets) if words else utf8_bytes(block["text"])
        )
        runs = self.runs(units, offsets)
        columns = (
            runs.hashes,
            block["doc_id"].to_numpy()[runs.rows],
            runs.starts - offsets[runs.rows],
            runs.counts,
        )
        return np.rec.fromarrays(columns, _ANCHOR_DTYPE).view(np.ndarray)


def compute_text_bucket_count(texts: DataFrame) -> int:
    """Compute the number of buckets from the total text size in bytes."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    return compute_bucket_count(texts.sparkSession, total_bytes or 0, BUCKET_BYTES)


def join_entry_lists(
    texts: DataFrame, entries: DataFrame, output_col: str
) -> DataFrame:
    """Return `doc_id, frame, variant` for each text, plus a list of its document's `entries` (null if there are none).

    Use `decompress_blocks` to read the frames. `variant` numbers the distinct texts that share an id, so it is usually
    0. A list is never longer than its text. All such joins in a query reuse a single shuffle of the texts.
    """
    entry = F.struct(*(column for column in entries.columns if column != "doc_id"))
    entry_lists = (
        entries.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(entry).alias(output_col))
    )
    variant = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("frame")) - 1
    return (
        texts.mapInArrow(compress_texts, FRAME_SCHEMA)
        .withColumn("variant", variant)
        .join(entry_lists, "doc_id", "left")
    )


def flatten_entry_lists(
    entry_lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the lists from `join_entry_lists`, returning each entry's row index and one array per field."""
    entries = entry_lists.flatten()
    rows = np.repeat(
        np.arange(len(entry_lists)),
        pc.list_value_length(entry_lists).fill_null(0).to_numpy(),
    )
    return rows, {
        field.name: values.to_numpy()
        for field, values in zip(entries.type, entries.flatten())
    }


def _combine_anchors(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Route only one occurrence of each anchor to its hash bucket, to avoid skew from frequent anchors.

    The other occurrences are already known to be repeats, so they just pass through a bucket chosen by document id.
    """
    order = np.argsort(records["hash"])
    is_duplicate = ~is_new(records["hash"][order])
    duplicate_indices = order[is_duplicate]
    combined = np.zeros(len(records), _SHUFFLE_ANCHOR_DTYPE)
    for name in _ANCHOR_DTYPE.names:
        combined[name] = records[name]
    combined["repeated"][duplicate_indices] = combined["repeated"][
        order[:-1][is_duplicate[1:]]
    ] = True
    combined["hash"][duplicate_indices] = 0
    partition_keys = records["hash"] >> 32
    partition_keys[duplicate_indices] = mix64(
        records["doc_id"][duplicate_indices].view(np.uint64)
    )
    return combined, partition_keys


def _find_shared_runs(records: np.ndarray) -> dict[str, np.ndarray]:
    sorted_keys = np.sort(
        records["hash"].astype(np.uint64) << 32
        | np.arange(len(records), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    is_duplicate = ~is_new(sorted_keys >> 32)
    is_shared = records["repeated"].copy()
    is_shared[order[is_duplicate]] = is_shared[order[:-1][is_duplicate[1:]]] = True
    return merge_adjacent_runs(records[is_shared], "doc_id")


def merge_adjacent_runs(
    runs: np.ndarray | dict[str, np.ndarray], *keys: str
) -> dict[str, np.ndarray]:
    """Merge consecutive runs that are contiguous and have equal `keys`. Return their `keys`, `start` and `count`."""
    is_group_start = np.logical_or.reduce([is_new(runs[key]) for key in keys])
    is_group_start[1:] |= runs["start"][1:] != (runs["start"] + runs["count"])[:-1]
    group_starts = np.flatnonzero(is_group_start)
    counts = np.add.reduceat(runs["count"], group_starts, dtype=np.int32)
    return {name: runs[name][group_starts] for name in (*keys, "start")} | {
        "count": counts
    }
