"""Remove substrings that also occur in an earlier document, using a distributed suffix array.

1. `repeats` finds the candidate suffixes that may share their first `length` bytes with another suffix.
2. Candidates are shuffled by anchor, so that equal prefixes land in the same bucket. Adjacent suffixes with the same
   anchor are shuffled as a single text segment (`pieces` is an array of these segments).
3. Each bucket is sorted by `suffix_sort`. In each run of suffixes with the same `length`-byte prefix, all except those
   with the lowest document id are marked as duplicates.
4. The marks are joined back to the documents.

Each task deduplicates its segments before the shuffle, and suffixes with a hot anchor are partitioned individually by
their own hash. This prevents bucket skew from both heavily duplicated text and phrases that occur in many contexts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    is_new,
    merge_spans,
    mix64,
    counts_to_offsets,
    slice_by_size,
    concat_ranges,
    run_offsets,
    sums,
)
from playrank.llm.exchange import (
    PACKED_SCHEMA,
    Exchange,
    rebatch_records,
    decompress_blocks,
)
from playrank.llm.repeats import (
    SlidingWindows,
    compute_text_bucket_count,
    merge_adjacent_runs,
    flatten_entry_lists,
    join_entry_lists,
)
from playrank.llm.suffix_sort import sort_suffixes
from playrank.llm.texts import (
    binary_array,
    blocks,
    hash_slices,
    select_id_and_text,
    list_array,
    struct_array,
    utf8_bytes,
)

MIN_MATCH_LENGTH = 50

# An anchor is hot if it occurs in about this many documents. It is detected in a sample sized to contain it about
# `_HOT_SAMPLE_HITS` times. This only affects which bucket sorts a suffix, never whether it is sorted.
HOT_ANCHOR_THRESHOLD = 10_000
_HOT_SAMPLE_HITS = 20
_MAX_HOT_ANCHORS = 2**22

COMBINE_BATCH_SEGMENTS = 2**17
_SORT_BATCH_SEGMENTS = 2**11

# Windows to remove from a document. With a nonzero `shift`, they are removed only if those `shift` bytes away are.
_MARK_SCHEMA = "doc_id long, variant int, shift int, start int, count int"
_MARK_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i4"),
        ("shift", "i4"),
        ("start", "i4"),
        ("count", "i4"),
    ]
)


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_MATCH_LENGTH) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs in a document with a lower id.

    Returns `doc_id, n_bytes, n_removed, spans, kept` for each row. `spans` holds the maximal removed ranges as
    `start, end`, and `kept` holds the remaining bytes, which may include partial characters.

    Matches are computed on the original input and never span documents. Repeats within a single document are kept.
    Null text is treated as empty, and long texts are never truncated. Rows with the same id are not deduplicated
    against each other, so duplicate rows get identical results. Rows with a null id cannot be ordered and are excluded
    from matching. Other columns are dropped, and empty input returns no rows.
    """
    if length > 512:
        raise ValueError(
            "length must be at most 512, beyond which 64-bit polynomial hashes collide under every base"
        )
    texts = select_id_and_text(docs)
    windows = SlidingWindows(length)
    exchange = Exchange(_segment_dtype(windows), compute_text_bucket_count(texts))
    hot_anchors = docs.sparkSession.sparkContext.broadcast(
        _find_hot_anchors(texts, windows)
    )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_batches = (
            _pieces(block, windows) for block in blocks(windows.stretches(batches))
        )
        deduped = map(
            _deduplicate_segments,
            rebatch_records(segment_batches, COMBINE_BATCH_SEGMENTS),
        )
        split_batches = (
            part
            for records in deduped
            for part in _split_hot_segments(records, windows, hot_anchors.value)
        )
        for batch in rebatch_records(split_batches, COMBINE_BATCH_SEGMENTS):
            partition_keys = np.where(
                batch["settled"], mix64(batch["doc_id"].astype(np.uint64)), batch["key"]
            )
            # The key is recomputed after the shuffle, so zero it out to compress better.
            batch["key"] = 0
            yield exchange.packs(batch, partition_keys)

    packed = windows.with_candidates(texts, exchange.n_buckets).mapInArrow(
        pack_segments, PACKED_SCHEMA
    )
    marks = exchange.per_bucket(
        packed, partial(_mark_bucket_duplicates, windows=windows), _MARK_SCHEMA
    )
    return join_entry_lists(texts, marks, "marks").mapInArrow(
        lambda batches: (
            _remove_marked_spans(block, length)
            for block in decompress_blocks(batches, 2**20)
        ),
        "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _segment_dtype(windows: SlidingWindows) -> np.dtype:
    """Return the segment dtype: the mark fields plus the text of `count` consecutive suffixes.

    The text is aligned so that the anchor always starts in the same column. The last two bytes of `content` store the
    first suffix's column and `count`, so segments can be compared by `content` alone. A `settled` segment is already
    resolved: it skips sorting and carries only its mark.
    """
    width = windows.reach - 1 + windows.length
    return np.dtype(
        [
            *_MARK_DTYPE.descr,
            ("settled", "?"),
            ("key", "u8"),
            ("content", "u1", width + 2),
        ]
    )


def _find_hot_anchors(texts: DataFrame, windows: SlidingWindows) -> np.ndarray:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            runs = windows.runs(*utf8_bytes(block["text"]))
            anchors = pa.table({"row": runs.rows, "anchor": runs.hashes.view(np.int64)})
            distinct_per_text = anchors.group_by(
                ["row", "anchor"], use_threads=False
            ).aggregate([])
            yield from distinct_per_text.select(["anchor"]).to_batches()

    sample = texts.sample(
        min(_HOT_SAMPLE_HITS / HOT_ANCHOR_THRESHOLD, 1.0), seed=0
    ).mapInArrow(extract_anchors, "anchor long")
    hot_anchors = (
        sample.groupBy("anchor")
        .count()
        .filter(F.col("count") >= min(_HOT_SAMPLE_HITS, HOT_ANCHOR_THRESHOLD))
    )
    return np.sort(
        hot_anchors.orderBy(F.desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


def _pieces(candidates: pa.RecordBatch, windows: SlidingWindows) -> np.ndarray:
    data, offsets = utf8_bytes(candidates["text"])
    runs = windows.runs(data, offsets)
    segments = np.zeros(len(runs.rows), _segment_dtype(windows))
    for name in ("doc_id", "variant", "start"):
        segments[name] = candidates[name].to_numpy()[runs.rows]
    segments["start"] += runs.starts - offsets[runs.rows]
    segments["count"], segments["key"] = runs.counts, runs.hashes

    padding = windows.reach - 1
    columns = np.arange(padding + windows.length)
    first_col = runs.starts - runs.anchors + padding
    mask = (columns >= first_col[:, None]) & (
        columns < (first_col + runs.counts + windows.length - 1)[:, None]
    )
    segments["content"][:, :-2] = (
        sliding_window_view(np.pad(data, padding), len(columns))[runs.anchors] * mask
    )
    segments["content"][:, -2], segments["content"][:, -1] = first_col, runs.counts
    return segments


def _first_occurrence_indices(pieces: np.ndarray) -> np.ndarray:
    """For each segment, return the index of the first segment with the same content and the lowest document id."""
    content = np.ascontiguousarray(pieces["content"])
    strings = pa.Array.from_buffers(
        pa.binary(content.shape[1]), len(content), [None, pa.py_buffer(content)]
    )
    content_ids = strings.dictionary_encode().indices.to_numpy()
    order = np.lexsort((pieces["doc_id"], content_ids))
    return order[is_new(content_ids[order])][content_ids]


def _deduplicate_segments(pieces: np.ndarray) -> np.ndarray:
    """Keep one copy of each segment for sorting and resolve its duplicates.

    A duplicate in a later document is marked for removal. One in the same text is removed only if the first copy is.
    """
    first_idx = _first_occurrence_indices(pieces)
    same_id = pieces["doc_id"] == pieces["doc_id"][first_idx]
    same_text = same_id & (pieces["variant"] == pieces["variant"][first_idx])
    pieces["shift"] = same_text * (pieces["start"][first_idx] - pieces["start"])
    pieces["settled"] = is_resolved = ~same_id | (pieces["shift"] != 0)
    pieces["content"][is_resolved] = pieces["key"][is_resolved] = 0
    return pieces[is_resolved | ~same_text | (first_idx == np.arange(len(pieces)))]


def _split_hot_segments(
    pieces: np.ndarray, windows: SlidingWindows, hot_keys: np.ndarray
) -> Iterator[np.ndarray]:
    """Split each segment with a hot anchor into one segment per suffix, keyed by the hash of that suffix's prefix."""
    is_hot = ~pieces["settled"] & (
        np.searchsorted(hot_keys, pieces["key"])
        < np.searchsorted(hot_keys, pieces["key"], "right")
    )
    yield pieces[~is_hot]
    pieces = pieces[is_hot]
    for chunk in slice_by_size(pieces["count"], COMBINE_BATCH_SEGMENTS):
        exploded = np.repeat(pieces[chunk], pieces["count"][chunk])
        offsets = concat_ranges(0, pieces["count"][chunk])
        content = exploded["content"]
        prefixes = sliding_window_view(content, windows.length, axis=1)[
            np.arange(len(exploded)), content[:, -2] + offsets
        ]
        content[:], content[:, : windows.length], content[:, -1] = 0, prefixes, 1
        exploded["start"] += offsets
        exploded["count"] = 1
        exploded["key"] = _hash_rows(prefixes)
        yield _deduplicate_segments(exploded)


def _mark_bucket_duplicates(
    records: np.ndarray, windows: SlidingWindows
) -> dict[str, np.ndarray]:
    marks = [records[list(_MARK_DTYPE.names)][records["settled"]].astype(_MARK_DTYPE)]
    order = np.flatnonzero(~records["settled"])
    anchor_columns = slice(windows.reach - 1, windows.reach - 1 + windows.anchor_length)
    records["key"][order] = _hash_rows(records["content"][order, anchor_columns])
    order = order[np.argsort(records["key"][order])]
    key_offsets = run_offsets(is_new(records["key"][order]))
    for chunk in slice_by_size(np.diff(key_offsets), _SORT_BATCH_SEGMENTS):
        marks.append(
            _mark_duplicate_suffixes(
                records[order[key_offsets[chunk.start] : key_offsets[chunk.stop]]],
                windows.length,
            )
        )
    marks = np.concatenate(marks)
    return merge_adjacent_runs(
        marks[np.lexsort((marks["start"], marks["doc_id"]))],
        "doc_id",
        "variant",
        "shift",
    )


def _hash_rows(matrix: np.ndarray) -> np.ndarray:
    n_rows, width = matrix.shape
    return hash_slices(
        matrix.ravel(), np.arange(n_rows) * width, np.full(n_rows, width)
    )


def _mark_duplicate_suffixes(pieces: np.ndarray, length: int) -> np.ndarray:
    """Mark the suffixes whose first `length` bytes also occur in a document with a lower id."""
    # Identical segments have identical suffixes, so only the copy with the lowest document id enters the suffix array.
    distinct_idx, inverse_idx = np.unique(
        _first_occurrence_indices(pieces), return_inverse=True
    )
    distinct = pieces[distinct_idx]
    strings = np.ascontiguousarray(distinct["content"][:, :-2])
    rows = np.repeat(np.arange(len(distinct)), distinct["count"])
    columns = concat_ranges(distinct["content"][:, -2], distinct["count"])

    # Suffixes can only match if they have the same anchor at the same offset.
    group_ids = np.cumsum(is_new(distinct["key"]))[rows] * strings.shape[1] + columns
    group_order = np.argsort(group_ids, kind="stable")
    order, lcp = sort_suffixes(
        strings,
        (rows * strings.shape[1] + columns)[group_order],
        group_ids[group_order],
        length,
    )
    suffix_array = group_order[order]
    match_offsets = run_offsets(lcp < length)
    min_doc_ids = np.empty(len(rows), np.int64)
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(distinct["doc_id"][rows[suffix_array]], match_offsets[:-1]),
        np.diff(match_offsets),
    )

    counts = pieces["count"]
    segment_idx = np.repeat(np.arange(len(pieces)), counts)
    suffix_pos = concat_ranges(0, counts)
    is_duplicate = (
        min_doc_ids[
            counts_to_offsets(distinct["count"])[inverse_idx][segment_idx] + suffix_pos
        ]
        < pieces["doc_id"][segment_idx]
    )
    runs = run_offsets(is_new(is_duplicate) | (suffix_pos == 0))
    run_starts = runs[:-1][is_duplicate[runs[:-1]]]
    run_lengths = np.diff(runs)[is_duplicate[runs[:-1]]]
    marks = pieces[list(_MARK_DTYPE.names)].astype(_MARK_DTYPE)[segment_idx[run_starts]]
    marks["start"] += suffix_pos[run_starts]
    marks["count"] = run_lengths
    return marks


def _remove_marked_spans(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = utf8_bytes(block["text"])
    rows, marks = flatten_entry_lists(block["marks"])
    counts = marks["count"] * (marks["variant"] == block["variant"].to_numpy()[rows])
    positions = concat_ranges(offsets[rows] + marks["start"], counts)
    shifts = np.repeat(marks["shift"], counts)
    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[positions[shifts == 0]] = True
    # A duplicate segment can reference a suffix that itself references another, so propagation takes two passes.
    for _ in range(2):
        is_duplicate[positions[is_duplicate[positions + shifts]]] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    rows, starts, ends = merge_spans(
        rows, run_starts - offsets[rows], run_ends - offsets[rows] + length - 1
    )
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    n_bytes = np.diff(offsets)
    n_removed = sums(ends - starts, span_offsets)
    remaining_bytes = np.delete(
        data, concat_ranges(offsets[rows] + starts, ends - starts)
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": list_array(span_offsets, struct_array(start=starts, end=ends)),
            "kept": binary_array(
                counts_to_offsets(n_bytes - n_removed), remaining_bytes
            ),
        }
    )
