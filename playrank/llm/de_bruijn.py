"""Deduplicate word sequences using a compacted de Bruijn graph.

Each window of `k` words is an edge from the node of its first `k - 1` words to the node of its last `k - 1`, so a text
is a walk through the graph and a duplicate window is an edge traversed more than once. The graph is compacted at its
junctions, as in Minkin, Pham and Medvedev, "TwoPaCo" (2017), which takes a few joins regardless of path length:

1. `repeats` finds the candidate text spans that may contain repeated edges.
2. A node is a junction if walks enter or leave it by different edges, or if only some of them end there. Most nodes
   are ruled out in runs: if all walks have the same words around an anchor, no node around it is a junction.
3. Joining the junctions to the walks splits the walks into nonbranching paths. A walk that enters such a path follows
   it to its end, so all of the path's edges are repeated in the same places.
4. The words of each path occurrence are read from its source offsets. Joining on a digest of those words matches it to
   the path's first occurrence, so node hash collisions cannot cause a word to be removed.

Nodes and paths are counted by partial aggregation, so no task collects all the occurrences of either.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.llm.arrays import (
    is_new,
    merge_spans,
    counts_to_offsets,
    find_row_indices,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    sums,
)
from playrank.llm.exchange import decompress_blocks
from playrank.llm.repeats import (
    SlidingWindows,
    compute_text_bucket_count,
    merge_adjacent_runs,
    flatten_entry_lists,
    join_entry_lists,
)
from playrank.llm.texts import (
    Words,
    blocks,
    hash_slices,
    select_id_and_text,
    list_array,
    struct_array,
)
from playrank.plans.joins import lookup_join

K = 20

_WALK_KEYS = ["doc_id", "variant", "start"]
_WALK_FIELDS = "doc_id long, variant int, start int"
_STEP_FIELDS = f"{_WALK_FIELDS}, step int, count int"


def remove_repeated_words(docs: DataFrame, k: int = K) -> DataFrame:
    """Remove every word in a `k`-word window that also occurs earlier in the document or in one with a lower id.

    Words are split on ASCII whitespace and not normalised. Returns `doc_id, n_words, n_removed, spans, kept` for each
    row, where `spans` holds the maximal removed runs as `start, end` word offsets and `kept` the remaining words joined
    by single spaces. Windows are evaluated on the original input and never cross documents. Null text has no words,
    and texts are never truncated.

    Among rows with the same id, only a lower start offset counts as earlier, so duplicate rows get identical results.
    Rows with a null id are unordered: they neither lose words nor cause removals elsewhere. Other columns are dropped,
    and empty input yields an empty result.
    """
    texts = select_id_and_text(docs)
    spans = _find_repeated_paths(texts, k).select(*_WALK_KEYS, "end")
    return join_entry_lists(texts, spans, "spans").mapInArrow(
        lambda batches: map(_remove_spans, decompress_blocks(batches)),
        "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept string",
    )


def find_repeated_spans(docs: DataFrame, k: int = K) -> DataFrame:
    """Match each repeat of a nonbranching path to its first occurrence.

    Returns `doc_id, start, end, source_doc_id, source_start`. Offsets are in words, and `end` is exclusive. When a text
    traverses a cycle repeatedly, all iterations after the first are merged into one row. Edge cases are handled as in
    `remove_repeated_words`.
    """
    return _find_repeated_paths(select_id_and_text(docs), k).drop("variant")


def _find_repeated_paths(texts: DataFrame, k: int) -> DataFrame:
    windows = SlidingWindows(k, of_words=True)
    candidates = windows.with_candidates(texts, compute_text_bucket_count(texts))
    # All downstream consumers of the walks reuse this shuffle.
    walks = candidates.mapInArrow(
        windows.stretches, f"{_WALK_FIELDS}, text binary"
    ).repartition(*_WALK_KEYS)

    runs = walks.mapInArrow(
        partial(_iter_node_runs, k=k), f"{_STEP_FIELDS}, anchor long, words long"
    )
    visits = _with_branch_points(walks, runs, "anchor", F.col("words")).mapInArrow(
        partial(_iter_node_visits, k=k),
        f"{_STEP_FIELDS}, node long, edge_in long, edge_out long",
    )
    paths = _with_branch_points(
        walks, visits, "node", F.xxhash64("edge_in", "edge_out")
    ).mapInArrow(
        partial(_iter_nonbranching_paths, k=k),
        f"{_WALK_FIELDS}, end int, spelling binary",
    )

    position = F.struct("doc_id", "start")
    sources = paths.groupBy("spelling").agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    duplicates = lookup_join(paths, sources.filter(F.col("n") > 1), "spelling").filter(
        position > F.col("first")
    )
    return duplicates.select(
        *_WALK_KEYS,
        "end",
        *(F.col("first")[name].alias(f"source_{name}") for name in ("doc_id", "start")),
    )


def _with_branch_points(
    walks: DataFrame, visits: DataFrame, key: str, context: Column
) -> DataFrame:
    """Add a `forks` column listing each walk's `visits` to the `key` values that have more than one `context`."""
    branch_points = (
        visits.groupBy(key)
        .agg((F.min(context) != F.max(context)).alias("forks"))
        .filter("forks")
        .select(key)
    )
    branch_visits = (
        lookup_join(visits, branch_points, key, "left_semi")
        .select(*_WALK_KEYS, "step", "count")
        .repartition(*_WALK_KEYS)
    )
    branches_by_walk = branch_visits.groupBy(*_WALK_KEYS).agg(
        F.collect_list(F.struct("step", "count")).alias("forks")
    )
    return walks.join(branches_by_walk, _WALK_KEYS, "left")


def _iter_node_runs(
    walks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run of nodes sharing an anchor, with a hash of its words, including its incoming and outgoing edges."""
    for block in blocks(walks):
        words = Words.verbatim(block["text"])
        hashes = words.hashes()
        runs = SlidingWindows(k - 1).runs(hashes, words.offsets)
        # Insert a zero sentinel between walks so that a walk boundary is hashed as an extra word.
        padded = np.insert(hashes, words.offsets, 0).view(np.uint8)
        context_hashes = hash_slices(
            padded, 8 * (runs.starts + runs.rows), 8 * (runs.counts + k)
        )
        steps = runs.starts - words.offsets[runs.rows]
        yield _build_step_batch(
            block,
            runs.rows,
            steps,
            runs.counts,
            anchor=runs.hashes,
            words=context_hashes,
        )


def _iter_node_visits(
    walks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each step of the runs in `forks` with its node and adjacent edges. Edges past either end of a walk are 0."""
    for block in blocks(walks):
        words, (rows, runs) = Words.verbatim(block["text"]), flatten_entry_lists(
            block["forks"]
        )
        rows = np.repeat(rows, runs["count"])
        steps = concat_ranges(runs["step"], runs["count"])
        hashes = words.hashes()
        positions = words.offsets[rows] + steps
        nodes = rolling_hashes(hashes, k - 1)[positions]
        edges = np.pad(rolling_hashes(hashes, k), 1)
        edge_in = edges[positions] * (steps > 0)
        edge_out = edges[positions + 1] * (steps + k <= words.counts()[rows])
        yield _build_step_batch(
            block,
            rows,
            steps,
            np.ones_like(steps),
            node=nodes,
            edge_in=edge_in,
            edge_out=edge_out,
        )


def _build_step_batch(
    walks: pa.RecordBatch,
    rows: np.ndarray,
    steps: np.ndarray,
    counts: np.ndarray,
    **hashes: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch of `_STEP_FIELDS` and `hashes`, merging consecutive steps with equal hashes, as on a cycle."""
    merged = merge_adjacent_runs(
        {"row": rows, "start": steps, "count": counts, **hashes}, "row", *hashes
    )
    columns = {name: walks[name].take(merged["row"]) for name in _WALK_KEYS}
    columns |= {"step": merged["start"].astype(np.int32), "count": merged["count"]}
    return pa.record_batch(
        columns | {name: merged[name].view(np.int64) for name in hashes}
    )


def _iter_nonbranching_paths(
    walks: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Split each walk at its junctions and yield each path's word offsets and a digest of its text."""
    for block in blocks(walks):
        words, (rows, junctions) = Words.verbatim(block["text"]), flatten_entry_lists(
            block["forks"]
        )
        last_nodes = words.offsets[1:] - k + 1
        is_boundary = np.zeros(words.offsets[-1], bool)
        is_boundary[words.offsets[:-1]] = is_boundary[last_nodes] = True
        is_boundary[
            concat_ranges(words.offsets[rows] + junctions["step"], junctions["count"])
        ] = True
        nodes = np.flatnonzero(is_boundary)
        rows = find_row_indices(words.offsets, nodes[:-1])
        in_walk = nodes[:-1] < last_nodes[rows]
        rows = rows[in_walk]
        starts = nodes[:-1][in_walk]
        ends = nodes[1:][in_walk] + k - 1

        text, byte_ranges = words.data.data, zip(
            words.starts[starts].tolist(), words.ends[ends - 1].tolist()
        )
        digests = (
            hashlib.blake2b(text[start:end], digest_size=16).digest()
            for start, end in byte_ranges
        )
        path_digests = np.frombuffer(b"".join(digests), "V16")
        is_run_start = is_new(rows) | is_new(path_digests.view("S16"))
        group_offsets = run_offsets(is_run_start | np.roll(is_run_start, 1))
        rows = rows[group_offsets[:-1]]
        starts = starts[group_offsets[:-1]]
        ends = ends[group_offsets[1:] - 1]
        base_offsets = block["start"].to_numpy()[rows] - words.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "variant": block["variant"].take(rows),
                "start": (base_offsets + starts).astype(np.int32),
                "end": (base_offsets + ends).astype(np.int32),
                "spelling": pa.array(
                    path_digests[group_offsets[:-1]].tolist(), pa.binary()
                ),
            }
        )


def _remove_spans(block: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.verbatim(block["text"])
    rows, spans = flatten_entry_lists(block["spans"])
    same_variant = spans["variant"] == block["variant"].to_numpy()[rows]
    rows, starts, ends = merge_spans(
        rows[same_variant], spans["start"][same_variant], spans["end"][same_variant]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    n_removed = sums(ends - starts, span_offsets)
    keep_mask = np.ones(words.offsets[-1], bool)
    keep_mask[concat_ranges(words.offsets[rows] + starts, ends - starts)] = False
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts(),
            "n_removed": n_removed,
            "spans": list_array(span_offsets, struct_array(start=starts, end=ends)),
            "kept": words.joined(
                keep_mask, counts_to_offsets(words.counts() - n_removed)
            ),
        }
    )
