"""Per-task kernel for top-k search: scores a batch of queries against one shard of items."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playrank.functions.vectors import rowwise_dot, to_matrix

MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "k": pa.int32(),
        "rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Scores are held in memory for only one tile of queries and items at a time.
_TILE_QUERIES = 256
_TILE_ITEMS = 1024

# Approximate maximum results per tile. A larger k means fewer queries per tile, down to a minimum of one.
_TILE_MAX_RESULTS = 2**16

# Bound on the rounding difference between a matrix product and a left-to-right sum, relative to the vector norms.
_DOT_PRODUCT_TOLERANCE = 1e-13

Shard = dict[str, np.ndarray]
# Parallel arrays of query indices into a batch and item indices into the shard.
Pairs = tuple[np.ndarray, np.ndarray]


class _TopMatches(NamedTuple):
    row: np.ndarray
    place: np.ndarray
    score: np.ndarray
    rank: np.ndarray


def prepare_shard(items: pa.Table) -> Shard:
    """Sort items for scanning by descending norm, with duplicate vectors adjacent and ordered by id."""
    ids = items["item_id"].to_numpy()
    vectors = to_matrix(items["vector"])
    norms = np.sqrt(rowwise_dot(vectors, vectors))
    order = np.lexsort((ids, *vectors.T, -norms))
    ids, vectors, indices = ids[order], vectors[order], np.arange(len(ids))
    is_new_vector = np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)]
    return {
        "ids": ids,
        "vectors": vectors,
        "lengths": norms[order],
        "earlier_twins": indices - np.maximum.accumulate(indices * is_new_vector),
        "by_id": np.argsort(ids),
    }


def search_shard(
    batches: Iterable[pa.RecordBatch],
    shard: Shard,
    decimals: int | None,
    skip_self: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's top `k` items for each query, skipping the ids in its `excluded` list."""
    for batch in batches:
        for k in np.unique(batch["k"]):
            k_group = batch.filter(pc.equal(batch["k"], k))
            queries_per_tile = int(
                np.clip(
                    _TILE_MAX_RESULTS // min(k, len(shard["ids"])), 1, _TILE_QUERIES
                )
            )
            for start in range(0, k_group.num_rows, queries_per_tile):
                queries = k_group.slice(start, queries_per_tile)
                excluded = _excluded_pair_indices(queries, shard, skip_self)
                matches = _scan_shard(
                    to_matrix(queries["vector"]), excluded, shard, int(k), decimals
                )
                query_ids = queries["query_id"].take(matches.row)
                item_ids = shard["ids"][matches.place]
                columns = [
                    query_ids,
                    np.full(len(item_ids), k),
                    matches.rank,
                    item_ids,
                    matches.score,
                ]
                yield pa.record_batch(columns, schema=MATCH_SCHEMA)


def _excluded_pair_indices(
    queries: pa.RecordBatch, shard: Shard, skip_self: bool
) -> Pairs:
    """Return the query and item indices of the excluded pairs in this shard."""
    exclusions = queries["excluded"]
    query_idx = np.repeat(
        np.arange(len(exclusions)), exclusions.value_lengths().fill_null(0).to_numpy()
    )
    ids = exclusions.flatten().to_numpy()
    if skip_self:
        query_idx = np.r_[query_idx, np.arange(len(exclusions))]
        ids = np.r_[ids, queries["query_id"].to_numpy()]
    item_idx = shard["by_id"].take(
        np.searchsorted(shard["ids"], ids, sorter=shard["by_id"]), mode="clip"
    )
    in_shard = shard["ids"][item_idx] == ids
    return query_idx[in_shard], item_idx[in_shard]


def _scan_shard(
    queries: np.ndarray, excluded: Pairs, shard: Shard, k: int, decimals: int | None
) -> _TopMatches:
    """Find each query's top-k items using norm-based pruning.

    `threshold` is a lower bound on the k-th best score. Since no score exceeds the product of the two norms, a query
    terminates early once the item norms are too small to reach its threshold (Teflioudi et al., "LEMP", 2015).
    """
    excluded_queries, excluded_items = excluded
    norms = np.sqrt(rowwise_dot(queries, queries))
    margin = norms * shard["lengths"][0] * _DOT_PRODUCT_TOLERANCE + (
        0 if decimals is None else 2 * 10.0**-decimals
    )
    search_depth = k + np.bincount(excluded_queries, minlength=len(queries))

    # All items tie for a zero query vector, so its candidates are simply the lowest ids.
    candidates = [
        _pair_with_lowest_ids(np.flatnonzero(norms == 0), search_depth, excluded, shard)
    ]
    threshold = np.where(norms == 0, np.inf, -np.inf)

    for start in range(0, len(shard["ids"]), _TILE_ITEMS):
        tile = slice(start, start + _TILE_ITEMS)
        can_improve = norms * shard["lengths"][start] + margin >= threshold
        if not can_improve.any():
            break
        # Only the first `search_depth` duplicates of a vector can reach the top k.
        is_active = can_improve & (shard["earlier_twins"][tile].min() < search_depth)
        active_idx = np.flatnonzero(is_active)
        approx_scores = queries[active_idx] @ shard["vectors"][tile].T
        in_tile = (
            is_active[excluded_queries]
            & (excluded_items >= tile.start)
            & (excluded_items < tile.stop)
        )
        approx_scores[
            np.searchsorted(active_idx, excluded_queries[in_tile]),
            excluded_items[in_tile] - start,
        ] = -np.inf

        if (
            approx_scores.shape[1] >= k
            and (needs_threshold := np.isneginf(threshold[active_idx])).any()
        ):
            threshold[active_idx[needs_threshold]] = np.partition(
                approx_scores[needs_threshold], -k, axis=1
            )[:, -k]
        cutoff = np.maximum(threshold - margin, np.finfo(float).min)[active_idx, None]
        tile_rows, tile_cols = np.divmod(
            np.flatnonzero(approx_scores >= cutoff), approx_scores.shape[1]
        )
        candidates.append((active_idx[tile_rows], start + tile_cols))

        if sum(len(query_idx) for query_idx, _ in candidates) > 3 * k * len(queries):
            matches = _rescore_candidates(queries, candidates, shard, k, decimals)
            candidates, is_kth = [(matches.row, matches.place)], matches.rank == k
            threshold[matches.row[is_kth]] = np.maximum(
                threshold[matches.row[is_kth]], matches.score[is_kth]
            )
    return _rescore_candidates(queries, candidates, shard, k, decimals)


def _rescore_candidates(
    queries: np.ndarray,
    candidates: list[Pairs],
    shard: Shard,
    k: int,
    decimals: int | None,
) -> _TopMatches:
    """Rescore the candidates and return the top k for each query.

    The matrix product only selects candidates. Rescoring uses a fixed summation order so that ties are deterministic.
    """
    query_idx, item_idx = map(np.concatenate, zip(*candidates))
    score = rowwise_dot(queries[query_idx], shard["vectors"][item_idx])
    rounded = score if decimals is None else score.round(decimals)
    order = np.lexsort((shard["ids"][item_idx], -rounded, query_idx.astype(np.int16)))
    counts = np.bincount(query_idx)
    rank = _concat_ranges(counts) + 1
    top_idx = order[rank <= k]
    return _TopMatches(
        query_idx[top_idx], item_idx[top_idx], score[top_idx], rank[rank <= k]
    )


def _pair_with_lowest_ids(
    query_rows: np.ndarray, search_depth: np.ndarray, excluded: Pairs, shard: Shard
) -> Pairs:
    """Pair each of `query_rows` with its `search_depth` lowest-id items, then drop the excluded pairs."""
    n_items = len(shard["ids"])
    counts = np.minimum(search_depth[query_rows], n_items)
    query_idx = np.repeat(query_rows, counts)
    item_idx = shard["by_id"][_concat_ranges(counts)]
    is_relevant = np.isin(excluded[0], query_rows)
    is_allowed = ~np.isin(
        query_idx * n_items + item_idx,
        excluded[0][is_relevant] * n_items + excluded[1][is_relevant],
    )
    return query_idx[is_allowed], item_idx[is_allowed]


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each count, e.g. `[2, 3]` gives `[0, 1, 0, 1, 2]`."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
