"""Approximate top-k search, for when exact search has too many pairs to score.

Queries with similar directions have similar top items, so the queries are clustered into cells by direction.
Each cell gets a shortlist of the items that score highest against its centroid, and exact search runs within cells.
The shortlist size is calibrated on a sample of queries, so the target recall holds for any data distribution.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.functions.vectors import to_matrix
from playrank.operators.search import (
    Ranking,
    top_k_matches,
    top_k_matches_in_cells,
    empty_exclusions,
)
from playrank.plans.joins import lookup_join
from playrank.plans.ordering import collect_sample
from playrank.plans.staging import Staged, materialize, stage, run_concurrently

# These bound the data collected to the driver for planning and sent to the tasks.
MAX_CELLS = 8192
_SAMPLES_PER_CELL = 24
_MIN_ITEM_SAMPLE = 2048
_CALIBRATION_QUERIES = 512

_KMEANS_ITERATIONS = 6
_ROWS_PER_CHUNK = 512


def approx_top_k_matches(
    queries: DataFrame,
    items: DataFrame,
    ranking: Ranking,
    recall: float,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Approximate `top_k_matches` for a constant `k`, finding roughly a `recall` fraction of the true matches.

    Scores are exact. A query whose shortlist yields fewer than `k` matches falls back to exact search.
    """
    spark = queries.sparkSession
    excluded = empty_exclusions(spark) if excluded is None else excluded
    staged_queries, staged_items = run_concurrently(
        spark, lambda: stage(queries), lambda: stage(items)
    )
    if not staged_queries.count or not staged_items.count:
        return top_k_matches(staged_queries.rows, staged_items.rows, ranking, excluded)
    centroids, thresholds = _plan_cells(
        staged_queries, staged_items, ranking, recall, excluded
    )

    @F.arrow_udf("long")
    def assign_query_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_centroids(to_matrix(vectors), centroids))

    @F.arrow_udf("array<long>")
    def assign_item_cells(vectors: pa.Array) -> pa.Array:
        mask = np.concatenate(
            [
                chunk @ centroids.T >= thresholds
                for chunk in _split_into_chunks(to_matrix(vectors))
            ]
        )
        return pa.ListArray.from_arrays(
            np.r_[0, mask.sum(axis=1).cumsum()].astype(np.int32), mask.nonzero()[1]
        )

    clustered_queries, shortlists = run_concurrently(
        spark,
        lambda: materialize(
            staged_queries.rows.withColumn("cell", assign_query_cell("vector"))
        ),
        lambda: materialize(
            staged_items.rows.withColumn("cell", F.explode(assign_item_cells("vector")))
        ),
    )
    excluded_in_cell = lookup_join(
        excluded.distinct(), clustered_queries.select("query_id", "cell"), "query_id"
    )
    matches = stage(
        top_k_matches_in_cells(
            clustered_queries, shortlists, excluded_in_cell, ranking
        ),
        n_full=F.count_if(F.col("rank") == ranking.k),
    )
    if matches.measures["n_full"] == staged_queries.count:
        return matches.rows

    incomplete = materialize(
        staged_queries.rows.join(
            matches.rows.filter(F.col("rank") == ranking.k), "query_id", "left_anti"
        )
    )
    fallback = top_k_matches(
        incomplete,
        staged_items.rows,
        ranking,
        excluded.join(incomplete, "query_id", "left_semi"),
    )
    return matches.rows.join(incomplete, "query_id", "left_anti").unionByName(fallback)


def _plan_cells(
    queries: Staged, items: Staged, ranking: Ranking, recall: float, excluded: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's centroid and the minimum score an item needs to be on its shortlist."""
    n_cells = min(MAX_CELLS, math.isqrt(queries.count))
    sample = collect_sample(
        queries.rows,
        "query_id",
        queries.count,
        _CALIBRATION_QUERIES + _SAMPLES_PER_CELL * n_cells,
    )
    sample = sample.take(np.random.default_rng(0).permutation(sample.num_rows))
    # Hold the calibration queries out of centroid fitting to avoid overestimating recall.
    holdout = sample.slice(0, _CALIBRATION_QUERIES)
    train = sample.slice(_CALIBRATION_QUERIES)
    centroids = _fit_centroids(
        to_matrix((train if train.num_rows >= n_cells else sample)["vector"]), n_cells
    )

    holdout_df = F.broadcast(queries.rows.sparkSession.createDataFrame(holdout))
    ground_truth = (
        top_k_matches(
            holdout_df,
            items.rows,
            ranking,
            excluded.join(holdout_df, "query_id", "left_semi"),
        )
        .join(holdout_df.withColumnRenamed("vector", "query"), "query_id")
        .join(items.rows, "item_id")
        # All items tie for a zero query vector, so those queries are no use for calibration.
        .filter(F.exists("query", lambda x: x != 0))
        .select("query", "vector")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return centroids, np.full(len(centroids), np.inf)
    true_cells = _nearest_centroids(to_matrix(ground_truth["query"]), centroids)
    true_items = to_matrix(ground_truth["vector"])

    # A true match's rank is the number of sampled items that score higher against the centroid of its query's cell.
    sample_size = max(_MIN_ITEM_SAMPLE, _SAMPLES_PER_CELL * n_cells)
    item_sample = to_matrix(
        collect_sample(items.rows, "item_id", items.count, sample_size)["vector"]
    )
    ranks = np.concatenate(
        [
            np.searchsorted(
                np.sort(-item_sample @ centroids[cell]),
                -true_items[true_cells == cell] @ centroids[cell],
            )
            for cell in np.unique(true_cells)
        ]
    )
    cutoff_rank = int(np.quantile(ranks, recall, method="higher")) + 1
    if cutoff_rank >= len(item_sample):
        return centroids, np.full(len(centroids), -np.inf)
    thresholds = np.array(
        [
            -np.partition(-item_sample @ centroid, cutoff_rank)[cutoff_rank]
            for centroid in centroids
        ]
    )
    # Tasks sum the same products in a different order; the margin stops rounding from dropping items at the threshold.
    return centroids, thresholds - 1e-9 * np.abs(thresholds)


def _fit_centroids(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit up to `n_clusters` centroids to a shuffled sample using spherical k-means."""
    points = _l2_normalize(vectors)
    centroids = np.unique(points[:n_clusters], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        centroids = _l2_normalize(sums)
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(chunk @ centroids.T).argmax(axis=1) for chunk in _split_into_chunks(vectors)]
    )


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _ROWS_PER_CHUNK + 1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
