"""Popularity and co-rating statistics computed directly from the ratings, without a model."""

from pyspark.sql import DataFrame, SparkSession

from playrank.defaults import MIN_RATINGS, NUM_NEIGHBOURS
from playrank.operators.co_rating import top_co_rated
from playrank.operators.graphs import compute_k_core
from playrank.operators.ratings import (
    artist_stats,
    candidate_counts,
    has_min_ratings,
    rank_popularity,
    filter_valid_ratings,
)
from playrank.sources.dataset import Dataset
from playrank.sources.store import Store


def artist_rating_stats(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Compute each artist's rating count and mean, and flag artists with enough ratings to be recommended.

    Returns `artist_id, n_ratings, avg_rating, supported`. Repeated ratings by the same user are not deduplicated.
    """
    stats = artist_stats(filter_valid_ratings(Dataset(spark, data_dir).ratings()))
    return stats.withColumn("supported", has_min_ratings(min_ratings))


def rank_artist_popularity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all artists by rating count, including artists with no ratings.

    Writes the ids and counts to `popularity.csv`, whose part files are in rank order when sorted by name.

    Returns `artist_id, n_ratings, rank`, with ties broken by id.
    """
    data = Dataset(spark, data_dir)
    ranked = rank_popularity(data.ratings(), data.artists())
    Store(spark, out_dir).publish(
        {"popularity.csv": ranked.orderBy("rank").drop("rank")}
    )
    return ranked


def user_candidate_counts(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Count each user's candidate artists: rated by others, unseen, and unseen with at least `min_ratings` ratings.

    Returns `user_id, n_rated, n_peer, n_unseen, n_unseen_supported`, all distinct artist counts. An artist is unseen
    if the user has not rated it.
    """
    return candidate_counts(
        filter_valid_ratings(Dataset(spark, data_dir).ratings()), min_ratings
    )


def co_rated_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = NUM_NEIGHBOURS,
    min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Find each artist's top neighbours by shared listeners, among artists with at least `min_ratings` ratings.

    Returns `artist_id, rank, other_id, n_shared, jaccard`; `jaccard` is the intersection over union of the two
    artists' listener sets. All listeners are counted.
    """
    return top_co_rated(
        filter_valid_ratings(Dataset(spark, data_dir).ratings()), count, min_ratings
    )


def supported_ratings_core(
    spark: SparkSession,
    data_dir: str,
    *,
    min_per_artist: int = MIN_RATINGS,
    min_per_user: int = 10
) -> DataFrame:
    """Compute the k-core: the largest subset of ratings in which every artist and user meets its minimum row count.

    Returns `side, id, n_before, n_core` for each remaining user and artist, with row counts before and after pruning.
    """
    return compute_k_core(
        filter_valid_ratings(Dataset(spark, data_dir).ratings()),
        min_per_artist,
        min_per_user,
    )
