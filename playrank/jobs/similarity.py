"""Nearest-neighbour search and clustering on a saved model's factor vectors."""

from pyspark.sql import DataFrame, SparkSession

from playrank.defaults import MIN_RATINGS, NUM_NEIGHBOURS
from playrank.operators.genres import cluster_genres
from playrank.operators.neighbours import approx_nearest_users, nearest_artists
from playrank.operators.ratings import (
    RATING_COLUMNS,
    artist_stats,
    filter_valid_ratings,
)
from playrank.plans.joins import salted_lookup_join
from playrank.sources.dataset import Dataset
from playrank.sources.models import SavedModel, load_recommender
from playrank.sources.store import Store


def similar_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = NUM_NEIGHBOURS,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Find each eligible artist's nearest neighbours by cosine similarity of their factor vectors.

    Returns `artist_id, rank, other_id, other_name, similarity`, with ties broken by ascending id.
    """
    return nearest_artists(
        load_recommender(Dataset(spark, data_dir), model_dir, min_ratings), count
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = NUM_NEIGHBOURS,
    recall: float = 0.92,
) -> DataFrame:
    """Find each user's approximate nearest neighbours at the target `recall`.

    Returns `user_id, rank, other_id, similarity`, with the exact cosine similarity of each pair.
    """
    saved_model = SavedModel(Dataset(spark, data_dir), model_dir)
    return approx_nearest_users(
        saved_model.vectors("user"), saved_model.rank, recall, count
    )


def learn_artist_genres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Cluster the artist factor vectors into genres that replace the placeholder genre.

    Writes `tagged_ratings`: the ratings with their artist's genre, which is null if the artist has no vector.

    Returns `artist_id, genre, distance, n_ratings`, with each artist's distance from its cluster centroid.
    """
    data = Dataset(spark, data_dir)
    saved_model = SavedModel(data, model_dir)
    ratings = filter_valid_ratings(data.ratings())
    genres = cluster_genres(saved_model.vectors("artist"), saved_model.rank, count)
    tagged_ratings = salted_lookup_join(
        ratings, genres.select("artist_id", "genre"), "artist_id", "left"
    )
    Store(spark, out_dir).publish(
        {"tagged_ratings": tagged_ratings.select(*RATING_COLUMNS, "genre")}
    )
    return genres.join(
        artist_stats(ratings).drop("avg_rating"), "artist_id", "left"
    ).fillna(0, "n_ratings")
