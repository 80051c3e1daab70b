"""Predictions and recommendations from the saved model in `model_dir`, or by default the factor tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from playrank.defaults import TOP_N, MIN_RATINGS, PAGE_SIZE
from playrank.operators.model import PREDICTION_COLUMNS
from playrank.operators.neighbours import approx_top_artists, top_users_per_artist
from playrank.operators.node_lists import REQUEST_KEYS, format_replies
from playrank.operators.pages import most_rated_unseen
from playrank.operators.ratings import get_eligible_artists, filter_valid_ratings
from playrank.operators.reactions import is_reaction
from playrank.operators.tracks import resolve_tracks
from playrank.plans.joins import lookup_join
from playrank.plans.staging import materialize, run_concurrently
from playrank.sources.dataset import Dataset
from playrank.sources.models import SavedModel, load_recommender
from playrank.sources.store import Store


def predict_from_saved_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score the user-artist pairs in `score_requests`, adding each artist's name and rating count.

    Returns `request_id, list_pos, user_id, artist_id, artist_name, score, n_ratings` for each requested id. Unknown
    users and artists are dropped.
    """
    data = Dataset(spark, data_dir)
    return load_recommender(data, model_dir).predict_requests(
        data.table("score_requests")
    )


def recommend_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    users: DataFrame | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Recommend the exact top-N unrated artists for every user in the saved model, or each `user_id` in `users`.

    Writes the recommendations to `lists`.

    Returns `user_id, rank, artist_id, artist_name, score, n_ratings`. Only catalog artists with at least
    `min_ratings` ratings are eligible. Ties are broken by ascending artist id.
    """
    recommender = load_recommender(Dataset(spark, data_dir), model_dir, min_ratings)
    recommendations = recommender.describe(
        recommender.top_artists(length, users)
    ).select("user_id", "rank", *PREDICTION_COLUMNS)
    return Store(spark, out_dir).publish({"lists": recommendations}).read("lists")


def approx_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    recall: float = 0.97,
) -> DataFrame:
    """Compute approximate top-N recommendations for every user at the target `recall`, faster than exact search.

    Returns `user_id, rank, artist_id, score`. Lists are full length and scores are exact; only candidate selection
    is approximate.
    """
    return approx_top_artists(
        load_recommender(Dataset(spark, data_dir), model_dir, min_ratings),
        recall,
        length,
    )


def answer_top_n_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Serve top-N requests of any size as a model node does, using all artists rated by other users as candidates.

    Writes `answers`, with each list as a JSON array of `[name, score, count]`.

    Returns `request_id, rank, user_id, artist_id, artist_name, score, n_ratings` for the requests with a positive
    `top_n` and a known user.
    """
    data = Dataset(spark, data_dir)
    recommender = load_recommender(data, model_dir, min_ratings)
    recommendations = recommender.describe(
        recommender.top_peer_artists(
            data.table("score_requests").select(*REQUEST_KEYS, "top_n")
        )
    )
    responses = materialize(
        recommendations.select("request_id", "rank", "user_id", *PREDICTION_COLUMNS)
    )
    Store(spark, out_dir).publish({"answers": format_replies(responses)})
    return responses


def playable_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Build a page of top artists for each user, with a playable track per artist where available.

    Writes the result to `pages`.

    Returns `user_id, rank, artist_id, artist_name, track_id`.
    """
    data = Dataset(spark, data_dir)
    recommender = load_recommender(data, model_dir, min_ratings)
    replies = data.table("lookup_replies", spread=True)
    recommendations, tracks = run_concurrently(
        spark,
        lambda: recommender.top_artists(page_size),
        lambda: resolve_tracks(replies),
    )
    pages = lookup_join(
        recommendations,
        lookup_join(recommender.eligible, tracks, "artist_name", "left"),
        "artist_id",
        "left",
    )
    columns = ["user_id", "rank", "artist_id", "artist_name", "track_id"]
    return Store(spark, out_dir).publish({"pages": pages.select(columns)}).read("pages")


def artist_top_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """For each eligible artist, find the highest-scoring users who have not rated it.

    Returns `artist_id, rank, user_id, score`, with ties broken by ascending user id.
    """
    return top_users_per_artist(
        load_recommender(Dataset(spark, data_dir), model_dir, min_ratings), length
    )


def cold_start_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Recommend the most-rated unseen artists to users who are not in the saved model.

    Returns `user_id, rank, artist_id, artist_name, n_ratings`. An artist counts as seen if the user rated it or
    reacted to any artist with the same name.
    """
    data = Dataset(spark, data_dir)
    ratings = filter_valid_ratings(data.ratings())
    reactions = data.table("reactions")
    known_users = SavedModel(data, model_dir).rows("user")
    new_users = (
        reactions.select("user_id")
        .dropna()
        .distinct()
        .join(known_users, "user_id", "left_anti")
    )
    popular_artists = data.artists().join(
        get_eligible_artists(ratings, min_ratings), "artist_id"
    )
    interactions = [
        ratings.drop("rating"),
        reactions.filter(is_reaction()).select("user_id", "artist_name"),
    ]
    return most_rated_unseen(new_users, popular_artists, interactions, length)
