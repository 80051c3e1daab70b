"""Jobs that reconstruct sessions, pages and served artists from the player's request log."""

from pyspark.sql import DataFrame, SparkSession

from playrank.defaults import MIN_RATINGS, PAGE_SIZE
from playrank.operators.pages import pages_as_of
from playrank.operators.reactions import get_accepted_reactions
from playrank.operators.sessions import (
    like_rates,
    opens_page,
    place_requests,
    serve_requests,
    summarise_sessions,
    with_page_and_slot,
)
from playrank.plans.staging import run_concurrently
from playrank.sources.dataset import Dataset
from playrank.sources.models import load_recommender


def playlist_positions(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Assign a session, page and slot to each player request, and flag requests that trigger a list refresh.

    Returns `seq, user_id, session_no, reaction_no, page, slot, refresh`, one row per request. Reactions before a
    user's first login belong to session 0.
    """
    return (
        _load_request_positions(Dataset(spark, data_dir), page_size)
        .drop("kind")
        .withColumn("refresh", opens_page())
    )


def session_summaries(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute the time range, reaction counts and page count of each session, from one login to the next.

    Returns `user_id, session_no, first_ts, last_ts, n_reactions, n_likes, n_dislikes, n_pages`.
    """
    requests = (
        Dataset(spark, data_dir)
        .table("reactions")
        .select("seq", "user_id", "kind", "ts", "liked")
    )
    return summarise_sessions(place_requests(requests), page_size)


def like_rate_by_rank(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute the like rate at each playlist rank.

    Returns `served_rank, n_reactions, n_likes, n_dislikes, like_rate`, where rank 0 is the artist served at login.
    """
    requests = (
        Dataset(spark, data_dir)
        .table("reactions")
        .select("seq", "user_id", "kind", "liked")
    )
    return like_rates(place_requests(requests), page_size)


def serve_playlists(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Look up the artist served for each login and reaction in the saved model's static recommendation lists.

    Returns `seq, user_id, rank, artist_id, artist_name`, one row per request. A login gets the default opening
    artist. For a reaction, the artist is null if the user's list is missing or too short.
    """
    data = Dataset(spark, data_dir)
    recommender = load_recommender(data, model_dir, min_ratings)
    positions, recs = run_concurrently(
        spark,
        lambda: _load_request_positions(data, page_size),
        lambda: recommender.describe(
            recommender.top_artists(page_size, users=data.table("reactions"))
        ),
    )
    return serve_requests(positions, recs, ["user_id"]).select(
        "seq", "user_id", "rank", "artist_id", "artist_name"
    )


def refresh_playlist_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    page_size: int = PAGE_SIZE,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Recompute a user's recommendations at the start of each page, excluding artists already liked or disliked.

    Returns `seq, rank, user_id, artist_id`, where `seq` identifies the reaction that starts the page.
    """
    data = Dataset(spark, data_dir)
    recommender = load_recommender(data, model_dir, min_ratings)
    feedback = get_accepted_reactions(data.table("reactions"), recommender.catalog)
    pages = pages_as_of(
        recommender,
        _load_request_positions(data, page_size).filter(opens_page()),
        feedback,
        page_size,
    )
    return pages.select("seq", "rank", "user_id", "artist_id")


def _load_request_positions(data: Dataset, page_size: int) -> DataFrame:
    return with_page_and_slot(
        place_requests(data.table("reactions").select("seq", "user_id", "kind")),
        page_size,
    )
