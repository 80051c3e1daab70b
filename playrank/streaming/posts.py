"""Incrementally update ratings from a stream of feedback log snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrank.operators.feedback_logs import (
    invalid_lines,
    get_latest_posts,
    parse_lines,
    split_bodies,
    filter_valid_lines,
)
from playrank.plans.joins import lookup_join
from playrank.plans.staging import materialize, run_concurrently
from playrank.sources.store import IncrementalTable, Store


def _keep_latest_post(rows: DataFrame) -> DataFrame:
    latest_post_ids = rows.groupBy("user_id").agg(F.max("post_id").alias("post_id"))
    return lookup_join(
        rows, latest_post_ids, ["user_id", "post_id"], "left_semi"
    ).distinct()


# Each post also gets a marker row with a null artist, so a post with no valid lines still supersedes the previous one.
POSTED_RATINGS = IncrementalTable(
    "posted_ratings",
    "user_id long, artist_id long, rating double, n_lines long, post_id long",
    "user_id",
    merge=_keep_latest_post,
)
INVALID_LINES = IncrementalTable(
    "invalid_lines", "post_id long, user_id long, line_no int, line string", "post_id"
)


def update_posted_ratings(store: Store, posts: DataFrame) -> None:
    """Store the ratings from each user's latest post in the batch, and the invalid lines from all posts."""
    latest_posts = materialize(get_latest_posts(posts))
    invalid = invalid_lines(
        parse_lines(split_bodies(posts.select("post_id", "user_id", "body")))
    )
    ratings = (
        filter_valid_lines(parse_lines(split_bodies(latest_posts)))
        .groupBy("user_id", "post_id", "artist_id")
        .agg(
            F.max_by("rating", "line_no").alias("rating"), F.count("*").alias("n_lines")
        )
        .unionByName(latest_posts.drop("body"), allowMissingColumns=True)
    )
    run_concurrently(
        store.spark,
        lambda: store.add(POSTED_RATINGS, ratings),
        lambda: store.add_new(
            INVALID_LINES, materialize(invalid), ["post_id", "line_no"]
        ),
    )
