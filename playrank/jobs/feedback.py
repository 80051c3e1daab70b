"""Feedback ingestion jobs for player reactions and per-user logs, which arrive as posts or files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.defaults import MIN_RATINGS
from playrank.operators.feedback_logs import (
    echo_posts,
    format_logs,
    invalid_lines,
    get_latest_posts,
    parse_lines,
    parse_post_bodies,
    parse_latest_posts,
    split_bodies,
    user_id_from_file_name,
    filter_valid_lines,
)
from playrank.operators.ratings import (
    RATING_COLUMNS,
    stats_after_append,
    upsert_ratings,
    filter_valid_ratings,
)
from playrank.operators.reactions import (
    get_accepted_reactions,
    get_latest_feedback,
    recovery_report,
    resolve_reactions,
)
from playrank.plans.staging import materialize
from playrank.sources.dataset import Dataset
from playrank.sources.feedback_tables import (
    CURRENT_FEEDBACK,
    FEEDBACK_LOG,
    log_reactions,
    store_reactions,
    withdraw_rejections,
)
from playrank.sources.store import Store
from playrank.sources.text_files import read_lines


def resolve_reaction_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reaction's artist name to an id, map its like or dislike to a rating, and assign a status.

    Returns `seq, user_id, artist_id, rating, status`, one row per reaction. The status is 'no_user', 'unknown_artist',
    'no_verdict' or 'accepted'.
    """
    data = Dataset(spark, data_dir)
    return (
        resolve_reactions(data.table("reactions"), data.artists())
        .select("seq", *RATING_COLUMNS, "status")
        .distinct()
    )


def save_reactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loose_names: bool = False,
) -> DataFrame:
    """Store likes and dislikes, keeping the latest rating for each user-artist pair.

    Upserts `current_feedback`, appends to `feedback_log` and writes rejected rows to `rejected_reactions`. The job is
    idempotent, and the result does not depend on how reactions are batched across runs. With `loose_names`, artist
    name matching ignores case, accents and leading or trailing spaces.

    Returns `user_id, artist_id, rating, seq`, from each pair's latest reaction.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit():
        store_reactions(store, data.table("reactions"), data.artists(), loose_names)
    return store.read(CURRENT_FEEDBACK).drop("n_reactions")


def recover_respelled_reactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store reactions using normalized artist name matching, and report the effect of the recovered reactions.

    A name missing from the catalog resolves to the lowest id whose name differs only in case, accents or leading or
    trailing spaces. Writes the same tables as `save_reactions`, so retraining reads the recovered reactions from
    `feedback_log`. Recovered reactions that an earlier run rejected are removed from `rejected_reactions`.

    Returns `user_id, artist_id, rating, seq, n_recovered, action` for each stored pair. The action is 'inserted' if
    the pair has only recovered reactions, 'updated' if its latest reaction is recovered, and otherwise 'unchanged'.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit():
        logged_reactions = store_reactions(
            store, data.table("reactions"), data.artists(), loose_names=True
        )
        if store.version:
            withdraw_rejections(store, logged_reactions)
    return recovery_report(store.read(FEEDBACK_LOG))


def export_feedback_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new accepted reactions to `feedback_log`, and format the log as ordered lines of per-user files.

    Returns `user_id, line_no, file_name, line`, with lines such as '512,8'.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    with store.commit():
        log_reactions(store, data.table("reactions"), data.artists())
    return format_logs(store.read(FEEDBACK_LOG))


def upsert_feedback_into_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest likes and dislikes into the ratings, replacing existing rows for the same user and artist.

    Writes the result as a new version of `ratings`.

    Returns `user_id, artist_id, rating, origin` for the whole table; the origin is 'kept', 'updated' or 'inserted'.
    """
    data = Dataset(spark, data_dir)
    latest_feedback = get_latest_feedback(
        get_accepted_reactions(data.table("reactions"), data.artists())
    )
    merged = upsert_ratings(filter_valid_ratings(data.ratings()), latest_feedback)
    return Store(spark, out_dir).publish({"ratings": merged}).read("ratings")


def parse_feedback_posts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every posted feedback body into typed rating rows.

    Writes each post's rows as JSON to `echoes`, and the invalid lines with their positions to `quarantine`.

    Returns `post_id, line_no, user_id, artist_id, rating, post_clean` for each valid line; `post_clean` is true if
    the post has no invalid lines.
    """
    posts = materialize(
        parse_post_bodies(Dataset(spark, data_dir).table("feedback_posts", spread=True))
    )
    invalid = posts.select("post_id", F.inline("invalid"))
    Store(spark, out_dir).publish({"echoes": echo_posts(posts), "quarantine": invalid})
    lines = posts.withColumn("post_clean", F.size("invalid") == 0).select(
        "*", F.inline("valid")
    )
    return lines.select("post_id", "line_no", *RATING_COLUMNS, "post_clean")


def read_feedback_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the per-user feedback files as one ratings table, extracting the user id from each file name.

    Reads the `feedback` directory if it exists, otherwise the latest upload per file name in `feedback_posts`. Writes
    `skipped_files` and `invalid_lines`.

    Returns `file_name, line_no, user_id, artist_id, rating` for each valid line.
    """
    data = Dataset(spark, data_dir)
    if feedback_dir := data.find("feedback"):
        raw_feedback = lines = read_lines(spark, feedback_dir, keep_returns=True).drop(
            "seq"
        )
    else:
        raw_feedback = data.table("feedback_posts")
        lines = split_bodies(
            get_latest_posts(raw_feedback, "file_name").drop("post_id")
        )
    user_id = user_id_from_file_name(F.col("file_name"))
    parsed = parse_lines(lines.withColumn("user_id", user_id).dropna(subset="user_id"))
    skipped_files = raw_feedback.select("file_name").distinct().filter(user_id.isNull())
    Store(spark, out_dir).publish(
        {"skipped_files": skipped_files, "invalid_lines": invalid_lines(parsed)}
    )
    return filter_valid_lines(parsed).select(
        "file_name", F.col("line_no").cast("int"), *RATING_COLUMNS
    )


def refresh_artist_stats(
    spark: SparkSession, data_dir: str, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Recompute artist statistics with the posted feedback appended, and flag artists that newly reach `min_ratings`.

    Returns `artist_id, n_before, n_added, n_ratings, avg_rating, newly_supported`. Only each user's latest post
    is used.
    """
    data = Dataset(spark, data_dir)
    new_ratings = filter_valid_lines(parse_latest_posts(data.table("feedback_posts")))
    return stats_after_append(
        filter_valid_ratings(data.ratings()), new_ratings, min_ratings
    )


def audit_resent_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how appending every resent log, rather than only the latest, would inflate counts and shift means.

    Returns `artist_id, n_sent, avg_sent, n_once, avg_once`. The `*_sent` columns aggregate all posts, and the
    `*_once` columns only each user's latest post.
    """
    posts = (
        Dataset(spark, data_dir)
        .table("feedback_posts", spread=True)
        .filter(F.col("body") != "")
    )
    latest_posts = posts.groupBy("user_id").agg(
        F.max("post_id").alias("post_id"), F.lit(True).alias("is_latest")
    )
    flagged_posts = posts.select("post_id", "body").join(
        latest_posts.drop("user_id"), "post_id", "left"
    )
    rating_if_latest = F.when(F.col("is_latest"), F.col("rating"))
    return (
        filter_valid_lines(parse_lines(split_bodies(flagged_posts)))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("n_sent"),
            F.avg("rating").alias("avg_sent"),
            F.count(rating_if_latest).alias("n_once"),
            F.avg(rating_if_latest).alias("avg_once"),
        )
    )
