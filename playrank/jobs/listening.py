"""Reports on the raw play log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.functions.text import hash_email
from playrank.operators.plays import (
    audit_listeners,
    has_both_keys,
    summarize_listening_histories,
)
from playrank.sources.dataset import Dataset


def audit_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each listener whether the play log is grouped, sorted and complete, as the rating scale assumes.

    Returns `user_key, n_rows, n_runs, n_no_artist, n_repeated, n_bad_plays, max_plays, head_plays, baseline_ok`.
    `baseline_ok` is true if the listener's last run of consecutive rows starts with their maximum play count and
    that count is positive.
    """
    return audit_listeners(Dataset(spark, data_dir).play_log())


def link_emails_to_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the listening history for each address in `emails.txt`. Plaintext addresses are not retained.

    Returns `user_key, n_rows, n_artists, max_plays, top_artist_name` for each distinct address, including those
    with no plays.
    """
    data = Dataset(spark, data_dir)
    addresses = data.lines("emails.txt").filter(F.col("line") != "")
    user_keys = addresses.select(hash_email(F.col("line")).alias("user_key")).distinct()
    return summarize_listening_histories(user_keys, data.play_log())


def approx_artist_listeners(
    spark: SparkSession, data_dir: str, *, sketch_bits: int = 13
) -> DataFrame:
    """Estimate each artist's distinct listener count, alongside the row count, which includes duplicates.

    The theta sketch is exact up to `2 ** sketch_bits` listeners, with about 1% error above that by default. It
    depends only on the set of listeners, so duplicates and row order do not affect the estimate.

    Returns `artist_key, n_rows, n_listeners`.
    """
    valid_plays = Dataset(spark, data_dir).play_log().filter(has_both_keys())
    listener_count = F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64("user_key"), sketch_bits)
    )
    return valid_plays.groupBy("artist_key").agg(
        F.count("*").alias("n_rows"), listener_count.alias("n_listeners")
    )


def approx_play_quantiles(
    spark: SparkSession, data_dir: str, *, sketch_size: int = 1600
) -> DataFrame:
    """Estimate the median and upper quantiles of each artist's play counts, to detect outliers that distort ratings.

    The KLL sketch returns observed play counts at full 64-bit precision, with about 0.2% rank error by default.

    Returns `artist_key, n_rows, max_plays, p50, p90, p99`.
    """
    valid_plays = (
        Dataset(spark, data_dir)
        .play_log()
        .filter(F.col("plays").isNotNull() & (F.col("artist_key") != ""))
    )
    percentiles = (50, 90, 99)
    sketch = F.kll_sketch_agg_bigint("plays", sketch_size)
    play_stats = valid_plays.groupBy("artist_key").agg(
        F.count("*").alias("n_rows"),
        F.max("plays").alias("max_plays"),
        F.kll_sketch_get_quantile_bigint(
            sketch, F.lit([pct / 100 for pct in percentiles])
        ).alias("quantiles"),
    )
    quantile_columns = (
        F.col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    )
    return play_stats.select("artist_key", "n_rows", "max_plays", *quantile_columns)
