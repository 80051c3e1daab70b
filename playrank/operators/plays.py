"""Convert the play log to ratings and run data quality checks on it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.functions.numbers import scale_rating
from playrank.functions.text import non_empty, null_to_empty
from playrank.operators.ids import build_id_dictionary, encode_ids
from playrank.plans.joins import packed_lookup_join, salted_lookup_join
from playrank.plans.ordering import Slices, number_rows
from playrank.plans.staging import materialize, run_concurrently


@dataclass(frozen=True)
class Dictionaries:
    """User and artist lookup tables for converting play log rows to ratings.

    `users` is `user_key, baseline, user_id`, where the baseline is the user's highest play count. `artists` is
    `artist_key, artist_name, artist_id`, using the artist's last non-empty name in the log.
    """

    users: DataFrame
    artists: DataFrame

    @classmethod
    def of(cls, log: DataFrame) -> "Dictionaries":
        # Aggregating a string forces a sort-based aggregation, so first reduce the log to one row per key and name.
        name_variants = log.groupBy("artist_key", "artist_name").agg(
            F.min("seq").alias("seq"), F.max("seq").alias("last")
        )
        latest_name = F.max_by(
            "artist_name", F.when(F.col("artist_name") != "", F.col("last"))
        )
        return cls(
            *run_concurrently(
                log.sparkSession,
                lambda: build_id_dictionary(
                    log, "user", F.max("plays").alias("baseline")
                ),
                lambda: build_id_dictionary(
                    name_variants, "artist", latest_name.alias("artist_name")
                ),
            )
        )

    def rate(self, log: DataFrame) -> DataFrame:
        """Return `seq, user_id, artist_id, artist_name, rating` for rows with non-null plays and a non-zero baseline."""
        valid_plays = log.filter(F.col("plays").isNotNull()).drop("artist_name")
        encoded = encode_ids(
            valid_plays, self.users.filter(F.col("baseline") != 0), self.artists
        )
        rating = scale_rating(F.col("plays"), F.col("baseline"))
        return encoded.select(
            "seq", "user_id", "artist_id", "artist_name", rating.alias("rating")
        )

    def catalog(self) -> DataFrame:
        """Return `artist_id, artist_name` for artists that have a name."""
        return self.artists.select("artist_id", "artist_name").dropna()


def has_both_keys() -> Column:
    """Return whether a row's user key and artist key are both non-null and non-empty."""
    return (F.col("user_key") != "") & (F.col("artist_key") != "")


def build_implicit_ratings(log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the user, artist and implicit rating tables from rows with both keys and a positive play count.

    Ids are assigned in key order. A pair's rating is `log1p` of its total plays, so that a few
    outliers do not dominate.
    """
    valid_plays = log.filter((F.col("plays") > 0) & has_both_keys())
    confidence = F.log1p(F.sum(F.col("plays").cast("double")))
    users, artists = run_concurrently(
        log.sparkSession,
        lambda: number_rows(
            valid_plays.select("user_key").distinct(), ["user_key"], "user_id"
        ),
        lambda: number_rows(
            valid_plays.select("artist_key").distinct(), ["artist_key"], "artist_id"
        ),
    )
    encoded = encode_ids(
        valid_plays.select("user_key", "artist_key", "plays"), users, artists
    )
    ratings = encoded.groupBy("user_id", "artist_id").agg(confidence.alias("rating"))
    return users, artists, materialize(ratings)


def summarize_listening_runs(log: DataFrame) -> DataFrame:
    """Return each user's run count (`n_runs`) and the play count in the first row of their last run (`head_plays`).

    A run is a sequence of consecutive rows with the same `user_key`, so detecting runs needs a lag over the whole
    log. The log is sorted in slices, with each slice's last row copied to the next so the lag works across boundaries.
    """
    slices = Slices.of(log, "seq")
    sliced_log = log.select(
        "seq",
        null_to_empty(F.col("user_key")).alias("user_key"),
        "plays",
        slices.index(F.col("seq")).alias("home"),
    )
    source_slice = F.col("home")
    target_slices = F.when(
        slices.is_end(F.col("seq"), source_slice),
        F.array(source_slice, source_slice + 1),
    ).otherwise(F.array(source_slice))
    previous_user = F.lag("user_key").over(Window.partitionBy("slice").orderBy("seq"))
    run_starts = (
        sliced_log.withColumn("slice", F.explode(target_slices))
        .withColumn("opens_run", ~previous_user.eqNullSafe(F.col("user_key")))
        .filter(F.col("opens_run") & (F.col("slice") == source_slice))
    )
    return run_starts.groupBy("user_key").agg(
        F.count("*").alias("n_runs"), F.max_by("plays", "seq").alias("head_plays")
    )


def scale_by_run_head(log: DataFrame) -> DataFrame:
    """Add `baseline` and `rating` to each row, using the first play count of the user's last run as the baseline."""
    baselines = materialize(
        summarize_listening_runs(log).select(
            "user_key", F.col("head_plays").alias("baseline")
        )
    )
    with_baseline = packed_lookup_join(
        log.withColumn("user_key", null_to_empty(F.col("user_key"))),
        baselines,
        "user_key",
    )
    return with_baseline.withColumn(
        "rating", scale_rating(F.col("plays"), F.col("baseline"))
    )


def audit_listeners(log: DataFrame) -> DataFrame:
    """Report missing, duplicate and out-of-order data per user, and whether the two baseline definitions agree."""
    per_artist = log.groupBy(
        null_to_empty(F.col("user_key")).alias("user_key"),
        non_empty(F.col("artist_key")).alias("artist_key"),
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.coalesce("plays", F.lit(0)) <= 0).alias("n_bad"),
        F.max("plays").alias("plays"),
    )
    has_artist = F.col("artist_key").isNotNull()
    per_user = per_artist.groupBy("user_key").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(has_artist, 0).otherwise(F.col("n"))).alias("n_no_artist"),
        F.sum(F.when(has_artist, F.col("n") - 1).otherwise(0)).alias("n_repeated"),
        F.sum("n_bad").alias("n_bad_plays"),
        F.max("plays").alias("max_plays"),
    )
    baselines_match = (F.col("max_plays") == F.col("head_plays")) & (
        F.col("max_plays") > 0
    )
    return per_user.join(summarize_listening_runs(log), "user_key").select(
        *(
            "user_key",
            "n_rows",
            "n_runs",
            "n_no_artist",
            "n_repeated",
            "n_bad_plays",
            "max_plays",
            "head_plays",
        ),
        F.coalesce(baselines_match, F.lit(False)).alias("baseline_ok"),
    )


def summarize_listening_histories(user_keys: DataFrame, log: DataFrame) -> DataFrame:
    """Summarize the plays of each `user_key` in a table of distinct keys, keeping users with no plays."""
    user_keys = materialize(user_keys)
    histories = materialize(
        packed_lookup_join(
            log.select("user_key", "artist_key", "plays"),
            user_keys.select("user_key"),
            "user_key",
        )
        .groupBy("user_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(non_empty(F.col("artist_key"))).alias("n_artists"),
            F.max("plays").alias("max_plays"),
        )
    )
    max_plays = histories.select("user_key", "max_plays")
    top_artists = (
        packed_lookup_join(
            log.select("user_key", "plays", "artist_name", "seq"), max_plays, "user_key"
        )
        .filter(F.col("plays") == F.col("max_plays"))
        .groupBy("user_key")
        .agg(F.min_by("artist_name", "seq").alias("top_artist_name"))
    )
    summary = user_keys.join(histories, "user_key", "left").join(
        top_artists, "user_key", "left"
    )
    return summary.fillna(0, ["n_rows", "n_artists"])


def impute_artist_keys(log: DataFrame) -> DataFrame:
    """For each row missing an artist key, return the most frequent key for that artist name in the log."""
    key_counts = (
        log.filter((F.col("artist_key") != "") & (F.col("artist_name") != ""))
        .groupBy("artist_name", "artist_key")
        .agg(F.count("*").alias("n"), F.min("seq").alias("seq"))
    )
    most_frequent_keys = key_counts.groupBy("artist_name").agg(
        F.min_by("artist_key", F.struct(-F.col("n"), "seq")).alias("recovered_key"),
        F.count("*").alias("n_keys"),
    )
    missing_key_rows = log.filter(
        F.col("artist_key").isNull() | (F.col("artist_key") == "")
    )
    return salted_lookup_join(
        missing_key_rows, most_frequent_keys, "artist_name", "left"
    ).select(
        "seq",
        "artist_name",
        "recovered_key",
        F.coalesce("n_keys", F.lit(0)).alias("n_keys"),
    )
