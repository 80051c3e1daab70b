"""Validate and aggregate the ratings table, and merge feedback into it."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from playrank.defaults import MIN_RATINGS
from playrank.functions.numbers import is_finite
from playrank.operators.ids import SIDES
from playrank.plans.joins import lookup_join, salted_lookup_join
from playrank.plans.ordering import number_rows
from playrank.plans.staging import materialize, stage

PAIR_KEYS = ["user_id", "artist_id"]
RATING_COLUMNS = [*PAIR_KEYS, "rating"]


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with both ids and a finite rating. Duplicates are kept."""
    return ratings.filter(_is_valid_rating()).select(RATING_COLUMNS)


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_valid_ratings`, unchanged."""
    return ratings.filter(~_is_valid_rating())


def filter_ratings_for_node(ratings: DataFrame, node: int, num_nodes: int) -> DataFrame:
    """Return the ratings assigned to one model node, sharding by `user_id` modulo `num_nodes`."""
    return ratings.filter(F.pmod("user_id", F.lit(num_nodes)) == node)


def artist_stats(ratings: DataFrame) -> DataFrame:
    """Return `artist_id, n_ratings, avg_rating`, where `n_ratings` counts rows, not distinct users."""
    return ratings.groupBy("artist_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def has_min_ratings(min_ratings: int = MIN_RATINGS) -> Column:
    """Return whether an artist's `n_ratings` meets the threshold for recommendation."""
    return F.col("n_ratings") >= min_ratings


def get_eligible_artists(
    ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return `artist_id, n_ratings` for artists with enough ratings to be recommended."""
    return artist_stats(ratings).filter(has_min_ratings(min_ratings)).drop("avg_rating")


def group_by_side(ratings: DataFrame) -> GroupedData:
    """Group by `side` and `id`, including each row once for its user and once for its artist."""
    side_keys = F.array(
        *(
            F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"))
            for side in SIDES
        )
    )
    return ratings.select("*", F.inline(side_keys)).groupBy("side", "id")


def rank_popularity(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `artist_id, n_ratings, rank` for artists in either table, counting every rating with an artist id."""
    rated = ratings.filter(F.col("artist_id").isNotNull()).select(
        "artist_id", F.lit(1).alias("n")
    )
    catalog_artists = catalog.select("artist_id", F.lit(0).alias("n"))
    counts = (
        rated.unionByName(catalog_artists)
        .groupBy("artist_id")
        .agg(F.sum("n").alias("n_ratings"))
    )
    return number_rows(counts, [F.desc("n_ratings"), "artist_id"], "rank")


def find_single_rater_artists(ratings: DataFrame) -> DataFrame:
    """Return `user_id, artist_id` for artists rated by exactly one user."""
    raters = ratings.groupBy("artist_id").agg(
        F.min("user_id").alias("user_id"), F.max("user_id").alias("last_user")
    )
    return raters.filter(F.col("user_id") == F.col("last_user")).select(PAIR_KEYS)


def candidate_counts(ratings: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Compute each user's candidate pool sizes by subtracting their excluded artists from the global totals."""
    pairs = ratings.groupBy(PAIR_KEYS).agg(F.count("*").alias("n"))
    artists = stage(
        pairs.groupBy("artist_id").agg(
            (F.sum("n") >= min_ratings).alias("supported"),
            (F.count("*") == 1).alias("one_rater"),
        ),
        n_supported=F.count_if("supported"),
    )
    return (
        lookup_join(pairs, artists.rows, "artist_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_rated"),
            (artists.count - F.count_if("one_rater")).alias("n_peer"),
            (artists.count - F.count("*")).alias("n_unseen"),
            (artists.measures["n_supported"] - F.count_if("supported")).alias(
                "n_unseen_supported"
            ),
        )
    )


def append_ratings(ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Union both tables. Re-rating an artist adds a row instead of replacing the existing one."""
    return ratings.select(RATING_COLUMNS).unionByName(
        new_ratings.select(RATING_COLUMNS)
    )


def stats_after_append(
    ratings: DataFrame, new_ratings: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each artist's rating counts before and after `append_ratings`, and whether it became eligible."""
    flagged = ratings.select(*RATING_COLUMNS, F.lit(False).alias("added")).unionByName(
        new_ratings.select(*RATING_COLUMNS, F.lit(True).alias("added"))
    )
    stats = flagged.groupBy("artist_id").agg(
        F.count_if(~F.col("added")).alias("n_before"),
        F.count_if("added").alias("n_added"),
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
    )
    return stats.withColumn(
        "newly_supported",
        (F.col("n_before") < min_ratings) & has_min_ratings(min_ratings),
    )


def upsert_ratings(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` (one row per pair), replacing all existing rows for each pair. `origin` records the outcome."""
    updates = materialize(updates.select(RATING_COLUMNS))
    unchanged = salted_lookup_join(
        ratings, updates.select(PAIR_KEYS), PAIR_KEYS, "left_anti"
    ).withColumn("origin", F.lit("kept"))
    matched_keys = (
        salted_lookup_join(ratings, updates.select(PAIR_KEYS), PAIR_KEYS, "left_semi")
        .select(PAIR_KEYS)
        .distinct()
    )
    upserted = updates.join(
        matched_keys.withColumn("origin", F.lit("updated")), PAIR_KEYS, "left"
    )
    return unchanged.unionByName(
        upserted.select(
            *RATING_COLUMNS, F.coalesce("origin", F.lit("inserted")).alias("origin")
        )
    )


def _is_valid_rating() -> Column:
    has_required_fields = (
        F.col("user_id").isNotNull()
        & F.col("artist_id").isNotNull()
        & F.col("rating").isNotNull()
    )
    return has_required_fields & is_finite(F.col("rating"))
