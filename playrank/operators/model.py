"""Matrix factorization model, and a recommender that combines it with the ratings and the catalog."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.defaults import TOP_N, MIN_RATINGS, RANK
from playrank.functions.vectors import dot, is_valid_vector
from playrank.operators.ratings import (
    PAIR_KEYS,
    artist_stats,
    has_min_ratings,
    find_single_rater_artists,
)
from playrank.operators.search import SHARD_SIZE, Ranking, top_k_matches
from playrank.plans.joins import lookup_join, salted_lookup_join
from playrank.plans.staging import materialize, run_concurrently
from playrank.session import shuffle_partitions

PREDICTION_COLUMNS = ["artist_id", "artist_name", "score", "n_ratings"]
DIVERGENCE_MESSAGE = (
    "training gives no finite model; look for ratings of an extreme magnitude"
)

# Approximate limit on the result rows that one task produces for identical requests.
MAX_RESULT_ROWS = 500_000


@dataclass(frozen=True)
class FactorModel:
    """User and artist latent factors. A predicted rating is their unclipped dot product.

    Stored as two DataFrames, `user_id, features` and `artist_id, features`, with full 64-bit ids.
    """

    users: DataFrame
    artists: DataFrame
    rank: int = RANK

    def materialized(self) -> "FactorModel":
        """Materialize an unsaved model to scratch tables so that the planner can use their sizes to plan joins."""
        factors = run_concurrently(
            self.users.sparkSession,
            lambda: materialize(self.users),
            lambda: materialize(self.artists),
        )
        return FactorModel(*factors, self.rank)

    def score(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add a `score` to each pair. Pairs unknown to the model are dropped, or scored null if `how` is 'left'."""
        user_factors = self.users.select("user_id", F.col("features").alias("_taste"))
        artist_factors = self.artists.select(
            "artist_id", F.col("features").alias("_traits")
        )
        joined = salted_lookup_join(
            salted_lookup_join(pairs, user_factors, "user_id", how),
            artist_factors,
            "artist_id",
            how,
            source=pairs,
        )
        return joined.select(
            *pairs.columns, dot("_taste", "_traits", self.rank).alias("score")
        )

    def both_sides(self) -> DataFrame:
        """Union the user and artist factors as `side, id, features`."""
        users, artists = (
            factors.select(
                F.lit(side).alias("side"), F.col(f"{side}_id").alias("id"), "features"
            )
            for side, factors in (("user", self.users), ("artist", self.artists))
        )
        return users.unionByName(artists)


@dataclass(frozen=True)
class Recommender:
    """Generates predictions and ranked recommendations for a set of users. `ratings` must contain only valid rows.

    `stats` holds the per-artist rating counts saved with a model; by default they are computed from `ratings`.
    """

    model: FactorModel
    ratings: DataFrame
    catalog: DataFrame
    stats: DataFrame | None = None
    min_ratings: int = MIN_RATINGS

    @cached_property
    def rated_artists(self) -> DataFrame:
        """Catalog rows for artists that have ratings, with `n_ratings` added."""
        stats = artist_stats(self.ratings) if self.stats is None else self.stats
        return self.catalog.join(stats.select("artist_id", "n_ratings"), "artist_id")

    @cached_property
    def eligible(self) -> DataFrame:
        """Recommendable artists and their `features`: those in both the catalog and the model, with enough ratings."""
        supported = self.rated_artists.filter(has_min_ratings(self.min_ratings))
        return materialize(supported.join(self.model.artists, "artist_id"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, `artist_name` and `n_ratings`, dropping pairs with an unknown user or artist."""
        return lookup_join(self.model.score(pairs), self.rated_artists, "artist_id")

    def predict_requests(self, requests: DataFrame) -> DataFrame:
        """Score every element of each request's `artist_ids`, including duplicates and already rated artists."""
        pairs = requests.select(
            "request_id",
            "user_id",
            F.posexplode("artist_ids").alias("list_pos", "artist_id"),
        )
        return self.predict(pairs).select(
            "request_id", "list_pos", "user_id", *PREDICTION_COLUMNS
        )

    def predict_for(self, user_id: int, artist_ids: Iterable[int]) -> DataFrame:
        """Run `predict_requests` for one user and a list of artist ids, using request id 0."""
        schema = "request_id long, user_id long, artist_ids array<long>"
        request = self.ratings.sparkSession.createDataFrame(
            [(0, user_id, list(artist_ids))], schema
        )
        return self.predict_requests(request)

    def rated_by(self, users: DataFrame) -> DataFrame:
        """Return the distinct user-artist pairs rated by the given users."""
        return self._ratings_of(users).select(PAIR_KEYS).distinct()

    def candidates_among(self, pairs: DataFrame, rated: DataFrame) -> DataFrame:
        """Filter `pairs` to eligible artists, excluding the distinct pairs in `rated`."""
        return pairs.join(self.eligible, "artist_id", "left_semi").join(
            rated, PAIR_KEYS, "left_anti"
        )

    def top_artists(
        self,
        top_n: int = TOP_N,
        users: DataFrame | None = None,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return the exact top N eligible artists for every user, or only for those in `users`.

        The result is `user_id, rank, artist_id, score`. Pairs in `excluded` (by default, those already rated) are omitted.
        """
        user_factors = (
            self.model.users
            if users is None
            else self.model.users.join(
                _distinct_user_ids(users), "user_id", "left_semi"
            )
        )
        if excluded is None:
            excluded = self.ratings if users is None else self._ratings_of(users)
        return self._search(user_factors, top_n, excluded).drop("k")

    def top_peer_artists(self, requests: DataFrame) -> DataFrame:
        """Return each request's `top_n` artists among those rated by other users, even if the user also rated them.

        Identical requests share one search. The join is salted to spread large results across several tasks.
        """
        query_keys = ["user_id", "top_n"]
        num_salts = F.ceil(
            F.count("*")
            * F.least("top_n", F.lit(max(self.eligible.count(), 1)))
            / MAX_RESULT_ROWS
        )
        queries = materialize(
            requests.filter(F.col("top_n") > 0)
            .groupBy(query_keys)
            .agg(num_salts.alias("_pieces"))
        )
        user_factors = lookup_join(
            queries.select(query_keys), self.model.users, "user_id"
        )
        results = self._search(
            user_factors, F.col("top_n"), find_single_rater_artists(self.ratings)
        ).withColumnRenamed("k", "top_n")
        salted_requests = lookup_join(requests, queries, query_keys).withColumn(
            "_piece", F.pmod(F.xxhash64(*requests.columns), "_pieces")
        )
        replicated_results = lookup_join(results, queries, query_keys).withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )
        join_keys = [*query_keys, "_piece"]
        num_partitions = shuffle_partitions(requests.sparkSession)
        return (
            salted_requests.repartition(num_partitions, *join_keys)
            .join(replicated_results.hint("merge"), join_keys)
            .drop("_piece", "_pieces")
        )

    def describe(self, recommendations: DataFrame) -> DataFrame:
        """Add the catalog columns and `n_ratings` to rows that reference eligible artists."""
        metadata = self.eligible.drop("features")
        # Without a broadcast hint, Spark would shuffle the recommendations before finding that the metadata is small.
        should_broadcast = metadata.count() <= SHARD_SIZE
        return lookup_join(
            recommendations,
            F.broadcast(metadata) if should_broadcast else metadata,
            "artist_id",
            "left",
        )

    def _ratings_of(self, users: DataFrame) -> DataFrame:
        # Materializing the ids gives the planner their size, so a small set can filter the ratings without a shuffle.
        return salted_lookup_join(
            self.ratings, materialize(_distinct_user_ids(users)), "user_id", "left_semi"
        )

    def _search(
        self, user_factors: DataFrame, top_n: int | Column, excluded: DataFrame
    ) -> DataFrame:
        matches = top_k_matches(
            user_factors.withColumnsRenamed(
                {"user_id": "query_id", "features": "vector"}
            ),
            self.eligible.select("artist_id", "features").toDF("item_id", "vector"),
            Ranking(top_n),
            excluded.select(PAIR_KEYS).toDF("query_id", "item_id"),
        )
        return matches.withColumnsRenamed(
            {"query_id": "user_id", "item_id": "artist_id"}
        )


def to_single_precision(factors: DataFrame, rank: int) -> DataFrame:
    """Cast factors to float32 for storage and serving. A non-finite vector raises an error when evaluated."""
    validated = F.when(is_valid_vector("features", rank), F.col("features")).otherwise(
        F.raise_error(DIVERGENCE_MESSAGE)
    )
    return factors.withColumn(
        "features", F.col("features").cast("array<float>")
    ).withColumn("features", validated)


def _distinct_user_ids(users: DataFrame) -> DataFrame:
    return users.select("user_id").distinct()
