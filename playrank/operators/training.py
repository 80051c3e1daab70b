"""Factor model training with alternating least squares, for 64-bit ids and with the same algorithm at any scale."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playrank.operators.ids import SIDES
from playrank.operators.least_squares import (
    run_als_passes,
    build_observations,
    solve_side,
)
from playrank.operators.model import FactorModel, to_single_precision
from playrank.operators.ratings import group_by_side
from playrank.operators.settings import AlsSettings
from playrank.operators.user_blocks import UserBlocks, packed_ratings
from playrank.plans.ordering import number_rows
from playrank.plans.staging import Staged, empty_dataframe, stage

logger = logging.getLogger(__name__)

# All of a user's ratings go to one task, so more than this many are likely to cause memory pressure.
_RECOMMENDED_MAX_USER_ROWS = 20_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Ratings with each user's and artist's `n_ratings` and `avg_rating`, computed once and reused across fits."""

    ratings: DataFrame
    counts: Staged
    encoded: tuple[DataFrame, UserBlocks] | None = None

    @classmethod
    def of(cls, ratings: DataFrame) -> "TrainingSet":
        stats = group_by_side(ratings).agg(
            F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
        )
        max_user_rows = F.max(F.when(F.col("side") == "user", F.col("n_ratings")))
        return cls(
            ratings, stage(stats, both_sides=F.sum("n_ratings"), busiest=max_user_rows)
        )

    @property
    def n_rows(self) -> int:
        return (self.counts.measures["both_sides"] or 0) // 2

    @property
    def artist_stats(self) -> DataFrame:
        return _select_side(self.counts.rows, "artist", "n_ratings", "avg_rating")

    @contextmanager
    def for_many_fits(self) -> Iterator["TrainingSet"]:
        """Yield this training set with its ratings partitioned into blocks, reused by all fits in the context."""
        if self.encoded or not self.n_rows:
            yield self
            return
        keys, packed = self._encode()
        blocks = UserBlocks.of(packed, self.n_rows, np.float32)
        try:
            yield replace(self, encoded=(keys, blocks))
        finally:
            blocks.release()

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Train from a random initialization. The last step solves for user factors with artist factors fixed."""
        if not self.n_rows:
            factors = (
                empty_dataframe(
                    self.ratings.sparkSession, f"{side}_id long, features array<float>"
                )
                for side in SIDES
            )
        elif settings.solver == "sums":
            factors = run_als_passes(
                self.ratings,
                self._random_users(settings),
                settings.iterations,
                settings,
            )
        else:
            factors = self._fit_in_blocks(settings)
        return FactorModel(
            *(to_single_precision(df, settings.rank) for df in factors), settings.rank
        )

    def _encode(self) -> tuple[DataFrame, DataFrame]:
        """Return the keys with a dense `index`, used for Spark ML's random initialization, and the packed ratings."""
        if self.counts.count >= 2**31:
            raise ValueError(
                "Spark ML cannot number this many users and artists; choose the solver 'sums'"
            )
        keys = number_rows(
            self.counts.rows.select("side", "id"), ["side", "id"], "index", start=0
        )
        return keys, packed_ratings(self.ratings, self.n_rows, np.float32)

    def _fit_in_blocks(self, settings: AlsSettings) -> tuple[DataFrame, DataFrame]:
        if (
            max_user_rows := self.counts.measures["busiest"]
        ) > _RECOMMENDED_MAX_USER_ROWS:
            logger.warning(
                "one task will hold a user's %d ratings; consider the solver 'sums'",
                max_user_rows,
            )
        with self.for_many_fits() as prepared:
            keys, blocks = prepared.encoded
            user_factors = _init_random_factors(keys, "user", settings)
            if not settings.iterations:
                return user_factors, _init_random_factors(keys, "artist", settings)
            return blocks.from_users(user_factors, settings)

    def _random_users(self, settings: AlsSettings) -> DataFrame:
        components = (
            F.xxhash64("user_id", F.lit(settings.seed), F.lit(i)) / 2.0**63
            for i in range(settings.rank)
        )
        return _select_side(self.counts.rows, "user").withColumn(
            "features", F.array(*components)
        )


def train_model(
    ratings: DataFrame, settings: AlsSettings = AlsSettings()
) -> FactorModel:
    """Fit a model to valid ratings. Duplicate user-artist pairs count as separate observations."""
    return TrainingSet.of(ratings).fit(settings)


def refit_model(
    ratings: DataFrame, artist_vectors: DataFrame, settings: AlsSettings
) -> FactorModel:
    """Warm-start training from saved artist vectors, in double precision. Missing vectors are initialized to zero.

    Both solvers give the same model here, so this falls back to "sums" if a user has too many ratings for one task.
    """
    n_rows, max_user_rows = (
        ratings.groupBy("user_id").count().agg(F.sum("count"), F.max("count")).first()
    )
    if (
        settings.solver == "blocks"
        and n_rows
        and max_user_rows <= _RECOMMENDED_MAX_USER_ROWS
    ):
        blocks = UserBlocks.of(
            packed_ratings(ratings, n_rows, np.float64), n_rows, np.float64
        )
        try:
            return FactorModel(
                *blocks.from_artists(ratings, artist_vectors, settings), settings.rank
            )
        finally:
            blocks.release()
    init_factors = (
        ratings.select("artist_id").distinct().join(artist_vectors, "artist_id", "left")
    )
    init_factors = init_factors.withColumn(
        "features", F.coalesce("features", F.array_repeat(F.lit(0.0), settings.rank))
    )
    artist_factors, user_factors = run_als_passes(
        ratings, init_factors, settings.iterations, settings
    )
    return FactorModel(user_factors, artist_factors, settings.rank)


def fold_in_users(
    ratings: DataFrame, artist_vectors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Return `user_id, features, n_used` for the users in `ratings`, solved with the artist vectors held fixed."""
    return solve_side(
        build_observations(ratings, settings), stage(artist_vectors), settings
    )


def _init_random_factors(
    keys: DataFrame, side: str, settings: AlsSettings
) -> DataFrame:
    """Return the initial factors of Spark ML's ALS. They depend on indices, not ratings, so one row per key suffices."""
    indices = _select_side(keys, side, F.col("index").cast("int"))
    init_model = ALS(
        rank=settings.rank,
        maxIter=0,
        regParam=settings.regularisation,
        seed=settings.seed,
        numUserBlocks=settings.blocks,
        numItemBlocks=settings.blocks,
    ).fit(indices.selectExpr("index AS user", "index AS item", "1F AS rating"))
    factors = init_model.userFactors if side == "user" else init_model.itemFactors
    return indices.join(factors.toDF("index", "features"), "index").drop("index")


def _select_side(keys: DataFrame, side: str, *columns: Column | str) -> DataFrame:
    return keys.filter(F.col("side") == side).select(
        F.col("id").alias(f"{side}_id"), *columns
    )
