"""Model evaluation jobs. Jobs with summary metrics write them to the single-row `report` table."""

from dataclasses import replace
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.defaults import LIKE_RATING, TOP_N, MIN_RATINGS
from playrank.operators.evaluation import (
    compute_like_auc,
    count_hits_per_user,
    rmse,
    split_holdout,
)
from playrank.operators.model import FactorModel, Recommender
from playrank.operators.pages import most_rated_unseen
from playrank.operators.ratings import (
    PAIR_KEYS,
    find_single_rater_artists,
    filter_valid_ratings,
)
from playrank.operators.reactions import get_accepted_reactions
from playrank.operators.settings import AlsSettings
from playrank.operators.training import TrainingSet, train_model
from playrank.plans.staging import materialize, run_concurrently
from playrank.sources.dataset import Dataset
from playrank.sources.models import SavedModel, load_recommender, save_model
from playrank.sources.store import Store

# Hyperparameter grid for tuning.
TUNING_RANKS = (5, 10, 20)
TUNING_REGULARISATIONS = {"light": 0.05, "standard": 0.2}


class _TuningTrial(NamedTuple):
    settings: AlsSettings
    label: str
    model: FactorModel
    n_test: int
    rmse: float | None


def evaluate_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on four fifths of the ratings and evaluate prediction accuracy on the held-out pairs.

    Reports the model's RMSE, the RMSE of a global-mean baseline, and the fraction of pairs the model can score.

    Returns `user_id, artist_id, n_rows, mean_rating, scorable, score` for each held-out pair.
    """
    training, held_out = split_holdout(
        filter_valid_ratings(Dataset(spark, data_dir).ratings())
    )
    pairs = held_out.groupBy(PAIR_KEYS).agg(
        F.count("*").alias("n_rows"), F.avg("rating").alias("mean_rating")
    )
    scored = _train_and_score_pairs(training, pairs, settings)

    global_mean = F.lit(training.agg(F.avg("rating")).first()[0])
    report = scored.agg(
        rmse(F.col("score") - F.col("mean_rating")).alias("rmse"),
        rmse(F.when(F.col("scorable"), global_mean - F.col("mean_rating"))).alias(
            "rmse_of_mean"
        ),
        F.avg(F.col("scorable").cast("int")).alias("scorable_share"),
    )
    Store(spark, out_dir).publish({"report": report})
    return scored


def evaluate_holdout_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    liked_from: float = LIKE_RATING,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compare the model's top-N recommendations with a popularity baseline on held-out ratings.

    Low prediction error does not guarantee good rankings. A candidate is relevant if the user rated it `liked_from`
    or higher. For each `method`, `recall` and `reciprocal_rank` are averaged over users with a relevant candidate.

    Returns `method, n_users, recall, reciprocal_rank`.
    """
    dataset = Dataset(spark, data_dir)
    training, held_out = split_holdout(filter_valid_ratings(dataset.ratings()))
    recommender = Recommender(
        train_model(training, settings),
        training,
        dataset.artists(),
        min_ratings=min_ratings,
    )
    # The split is by (user, artist) pair, so no relevant pair appears in the training set.
    relevant_pairs = materialize(
        held_out.filter(F.col("rating") >= liked_from)
        .select(PAIR_KEYS)
        .distinct()
        .join(recommender.eligible, "artist_id", "left_semi")
        .join(recommender.model.users, "user_id", "left_semi")
    )
    users = relevant_pairs.select("user_id").distinct()
    rated = materialize(recommender.rated_by(relevant_pairs))
    recommendations_by_method = {
        "model": recommender.top_artists(length, users, rated),
        "most_rated": most_rated_unseen(
            users, recommender.eligible.drop("features"), [rated], length
        ),
    }
    summaries = (
        count_hits_per_user(relevant_pairs, recommendations)
        .groupBy(F.lit(method).alias("method"))
        .agg(
            F.count("*").alias("n_users"),
            F.avg("recall").alias("recall"),
            F.avg(F.coalesce(1 / F.col("first_hit_rank"), F.lit(0))).alias(
                "reciprocal_rank"
            ),
        )
        for method, recommendations in recommendations_by_method.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def tune_model_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    concurrent_fits: int = 2,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Grid-search rank and regularisation on held-out ratings, and save the best model with its settings.

    Ties in RMSE are broken by lower rank, then by stronger regularisation.

    Returns `model_rank, regularisation, n_train, n_test, rmse, best` for each combination.
    """
    training, held_out = split_holdout(
        filter_valid_ratings(Dataset(spark, data_dir).ratings())
    )

    def run_trial(rank: int, label: str) -> _TuningTrial:
        trial_settings = replace(
            settings, rank=rank, regularisation=TUNING_REGULARISATIONS[label]
        )
        model = training_set.fit(trial_settings).materialized()
        n_test, test_rmse = (
            model.score(held_out)
            .agg(F.count("*"), rmse(F.col("score") - F.col("rating")))
            .first()
        )
        return _TuningTrial(trial_settings, label, model, n_test, test_rmse)

    grid = product(TUNING_RANKS, TUNING_REGULARISATIONS)
    with TrainingSet.of(training).for_many_fits() as training_set:
        trials = run_concurrently(
            spark,
            *(partial(run_trial, *params) for params in grid),
            at_most=concurrent_fits,
        )
    best = min(
        trials,
        key=lambda trial: (
            trial.rmse or 0,
            trial.settings.rank,
            -trial.settings.regularisation,
        ),
    )
    save_model(
        Store(spark, out_dir),
        best.model,
        training_set.artist_stats,
        best.settings,
        rmse=best.rmse,
    )
    results = {
        "model_rank": pa.array([trial.settings.rank for trial in trials], pa.int32()),
        "regularisation": [trial.label for trial in trials],
        "n_train": [training_set.n_rows for _ in trials],
        "n_test": [trial.n_test for trial in trials],
        "rmse": pa.array([trial.rmse for trial in trials], pa.float64()),
        "best": [trial is best for trial in trials],
    }
    return spark.createDataFrame(pa.table(results))


def predict_reaction_likes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Evaluate how well a model trained only on ratings predicts likes and dislikes in the player.

    Reports AUC (the probability that a like outscores a dislike) and the fraction of reactions the model can score.

    Returns `seq, user_id, artist_id, liked, scorable, score` for each accepted reaction.
    """
    dataset = Dataset(spark, data_dir)
    feedback = get_accepted_reactions(
        dataset.table("reactions"), dataset.artists()
    ).select("seq", *PAIR_KEYS, "liked")
    scored = _train_and_score_pairs(
        filter_valid_ratings(dataset.ratings()), feedback, settings
    )
    report = scored.agg(
        F.lit(compute_like_auc(scored)).cast("double").alias("auc"),
        F.avg(F.col("scorable").cast("int")).alias("scorable_share"),
    )
    Store(spark, out_dir).publish({"report": report})
    return scored


def saved_model_error(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's prediction error per artist, to help decide when to retrain.

    Returns `artist_id, n_ratings, n_scored, rmse, mae`. Error metrics cover only rows whose user and artist are
    both in the model.
    """
    dataset = Dataset(spark, data_dir)
    error = F.col("score") - F.col("rating")
    return (
        SavedModel(dataset, model_dir)
        .load()
        .score(filter_valid_ratings(dataset.ratings()), "left")
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count("score").alias("n_scored"),
            rmse(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def saved_list_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Evaluate the saved model's recommendations against the candidates each user later liked in the player.

    Returns `user_id, n_liked, n_hits, recall, first_hit_rank` for each user who liked a candidate.
    """
    dataset = Dataset(spark, data_dir)
    recommender = load_recommender(dataset, model_dir, min_ratings)
    reactions = get_accepted_reactions(
        dataset.table("reactions").filter("liked"), recommender.catalog
    )
    likes = materialize(
        reactions.select(PAIR_KEYS)
        .distinct()
        .join(recommender.model.users, "user_id", "left_semi")
    )
    rated = materialize(recommender.rated_by(likes))
    return count_hits_per_user(
        recommender.candidates_among(likes, rated),
        recommender.top_artists(length, likes, rated),
    )


def audit_repeated_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Count the already-rated artists in the recommendations a model node generates for each user.

    Nodes consider every artist rated by other users, including artists the user has also rated.

    Returns `user_id, n_listed, n_repeated, first_new_rank`.
    """
    recommender = load_recommender(Dataset(spark, data_dir), model_dir, min_ratings)
    rated = (
        recommender.ratings.select(PAIR_KEYS)
        .distinct()
        .withColumn("repeated", F.lit(True))
    )
    return (
        recommender.top_artists(
            length, excluded=find_single_rater_artists(recommender.ratings)
        )
        .join(rated, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_listed"),
            F.count("repeated").alias("n_repeated"),
            F.min(F.when(F.col("repeated").isNull(), F.col("rank"))).alias(
                "first_new_rank"
            ),
        )
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Compute each eligible artist's exposure in the saved model's recommendations, including those with none.

    Returns `artist_id, n_ratings, n_lists, n_first, mean_rank` for each eligible artist.
    """
    recommender = load_recommender(Dataset(spark, data_dir), model_dir, min_ratings)
    exposure = (
        recommender.top_artists(length)
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("n_lists"),
            F.count_if(F.col("rank") == 1).alias("n_first"),
            F.avg("rank").alias("mean_rank"),
        )
    )
    artists = recommender.eligible.select("artist_id", "n_ratings")
    return artists.join(exposure, "artist_id", "left").fillna(0, ["n_lists", "n_first"])


def _train_and_score_pairs(
    training: DataFrame, pairs: DataFrame, settings: AlsSettings
) -> DataFrame:
    scored = train_model(training, settings).materialized().score(pairs, "left")
    return materialize(
        scored.select(
            *pairs.columns, F.col("score").isNotNull().alias("scorable"), "score"
        )
    )
