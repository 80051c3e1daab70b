"""Jobs that train a factor model.

A saved model consists of the tables `user_factors`, `artist_factors` and `artist_stats` in one version of `out_dir`,
which the serving jobs accept as their `model_dir`.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playrank.defaults import TOP_N, MIN_RATINGS
from playrank.operators.feedback_logs import (
    invalid_lines,
    parse_latest_posts,
    filter_valid_lines,
)
from playrank.operators.model import (
    PREDICTION_COLUMNS,
    FactorModel,
    Recommender,
    to_single_precision,
)
from playrank.operators.plays import Dictionaries, build_implicit_ratings
from playrank.operators.ratings import (
    PAIR_KEYS,
    RATING_COLUMNS,
    artist_stats,
    find_single_rater_artists,
    filter_invalid_ratings,
    upsert_ratings,
    filter_valid_ratings,
)
from playrank.operators.reactions import get_accepted_reactions
from playrank.operators.settings import AlsSettings
from playrank.operators.training import (
    TrainingSet,
    fold_in_users,
    refit_model,
    train_model,
)
from playrank.plans.joins import lookup_join, packed_lookup_join
from playrank.plans.staging import materialize
from playrank.sources.dataset import Dataset, FileFormat
from playrank.sources.models import SavedModel, save_model, load_model, train_and_save
from playrank.sources.records import fail_on_bad_rows
from playrank.sources.store import Store


def build_recommender(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: AlsSettings = AlsSettings(),
    file_format: FileFormat = FileFormat(),
    strict: bool = False,
) -> DataFrame:
    """Train the model on the ratings and save it with per-artist rating counts.

    Invalid ratings are written to `quarantine`, and malformed catalog lines to `rejected_lines`. With `strict` they
    fail the job instead.

    Returns `side, id, artist_name, n_ratings, features` for every user and artist that has ratings.
    """
    data = Dataset(spark, data_dir, file_format, strict)
    store = Store(spark, out_dir)
    raw_ratings = data.ratings()
    artist_names = data.artists().select(
        F.lit("artist").alias("side"), F.col("artist_id").alias("id"), "artist_name"
    )
    rejected_tables = {
        "quarantine": filter_invalid_ratings(raw_ratings),
        **data.rejections(),
    }
    if strict:
        fail_on_bad_rows(
            rejected_tables["quarantine"], "some ratings lack an id or a finite value"
        )
    training_set = TrainingSet.of(filter_valid_ratings(raw_ratings))
    return (
        save_model(
            store,
            training_set.fit(settings),
            training_set.artist_stats,
            settings,
            rejected_tables,
        )
        .both_sides()
        .join(training_set.counts.rows, ["side", "id"])
        .join(artist_names, ["side", "id"], "left")
        .select("side", "id", "artist_name", "n_ratings", "features")
    )


def recommend_top_artists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    users: DataFrame | None = None,
    include_rated: bool = False,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train the model and recommend the top-N unrated artists for every user, or each `user_id` in `users`.

    With `include_rated`, artists the user has rated are also candidates, provided another user rated them too.
    Publishes the model together with its recommendations in `lists`.

    Returns `user_id, rank, artist_id, artist_name, score, n_ratings`. Only catalog artists with at least
    `min_ratings` ratings are eligible. Ties are broken by ascending artist id.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    ratings = filter_valid_ratings(data.ratings())
    with store.commit():
        model = train_and_save(store, ratings, settings)
        recommender = Recommender(
            model, ratings, data.artists(), store.read("artist_stats"), min_ratings
        )
        recommendations = recommender.top_artists(
            length, users, find_single_rater_artists(ratings) if include_rated else None
        )
        store.overwrite(
            "lists",
            recommender.describe(recommendations).select(
                "user_id", "rank", *PREDICTION_COLUMNS
            ),
        )
    return store.read("lists")


def score_requested_artists(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: int | None = None,
    artist_ids: Sequence[int] = (),
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train the model and predict ratings for the pairs in `score_requests`, or for `user_id` and `artist_ids`.

    Returns `request_id, list_pos, user_id, artist_id, artist_name, score, n_ratings` for each requested id. Unknown
    users and artists are dropped.
    """
    data = Dataset(spark, data_dir)
    ratings = filter_valid_ratings(data.ratings())
    recommender = Recommender(
        train_model(ratings, settings).materialized(), ratings, data.artists()
    )
    if user_id is not None:
        return recommender.predict_for(user_id, artist_ids)
    return recommender.predict_requests(data.table("score_requests"))


def add_ratings_and_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    upsert: bool = False,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Append posted feedback logs to the ratings, recompute artist statistics, retrain and score the posted pairs.

    Only each user's latest post is used, and it is appended to the source ratings, so reruns are idempotent. With
    `upsert`, the last line for a user-artist pair replaces that pair's other rows. The model is published together
    with `enlarged_ratings` and with the invalid lines in `quarantine`. Appended rows are stored separately, so a
    later run on the same base ratings writes only the delta.

    Returns `user_id, artist_id, n_added, mean_added, n_ratings, score` for each posted pair.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, out_dir)
    ratings = filter_valid_ratings(data.ratings())
    lines = materialize(parse_latest_posts(data.table("feedback_posts")))
    new_ratings = filter_valid_lines(lines)
    with store.commit():
        tables = {
            "quarantine": invalid_lines(lines),
            "added_ratings": new_ratings.select(RATING_COLUMNS),
        }
        if upsert:
            latest_ratings = new_ratings.groupBy(PAIR_KEYS).agg(
                F.max_by("rating", "line_no").alias("rating")
            )
            store.publish(
                tables
                | {
                    "enlarged_ratings": upsert_ratings(ratings, latest_ratings).select(
                        RATING_COLUMNS
                    )
                }
            )
        else:
            fingerprint = data.fingerprint("ratings", "ratings.parquet", "ratings.csv")
            store.publish(
                tables
                | (
                    {}
                    if store.notes.get("base") == fingerprint
                    else {"base_ratings": ratings}
                ),
                base=fingerprint,
            )
            store.unite("enlarged_ratings", "base_ratings", "added_ratings")
        model = train_and_save(store, store.read("enlarged_ratings"), settings)

    pairs = new_ratings.groupBy(PAIR_KEYS).agg(
        F.count("*").alias("n_added"), F.avg("rating").alias("mean_added")
    )
    scored = lookup_join(model.score(pairs), store.read("artist_stats"), "artist_id")
    return scored.select(*PAIR_KEYS, "n_added", "mean_added", "n_ratings", "score")


def play_log_to_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    settings: AlsSettings = AlsSettings(),
    file_format: FileFormat = FileFormat(),
    strict: bool = False,
) -> DataFrame:
    """Run a resumable pipeline from the raw play log to each user's top-N recommendations.

    The steps publish the id dictionaries, then `ratings` and `artists`, then the model, then `lists`. Each step is
    one commit that records its inputs as metadata, and reruns only when the log or its settings change.
    Malformed lines in a raw log file are written to `rejected_lines`; with `strict` they fail the job instead.

    Returns `user_key, rank, artist_key, artist_name, score, n_ratings`.
    """
    data = Dataset(spark, data_dir, file_format, strict)
    store = Store(spark, out_dir)

    def number_keys() -> None:
        dictionaries = Dictionaries.of(data.play_log())
        tables = {
            "user_dictionary": dictionaries.users,
            "artist_dictionary": dictionaries.artists,
        }
        store.publish(tables | data.rejections())

    def rate_plays() -> None:
        dictionaries = Dictionaries(
            store.read("user_dictionary"), store.read("artist_dictionary")
        )
        store.publish(
            {
                "ratings": dictionaries.rate(data.play_log()).select(RATING_COLUMNS),
                "artists": dictionaries.catalog(),
            }
        )

    def train() -> None:
        train_and_save(store, store.read("ratings"), settings)

    def rank() -> None:
        named_artists = store.read("artist_dictionary").dropna()
        recommender = Recommender(
            load_model(store),
            store.read("ratings"),
            named_artists,
            store.read("artist_stats"),
            min_ratings,
        )
        recommendations = _recommend_with_user_keys(
            recommender, length, store.read("user_dictionary")
        )
        store.overwrite(
            "lists",
            recommendations.select(
                "user_key", "rank", "artist_key", "artist_name", "score", "n_ratings"
            ),
        )

    source_metadata = {
        "log": data.fingerprint("play_log.parquet", "plays.tsv", "plays.csv"),
        **asdict(file_format),
    }
    training_metadata = source_metadata | asdict(settings)
    ranking_metadata = training_metadata | {
        "length": length,
        "min_ratings": min_ratings,
    }
    for step, metadata in (
        (number_keys, source_metadata),
        (rate_plays, source_metadata),
        (train, training_metadata),
        (rank, ranking_metadata),
    ):
        if store.notes.get(step.__name__) != metadata:
            with store.commit(**{step.__name__: metadata}):
                step()
    return store.read("lists")


def recommend_from_play_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = TOP_N,
    min_listeners: int = MIN_RATINGS,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Recommend artists using play counts as implicit feedback instead of scaling them to ratings.

    Returns `user_key, rank, artist_key, score, n_listeners`, excluding artists the user has already played. The
    score is a predicted preference, where about 1 corresponds to played.
    """
    users, artists, confidences = build_implicit_ratings(
        Dataset(spark, data_dir).play_log()
    )
    model = train_model(confidences, replace(settings, implicit=True))
    # There is one row per listener and artist, so an artist's row count is its number of listeners.
    recommender = Recommender(model, confidences, artists, min_ratings=min_listeners)
    recommendations = _recommend_with_user_keys(recommender, length, users)
    return recommendations.select(
        "user_key",
        "rank",
        "artist_key",
        "score",
        F.col("n_ratings").alias("n_listeners"),
    )


def refit_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    passes: int = 5,
    regularisation: float = AlsSettings.regularisation,
) -> DataFrame:
    """Warm-start ALS from the saved model and run `passes` more iterations on the current ratings.

    Saves the result as a new model version.

    Returns `side, id, factor, weight`, one row per vector element.
    """
    data = Dataset(spark, data_dir)
    ratings = filter_valid_ratings(data.ratings())
    saved_model = SavedModel(data, model_dir)
    settings = AlsSettings(
        rank=saved_model.rank, iterations=passes, regularisation=regularisation
    )
    model = refit_model(ratings, saved_model.vectors("artist"), settings)
    save_model(Store(spark, out_dir), model, artist_stats(ratings), settings)
    return model.both_sides().select(
        "side", "id", F.posexplode("features").alias("factor", "weight")
    )


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_dir: str | None = None,
    regularisation: float = AlsSettings.regularisation,
) -> DataFrame:
    """Fold new users into the saved model using their likes and dislikes, without retraining.

    Writes the model with the new user vectors added and all existing vectors unchanged.

    Returns `user_id, factor, weight, n_used`, one row per element of each new vector, with the number of reactions
    used to fit it.
    """
    data = Dataset(spark, data_dir)
    saved_model = SavedModel(data, model_dir)
    settings = AlsSettings(rank=saved_model.rank, regularisation=regularisation)
    new_user_factors = materialize(
        fold_in_users(
            _get_new_user_feedback(data, saved_model),
            saved_model.vectors("artist"),
            settings,
        )
    )

    all_user_factors = saved_model.rows("user").unionByName(
        to_single_precision(new_user_factors, saved_model.rank).drop("n_used")
    )
    tables = {
        "user_factors": all_user_factors,
        "artist_factors": saved_model.rows("artist"),
    }
    Store(spark, out_dir).publish(tables, settings=asdict(settings))
    return new_user_factors.select(
        "user_id", F.posexplode("features").alias("factor", "weight"), "n_used"
    )


def recommend_for_newcomers(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    length: int = TOP_N,
    min_ratings: int = MIN_RATINGS,
    regularisation: float = AlsSettings.regularisation,
) -> DataFrame:
    """Recommend artists to new users based on their reactions, without waiting for the next training run.

    Their vectors are folded into the saved model. Artists they have rated or reacted to are excluded.

    Returns `user_id, rank, artist_id, artist_name, score, n_ratings`.
    """
    data = Dataset(spark, data_dir)
    saved_model = SavedModel(data, model_dir)
    ratings = filter_valid_ratings(data.ratings())
    feedback = materialize(_get_new_user_feedback(data, saved_model))
    artist_factors = saved_model.vectors("artist")
    user_factors = fold_in_users(
        feedback,
        artist_factors,
        AlsSettings(rank=saved_model.rank, regularisation=regularisation),
    )
    model = FactorModel(user_factors, artist_factors, saved_model.rank)
    recommender = Recommender(model, ratings, data.artists(), min_ratings=min_ratings)
    seen_pairs = recommender.rated_by(feedback).unionByName(feedback.select(PAIR_KEYS))
    return recommender.describe(
        recommender.top_artists(length, excluded=seen_pairs)
    ).select("user_id", "rank", *PREDICTION_COLUMNS)


def _recommend_with_user_keys(
    recommender: Recommender, length: int, users: DataFrame
) -> DataFrame:
    """Return each user's recommendations with `user_key`. Artist metadata is joined last to avoid shuffling it."""
    user_keys = users.select("user_id", "user_key")
    return recommender.describe(
        packed_lookup_join(
            recommender.top_artists(length), user_keys, "user_id", source=user_keys
        )
    )


def _get_new_user_feedback(data: Dataset, saved_model: SavedModel) -> DataFrame:
    feedback = get_accepted_reactions(data.table("reactions"), data.artists())
    return feedback.join(saved_model.rows("user"), "user_id", "left_anti").select(
        RATING_COLUMNS
    )
