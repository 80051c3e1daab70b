"""Test the jobs' shuffle volume and the data they send through the driver."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.jobs import listening, nodes, preparation, training
from playrank.operators.ids import encode_ids
from playrank.operators.model import FactorModel, Recommender
from playrank.operators.settings import AlsSettings
from playrank.operators.training import refit_model, train_model
from playrank.plans import joins
from playrank.plans.staging import materialize, stage
from tests.helpers import make_reaction, to_sorted_tuples, write_tables

N_USERS = 10_000
N_PLAYS = 60_000
# Bytes shuffled by eight iterations if each sent every user vector to only four of eight blocks.
VECTOR_SHUFFLE_BYTES = 8 * N_USERS * 4 * 40
EIGHT_ITERATION_SETTINGS = AlsSettings(iterations=8)


@pytest.fixture
def shuffled_by(spark):
    """Return a function that runs an action and returns the total bytes of the shuffle files it wrote."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def measure_shuffle_bytes(action) -> int:
        existing_files = list_shuffle_files()
        action()
        return sum(map(_size, list_shuffle_files() - existing_files))

    return measure_shuffle_bytes


def _size(path: Path) -> int:
    try:
        return path.stat().st_size
    except FileNotFoundError:
        return 0


def make_many_user_ratings():
    return [
        (user, artist, float((user + artist) % 10))
        for user in range(N_USERS)
        for artist in range(8)
    ]


def vectors(spark, entity: str, count: int):
    features = F.array(
        *(F.xxhash64("id", F.lit(i)) / 2.0**63 for i in range(10))
    ).cast("array<float>")
    return spark.range(count).select(
        F.col("id").alias(f"{entity}_id"), features.alias("features")
    )


def test_als_iterations_do_not_shuffle_user_vectors(spark, tmp_path, shuffled_by):
    ratings_df = spark.read.parquet(
        f"{write_tables(tmp_path, ratings=make_many_user_ratings())}/ratings.parquet"
    )
    assert (
        shuffled_by(
            lambda: train_model(ratings_df, EIGHT_ITERATION_SETTINGS).users.count()
        )
        < VECTOR_SHUFFLE_BYTES / 2
    )


def test_refit_does_not_broadcast_user_vectors(spark, monkeypatch):
    original_broadcast = F.broadcast
    broadcast_columns = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_columns.append(df.columns) or original_broadcast(df),
    )
    ratings_df = spark.range(200).selectExpr(
        "id div 4 AS user_id", "id % 7 AS artist_id", "double(id % 10) AS rating"
    )
    model = refit_model(
        ratings_df, vectors(spark, "artist", 5), AlsSettings(iterations=1)
    )
    assert (model.users.count(), model.artists.count()) == (50, 7)
    assert ["user_id", "features"] not in broadcast_columns


def build_small_recommender(spark, ratings_df, n_users: int = 1):
    model = FactorModel(
        vectors(spark, "user", n_users), materialize(vectors(spark, "artist", 200))
    )
    catalog_df = spark.range(200).selectExpr(
        "id AS artist_id", "sha1(string(id)) AS artist_name"
    )
    return Recommender(
        model,
        ratings_df,
        catalog_df,
        catalog_df.selectExpr("artist_id", "25L AS n_ratings"),
    )


@pytest.fixture
def no_broadcasts(settings_for_test):
    settings_for_test({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_packed_lookup_join_matches_inner_join_and_distributes_hot_keys(
    spark, no_broadcasts
):
    key_expr = "string(CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN 1 ELSE id END) AS key"
    facts_df = spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id % 3 = 0, NULL, id % 5) AS n", key_expr
    )
    lookup_df = spark.range(20_000).selectExpr(
        "nullif(string(id), '0') AS key", "nullif(id % 9, 3) AS value"
    )
    joined = (
        joins.packed_lookup_join(facts_df, lookup_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert to_sorted_tuples(joined.drop_columns("task")) == to_sorted_tuples(
        facts_df.join(lookup_df, "key")
    )
    assert len({row[-1] for row in to_sorted_tuples(joined) if row[0] == "1"}) > 1


def test_adding_keys_and_names_to_recommendations_has_low_shuffle_volume(
    spark, no_broadcasts, shuffled_by
):
    ratings_df = spark.range(3000).selectExpr(
        "id AS user_id", "id % 200 AS artist_id", "1D AS rating"
    )
    users_df = ratings_df.selectExpr("user_id", "sha1(string(user_id)) AS user_key")
    recommender = build_small_recommender(spark, ratings_df, 3000)
    assert (
        shuffled_by(
            lambda: training._recommend_with_user_keys(
                recommender, 21, users_df
            ).toArrow()
        )
        < 3000 * 21 * 25
    )


@pytest.fixture
def bytes_per_play(spark, tmp_path, no_broadcasts, shuffled_by):
    """Return a function that measures a job's shuffle bytes per play log row. The email addresses are synthetic."""
    artist_expr = "string(pmod(xxhash64(id), 100))"
    spark.range(0, N_PLAYS, 1, 1).selectExpr(
        "id AS seq",
        "sha1(concat(id div 60, '@example.org')) AS user_key",
        f"md5({artist_expr}) AS artist_key",
        f"sha1({artist_expr}) AS artist_name",
        "pmod(xxhash64(-id), 500) AS plays",
    ).write.parquet(str(tmp_path / "play_log.parquet"))
    data_dir = write_tables(
        tmp_path, file_lines=[(n, "emails.txt", f"{n}@example.org") for n in range(100)]
    )
    return lambda job: shuffled_by(lambda: job(spark, data_dir).toArrow()) / N_PLAYS


def test_encode_play_ids_shuffles_compressed_log(bytes_per_play):
    assert bytes_per_play(preparation.encode_play_ids) < 30


def test_prepare_dataset_shuffles_compressed_log(bytes_per_play):
    assert bytes_per_play(preparation.prepare_dataset) < 30


def test_link_emails_to_plays_shuffles_compressed_log(bytes_per_play):
    assert bytes_per_play(listening.link_emails_to_plays) < 20


def test_scale_plays_by_run_head_shuffles_compressed_log(bytes_per_play):
    assert bytes_per_play(preparation.scale_plays_by_run_head) < 30


@pytest.fixture
def many_users_dir(tmp_path):
    return write_tables(
        tmp_path,
        ratings=make_many_user_ratings(),
        artists=[(1, "a")],
        reactions=[make_reaction(1, 5, "a", True)],
    )


def test_recommend_across_nodes_does_not_shuffle_user_vectors(
    spark, many_users_dir, shuffled_by
):
    def run_job():
        return nodes.recommend_across_nodes(
            spark, many_users_dir, nodes=2, settings=EIGHT_ITERATION_SETTINGS
        ).count()

    assert shuffled_by(run_job) < VECTOR_SHUFFLE_BYTES / 2


def test_packed_lookup_join_compresses_numeric_columns(
    spark, no_broadcasts, shuffled_by
):
    facts_df = spark.range(0, 200_000, 1, 1).selectExpr("id AS seq", "'a' AS key")
    lookup_df = spark.range(1).selectExpr("'a' AS key")
    assert (
        shuffled_by(
            lambda: joins.packed_lookup_join(facts_df, lookup_df, "key").count()
        )
        < 200_000 / 2
    )


def test_encode_ids_does_not_shuffle_joined_artist_names(
    spark, no_broadcasts, shuffled_by
):
    play_log_df = spark.range(0, N_PLAYS, 1, 1).selectExpr(
        "string(id div 60) AS user_key", "string(id % 1999) AS artist_key"
    )
    users_df = spark.range(1000).selectExpr("string(id) AS user_key", "id AS user_id")
    long_name = F.concat(
        *(F.sha2(F.expr(f"concat(id, '-', {part})"), 512) for part in range(8))
    )
    artists_df = spark.range(1999).select(
        F.col("id").cast("string").alias("artist_key"), long_name.alias("artist_name")
    )
    assert (
        shuffled_by(lambda: encode_ids(play_log_df, users_df, artists_df).count())
        < 2 * 1999 * 1024
    )
