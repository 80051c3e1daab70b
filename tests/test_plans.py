"""Test that query plans handle data skew and avoid unnecessary reads and shuffles."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playrank.jobs.nodes import merge_node_lists, merge_node_lists_distinct
from playrank.jobs.player import playlist_positions
from playrank.jobs.preparation import clean_ratings_file, hash_emails, prepare_dataset
from playrank.operators import graphs
from playrank.operators.co_rating import top_co_rated
from playrank.operators.node_lists import parse_replies, rank_entries
from playrank.operators.ratings import filter_valid_ratings
from playrank.plans.joins import prune_to_ranges
from playrank.plans.ordering import Slices
from playrank.plans.staging import materialize, resolve_checkpoint_dir
from playrank.sources.dataset import Dataset
from playrank.sources.models import load_recommender
from playrank.sources.store import IncrementalTable, Store


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows in which every third row has the hot key -1."""
    return spark.range(90_000).select(
        F.col("id").alias("seq"), F.expr("if(id % 3 = 0, -1, id % 1000)").alias("key")
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def max_value_share(column) -> float:
    return max(Counter(column.to_pylist()).values()) / len(column)


def test_slices_are_ordered_and_balanced_for_skewed_values(spark):
    df = spark.range(50_000).select(
        (F.col("id") * F.col("id") * F.col("id")).alias("seq")
    )
    sliced = (
        df.withColumn("slice", Slices.of(df, "seq").index(F.col("seq")))
        .toArrow()
        .sort_by("seq")
    )
    assert sliced["slice"].to_pylist() == sorted(sliced["slice"].to_pylist())
    assert max_value_share(sliced["slice"]) < 0.1


def test_late_arriving_row_does_not_trigger_full_history_scan(spark, plan_of):
    batch_df = spark.range(99_000, 100_000).union(spark.range(5, 6))
    pruned_df = prune_to_ranges(materialize(spark.range(100_000)), "id", batch_df)
    assert pruned_df.count() == 1001
    assert "GreaterThanOrEqual(id,99000)" in plan_of(pruned_df)


def test_filters_columns_and_limits_are_pushed_down(spark, sample_dir, plan_of):
    assert "EqualTo(file_name,emails.txt)" in plan_of(hash_emails(spark, sample_dir))
    assert "ReadSchema: struct<seq:bigint,user_id:bigint,kind:string>" in plan_of(
        playlist_positions(spark, sample_dir)
    )
    assert "WindowGroupLimit" in plan_of(merge_node_lists_distinct(spark, sample_dir))


def test_single_user_batch_prunes_state_scan(spark, tmp_path, settings_for_test):
    table = IncrementalTable("state", "user_id long, n long", "user_id", bucketed=True)
    store = Store(spark, tmp_path)
    with store.commit():
        store.add(
            table,
            spark.range(1_000_000).selectExpr("xxhash64(id) AS user_id", "id AS n"),
        )
    settings_for_test({"spark.sql.adaptive.enabled": "false"})
    state_df = store.read(
        table, among=spark.range(77, 78).selectExpr("xxhash64(id) AS user_id")
    )
    assert [row.n for row in state_df.collect()] == [77]
    scan = state_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 50_000


def test_replies_and_exclusions_are_shuffled_once(spark, sample_dir, plan_of):
    replies_df = Dataset(spark, sample_dir).table("node_replies")
    assert (
        plan_of(rank_entries(parse_replies(replies_df))).count("hashpartitioning(") == 1
    )
    shuffles = plan_of(
        load_recommender(Dataset(spark, sample_dir)).top_artists()
    ).split("hashpartitioning(")[1:]
    assert [shuffle[:8] for shuffle in shuffles] == ["query_id"] * 2


def test_co_ratings_are_counted_once_from_staged_lists(spark, sample_dir, plan_of):
    plan = plan_of(
        top_co_rated(filter_valid_ratings(Dataset(spark, sample_dir).ratings()))
    )
    assert plan.count(") FlatMapGroupsInArrow") == 1 and "ratings.parquet" not in plan


def test_degree_deltas_use_single_filtered_scan_for_few_removed_nodes(spark, plan_of):
    edges_df = materialize(
        spark.range(100).selectExpr("id AS user_id", "id % 7 AS artist_id", "1L AS n")
    )
    removed_nodes_df = spark.createDataFrame(
        [("user", 3), ("artist", 5)], "side string, id long"
    )
    plan = plan_of(graphs._compute_degree_deltas(edges_df, removed_nodes_df, 2))
    assert "Or(EqualTo(user_id,3),EqualTo(artist_id,5))" in plan
    assert plan.count("Location:") == 1 and "Exchange" not in plan


def test_written_results_are_not_recomputed(spark, sample_dir, plan_of):
    for job in (prepare_dataset, clean_ratings_file, merge_node_lists):
        plan = plan_of(job(spark, sample_dir))
        assert (
            "Exchange" not in plan
            and plan.count("Location:") == 1
            and sample_dir not in plan
        )


def test_job_does_not_modify_session_config(spark, sample_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    playlist_positions(session, sample_dir)
    assert session.conf.getAll == original_conf


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    [first_file, *_] = materialize(spark.range(1)).inputFiles()
    assert resolve_checkpoint_dir(spark).removeprefix("file:") in first_file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
