"""Compare top-k search with brute-force scoring of all query-item pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playrank.functions.vectors import from_matrix
from playrank.jobs.common_sql import RANKED_CANDIDATES, SAVED_MODEL, VALID_RATINGS
from playrank.jobs.serving import approx_recommendations
from playrank.jobs.similarity import approx_similar_users
from playrank.operators import search
from playrank.operators.search import Ranking, top_k_matches
from playrank.operators.search_kernel import MATCH_SCHEMA, prepare_shard, search_shard
from tests.helpers import (
    read_table,
    run_sql,
    get_valid_vectors,
    to_sorted_tuples,
    write_tables,
)


def make_random_search_inputs(seed, n_queries, n_items, kind):
    rng = np.random.default_rng(seed)
    queries, items = rng.normal(size=(n_queries, 4)), rng.normal(
        size=(n_items, 4)
    ) * rng.lognormal(size=(n_items, 1))
    if kind == "many ties":
        queries, items = queries.round(), items.round()
    if kind == "many copies":
        items[rng.random(n_items) < 0.8] = 9 * items[0]
    queries[::5] = 0
    ids = rng.permutation(3 * n_items)[:n_items] - 5
    excluded = [
        ids[rng.random(n_items) < rng.choice([0, 0.1, 0.9, 1])].tolist() + [10**9]
        for _ in queries
    ]
    return queries, items, ids, excluded


def brute_force_top_k(queries, items, ids, excluded, k):
    rows = []
    for query_id, (query, excluded_ids) in enumerate(zip(queries, map(set, excluded))):
        scores = sum(items[:, i] * query[i] for i in range(4))
        top_k = sorted(
            (-score, item)
            for score, item in zip(scores, ids)
            if item not in excluded_ids
        )[:k]
        rows += [
            (query_id, k, rank, item, -score)
            for rank, (score, item) in enumerate(top_k, 1)
        ]
    return rows


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    n_items=st.sampled_from([1, 2, 30, 1024, 1025, 2000, 9000]),
    k=st.sampled_from([1, 3, 21, 600, 1024, 1500, 2**31 - 1]),
    kind=st.sampled_from(["plain", "many ties", "many copies"]),
)
def test_kernel_matches_brute_force(seed, n_items, k, kind):
    queries, items, ids, excluded = inputs = make_random_search_inputs(
        seed, 7, n_items, kind
    )
    batch = pa.record_batch(
        {
            "query_id": range(7),
            "k": [k] * 7,
            "vector": from_matrix(queries),
            "excluded": excluded,
        }
    )
    shard = prepare_shard(pa.table({"item_id": ids, "vector": from_matrix(items)}))
    matches = pa.Table.from_batches(
        search_shard([batch], shard, None, False), MATCH_SCHEMA
    )
    assert list(zip(*matches.to_pydict().values())) == brute_force_top_k(*inputs, k)


@pytest.mark.parametrize("shard_size", [10_000, 150], ids=["broadcast", "sharded"])
def test_broadcast_and_sharded_plans_match_brute_force(spark, monkeypatch, shard_size):
    monkeypatch.setattr(search, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(search, "BLOCK_RESULTS", 4000)
    queries, items, ids, excluded = inputs = make_random_search_inputs(
        3, 2500, 400, "many ties"
    )
    excluded_pairs = [
        {"query_id": query, "item_id": item}
        for query, excluded_ids in enumerate(excluded)
        for item in excluded_ids
    ]
    matches_df = top_k_matches(
        spark.createDataFrame(
            pa.table({"query_id": range(2500), "vector": from_matrix(queries)})
        ),
        spark.createDataFrame(pa.table({"item_id": ids, "vector": from_matrix(items)})),
        Ranking(5),
        spark.createDataFrame(pa.Table.from_pylist(excluded_pairs)),
    )
    assert to_sorted_tuples(matches_df) == brute_force_top_k(*inputs, 5)


@pytest.fixture
def well_explored_dir(tmp_path, monkeypatch):
    """Write a dataset with multi-shard candidate lists.

    A few users have already rated all but their 30 lowest-scoring artists.
    """
    monkeypatch.setattr(search, "SHARD_SIZE", 60)
    rng = np.random.default_rng(6)
    users = rng.normal(size=(900, 10))
    artists = rng.normal(size=(500, 10)) * rng.lognormal(size=(500, 1))
    ratings = [(-1, artist, 5.0) for artist in range(500)] * 25
    ratings += [
        (user, artist, 5.0)
        for user in range(5)
        for artist in np.argsort(artists @ users[user])[30:].tolist()
    ]
    return write_tables(
        tmp_path,
        user_factors=list(enumerate(users.tolist())),
        artist_factors=list(enumerate(artists.tolist())),
        artists=[(artist, None) for artist in range(500)],
        ratings=ratings,
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "well_explored_dir"])
def test_approx_recommendations_are_complete_and_valid_with_high_recall(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    sql = f"""
    WITH {VALID_RATINGS}, {SAVED_MODEL}, {RANKED_CANDIDATES},
    exact AS (SELECT user_id, count(*) AS size, min(score) AS cut FROM candidates WHERE rank <= 21 GROUP BY user_id),
    checked AS (
        SELECT f.score >= cut AS hit,
               f.score = c.score AND size = count(DISTINCT artist_id) OVER (PARTITION BY user_id)
               AND f.rank = row_number() OVER (PARTITION BY user_id ORDER BY f.score DESC, artist_id) AS sound
        FROM found f LEFT JOIN candidates c USING (user_id, artist_id) FULL JOIN exact USING (user_id)
    )
    SELECT count(*) FILTER (sound IS NOT TRUE), avg(hit::INT) FROM checked
    """
    [(n_invalid, recall)] = to_sorted_tuples(
        run_sql(sql, data_dir, found=approx_recommendations(spark, data_dir).toArrow())
    )
    assert n_invalid == 0
    assert recall >= 0.9


@pytest.fixture
def crowded_dir(tmp_path):
    """Write random user factors in which a third of the users share the same vector."""
    vectors = np.random.default_rng(5).normal(size=(4500, 10))
    vectors[::3] = vectors[0]
    return write_tables(tmp_path, user_factors=list(enumerate(vectors.tolist())))


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "crowded_dir"])
def test_approx_similar_users_are_complete_and_valid_with_high_recall(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    vectors = get_valid_vectors(read_table(data_dir, "user_factors"))
    unit_vectors = {
        user: vector / np.linalg.norm(vector)
        for user, vector in vectors.items()
        if vector.any()
    }
    user_matrix = np.array(list(unit_vectors.values()))
    neighbours = (
        approx_similar_users(spark, data_dir)
        .toPandas()
        .sort_values(["user_id", "rank"])
    )
    assert set(neighbours.user_id) == set(unit_vectors)

    hits = 0
    for user, rows in neighbours.groupby("user_id"):
        assert list(rows["rank"]) == list(range(1, 11))
        assert len(set(rows.other_id) - {user}) == 10
        assert list(zip(-rows.similarity, rows.other_id)) == sorted(
            zip(-rows.similarity, rows.other_id)
        )
        assert np.allclose(
            rows.similarity,
            [unit_vectors[user] @ unit_vectors[other] for other in rows.other_id],
            rtol=0,
            atol=1e-12,
        )
        hits += (
            rows.similarity >= np.sort(user_matrix @ unit_vectors[user])[-11] - 1e-6
        ).sum()
    assert hits / len(neighbours) >= 0.8


def test_full_catalog_search_returns_all_matches_within_memory_budget():
    rng = np.random.default_rng(0)
    shard = prepare_shard(
        pa.table(
            {
                "item_id": np.arange(10_000),
                "vector": from_matrix(rng.normal(size=(10_000, 10))),
            }
        )
    )
    queries = {
        "query_id": np.arange(256),
        "k": np.full(256, 2**31 - 1, np.int32),
        "vector": from_matrix(rng.normal(size=(256, 10))),
        "excluded": pa.nulls(256, pa.list_(pa.int64())),
    }
    tracemalloc.start()
    n_matches = sum(
        map(len, search_shard([pa.record_batch(queries)], shard, None, False))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_matches == 256 * 10_000 and peak_bytes < 40 * 2**20


@pytest.mark.parametrize("shard_size", [2, 100])
def test_shared_exclusions_apply_from_their_effective_time(
    spark, monkeypatch, shard_size
):
    monkeypatch.setattr(search, "SHARD_SIZE", shard_size)
    items_df = spark.range(5).selectExpr("id AS item_id", "array(double(id)) AS vector")
    queries_df = spark.range(3).selectExpr(
        "id AS query_id", "array(1D) AS vector", "9L AS owner", "10 * id AS as_of"
    )
    exclusions_df = spark.createDataFrame(
        [(9, 4, 10), (9, 3, 11), (8, 2, 0)], "owner long, item_id long, since long"
    )
    matches_df = top_k_matches(queries_df, items_df, Ranking(1), exclusions_df)
    assert to_sorted_tuples(matches_df.select("query_id", "item_id")) == [
        (0, 4),
        (1, 3),
        (2, 2),
    ]
