"""Compare the iterative and sketch-based jobs with brute-force reference implementations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from playrank.jobs.listening import approx_artist_listeners, approx_play_quantiles
from playrank.jobs.popularity import supported_ratings_core
from playrank.jobs.similarity import learn_artist_genres
from playrank.operators import graphs
from playrank.sources.store import Store
from tests.helpers import (
    add_file,
    sort_rows,
    read_table,
    get_valid_vectors,
    to_sorted_tuples,
    query_used_ratings,
    write_tables,
)


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_ratings_core_matches_iterative_pruning(spark, request, dataset):
    def count_degrees(ratings):
        return Counter(
            key
            for user, artist, _ in ratings
            for key in (("user", user), ("artist", artist))
        )

    data_dir = request.getfixturevalue(dataset)
    ratings, degrees = query_used_ratings(data_dir), None
    initial_degrees = count_degrees(ratings)
    while degrees != (degrees := count_degrees(ratings)):
        ratings = [
            row
            for row in ratings
            if degrees["user", row[0]] >= 10 and degrees["artist", row[1]] >= 25
        ]
    assert degrees
    assert to_sorted_tuples(supported_ratings_core(spark, data_dir)) == sort_rows(
        (*key, initial_degrees[key], n) for key, n in degrees.items()
    )


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    stage_calls = []
    original_stage = graphs.stage
    monkeypatch.setattr(
        graphs,
        "stage",
        lambda *args, **kwargs: stage_calls.append(1)
        or original_stage(*args, **kwargs),
    )
    components_df = graphs.find_connected_components(
        spark.range(2000).selectExpr("id + 1 AS high", "id AS low")
    )
    assert to_sorted_tuples(components_df) == [(node, 0) for node in range(1, 2001)]
    assert len(stage_calls) <= 13


def check_genre_fit(spark, data_dir, out_dir=None):
    """Run genre clustering and verify its assignments, rating counts and centroid distances.

    Return the artist-to-genre mapping, the fraction of artists assigned to their nearest centroid,
    and the fraction of variance left unexplained.
    """
    vectors = get_valid_vectors(read_table(data_dir, "artist_factors"))
    rows = to_sorted_tuples(learn_artist_genres(spark, data_dir, out_dir))
    assert [row[0] for row in rows] == sorted(vectors)
    rating_counts = Counter(row[1] for row in query_used_ratings(data_dir))
    assert [row[3] for row in rows] == [rating_counts[row[0]] for row in rows]

    points = np.array([vectors[row[0]] for row in rows])
    genres = np.array([row[1] for row in rows])
    assert len({(*point, genre) for point, genre in zip(points, genres)}) == len(
        set(map(tuple, points))
    )
    centroids = np.array(
        [points[genres == genre].mean(axis=0) for genre in range(1, genres.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), genres - 1]
    assert np.allclose([row[2] for row in rows], assigned_distances)
    unexplained_variance = np.square(assigned_distances).sum() / (
        np.square(points - points.mean(axis=0)).sum() or 1
    )
    return (
        {row[0]: row[1] for row in rows},
        np.mean(assigned_distances <= distances.min(axis=1)),
        unexplained_variance,
    )


def test_genres_form_ten_compact_clusters(spark, sample_dir, tmp_path):
    genres, nearest_fraction, unexplained_variance = check_genre_fit(
        spark, sample_dir, str(tmp_path)
    )
    assert set(genres.values()) == set(range(1, 11))
    assert nearest_fraction >= 0.95
    assert unexplained_variance <= 0.6
    expected = [(*row, genres.get(row[1])) for row in query_used_ratings(sample_dir)]
    assert to_sorted_tuples(Store(spark, tmp_path).read("tagged_ratings")) == sort_rows(
        expected
    )


@pytest.mark.parametrize("n_distinct", [1, 10])
def test_few_distinct_vectors_get_separate_genres(spark, tmp_path, n_distinct):
    vectors = (
        [[0.1] * 10] * 500
        + [[100.0**n] * 10 for n in range(1, n_distinct)]
        + [[float("nan")] * 10, [1.0]]
    )
    data_dir = write_tables(
        tmp_path,
        artist_factors=list(enumerate(vectors)),
        ratings=[(1, 1, 5.0), (None, 1, 5.0)],
    )
    genres, nearest_fraction, _ = check_genre_fit(spark, data_dir)
    assert set(genres.values()) == set(range(1, n_distinct + 1))
    assert nearest_fraction == 1


def test_empty_kmeans_clusters_are_filled(spark, odd_dir, monkeypatch):
    degenerate_centroids = [np.zeros(10), np.zeros(10), np.full(10, 1e6)]
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: degenerate_centroids)
    genres, _, _ = check_genre_fit(spark, odd_dir)
    assert set(genres.values()) == set(range(1, 11))


@pytest.fixture
def busy_dir(tmp_path):
    """Write a play log with listener counts far above sketch capacity and play counts beyond double precision."""
    plays = (2**60 + np.random.default_rng(4).permutation(200_000)).tolist()
    return write_tables(
        tmp_path,
        play_log=[(n, f"u{n // 4}", f"a{n % 3}", None, p) for n, p in enumerate(plays)],
    )


def read_play_log_rows(data_dir):
    return zip(
        *read_table(data_dir, "play_log")
        .select(["user_key", "artist_key", "plays"])
        .to_pydict()
        .values()
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "busy_dir"])
def test_listener_estimates(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    listeners = defaultdict(list)
    for user, artist, _ in read_play_log_rows(data_dir):
        if user and artist:
            listeners[artist].append(user)
    rows = to_sorted_tuples(approx_artist_listeners(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        (artist, len(users)) for artist, users in listeners.items()
    )
    assert all(
        estimate == pytest.approx(len(set(listeners[artist])), rel=0.05)
        for artist, _, estimate in rows
    )


def test_duplicate_listeners_do_not_change_estimates(spark, busy_dir):
    before = to_sorted_tuples(approx_artist_listeners(spark, busy_dir).drop("n_rows"))
    add_file(
        busy_dir,
        "play_log",
        [(-n, f"u{n // 4}", f"a{n % 3}", None, 1) for n in range(150_000, 0, -1)],
    )
    assert (
        to_sorted_tuples(approx_artist_listeners(spark, busy_dir).drop("n_rows"))
        == before
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "busy_dir"])
def test_quantile_estimates(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    plays_by_artist = defaultdict(list)
    for _, artist, plays in read_play_log_rows(data_dir):
        if artist and plays is not None:
            plays_by_artist[artist].append(plays)
    rows = to_sorted_tuples(approx_play_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (artist, len(plays), max(plays)) for artist, plays in plays_by_artist.items()
    )
    for artist, n, _, *estimates in rows:
        plays = sorted(plays_by_artist[artist])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(plays, estimate) + 1
            max_rank = bisect_right(plays, estimate)
            assert min_rank <= max_rank
            assert min_rank - (1 + n / 100) <= quantile * n <= max_rank + (1 + n / 100)
