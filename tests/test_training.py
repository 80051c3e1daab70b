"""Test that trained models satisfy the normal equations, predict held-out ratings, and rank artists by their factors."""

import os
import random
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from playrank.jobs import evaluation, nodes, serving, training
from playrank.jobs.common_sql import LATEST_POSTS, valid_feedback_lines_sql
from playrank.jobs.preparation_sql import RATED_PLAYS
from playrank.operators.settings import AlsSettings
from playrank.operators.training import train_model
from playrank.session import task_slots
from playrank.sources.records import BadInputError
from playrank.sources.store import Store
from tests.helpers import (
    query_accepted_feedback,
    add_file,
    arrow_table,
    assert_close_rows,
    brute_force_recommendations,
    sort_rows,
    read_table,
    run_sql,
    get_valid_vectors,
    to_sorted_tuples,
    query_used_ratings,
    write_tables,
)

FAST_ALS_SETTINGS = AlsSettings(iterations=3)


def solve_least_squares(ratings, fixed_factors):
    """Return the regularised least-squares vector for each first-column ID, with the second column's factors fixed."""
    grouped = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        grouped[entity_id].append((fixed_factors[fixed_id], rating))
    solutions = {}
    for entity_id, rows in grouped.items():
        vectors, targets = map(np.array, zip(*rows))
        solutions[entity_id] = np.linalg.solve(
            vectors.T @ vectors + 0.2 * len(rows) * np.eye(10), vectors.T @ targets
        )
    return solutions


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_better_than_average(recommended_artists, ratings):
    ratings_by_artist = defaultdict(list)
    for _, artist, rating in ratings:
        ratings_by_artist[artist].append(rating)
    means = {
        artist: np.mean(values)
        for artist, values in ratings_by_artist.items()
        if len(values) >= 25
    }
    assert np.mean([means[artist] for artist in recommended_artists]) > np.mean(
        list(means.values())
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_build_solves_user_factors_and_saves_model(spark, request, dataset, tmp_path):
    data_dir = request.getfixturevalue(dataset)
    ratings = query_used_ratings(data_dir)
    names = dict(to_sorted_tuples(read_table(data_dir, "artists")))
    rows = to_sorted_tuples(training.build_recommender(spark, data_dir, str(tmp_path)))
    user_factors, artist_factors = (
        {r[1]: np.array(r[4]) for r in rows if r[0] == side}
        for side in ("user", "artist")
    )

    expected = [
        ("user", user, None, n) for user, n in Counter(r[0] for r in ratings).items()
    ]
    expected += [
        ("artist", artist, names.get(artist), n)
        for artist, n in Counter(r[1] for r in ratings).items()
    ]
    assert [row[:4] for row in rows] == sort_rows(expected)
    assert (
        max(
            abs(user_factors[user] - solution).max()
            for user, solution in solve_least_squares(ratings, artist_factors).items()
        )
        < 1e-3
    )
    assert root_mean_square(
        [user_factors[u] @ artist_factors[a] - r for u, a, r in ratings]
    ) < np.std([r[2] for r in ratings])

    assert Store(spark, tmp_path).row_count("quarantine") == read_table(
        data_dir, "ratings"
    ).num_rows - len(ratings)
    predictions = serving.predict_from_saved_model(
        spark.newSession(), data_dir, model_dir=str(tmp_path)
    ).collect()
    assert predictions
    assert np.allclose(
        [r.score for r in predictions],
        [user_factors[r.user_id] @ artist_factors[r.artist_id] for r in predictions],
    )


def test_strict_build_rejects_invalid_ratings(spark, odd_dir, tmp_path):
    with pytest.raises(BadInputError):
        training.build_recommender(spark, odd_dir, str(tmp_path), strict=True)
    assert Store(spark, tmp_path).version == 0


def make_skewed_ratings():
    """Build ratings that are high when ID parities match. One artist and one user each have a third of the rows."""
    pairs = [(u, a) for u in range(400) for a in range(60) if (u + a) % 5]
    pairs += [(u, 0) for u in range(400) if u % 5] * 70 + [
        (0, a) for a in range(60) if a % 5
    ] * 470
    return [(u, a, 8.0 if u % 2 == a % 2 else 2.0) for u, a in pairs] * 3


def load_saved_vectors(spark, model_dir) -> np.ndarray:
    factor_maps = (
        get_valid_vectors(Store(spark, model_dir).read(f"{side}_factors"))
        for side in ("user", "artist")
    )
    return np.array([vector for factors in factor_maps for vector in factors.values()])


def test_model_is_independent_of_core_count_and_row_order(spark, tmp_path):
    ratings = make_skewed_ratings()
    training.build_recommender(
        spark,
        write_tables(tmp_path / "a", ratings=ratings, artists=[]),
        str(tmp_path / "here"),
    )

    random.Random(0).shuffle(ratings)
    data_dir = write_tables(tmp_path / "b", ratings=ratings, artists=[])
    cores = 2 if task_slots(spark) != 2 else 4
    options = f"--master local[{cores}] -c spark.ui.enabled=false -c spark.sql.shuffle.partitions=3"
    environment = os.environ | {
        "PYSPARK_SUBMIT_ARGS": f"{options} -c spark.checkpoint.dir={tmp_path} pyspark-shell"
    }
    command = [
        sys.executable,
        "-m",
        "playrank",
        "build_recommender",
        data_dir,
        "--out-dir",
        str(tmp_path / "there"),
    ]
    subprocess.run(
        command, env=environment, cwd=Path(__file__).parents[1], check=True, timeout=300
    )

    assert np.allclose(
        load_saved_vectors(spark, tmp_path / "here"),
        load_saved_vectors(spark, tmp_path / "there"),
        atol=1e-4,
    )
    assert (
        Store(spark, tmp_path / "there").notes["settings"]["blocks"]
        == AlsSettings.blocks
    )


@pytest.mark.parametrize(
    "settings", [AlsSettings(), AlsSettings(solver="sums")], ids=["blocks", "sums"]
)
def test_solver_uses_all_rows_of_skewed_keys(spark, settings):
    ratings = make_skewed_ratings()
    model = train_model(
        spark.createDataFrame(arrow_table("ratings", ratings)), settings
    )
    user_factors = get_valid_vectors(model.users)
    artist_factors = get_valid_vectors(model.artists)
    assert (
        max(
            abs(user_factors[user] - solution).max()
            for user, solution in solve_least_squares(ratings, artist_factors).items()
        )
        < 1e-3
    )
    held_out = [(u, a) for u in range(400) for a in range(60) if (u + a) % 5 == 0]
    assert (
        np.mean(
            [
                (user_factors[u] @ artist_factors[a] > 5) == (u % 2 == a % 2)
                for u, a in held_out
            ]
        )
        > 0.99
    )


def test_implicit_model_satisfies_weighted_normal_equations(spark):
    ratings = [(u, a, 1.0) for u, a, rating in make_skewed_ratings() if rating == 8] * 2
    model = train_model(
        spark.createDataFrame(arrow_table("ratings", ratings)),
        AlsSettings(implicit=True, iterations=8),
    )
    user_factors = get_valid_vectors(model.users)
    artist_factors = get_valid_vectors(model.artists)

    all_vectors = np.array(list(artist_factors.values()))
    played_vectors = np.array([artist_factors[a] for u, a, _ in ratings if u == 7])
    normal_matrix = (
        all_vectors.T @ all_vectors
        + played_vectors.T @ played_vectors
        + 0.2 * len(played_vectors) * np.eye(10)
    )
    assert np.allclose(
        user_factors[7],
        np.linalg.solve(normal_matrix, 2 * played_vectors.sum(axis=0)),
        atol=1e-4,
    )
    assert min(user_factors[u] @ artist_factors[a] for u, a, _ in set(ratings)) > max(
        user_factors[7] @ artist_factors[a] for a in range(0, 60, 2)
    )


@pytest.mark.parametrize("solver", ["blocks", "sums"])
@pytest.mark.parametrize("rating", [1e60, 1e200])
def test_non_finite_model_is_not_published(spark, odd_dir, tmp_path, solver, rating):
    data_dir = write_tables(
        tmp_path / "in",
        ratings=query_used_ratings(odd_dir) + [(3, 5, rating)],
        artists=[],
    )
    with pytest.raises(Exception, match="no finite model"):
        training.build_recommender(
            spark,
            data_dir,
            str(tmp_path),
            settings=AlsSettings(iterations=2, solver=solver),
        )
    assert Store(spark, tmp_path).version == 0


def test_sums_solver_handles_extreme_rating(spark, odd_dir):
    ratings_df = spark.createDataFrame(
        arrow_table("ratings", query_used_ratings(odd_dir) + [(3, 5, -9e19)])
    )
    model = train_model(ratings_df, AlsSettings(iterations=3, solver="sums"))
    assert (
        len(get_valid_vectors(model.users))
        == ratings_df.select("user_id").distinct().count()
    )


def test_top_artists_match_saved_model(spark, sample_dir, tmp_path):
    recs_df = training.recommend_top_artists(spark, sample_dir, str(tmp_path))
    ratings = query_used_ratings(sample_dir)
    names = dict(to_sorted_tuples(read_table(sample_dir, "artists")))
    expected = brute_force_recommendations(Store(spark, tmp_path), ratings, names)
    assert_close_rows(
        to_sorted_tuples(recs_df),
        [(u, rank, a, names[a], score, n) for u, rank, a, score, n in expected],
    )
    assert_better_than_average([row[2] for row in expected], ratings)


def test_include_rated_requires_rating_from_another_user(spark, tmp_path):
    ratings = [(1, 10, 5.0), (1, 11, 5.0), (2, 11, 5.0), (2, 12, 5.0)]
    data_dir = write_tables(
        tmp_path, ratings=ratings, artists=[(10, "a"), (11, "b"), (12, "c")]
    )
    recs_df = training.recommend_top_artists(
        spark, data_dir, include_rated=True, min_ratings=1, settings=FAST_ALS_SETTINGS
    )
    assert to_sorted_tuples(recs_df.select("user_id", "artist_id")) == [
        (1, 11),
        (1, 12),
        (2, 10),
        (2, 11),
    ]


def test_scores_requested_artists(spark, sample_dir):
    ratings = query_used_ratings(sample_dir)
    names = dict(to_sorted_tuples(read_table(sample_dir, "artists")))
    users = {r[0] for r in ratings}
    counts = Counter(r[1] for r in ratings)
    rows = to_sorted_tuples(training.score_requested_artists(spark, sample_dir))
    assert [row[:5] + row[6:] for row in rows] == [
        (request, position, user, artist, names[artist], counts[artist])
        for request, user, _, artists in to_sorted_tuples(
            read_table(sample_dir, "score_requests")
        )
        for position, artist in enumerate(artists or [])
        if user in users and artist in counts and artist in names
    ]
    scores = {row[2:4]: row[5] for row in rows}
    assert all(scores[row[2:4]] == row[5] for row in rows)
    errors = [scores[u, a] - rating for u, a, rating in ratings if (u, a) in scores]
    assert root_mean_square(errors) < np.std([r[2] for r in ratings])


def test_scores_explicit_artist_ids(spark, odd_dir):
    scores_df = training.score_requested_artists(
        spark,
        odd_dir,
        user_id=2,
        artist_ids=[5, 33, 900, 5],
        settings=FAST_ALS_SETTINGS,
    )
    first, second = to_sorted_tuples(scores_df.select("list_pos", "artist_id", "score"))
    assert (first[:2], second) == ((0, 5), (3, 5, first[2]))


def posted_ratings(data_dir):
    sql = f"WITH {LATEST_POSTS} SELECT user_id, line_no, artist_id, rating FROM {valid_feedback_lines_sql('logs')}"
    return [
        (user, artist, rating)
        for user, _, artist, rating in to_sorted_tuples(run_sql(sql, data_dir))
    ]


def test_retraining_incorporates_posted_feedback(spark, sample_dir):
    new_ratings = posted_ratings(sample_dir)
    ratings_by_pair = defaultdict(list)
    for user, artist, rating in new_ratings:
        ratings_by_pair[user, artist].append(rating)
    counts = Counter(r[1] for r in query_used_ratings(sample_dir) + new_ratings)
    rows = to_sorted_tuples(training.add_ratings_and_retrain(spark, sample_dir))
    expected = [
        (u, a, len(values), sum(values) / len(values), counts[a])
        for (u, a), values in ratings_by_pair.items()
    ]
    assert_close_rows([row[:5] for row in rows], expected)
    assert np.corrcoef([row[3] for row in rows], [row[5] for row in rows])[0, 1] > 0.45


def test_repeated_retraining_adds_feedback_once_and_supports_upsert(
    spark, odd_dir, tmp_path
):
    ratings = query_used_ratings(odd_dir)
    new_ratings = posted_ratings(odd_dir)
    training.add_ratings_and_retrain(
        spark, odd_dir, str(tmp_path), upsert=True, settings=FAST_ALS_SETTINGS
    )
    training.add_ratings_and_retrain(
        spark, odd_dir, str(tmp_path), settings=FAST_ALS_SETTINGS
    )

    latest = {(user, artist): rating for user, artist, rating in new_ratings}
    upserted = [row for row in ratings if row[:2] not in latest] + [
        (*pair, rating) for pair, rating in latest.items()
    ]
    assert to_sorted_tuples(
        Store(spark, tmp_path, version=1).read("enlarged_ratings")
    ) == sort_rows(upserted)
    assert to_sorted_tuples(
        Store(spark, tmp_path).read("enlarged_ratings")
    ) == sort_rows(ratings + new_ratings)
    assert Store(spark, tmp_path).read("quarantine").where("line = '5;8'").count() > 0


def test_play_log_to_recommendations_resumes_after_failure(
    spark, sample_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training, "train_and_save", lambda *_: 1 / 0)
        training.play_log_to_recommendations(spark, sample_dir, str(tmp_path))
    partial_store = Store(spark, tmp_path)
    assert "ratings" in partial_store and "user_factors" not in partial_store

    recs = to_sorted_tuples(
        training.play_log_to_recommendations(spark, sample_dir, str(tmp_path))
    )
    store = Store(spark, tmp_path)
    assert store.paths("ratings") == partial_store.paths("ratings")

    key_exprs = "coalesce(user_key, ''), coalesce(artist_key, '')"
    rated_plays = to_sorted_tuples(
        run_sql(
            f"SELECT r.*, {key_exprs} FROM ({RATED_PLAYS}) r JOIN play_log USING (seq)",
            sample_dir,
        )
    )
    ratings = [(r[1], r[2], r[4]) for r in rated_plays]
    user_keys = {r[1]: r[5] for r in rated_plays}
    artist_lookup = {r[2]: (r[6], r[3]) for r in rated_plays if r[3]}
    expected = brute_force_recommendations(store, ratings, artist_lookup)
    assert_close_rows(
        recs,
        [
            (user_keys[u], rank, *artist_lookup[a], score, n)
            for u, rank, a, score, n in expected
        ],
    )
    assert_better_than_average([row[2] for row in expected], ratings)

    training.play_log_to_recommendations(spark, sample_dir, str(tmp_path))
    assert Store(spark, tmp_path).version == store.version


def test_play_log_to_recommendations_reruns_only_invalidated_stages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", play_log=[(0, "u", "a", "A", 4), (1, "v", "b", "B", 2)]
    )

    def run_pipeline(**options):
        recs_df = training.play_log_to_recommendations(
            spark,
            data_dir,
            str(tmp_path / "out"),
            settings=FAST_ALS_SETTINGS,
            **options,
        )
        return (
            to_sorted_tuples(recs_df.select("user_key", "artist_key")),
            Store(spark, tmp_path / "out").version,
        )

    assert run_pipeline() == ([], 4)
    assert run_pipeline(min_ratings=1) == ([("u", "b"), ("v", "a")], 5)
    add_file(data_dir, "play_log", [(2, "u", "b", "B", 1)])
    assert run_pipeline(min_ratings=1) == ([("v", "a")], 9)


def test_recommendations_from_play_counts(spark, sample_dir):
    play_log = to_sorted_tuples(read_table(sample_dir, "play_log"))
    played_pairs = {
        (user, artist)
        for _, user, artist, _, plays in play_log
        if user and artist and (plays or 0) > 0
    }
    listener_counts = {
        artist: n
        for artist, n in Counter(artist for _, artist in played_pairs).items()
        if n >= 25
    }
    recs_pdf = (
        training.recommend_from_play_counts(spark, sample_dir)
        .toPandas()
        .sort_values("rank")
    )
    assert set(recs_pdf.user_key) == {user for user, _ in played_pairs}
    for user, rows in recs_pdf.groupby("user_key"):
        candidates = {
            artist for artist in listener_counts if (user, artist) not in played_pairs
        }
        assert list(rows["rank"]) == list(range(1, min(21, len(candidates)) + 1))
        assert len(candidates & set(rows.artist_key)) == len(rows)
        assert list(zip(-rows.score, rows.artist_key)) == sorted(
            zip(-rows.score, rows.artist_key)
        )
    assert list(recs_pdf.n_listeners) == [
        listener_counts[artist] for artist in recs_pdf.artist_key
    ]
    assert recs_pdf.n_listeners.mean() > np.mean(list(listener_counts.values()))


def test_each_node_trains_on_its_shard_and_all_feedback(spark, odd_dir, tmp_path):
    merged = to_sorted_tuples(
        nodes.recommend_across_nodes(spark, odd_dir, str(tmp_path))
    )
    feedback = query_accepted_feedback(odd_dir)
    names = dict(to_sorted_tuples(read_table(odd_dir, "artists")))
    candidates_by_user = defaultdict(list)
    for node in range(4):
        rows = [
            row for row in query_used_ratings(odd_dir) if row[0] % 4 == node
        ] + feedback
        store = Store(spark, tmp_path / f"node_{node}")
        assert store.row_count("user_factors") == len({row[0] for row in rows})
        for user, _, artist, score, n in brute_force_recommendations(
            store, rows, names, 10, {row[0] for row in feedback}
        ):
            candidates_by_user[user].append((-score, artist, node, n))
    assert merged
    assert_close_rows(
        merged,
        [
            (user, rank, artist, node, -score, n)
            for user, candidates in candidates_by_user.items()
            for rank, (score, artist, node, n) in enumerate(sorted(candidates)[:21], 1)
        ],
    )


def get_new_user_feedback(data_dir):
    user_factors = dict(to_sorted_tuples(read_table(data_dir, "user_factors")))
    artist_factors = get_valid_vectors(read_table(data_dir, "artist_factors"))
    return (
        user_factors,
        artist_factors,
        [
            row
            for row in query_accepted_feedback(data_dir)
            if row[0] not in user_factors and row[1] in artist_factors
        ],
    )


def test_new_user_recommendations_use_folded_in_vectors(spark, odd_dir):
    _, artist_factors, feedback = get_new_user_feedback(odd_dir)
    ratings = query_used_ratings(odd_dir)
    names = dict(to_sorted_tuples(read_table(odd_dir, "artists")))
    counts = Counter(row[1] for row in ratings)
    rated_pairs = {row[:2] for row in ratings + feedback}
    expected = []
    for user, user_vector in solve_least_squares(feedback, artist_factors).items():
        candidates = [
            a
            for a in artist_factors
            if a in names and counts[a] >= 25 and (user, a) not in rated_pairs
        ]
        top_k = sorted(
            (-float(sum(user_vector * artist_factors[a])), a) for a in candidates
        )[:21]
        expected += [
            (user, rank, a, names[a], -score, counts[a])
            for rank, (score, a) in enumerate(top_k, 1)
        ]
    assert expected
    assert_close_rows(
        to_sorted_tuples(training.recommend_for_newcomers(spark, odd_dir)),
        expected,
        1e-9,
    )


def test_fold_in_adds_new_users_and_preserves_existing_factors(
    spark, odd_dir, tmp_path
):
    user_factors, artist_factors, feedback = get_new_user_feedback(odd_dir)
    counts = Counter(row[0] for row in feedback)
    expected = [
        (user, factor, weight, counts[user])
        for user, vector in solve_least_squares(feedback, artist_factors).items()
        for factor, weight in enumerate(vector.tolist())
    ]
    assert expected
    assert_close_rows(
        to_sorted_tuples(training.fold_in_new_users(spark, odd_dir, str(tmp_path))),
        expected,
        1e-9,
    )
    saved_factors = dict(to_sorted_tuples(Store(spark, tmp_path).read("user_factors")))
    assert set(saved_factors) == set(user_factors) | set(counts)
    assert all(
        repr(saved_factors[user]) == repr(vector)
        for user, vector in user_factors.items()
    )


def train_test_split(data_dir):
    ratings = query_used_ratings(data_dir)
    return [r for r in ratings if (r[0] + r[1]) % 5], [
        r for r in ratings if (r[0] + r[1]) % 5 == 0
    ]


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_holdout_evaluation(spark, request, dataset, tmp_path):
    data_dir = request.getfixturevalue(dataset)
    train, test = train_test_split(data_dir)
    users = {row[0] for row in train}
    artists = {row[1] for row in train}
    rows = to_sorted_tuples(evaluation.evaluate_holdout(spark, data_dir, str(tmp_path)))
    expected = [
        (u, a, n, u in users and a in artists)
        for (u, a), n in Counter(row[:2] for row in test).items()
    ]
    assert [(*row[:3], row[4]) for row in rows] == sort_rows(expected)
    assert all((row[5] is not None) == row[4] for row in rows)

    scorable = [row for row in rows if row[4]]
    train_mean = np.mean([row[2] for row in train])
    rmse, baseline_rmse = (
        root_mean_square([(baseline or r[5]) - r[3] for r in scorable])
        for baseline in (None, train_mean)
    )
    report = to_sorted_tuples(Store(spark, tmp_path).read("report"))
    assert_close_rows(report, [(rmse, baseline_rmse, len(scorable) / len(rows))])
    if dataset == "sample_dir":
        assert rmse <= 0.75 * baseline_rmse


def test_ranking_evaluation_reports_holdout_recall_and_mrr(spark, odd_dir, tmp_path):
    train, test = train_test_split(odd_dir)
    names = dict(to_sorted_tuples(read_table(odd_dir, "artists")))
    counts = Counter(row[1] for row in train)
    popular_artists = sorted(
        (artist for artist in names if counts[artist] >= 25),
        key=lambda artist: (-counts[artist], artist),
    )
    rated_pairs = {row[:2] for row in train}
    relevant_by_user = defaultdict(set)
    for user, artist, rating in test:
        if (
            rating >= 8
            and artist in popular_artists
            and user in {user for user, _ in rated_pairs}
        ):
            relevant_by_user[user].add(artist)

    data_dir = write_tables(tmp_path / "in", ratings=train, artists=list(names.items()))
    most_rated = {
        user: [
            artist for artist in popular_artists if (user, artist) not in rated_pairs
        ]
        for user in relevant_by_user
    }
    recs_by_method = {"model": defaultdict(list), "most_rated": most_rated}
    for user, _, artist, *_ in to_sorted_tuples(
        training.recommend_top_artists(
            spark, data_dir, length=3, settings=FAST_ALS_SETTINGS
        )
    ):
        recs_by_method["model"][user].append(artist)
    expected = []
    for method, recs in recs_by_method.items():
        hit_ranks = {
            u: [r for r, a in enumerate(recs[u][:3], 1) if a in relevant]
            for u, relevant in relevant_by_user.items()
        }
        recall = np.mean(
            [
                len(hit_ranks[user]) / len(relevant)
                for user, relevant in relevant_by_user.items()
            ]
        )
        expected.append(
            (
                method,
                len(hit_ranks),
                recall,
                np.mean([1 / hits[0] if hits else 0 for hits in hit_ranks.values()]),
            )
        )
    assert_close_rows(
        to_sorted_tuples(
            evaluation.evaluate_holdout_lists(
                spark, odd_dir, length=3, settings=FAST_ALS_SETTINGS
            )
        ),
        expected,
    )


def test_tuning_saves_best_model(spark, sample_dir, tmp_path):
    train, test = train_test_split(sample_dir)
    rows = evaluation.tune_model_settings(spark, sample_dir, str(tmp_path)).collect()
    assert {row[:2] for row in rows} == {
        (rank, label) for rank in (5, 10, 20) for label in ("light", "standard")
    }
    [best] = [row for row in rows if row.best]
    assert best.rmse == min(row.rmse for row in rows)

    store = Store(spark, tmp_path)
    assert store.notes["settings"]["rank"] == best.model_rank
    user_factors, artist_factors = (
        get_valid_vectors(store.read(f"{side}_factors"), best.model_rank)
        for side in ("user", "artist")
    )
    scorable = [
        row for row in test if row[0] in user_factors and row[1] in artist_factors
    ]
    train_mean = np.mean([row[2] for row in train])
    assert {(row.n_train, row.n_test) for row in rows} == {(len(train), len(scorable))}
    assert best.rmse == pytest.approx(
        root_mean_square(
            [user_factors[u] @ artist_factors[a] - r for u, a, r in scorable]
        )
    )
    assert best.rmse <= 0.75 * root_mean_square(
        [train_mean - row[2] for row in scorable]
    )


def test_rating_model_predicts_likes(spark, sample_dir, tmp_path):
    ratings = query_used_ratings(sample_dir)
    users = {r[0] for r in ratings}
    artists = {r[1] for r in ratings}
    rows = to_sorted_tuples(
        evaluation.predict_reaction_likes(spark, sample_dir, str(tmp_path))
    )
    feedback = query_accepted_feedback(sample_dir, "seq, user_id, artist_id, liked")
    assert [row[:5] for row in rows] == [
        (*row, row[1] in users and row[2] in artists) for row in feedback
    ]

    like_scores, dislike_scores = (
        np.array([row[5] for row in rows if row[4] and row[3] == liked])
        for liked in (True, False)
    )
    auc = (np.sign(like_scores[:, None] - dislike_scores).mean() + 1) / 2
    assert auc >= 0.6
    assert_close_rows(
        to_sorted_tuples(Store(spark, tmp_path).read("report")),
        [(auc, (len(like_scores) + len(dislike_scores)) / len(rows))],
    )
