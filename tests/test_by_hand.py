"""Small test cases with hand-computed expected results."""

from datetime import datetime

import pytest

from playrank.jobs import nodes, player, popularity, serving
from tests.helpers import make_reaction, to_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """User 7 prefers low IDs, has rated artist 1, logs in, and reacts to artists 2-42 in order, liking even IDs.

    Cold-start user 8 has rated artist 100 and dislikes artist 2. Artists 99 and 100 have the most ratings.
    """
    artist_ids = range(1, 101)
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        artists=[(artist, f"a{artist}") for artist in artist_ids],
        artist_factors=[
            (artist, [101.0 - artist] + [0.0] * 9) for artist in artist_ids
        ],
        user_factors=[(user, [1.0] + [0.0] * 9) for user in (7, 9)],
        ratings=[(9, artist, 5.0) for artist in [*artist_ids] * 25 + [99, 100] * 2]
        + [(7, 1, 5.0), (8, 100, 5.0)],
        reactions=[
            make_reaction(0, 7),
            *(make_reaction(n, 7, f"a{n + 1}", n % 2 == 1) for n in range(1, 42)),
            make_reaction(50, 8, "a2", False),
        ],
    )


def test_fixed_playlist_wraps_after_twenty_reactions(spark, folder):
    served = {
        seq: tuple(rest)
        for seq, _, *rest in to_sorted_tuples(player.serve_playlists(spark, folder))
    }
    assert [served[seq] for seq in (0, 1, 20, 21, 41, 50)] == [
        (None, None, "magica"),
        (1, 2, "a2"),
        (20, 21, "a21"),
        (1, 2, "a2"),
        (1, 2, "a2"),
        (1, None, None),
    ]


def test_pages_refresh_every_twenty_reactions_and_exclude_seen_artists(spark, folder):
    expected = [
        (seq, rank, 7, seq + 1 + rank) for seq in (1, 21, 41) for rank in range(1, 21)
    ]
    assert to_sorted_tuples(player.refresh_playlist_pages(spark, folder)) == expected


def test_reaction_is_attributed_to_previously_served_rank(spark, folder):
    rates = to_sorted_tuples(player.like_rate_by_rank(spark, folder))
    assert [rates[0], rates[1], rates[20]] == [
        (0, 2, 1, 1, 0.5),
        (1, 2, 0, 2, 0.0),
        (20, 2, 2, 0, 1.0),
    ]


def test_session_summary_counts_three_pages_for_41_reactions(spark, folder):
    timestamps = [datetime(2025, 3, 1)] * 2
    assert to_sorted_tuples(player.session_summaries(spark, folder)) == [
        (7, 1, *timestamps, 41, 21, 20, 3),
        (8, 0, *timestamps, 1, 0, 1, 1),
    ]


def test_cold_start_user_gets_most_rated_unseen_artists(spark, folder):
    recommendations_df = serving.cold_start_lists(spark, folder, length=3)
    assert to_sorted_tuples(recommendations_df) == [
        (8, 1, 99, "a99", 27),
        (8, 2, 1, "a1", 26),
        (8, 3, 3, "a3", 25),
    ]


def test_co_rated_artists_counts_distinct_users(spark, tmp_path):
    pairs = [(1, 10), (1, 10), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (4, 40)]
    data_dir = write_tables(tmp_path, ratings=[(*pair, 5.0) for pair in pairs])
    result_df = popularity.co_rated_artists(spark, data_dir, count=1, min_ratings=1)
    assert to_sorted_tuples(result_df) == [
        (10, 1, 20, 2, 1.0),
        (20, 1, 10, 2, 1.0),
        (30, 1, 10, 1, 1 / 3),
    ]


def test_node_agreement_uses_only_requests_both_nodes_answered(spark, tmp_path):
    bodies = {
        (1, 0): "ab",
        (1, 1): "bc",
        (2, 0): "a",
        (2, 1): "a",
        (3, 0): "a",
        (3, 1): "",
    }
    replies = [
        (*key, 9, str([[name, 1, 1] for name in names]).replace("'", '"'))
        for key, names in bodies.items()
    ]
    assert to_sorted_tuples(
        nodes.node_agreement(spark, write_tables(tmp_path, node_replies=replies))
    ) == [(0, 1, 2, 2, 2 / 3)]
