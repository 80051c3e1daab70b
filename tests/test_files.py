"""Tests for file ingestion and export jobs. The malformed lines are synthetic test data."""

import csv
import io
import json
from collections import Counter, defaultdict

import pytest

from playrank.jobs import feedback, nodes, preparation, serving, tracks
from playrank.operators.node_lists import parse_replies, filter_valid_entries
from playrank.sources.dataset import Dataset, FileFormat
from playrank.sources.records import BadInputError
from playrank.sources.store import Store
from playrank.sources.text_files import read_lines
from tests.helpers import (
    read_csv_text,
    sort_rows,
    make_reaction,
    read_table,
    to_sorted_tuples,
    write_tables,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(tmp_path):
    def write_input_file(name: str, text: str) -> str:
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(tmp_path / "in")

    return write_input_file


def records(spark, out_dir, name):
    return list(
        csv.reader(
            io.StringIO(read_csv_text(Store(spark, out_dir), name), newline=""),
            strict=True,
        )
    )


def test_preserves_line_order_across_files_and_splits(
    spark, deliver, settings_for_test
):
    settings_for_test(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    deliver("b.txt", "".join(f"{n}\n" for n in range(40, 2000)))
    deliver("c.txt", "2000")
    data_dir = deliver("a.txt", "".join(f"{n}\r\n" for n in range(40)))
    locations = (
        [("a.txt", n + 1) for n in range(40)]
        + [("b.txt", n + 1) for n in range(1960)]
        + [("c.txt", 1)]
    )
    assert to_sorted_tuples(read_lines(spark, data_dir)) == [
        (n, *location, str(n)) for n, location in enumerate(locations)
    ]


def test_prepared_files_round_trip_and_are_overwritten_on_rerun(
    spark, odd_dir, deliver, out
):
    preparation.prepare_dataset(
        spark,
        deliver("plays.tsv", "u\ta\tA\t400\nu\tb\t\t107\nbad line\nv\ta\t\t0\n"),
        out,
    )
    assert sorted(records(spark, out, "ratings.csv")) == [
        ["0", "0", "10.0"],
        ["0", "1", "2.67"],
    ]
    assert records(spark, out, "artists.csv") == [["0", "A"]]
    assert to_sorted_tuples(Store(spark, out).read("rejected_lines")) == [
        ("plays.tsv", 2, "bad line")
    ]

    ratings_df = preparation.prepare_dataset(spark, odd_dir, out)
    prepared = Dataset(spark, out)
    assert to_sorted_tuples(prepared.ratings().drop("line")) == to_sorted_tuples(
        ratings_df.select("user_id", "artist_id", "rating")
    )
    assert to_sorted_tuples(prepared.artists()) == to_sorted_tuples(
        ratings_df.select("artist_id", "artist_name").dropna().distinct()
    )


def test_prepare_accepts_any_file_name_and_drops_empty_keys(spark, deliver):
    data_dir = deliver("march.tsv", "u\t\tno key\t90\n\ta\tA\t1\nu\ta\tA\t3\n")
    ratings_df = preparation.prepare_dataset(
        spark, f"{data_dir}/march.tsv", drop_empty_keys=True
    )
    assert to_sorted_tuples(ratings_df) == [(2, 0, 0, "A", 10.0)]


def test_play_log_conversion_and_encoding_preserve_order(spark, deliver, tmp_path, out):
    long_name = 'x, "y" \\' * 20_000
    data_dir = deliver(
        "plays.tsv",
        f"v\tb\t {long_name}\t+4\nthree\tfields\tonly\nu\t\t#b\t\nv\ta\tA\t1.5\nv\ta\tA\t2\n",
    )
    converted_df = preparation.convert_play_log(spark, data_dir, out)
    expected_lines = [
        f"{row.csv_line},{row.seq}" for row in converted_df.filter("ok").collect()
    ]
    assert sorted(read_csv_text(Store(spark, out), "plays.csv").splitlines()) == sorted(
        expected_lines
    )
    assert to_sorted_tuples(Store(spark, out).read("quarantine")) == [
        (1, "three\tfields\tonly"),
        (3, "v\ta\tA\t1.5"),
    ]

    encoded_df = preparation.encode_play_ids(spark, out, str(tmp_path / "encoded"))
    assert to_sorted_tuples(encoded_df) == [
        (0, 0, 0, f" {long_name}", 4),
        (2, 1, 1, "#b", None),
        (4, 0, 2, "A", 2),
    ]
    written_df = Store(spark, tmp_path / "encoded").read("encoded_plays.csv")
    assert to_sorted_tuples(written_df.select(encoded_df.columns)) == to_sorted_tuples(
        encoded_df
    )


def test_plain_csv_is_scaled_in_line_order_to_two_decimals(spark, deliver, out):
    data_dir = deliver("plays.csv", 'u,a,"A, ""B""",80\nv,a,A,0\nu,b,B,40\nu,c,C,1\n')
    preparation.scale_plays_by_run_head(spark, data_dir, out)
    assert sorted(
        records(spark, out, "rated_plays.csv"), key=lambda record: record[-1]
    ) == [
        ["u", "a", 'A, "B"', "20.00", "0"],
        ["v", "a", "A", "", "1"],
        ["u", "b", "B", "10.00", "2"],
        ["u", "c", "C", "0.25", "3"],
    ]


def test_id_dictionary_updates_are_append_only_and_idempotent(
    spark, tmp_path, deliver, out
):
    write_tables(tmp_path / "in", play_log=[(0, "u", "a", "A", 1)])
    initial_rows = to_sorted_tuples(
        preparation.extend_id_dictionaries(
            spark, deliver("plays.tsv", "w\ta\tA\t1\n"), out
        )
    )
    assert initial_rows == [
        ("artist", "a", 0, False),
        ("user", "u", 0, False),
        ("user", "w", 1, True),
    ]
    assert (
        to_sorted_tuples(
            preparation.extend_id_dictionaries(spark, str(tmp_path / "in"), out)
        )
        == initial_rows
    )
    extended_df = preparation.extend_id_dictionaries(
        spark, deliver("plays.tsv", "v\t\t\t\nw\ta\tA\t1\n"), out
    )
    assert to_sorted_tuples(extended_df) == sort_rows(
        initial_rows + [("user", "v", 2, True), ("artist", "", 1, True)]
    )


def test_clean_ratings_quarantines_malformed_lines_or_raises_in_strict_mode(
    spark, deliver, out
):
    data_dir = deliver(
        "ratings.csv", '1,2,3.5\n,2,3\n\n1,2\n"1", 2 ,0.00,x\na,2,3\n1,2,"3\n'
    )
    with pytest.raises(BadInputError):
        preparation.clean_ratings_file(spark, data_dir, out, strict=True)
    assert Store(spark, out).version == 0
    preparation.clean_ratings_file(spark, data_dir, out)
    assert sorted(records(spark, out, "ratings.csv")) == [
        ["1", "2", "0.0"],
        ["1", "2", "3.5"],
    ]
    assert to_sorted_tuples(Store(spark, out).read("quarantine")) == [
        (5, "a,2,3"),
        (6, '1,2,"3'),
    ]
    assert preparation.clean_ratings_file(spark, out, strict=True).count() == 2


def test_strict_mode_skips_configured_headers_and_incomplete_rows(spark, deliver):
    deliver("artists.csv", "id,name\n2,two\n")
    data_dir = deliver("ratings.csv", 'u,a,r\n1,2,3\n,5,"3\nu,a,r\n')
    assert to_sorted_tuples(
        preparation.clean_ratings_file(spark, data_dir, header="u,a,r", strict=True)
    ) == [(1, 1, 2, 3.0)]
    assert to_sorted_tuples(
        Dataset(
            spark, data_dir, FileFormat(artists_header="id,name"), strict=True
        ).artists()
    ) == [(2, "two")]
    with pytest.raises(BadInputError):
        Dataset(spark, data_dir, strict=True).artists()


def test_unclosed_quote_rejects_only_the_affected_line(spark, deliver):
    dataset = Dataset(
        spark, deliver("artists.csv", '1,one\n2,"two\n3,three\n4,fo\rur\r\n')
    )
    assert to_sorted_tuples(dataset.artists()) == [
        (1, "one"),
        (3, "three"),
        (4, "fo\rur"),
    ]
    assert to_sorted_tuples(dataset.rejections()["rejected_lines"]) == [
        ("artists.csv", 1, '2,"two')
    ]


def test_quoted_newline_does_not_create_spurious_user(spark, deliver, out):
    data_dir = deliver("plays.csv", 'u,a,"two\nlines",5\nv,b,B,x7\nw,b,B,1\n')
    assert to_sorted_tuples(preparation.encode_play_ids(spark, data_dir, out)) == [
        (3, 0, 0, "B", 1)
    ]
    assert [
        row[2] for row in to_sorted_tuples(Store(spark, out).read("rejected_lines"))
    ] == ['u,a,"two', 'lines",5', "v,b,B,x7"]
    encoded_df = preparation.encode_play_ids(spark, data_dir, out, multi_line=True)
    assert to_sorted_tuples(encoded_df) == [
        (0, 0, 0, "two\nlines", 5),
        (2, 1, 1, "B", 1),
    ]
    assert Store(spark, out).row_count("rejected_lines") == 1
    with pytest.raises(BadInputError):
        preparation.encode_play_ids(spark, data_dir, strict=True)


def test_load_publishes_dataset_with_status_for_every_line(spark, deliver, out):
    deliver("ratings.csv", "user,artist,rating\n1,2,3.5\n1,9,1e0\n1,,2\n")
    data_dir = deliver("artists.csv", '02,old\nartist,name\n2,"new, too"\n2,"broken\n')
    with pytest.raises(BadInputError):
        preparation.load_delivered_dataset(spark, data_dir, out, strict=True)
    assert Store(spark, out).version == 0
    lines = to_sorted_tuples(preparation.load_delivered_dataset(spark, data_dir, out))
    assert [line for line in lines if line[2] == "loaded"] == [
        (1, "ratings.csv", "loaded", 1, 2, "new, too", 3.5),
        (2, "artists.csv", "loaded", None, 2, "new, too", None),
        (2, "ratings.csv", "loaded", 1, 9, None, 1.0),
    ]
    counts = {
        (name, status): n
        for name, status, n in to_sorted_tuples(Store(spark, out).read("line_counts"))
    }
    assert (
        counts == Counter(line[1:3] for line in lines)
        and counts["artists.csv", "superseded"] == 1
    )
    assert to_sorted_tuples(Store(spark, out).read("quarantine")) == [
        ("artists.csv", 3, '2,"broken'),
        ("ratings.csv", 3, "1,,2"),
    ]
    loaded = Dataset(spark, out)
    assert (to_sorted_tuples(loaded.ratings()), to_sorted_tuples(loaded.artists())) == (
        [(1, 2, 3.5), (1, 9, 1.0)],
        [(2, "new, too")],
    )


def test_genre_tagging_quarantines_invalid_ratings(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in",
        ratings=[(1, 2, 3.5), (1, 2, 3.5), (1, None, 2.0), (1, 2, float("inf"))],
    )
    preparation.tag_ratings_genre(spark, data_dir, out)
    assert read_csv_text(Store(spark, out), "tagged_ratings.csv") == "1,2,3.5,1\n" * 2
    assert Store(spark, out).row_count("quarantine") == 2


def test_reads_feedback_files_and_reports_skipped_files_and_invalid_lines(
    spark, deliver, out
):
    deliver(
        "feedback/user_5000000012_new_ratings.file", "5,8\r\n\r\nfive,8\r\n6 , 2\r\n"
    )
    deliver("feedback/user_3_new_ratings.file", "5,8\r6,2\n5,2")
    data_dir = deliver("feedback/user_3_new_ratings.file.bak", "9,9\n")
    assert to_sorted_tuples(
        feedback.read_feedback_files(spark, data_dir, out).drop("file_name")
    ) == [
        (1, 5000000012, 5, 8.0),
        (2, 3, 5, 2.0),
        (4, 5000000012, 6, 2.0),
    ]
    assert to_sorted_tuples(Store(spark, out).read("skipped_files")) == [
        ("user_3_new_ratings.file.bak",)
    ]
    assert to_sorted_tuples(
        Store(spark, out).read("invalid_lines").select("line_no", "line")
    ) == [
        (1, "5,8\r6,2"),
        (2, "\r"),
        (3, "five,8\r"),
    ]


def test_posts_are_echoed_as_json(spark, tmp_path, out):
    posts = [(1, 9, None, "\n6,2\n\nx\n5,8.5\n"), (2, 9, None, "x"), (3, 9, None, " ")]
    feedback.parse_feedback_posts(
        spark, write_tables(tmp_path / "in", feedback_posts=posts), out
    )
    responses = {
        post_id: json.loads(body)
        for post_id, body in to_sorted_tuples(Store(spark, out).read("echoes"))
    }
    assert responses == {1: [[9, 6, 2.0], [9, 5, 8.5]], 2: []}
    assert to_sorted_tuples(Store(spark, out).read("quarantine")) == [
        (1, 2, ""),
        (1, 3, "x"),
        (2, 1, "x"),
    ]


def test_feedback_export_adds_new_reactions_without_duplicates(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in",
        artists=[(512, "a")],
        reactions=[make_reaction(5, 7, "a", True)],
    )
    feedback.export_feedback_logs(spark, data_dir, out)
    write_tables(tmp_path / "in", reactions=[make_reaction(3, 7, "a", False)])
    name = "user_7_new_ratings.file"
    assert to_sorted_tuples(feedback.export_feedback_logs(spark, data_dir, out)) == [
        (7, 1, name, "512,2"),
        (7, 2, name, "512,8"),
    ]


def test_top_n_responses_use_node_reply_format(spark, odd_dir, out):
    expected = defaultdict(list)
    for request_id, _, _, _, *entry in to_sorted_tuples(
        serving.answer_top_n_requests(spark, odd_dir, out)
    ):
        expected[request_id].append(entry)
    responses_df = Store(spark, out).read("answers")
    assert {
        request_id: json.loads(body)
        for request_id, _, body in to_sorted_tuples(responses_df)
    } == expected
    parsed_df = filter_valid_entries(
        parse_replies(responses_df.selectExpr("*", "0 AS node"))
    )
    assert parsed_df.count() == sum(
        entry[0] is not None for entries in expected.values() for entry in entries
    )


def test_malformed_node_replies_are_quarantined(spark, tmp_path, out):
    replies = [
        (1, 0, 9, '[["a", 1, 2], ["b"]]'),
        (1, 1, 9, "<html>"),
        (1, 2, 9, None),
        (1, 3, 9, "[]"),
    ] * 2
    nodes.merge_node_lists(
        spark, write_tables(tmp_path / "in", node_replies=replies), out
    )
    assert to_sorted_tuples(
        Store(spark, out).read("quarantine").select("node", "place", "problem", "text")
    ) == [
        (0, 1, "bad_entry", '["b"]'),
        (1, None, "unreadable_body", "<html>"),
        (2, None, "unreadable_body", None),
    ]


def test_invalid_lookup_replies_are_quarantined_and_url_prefix_is_configurable(
    spark, tmp_path, out
):
    replies = [
        (1, "search", "a", '{"artists": {"items": [{"id": "s"}]}}'),
        (2, "search", "a", '{"error": {}}'),
        (3, "top_tracks", "s", '{"tracks": [{"id": "t"}]}'),
        (4, "top_tracks", "s", '{"tracks": ['),
        (5, "albums", "s", '{"items": []}'),
    ]
    data_dir = write_tables(tmp_path / "in", lookup_replies=replies)
    tracks.flatten_lookup_replies(spark, data_dir, out)
    quarantine_df = Store(spark, out).read("quarantine")
    assert to_sorted_tuples(quarantine_df.select("reply_id", "problem")) == [
        (2, "no_list"),
        (4, "unreadable_body"),
    ]
    resolved_df = tracks.resolve_artist_tracks(spark, data_dir, url_prefix="play:")
    assert to_sorted_tuples(resolved_df) == [("a", "s", "t", "top_track", "play:t")]
