"""Test that the CLI passes options to jobs as keyword arguments."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import playrank
from playrank.cli import discover_all_jobs, build_parser, main
from playrank.sources.store import Store
from tests.helpers import write_tables


def test_every_job_has_a_command():
    parser = build_parser()
    for name, job in discover_all_jobs().items():
        assert parser.parse_args([name, "data"]).job is job
        assert name in parser.format_help()


def test_passes_options_settings_and_tables_to_job(spark, odd_dir, tmp_path, capsys):
    pq.write_table(pa.table({"user_id": [3, 4]}), tmp_path / "users.parquet")
    paths = {"--out-dir": "out", "--result": "result", "--users": "users.parquet"}
    options = [f"{flag}={tmp_path / name}" for flag, name in paths.items()]
    main(
        [
            "recommend_top_artists",
            odd_dir,
            *options,
            "--length",
            "2",
            "--rank",
            "3",
            "--iterations",
            "2",
        ]
    )

    assert sorted(pq.read_table(tmp_path / "result")["user_id"].to_pylist()) == [
        3,
        3,
        4,
        4,
    ]
    assert Store(spark, tmp_path / "out").notes["settings"]["rank"] == 3
    assert "lists (4 rows)" in capsys.readouterr().out


def test_preserves_unicode_names_without_utf8_locale(tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        node_replies=[(1, 0, 9, r'[["Björk 🎵", 2, 30], ["\u6771", 1, 30]]')],
    )
    env = os.environ | {
        "LC_ALL": "C",
        "PYTHONPATH": str(Path(playrank.__file__).parents[1]),
    }
    env["PYSPARK_SUBMIT_ARGS"] = "--conf spark.ui.enabled=false pyspark-shell"
    command = [
        sys.executable,
        "-m",
        "playrank",
        "merge_node_lists_distinct",
        data_dir,
        "--result",
        "result",
    ]
    subprocess.run(
        command, cwd=tmp_path, env=env, check=True, capture_output=True, timeout=300
    )
    assert pq.read_table(tmp_path / "result").sort_by("rank")[
        "artist_name"
    ].to_pylist() == ["Björk 🎵", "東"]
