"""Test that the corpus jobs run from the command line and recover from executor loss."""

import pytest

from playrank.cli import discover_jobs, main
from playrank.llm import jobs
from tests import test_lost_executors
from tests.helpers import to_sorted_tuples

lost_executors = test_lost_executors.lost_executors


def test_job_accepts_cli_options(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        ["document_fingerprints", small_dir, "--window", "9", "--result", result_path],
        discover_jobs(jobs),
    )
    assert sorted(spark.read.parquet(result_path).collect()) == sorted(
        jobs.document_fingerprints(spark, small_dir, window=9).collect()
    )


@pytest.mark.parametrize(
    "job", [jobs.suffix_array_dedup, jobs.near_duplicates], ids=lambda job: job.__name__
)
def test_lost_shuffle_output_does_not_change_results(spark, small_dir, request, job):
    baseline_rows = to_sorted_tuples(job(spark, small_dir))
    request.getfixturevalue("lost_executors")
    assert to_sorted_tuples(job(spark, small_dir)) == baseline_rows
