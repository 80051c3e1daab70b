"""Test that every job handles empty input tables and returns its documented columns."""

import pytest

from playrank.cli import discover_all_jobs
from playrank.jobs.evaluation import tune_model_settings
from playrank.sources.schemas import SCHEMAS
from tests.helpers import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.mark.parametrize("job", discover_all_jobs().values(), ids=discover_all_jobs())
def test_handles_empty_input_and_returns_documented_columns(job, job_result, empty_dir):
    table = job_result(empty_dir)
    assert f"Returns `{', '.join(table.column_names)}`" in " ".join(job.__doc__.split())
    result = table.to_pylist()
    if job is tune_model_settings:
        assert [row["rmse"] for row in result] == [None] * 6
        assert [
            (row["model_rank"], row["regularisation"]) for row in result if row["best"]
        ] == [(5, "standard")]
    else:
        assert result == []
