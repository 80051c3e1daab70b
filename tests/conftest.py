import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from playrank.operators import model, search
from playrank.session import apply_defaults, session_builder
from tests.odd_rows import write_edge_case_dataset

# Force large-scale query plans on small tables: no automatic broadcast joins, many partitions and Arrow batches.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("playrank tests")
        .master("local[*,3]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return apply_defaults(session)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def settings_for_test(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def finished_jobs() -> dict:
    return {}


@pytest.fixture
def job_result(request, spark, finished_jobs):
    """Return a function that gets the job's output for a dataset, in tests parametrised by `job`.

    Small jobs leave most cores idle, so the first case runs the jobs of all selected cases concurrently.
    """

    def get_result(data_dir: str):
        if request.function not in finished_jobs:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                finished_jobs[request.function] = {
                    case: pool.submit(
                        lambda job: job(spark, data_dir).toArrow(),
                        case.callspec.params["job"],
                    )
                    for case in cases
                }
        return finished_jobs[request.function][request.node].result()

    return get_result
