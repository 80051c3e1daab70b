"""Test that results are unchanged when simulated executor loss repeatedly drops shuffle output and cached blocks."""

import threading

import pytest

from playrank.jobs import training
from playrank.operators.settings import AlsSettings
from tests.helpers import to_sorted_tuples


@pytest.fixture
def lost_executors(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        # Back off exponentially so that jobs can finish even on slow machines.
        delay_seconds = 1.0
        while not stop_event.wait(delay_seconds := 1.2 * delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


def test_training_is_deterministic_under_executor_loss(spark, odd_dir, request):
    def train():
        return to_sorted_tuples(
            training.build_recommender(
                spark, odd_dir, settings=AlsSettings(iterations=5)
            )
        )

    baseline = train()
    request.getfixturevalue("lost_executors")
    assert train() == baseline
