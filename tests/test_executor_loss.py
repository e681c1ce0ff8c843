"""Test that multi-stage queries recover from losing shuffle output and cached blocks mid-run."""

from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_rows_equal
from vitalpanel.plans.catalog import all_queries

# Spark aborts a stage after four consecutive failed attempts.
EXECUTOR_LOSS_COUNT = 3
SECONDS_BETWEEN_LOSSES = 0.6


def lose_executor_data(spark: SparkSession, finished: Event) -> None:
    """Simulate executor loss by removing the only executor's shuffle output and cached blocks."""
    env = spark._jsc.sc().env()
    for _ in range(EXECUTOR_LOSS_COUNT):
        if finished.wait(SECONDS_BETWEEN_LOSSES):
            return
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["area_robust_outliers", "area_year_effects", "regression_job"]
)
def test_result_is_unchanged_after_executor_loss(spark, odd_data, name):
    query = all_queries()[name]
    expected_rows = query(spark, odd_data).collect()
    finished = Event()
    fault_injector = Thread(target=lose_executor_data, args=(spark, finished))
    fault_injector.start()
    try:
        assert_rows_equal(query(spark, odd_data), expected_rows)
    finally:
        finished.set()
        fault_injector.join()
