"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.made_up import generate_edge_case_tables, write_data_dir
from vitalpanel.operators import lookup, ordering, quantiles, skew
from vitalpanel.plans.catalog import all_queries
from vitalpanel.regression import one_hot
from vitalpanel.session import build_session
from vitalpanel.sources import folders, scratch, store
from vitalpanel.sources.scratch import checkpointed

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose dates wrongly computed in the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["small_data", "odd_data"])
def data(request: pytest.FixtureRequest) -> str:
    """Parametrise a test over the sample dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark: SparkSession) -> Callable[[pytest.FixtureRequest, str], DataFrame]:
    """Return a function that runs the query in a test's ``name`` parameter on a data directory.

    Small queries are latency-bound, so the queries of all selected test cases run concurrently.
    """

    def run_query(name: str, data_dir: str) -> DataFrame:
        return checkpointed(all_queries()[name](spark, data_dir))

    @cache
    def run_queries(names: frozenset[str], data_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(run_query, name, data_dir) for name in sorted(names)
            }

    def get_result(request: pytest.FixtureRequest, data_dir: str) -> DataFrame:
        cases = [
            item for item in request.session.items if item.function is request.function
        ]
        names = frozenset(case.callspec.params["name"] for case in cases)
        return run_queries(names, data_dir)[
            request.node.callspec.params["name"]
        ].result()

    return get_result


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower all size thresholds so that small tables use the query plans meant for large ones."""
    monkeypatch.setattr(ordering, "ONE_RANGE_ROWS", 2)
    monkeypatch.setattr(scratch, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", 30)
    monkeypatch.setattr(quantiles, "FEW_GROUPS", 0)
    monkeypatch.setattr(skew, "ALWAYS_SMALL_ROWS", 200)
    monkeypatch.setattr(one_hot, "CATEGORIES_PER_STEP", 3)
    settings = {
        lookup.BROADCAST_SETTING: "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch):
    """Fail a job's n-th commit once its tables are written, just before or after the marker."""

    @contextmanager
    def inject_failure(n: int, committed: bool = False) -> Iterator[None]:
        commit_counter = count(1)

        def make_marker(spark: SparkSession, path: str) -> None:
            should_fail = next(commit_counter) == n
            if committed or not should_fail:
                folders.make_marker(spark, path)
            if should_fail:
                raise OSError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(store, "make_marker", make_marker)
            yield

    return inject_failure
