"""Test commits, upserts and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows_equal
from vitalpanel.sources import keyed_table, scratch
from vitalpanel.sources.keyed_table import KeyedTable
from vitalpanel.sources.store import Store
from vitalpanel.sources.tables import create_small_table


def test_read_unions_commits_and_read_latest_returns_last_write(spark, tmp_path):
    Store(spark, str(tmp_path)).append(numbers=spark.range(2), other=spark.range(7, 8))
    Store(spark, str(tmp_path)).append(numbers=spark.range(2, 3))
    store = Store(spark, str(tmp_path))
    assert_rows_equal(store.read("numbers"), [(0,), (1,), (2,)])
    assert_rows_equal(store.read_latest("numbers"), [(2,)])
    assert_rows_equal(store.read_latest("other"), [(7,)])


def test_duplicate_commit_number_is_ignored(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(4, numbers=spark.range(1))
    store.commit(4, numbers=spark.range(5))
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_failed_commit_publishes_no_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    failing_df = spark.range(1).selectExpr("if(id = 0, raise_error('stop'), id) AS id")
    with pytest.raises(SparkRuntimeException):
        store.append(good=spark.range(3), bad=failing_df)
    with pytest.raises(FileNotFoundError):
        store.read("good")
    store.append(good=spark.range(3), bad=spark.range(1))
    assert (store.last_number(), store.read("good").count()) == (0, 3)


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_FOLD", 3)
    schema = "name string, version int"
    table = KeyedTable(
        spark, str(tmp_path), create_small_table(spark, [], schema).schema, ["name"]
    )
    expected = {}
    assert table.read().isEmpty()
    for version, names in enumerate(
        [["a", None], ["b"], ["a"], [None, "c"], [], ["b"], ["c"]]
    ):
        changes = dict.fromkeys(names, version)
        table.upsert(create_small_table(spark, changes.items(), schema), version)
        expected |= changes
        assert_rows_equal(table.read(), expected.items())


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "UPSERTS_PER_FOLD", 8)
    large_df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS content")
    table = KeyedTable(spark, str(tmp_path), large_df.schema, ["id"])
    table.upsert(large_df, 0)
    for version in range(1, 49):
        table.upsert(
            create_small_table(spark, [(version % 30, str(version))], large_df.schema),
            version,
        )
    assert [path.parts[-3] for path in tmp_path.glob("*/*/snapshot")] == ["0000000007"]

    df = table.read()
    assert df.count() == 20_000
    assert_rows_equal(
        df.filter("length(content) < 3"), [(n % 30, str(n)) for n in range(19, 49)]
    )
    commits = {int(Path(file).parts[-4]) for file in df.inputFiles()}
    assert commits == {7, 47, 48}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partitioned_rows = (
            table.read().selectExpr("content", "spark_partition_id() AS task").collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # Snapshot rows bypass the window, so they share no partition with the updated rows.
    updated_partitions, snapshot_partitions = (
        {row.task for row in partitioned_rows if (len(row.content) < 3) == is_updated}
        for is_updated in (1, 0)
    )
    assert updated_partitions.isdisjoint(snapshot_partitions)


def test_size_measurement_triggers_no_extra_job(spark):
    spark.sparkContext.setJobGroup("measuring", "")
    table = scratch.checkpoint_with_size(
        spark.range(10).selectExpr("id", "'abc' AS text")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (table.row_count, table.total_bytes) == (
        10,
        10 * (2 * scratch.BYTES_PER_FIELD + 3),
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("measuring")) <= 1


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "any").startswith(root)


def test_staging_cleanup_removes_only_staged_table(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    original_paths = set(root.iterdir())
    with scratch.staged(spark.range(3), "any") as staged_df:
        assert staged_df.count() == 3
        assert len(set(root.iterdir()) - original_paths) == 1
    assert set(root.iterdir()) == original_paths


def make_stub_session(master: str, checkpoint_dirs: list[str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_required_outside_local_mode():
    checkpoint_dirs = []
    assert [
        scratch.scratch_root(make_stub_session("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(make_stub_session("yarn", checkpoint_dirs))
