"""Large-table plans for ranks, running totals and lookups match plain windows and joins."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from vitalpanel.operators.lookup import select_hot_entries, join_lookup
from vitalpanel.operators.ordering import with_rank, with_running_total
from vitalpanel.sources.scratch import measure_table, checkpoint_with_size

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Skewed data with half the rows in one group, and nulls and ties in both team and score."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 200) END AS team",
        "nullif(id * 37 % 101, 5) AS score",
        "id % 4 AS copies",
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_rank(rows, within):
    order = [F.desc("score")]
    expected = rows.withColumn(
        "place", F.rank().over(Window.partitionBy(*within).orderBy(*order))
    )
    assert_rows_equal(
        with_rank(checkpoint_with_size(rows), "place", order, within),
        expected.collect(),
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_total(rows, within):
    running_total = F.sum("copies").over(Window.partitionBy(*within).orderBy("score"))
    actual = with_running_total(
        checkpoint_with_size(rows), "so_far", "copies", ["score"], within
    )
    assert_rows_equal(actual, rows.withColumn("so_far", running_total).collect())


def test_large_group_is_ranked_across_multiple_partitions(rows):
    ranked_df = with_rank(checkpoint_with_size(rows), "place", ["id"], ["team"])
    partitioned_rows = ranked_df.selectExpr(
        "team", "spark_partition_id() AS task", "place"
    ).collect()
    assert len({row.task for row in partitioned_rows if row.team == "hot"}) > 1


def test_lookup_matches_left_join(rows):
    teams = rows.filter("team != '13'").groupBy("team").agg(F.count("*").alias("size"))
    expected = rows.join(teams, "team", "left")
    assert_rows_equal(
        join_lookup(rows, checkpoint_with_size(teams), ["team"], "size"),
        expected.collect(),
    )


def test_lookup_does_not_shuffle_hot_key_into_one_partition(rows):
    teams = checkpoint_with_size(rows.groupBy("team").agg(F.count("*").alias("size")))
    joined_df = join_lookup(rows, teams, ["team"], "size")
    partitioned_rows = joined_df.selectExpr(
        "*", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in partitioned_rows if row.team == "hot"}) > 1


def test_hot_entries_are_selected_within_byte_budget_without_shuffle(spark, capsys):
    lookup_df = spark.range(0, 5000, 1, 4).selectExpr(
        "if(id = 0, repeat('x', 1000000), string(id)) AS team",
        "if(id < 20, 9000, 2) AS size",
    )
    hot_df = select_hot_entries(checkpoint_with_size(lookup_df).frame, "size", 2000)
    assert_rows_equal(hot_df.select("team"), [(str(team),) for team in range(1, 20)])
    assert measure_table(hot_df).total_bytes <= 2000
    hot_df.explain()
    assert not re.search("Exchange|TakeOrdered|Limit", capsys.readouterr().out)
