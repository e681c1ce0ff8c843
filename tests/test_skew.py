"""Test skew handling: small and large areas use different plans that return the same rows."""

import re
from collections import Counter
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.made_up import TYPED_SCHEMA
from tests.support import assert_rows_equal
from vitalpanel.operators import skew
from vitalpanel.operators.population import excess_mortality
from vitalpanel.operators.quality import conflicting_records
from vitalpanel.sources.tables import create_small_table


@pytest.fixture(params=[100, 3, 0], ids=["small", "mixed", "large"])
def any_plan(request, monkeypatch):
    """Vary the threshold so no areas, areas with over three rows, or all areas count as large."""
    monkeypatch.setattr(skew, "ALWAYS_SMALL_ROWS", request.param)


@pytest.fixture
def pooled(spark):
    """Weighted records, half of which share one (year, race, sex) key in area 999."""
    return spark.range(4 * skew.ALWAYS_SMALL_ROWS).selectExpr(
        "id AS record_id",
        "if(id % 2 = 0, 999, id % 100) AS area_id",
        "int(2000 + id % 2) AS data_year",
        "string(id % 2) AS race",
        "string(id % 2) AS sex",
        "float(id % 90) AS life_expectancy",
        "float(id % 700) AS death_rate",
        "1 + id % 7 AS weight",
    )


def test_only_hot_keys_count_as_large_groups(pooled):
    large_df = pooled.filter(skew.in_large_group(pooled, "area_id"))
    assert_rows_equal(large_df.select("area_id").distinct(), [(999,)])


def test_hot_null_key_does_not_drop_small_groups(pooled):
    df = pooled.selectExpr("nullif(area_id, 999) AS area_id")
    small_df = df.filter(~skew.in_large_group(df, "area_id")).dropna()
    assert small_df.count() == pooled.count() / 2


def test_large_groups_are_capped_to_most_frequent_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "ALWAYS_SMALL_ROWS", 0)
    max_groups = skew.LARGE_GROUPS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    df = spark.range((max_groups + 5) ** 2).selectExpr("int(sqrt(id)) AS team")
    small_df = df.filter(~skew.in_large_group(df, "team"))
    assert_rows_equal(small_df.distinct(), [(team,) for team in range(5)])


def test_is_skewed_requires_many_rows_for_one_key(pooled):
    assert skew.is_skewed(pooled, "area_id")
    assert not skew.is_skewed(pooled, "area_id", "record_id")
    assert not skew.is_skewed(pooled.filter("record_id < 100"), "area_id")
    assert not skew.is_skewed(pooled.filter("record_id < 0"), "area_id")


@pytest.mark.usefixtures("as_if_large")
def test_salting_splits_only_large_groups_and_colocates_duplicates(pooled):
    df = pooled.select("area_id", "death_rate")
    salted_df = skew.repartition_with_salt(df, "area_id", df.area_id == 999)
    partitioned_rows = set(
        salted_df.selectExpr(*df.columns, "spark_partition_id() AS task").collect()
    )
    partitions_per_area = Counter(
        area for area, _ in {(row.area_id, row.task) for row in partitioned_rows}
    )
    assert [area for area, count in partitions_per_area.items() if count > 1] == [999]
    assert len(partitioned_rows) == df.distinct().count()


@pytest.mark.parametrize("flooded", [False, True])
def test_excess_mortality_deduplicates_before_shuffle_only_when_heavily_duplicated(
    pooled, capsys, flooded
):
    constant_columns = dict.fromkeys(
        ["life_expectancy", "death_rate", "weight"], F.lit(70)
    )
    excess_mortality(
        pooled.withColumns(constant_columns) if flooded else pooled
    ).explain()
    _, pre_shuffle_plan = re.split(
        r"hashpartitioning\(CASE WHEN .*999", capsys.readouterr().out
    )
    assert ("HashAggregate" in pre_shuffle_plan) == flooded


@pytest.mark.usefixtures("any_plan")
def test_excess_mortality_on_edge_cases(spark):
    # Synthetic rows: id, area, year, race, sex, life expectancy, death rate and weight.
    records = [
        (1, 1, 2000, "Ash", "Male", nan, 1000.0, 100),
        (1, 1, 2000, "Ash", "Male", None, 1000.0, 100),
        (2, 1, 2000, "Ash", "Male", 0.0, 0.0, 100),
        (3, 1, 2000, "Ash", "Male", 0.0, 0.0, 200),
        (4, 1, 2005, "Ash", "Male", 70.0, 800.0, 1000),
        (5, 1, 2006, "Ash", "Male", 70.0, 600.0, 1000),
        (6, 2, 2004, "Ash", "Male", 70.0, 100.0, 10),
        (7, 2, 2005, "Ash", "Male", 70.0, 200.0, 1000),
        (8, 3, -(2**31), "", "", 70.0, 0.0, 10),
        (9, 3, 1 - 2**31, "", "", 70.0, 100.0, 1000),
    ]
    duplicates = [
        *records[:2],
        records[7],
        (10, 1, 2000, "Ash", "Male", -0.0, -0.0, 100),
    ]
    invalid_records = [
        (11, None, 2000, "Ash", "Male", 70.0, 900.0, 100),
        (12, 1, None, "Ash", "Male", 70.0, 900.0, 100),
        (13, 1, 2000, None, "Male", 70.0, 900.0, 100),
        (14, 1, 2000, "Ash", None, 70.0, 900.0, 100),
        (15, 1, 2000, "Ash", "Male", 70.0, 900.0, None),
        *((16, 1, 2000, "Ash", "Male", 70.0, rate, 100) for rate in (None, nan, inf)),
    ]
    df = create_small_table(
        spark, records + duplicates + invalid_records, f"{TYPED_SCHEMA}, weight bigint"
    )
    assert_rows_equal(
        excess_mortality(df.repartition(3)),
        [
            (2000, "Ash", "Male", 1, 0, None, None, None, None),
            (2004, "Ash", "Male", 1, 0, None, None, None, None),
            (2005, "Ash", "Male", 2, 2, 2000, 10.0, 5.0, 2.0),
            (2006, "Ash", "Male", 1, 1, 1000, 6.0, 8.0, 0.75),
            (-(2**31), "", "", 1, 0, None, None, None, None),
            (1 - 2**31, "", "", 1, 1, 1000, 1.0, 0.0, None),
        ],
    )


def test_conflicting_records_sorts_small_areas_and_aggregates_large_areas(
    pooled, capsys
):
    conflicting_records(pooled).explain()
    small_plan, large_plan, _ = capsys.readouterr().out.split("Range (")
    assert re.search(r"Filter .*NOT .*999", small_plan)
    assert [
        small_plan.count(operator) for operator in ("Exchange", "Sort", "Aggregate")
    ] == [1, 1, 0]
    assert not re.search("Sort|Window|REPARTITION", large_plan)


@pytest.mark.usefixtures("any_plan")
def test_conflicting_records_on_edge_cases(spark):
    # Synthetic rows: id, area, year, race, sex, life expectancy and death rate.
    records = [
        (5, 1, 2000, "Ash", "Male", -0.0, None),
        (2, 1, 2000, "Ash", "Male", 0.0, None),
        (3, 1, 2000, "Ash", "Male", 0.0, 0.0),
        (4, 1, 2000, "Ash", "Male", nan, nan),
        (4, 1, 2000, "Ash", "Male", nan, nan),
        (6, 1, 2000, "ash", "Male", 70.0, 900.0),
        (7, 2, 2000, "", "", -0.0, -0.0),
        (8, 2, 2000, "", "", -0.0, 0.0),
        (9, 3, 2000, "Ash", "Male", None, 900.0),
        (None, 3, 2000, "Ash", "Male", inf, 900.0),
    ]
    null_key_records = [
        (10, None, 2000, "Ash", "Male", 70.0, 900.0),
        (11, 1, None, "Ash", "Male", 70.0, 900.0),
        (12, 1, 2000, None, "Male", 70.0, 900.0),
        (13, 1, 2000, "Ash", None, 70.0, 900.0),
    ]
    df = create_small_table(
        spark, records + 2 * null_key_records, TYPED_SCHEMA
    ).repartition(3)
    actual = conflicting_records(df).collect()
    assert_rows_equal(
        actual,
        [
            (1, 2000, "Ash", "Male", 5, 3, 2, 5, 0.0, nan),
            (2, 2000, "", "", 2, 1, 7, 8, 0.0, 0.0),
            (3, 2000, "Ash", "Male", 2, 2, 9, 9, inf, inf),
        ],
    )
    assert "-0.0" not in str(actual)
    expected_by_sex = [("Male", 14, 6, 2, 12, 0.0, nan), ("", 2, 1, 7, 8, 0.0, 0.0)]
    assert_rows_equal(conflicting_records(df, ["sex"]), expected_by_sex)
