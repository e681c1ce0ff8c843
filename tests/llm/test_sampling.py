"""Tests for bounded sampling, using a full table sort as the reference."""

from pyspark.sql import functions as F

from tests.llm.made_up import create_docs_df, make_edge_case_rows
from tests.support import assert_rows_equal
from vitalpanel.llm.sampling import bounded_sample, prefilter_by_hash


def test_sample_is_deduplicated_and_prefilter_limits_row_count(spark):
    df = spark.range(0, 90_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 7, id) AS n"
    )
    expected = df.distinct().orderBy(F.xxhash64("n")).take(500)
    assert_rows_equal(bounded_sample(df, 500), expected)
    assert prefilter_by_hash(df, 500).count() < 3 * 500


def test_returns_all_distinct_rows_when_fewer_than_sample_size(spark):
    df = spark.range(90_000).selectExpr("id % 3 AS n")
    assert_rows_equal(bounded_sample(df, 5), [(0,), (1,), (2,)])


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_docs_df(spark, make_edge_case_rows(100))
    assert_rows_equal(
        bounded_sample(docs_df, 50).select("doc_id", "text"),
        set(make_edge_case_rows(100)),
    )
    assert bounded_sample(docs_df.limit(0), 50).isEmpty()
