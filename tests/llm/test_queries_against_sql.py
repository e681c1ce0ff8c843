"""Check corpus queries that have a SQL equivalent against their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.support import assert_rows_equal
from vitalpanel.llm import queries


@pytest.mark.parametrize("query", [queries.duplicate_groups, queries.nearest_vectors])
def test_matches_reference_sql_on_sample_tables(spark, small_data, query):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{small_data}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_reference_sql(query))
        actual_df = query(spark, small_data)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())
