"""Tests that corpus queries match their reference SQL statements run in DuckDB."""

import duckdb
import pytest

from paxdesk.llm import queries, statements
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, medium_data, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{medium_data}/{table_name}.parquet").create_view(
                table_name
            )
        expected = (
            conn.sql(getattr(statements, query.__name__.upper()))
            .to_arrow_table()
            .to_pylist()
        )
    assert_same_rows(query(spark, medium_data), expected)
