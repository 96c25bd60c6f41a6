"""Tests for the corpus query CLI."""

from paxdesk.llm import queries
from paxdesk.llm.__main__ import main
from tests.comparing import assert_same_rows


def test_writes_query_result_as_parquet(spark, small_data, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            small_data,
            "--output",
            f"{tmp_path}/rows",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rows"),
        queries.benchmark_contamination(spark, small_data),
    )
