"""Validate the named queries against their reference SQL."""

import pytest

from paxdesk.plans.catalog import named_queries
from paxdesk.plans.statements import statement_files
from tests.comparing import assert_same_rows, run_queries, run_reference_sql

QUERIES_WITH_SQL = [name for name in named_queries() if name in statement_files()]
QUERIES_WITHOUT_SQL = [name for name in named_queries() if name not in QUERIES_WITH_SQL]

SIZE_DEPENDENT_QUERIES = [
    "cross_tenant_command_audit",
    "daily_ticket_backlog",
    "duplicate_tickets",
    "operator_portal_views",
    "publish_tenant_reviews",
    "purge_tenant_tickets",
    "sync_ticket_store",
    "ticket_command_outcomes",
    "ticket_queue_pages",
    "ticket_status_history",
    "ticket_transitions",
    "triage_with_stored_model",
    "upsert_cleaned_reviews",
    "user_visible_tickets",
]


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def outcomes(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_queries(spark, QUERIES_WITH_SQL, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    assert_same_rows(futures[name].result(), run_reference_sql(name, data_dir))


def test_large_data_code_paths_match_reference_sql(spark, awkward_data, as_if_large):
    for name, future in run_queries(
        spark, SIZE_DEPENDENT_QUERIES, awkward_data
    ).items():
        assert_same_rows(future.result(), run_reference_sql(name, awkward_data))


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_data):
    assert [
        name for name in QUERIES_WITH_SQL if not run_reference_sql(name, awkward_data)
    ] == []


def test_queries_without_reference_sql_handle_empty_tables(spark, empty_data):
    row_counts = {
        name: len(future.result())
        for name, future in run_queries(spark, QUERIES_WITHOUT_SQL, empty_data).items()
    }
    fixed_row_counts = {
        "scalability_sweep": 4,
        "baseline_scalability_sweep": 4,
        "combined_scalability_sweep": 8,
        "tune_sentiment_model": 9,
        "classifier_benchmark_report": 2,
    }
    assert row_counts == dict.fromkeys(QUERIES_WITHOUT_SQL, 0) | fixed_row_counts
