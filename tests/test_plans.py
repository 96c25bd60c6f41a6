"""Regression tests for the physical plan properties that scalability depends on."""

import re

import pytest

from paxdesk.plans.catalog import named_queries
from paxdesk.sources.tables import read_table, table_path


@pytest.fixture
def plan(spark, small_data, capsys):
    def explain_query(name: str, data_dir: str = small_data) -> str:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        named_queries()[name](session, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_reviews", 0),
        ("route_departments", 0),
        ("sample_review_slices", 1),
        ("tfidf_features", 0),
        ("hashed_tfidf_features", 0),
        ("user_visible_tickets", 0),
        ("triage_issues", 1),
        ("hidden_complaints", 1),
        ("triage_with_stored_model", 1),
        ("duplicate_tickets", 1),
        ("ticket_status_history", 1),
        ("dispatch_matrix", 2),
        ("backfill_department_scorecard", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loop_joins(
    plan, name, shuffles
):
    physical_plan = plan(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan, re.MULTILINE)) == shuffles
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython", physical_plan)


def test_reports_use_column_pruning_and_predicate_pushdown(plan):
    assert "ReadSchema: struct<airline:string,priority:string,status:string>" in plan(
        "ticket_operations_board"
    )
    assert "EqualTo(airline_sentiment,negative)" in plan("top_complaint_reasons")


def test_search_applies_partial_limit_before_each_shuffle(plan):
    assert plan("search_review_ledger").count("150, Partial") == 2


def test_filters_do_not_repeat_tokenization(plan):
    assert plan("hidden_complaints").count("split(lower(issue_description") == 1


def test_cleaning_repartitions_only_for_single_unsplittable_file(
    spark, plan, medium_data, tmp_path
):
    assert re.findall(
        r"Arguments: (\w+)Partitioning", plan("clean_reviews", medium_data)
    ) == ["RoundRobin"]
    read_table(spark, medium_data, "raw_reviews").write.parquet(
        table_path(str(tmp_path), "raw_reviews")
    )
    assert "Exchange" not in plan("clean_reviews", str(tmp_path))
