"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paxdesk.operators import sketches
from paxdesk.plans.dashboards.queries import approx_distinct_reviews
from paxdesk.plans.models.queries import approx_top_complaint_terms
from paxdesk.plans.tickets.queries import approx_resolution_percentiles
from paxdesk.sources.tables import read_table
from tests.comparing import records, run_reference_sql


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent_tokens(actual: list[dict], exact_counts: Counter):
    total = exact_counts.total()
    estimates = {row["token"]: row["estimated_count"] for row in actual}
    assert {row["total_tokens"] for row in actual} == {total}
    assert {
        token for token, count in exact_counts.items() if count >= 0.003 * total
    } <= set(estimates)
    for token, estimate in estimates.items():
        assert exact_counts[token] >= 0.002 * total
        assert abs(estimate - exact_counts[token]) <= 0.001 * total


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    hours = defaultdict(list)
    for ticket in records(
        read_table(spark, data_dir, "support_tickets").filter(
            "status IN ('Resolved', 'Closed')"
        )
    ):
        resolution_hours = max(
            0.0, (ticket["updated_at"] - ticket["created_at"]) / timedelta(hours=1)
        )
        hours[
            False, "Unknown" if ticket["airline"] is None else ticket["airline"]
        ].append(resolution_hours)
        hours[True, "All"].append(resolution_hours)

    actual = {
        (row["is_total"], row["airline"]): row
        for row in records(approx_resolution_percentiles(spark, data_dir))
    }
    assert actual.keys() == hours.keys()
    for scope, row in actual.items():
        sorted_hours = sorted(hours[scope])
        n = len(hours[scope])
        assert row["n_tickets"] == n
        for name, p in sketches.RESOLUTION_PERCENTILES.items():
            min_rank = max(1, math.floor((p - 0.01) * n))
            max_rank = min(n, math.ceil((p + 0.01) * n) + 1)
            assert sorted_hours[min_rank - 1] <= row[name] <= sorted_hours[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for review in run_reference_sql("clean_reviews", data_dir):
        month = (
            f"{review['tweet_created']:%Y-%m}" if review["tweet_created"] else "undated"
        )
        for scope in (review["airline_clean"].lower(), "All Airlines"):
            groups[scope, month].append(review)
            groups[scope, "all"].append(review)

    actual = {
        (row["scope"], row["period"]): row
        for row in records(approx_distinct_reviews(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        assert row["n_rows"] == len(groups[key])
        for estimate_col, source_col in (
            ("distinct_ids", "tweet_id"),
            ("distinct_texts", "clean_text"),
        ):
            exact_count = len({review[source_col] for review in groups[key]})
            assert 1 <= row[estimate_col] <= row["n_rows"]
            assert abs(row[estimate_col] - exact_count) <= max(3, 0.05 * exact_count)


def test_frequent_complaint_terms(spark, data_dir):
    complaints = [
        row
        for row in run_reference_sql("tokenize_reviews", data_dir)
        if row["label"] == 0
    ]
    exact_counts = Counter(token for row in complaints for token in row["tokens"])
    assert_frequent_tokens(
        records(approx_top_complaint_terms(spark, data_dir)), exact_counts
    )


def test_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark):
    token = F.expr(
        "CASE WHEN id % 300 = 0 THEN 'often' WHEN id % 601 = 1 THEN 'seldom' ELSE string(id) END"
    )
    df = spark.range(400_000).select(F.array(token).alias("tokens"))
    assert_frequent_tokens(
        records(sketches.frequent_tokens(df)),
        Counter(row["tokens"][0] for row in records(df)),
    )
