"""Tests for portal queries, using synthetic reviews, tickets and accounts with hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from paxdesk.cli import main
from paxdesk.jobs import portal, reviews, tickets
from paxdesk.operators.cleaning import clean_reviews
from paxdesk.sources import schemas
from paxdesk.sources.tables import local_table
from tests.awkward_data import START, write_rows
from tests.comparing import records

REVIEWS = [
    (1, "Nordwing", "negative", 1.0, "Lost Luggage", "Lost my bag", None),
    (2, "NORDWING", "negative", 1.0, "Late Flight", "Late again", None),
    (3, "Nordwing", "positive", 1.0, None, "Lovely crew", None),
    (4, "Nordwing", "negative", 1.0, "Lost Luggage", "Bag missing", None),
    (5, "Sudair", "neutral", 1.0, None, "Bag allowance?", None),
]
TICKETS = [
    (
        ticket_id,
        airline,
        "Baggage Services",
        priority,
        status,
        "negative",
        "bag",
        "bag",
        START + timedelta(day),
        START,
        None,
    )
    for ticket_id, airline, priority, status, day in [
        ("T1", "Nordwing", "URGENT", "Open", 0),
        ("T2", "Nordwing", "LOW", "Closed", 1),
        ("T3", "NORDWING", "LOW", "Open", 2),
        ("T4", "Sudair", "URGENT", "Open", 3),
        ("T5", None, "LOW", "In Progress", 3),
    ]
]
ACCOUNTS = [
    (username, f"{username}@example.org", role, airline, None)
    for username, role, airline in [
        ("nora", "airline_admin", "Nordwing"),
        ("root", "super_admin", "Sudair"),
        ("nobody", "airline_admin", ""),
    ]
]


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory) -> tuple[str, str, str]:
    """Write the test data and return the paths to the accounts, published reviews and ticket store."""
    root = tmp_path_factory.mktemp("portal")
    write_rows(root / "users.parquet", "portal_users", ACCOUNTS)
    write_rows(root / "tickets.parquet", "support_tickets", TICKETS)
    reviews.publish_by_tenant(
        spark,
        clean_reviews(local_table(spark, REVIEWS, schemas.RAW_REVIEWS)),
        f"{root}/reviews",
    )
    tickets.create_store(spark, f"{root}/store", f"{root}/tickets.parquet")
    tickets.compact_store(spark, f"{root}/store")
    return f"{root}/users.parquet", f"{root}/reviews", f"{root}/store"


def summarize_view(view_df) -> tuple:
    (row,) = records(view_df.drop("username"))
    *metrics, top_reasons, ledger, queue = row.values()
    reasons = [tuple(entry.values()) for entry in top_reasons]
    return (
        metrics,
        reasons,
        [entry["tweet_id"] for entry in ledger],
        [entry["ticket_id"] for entry in queue],
    )


NORDWING = [4, 75.0, 25.0, -50.0, True, 2, 1, 1, 1], [
    ("Lost Luggage", 2),
    ("Late Flight", 1),
]


def test_account_view_returns_and_scans_only_own_tenant_data(spark, desk):
    view_df = portal.account_view(spark, *desk, "nora")
    assert summarize_view(view_df) == (*NORDWING, [1, 2, 3, 4], ["T2", "T1"])
    assert [
        path.rsplit("/")[-1] for path in view_df.inputFiles() if "nordwing" not in path
    ] == ["users.parquet"]


def test_keywords_and_filters_narrow_lists_without_bypassing_tenant_isolation(
    spark, desk
):
    filtered_df = portal.tenant_view(
        spark, *desk[1:], "Nordwing", keyword="BAG", status="Open"
    )
    assert summarize_view(filtered_df) == (*NORDWING, [1, 4], ["T1"])
    cross_tenant_df = portal.account_view(
        spark, *desk, "nora", keyword="allowance", airline="Sudair"
    )
    assert summarize_view(cross_tenant_df) == (*NORDWING, [], [])


def test_account_view_handles_super_admin_empty_tenant_and_unknown_user(spark, desk):
    metrics, _, ledger, queue = summarize_view(
        portal.account_view(spark, *desk, "root")
    )
    assert metrics == [5, 60.0, 20.0, -40.0, True, 5, 4, 1, 2]
    assert (ledger, queue) == ([1, 2, 3, 4, 5], ["T4", "T5", "T3", "T2", "T1"])
    assert summarize_view(portal.account_view(spark, *desk, "nobody")) == (
        [0] + [None] * 4 + [0] * 4,
        [],
        [],
        [],
    )
    with pytest.raises(LookupError):
        portal.account_view(spark, *desk, "stranger")


def test_cli_lookups_print_matching_rows(spark, desk, capsys):
    def get_cli_values(field: str, *arguments: str) -> list:
        main(arguments)
        return [
            json.loads(line)[field] for line in capsys.readouterr().out.splitlines()
        ]

    _, cleaned_path, store_path = desk
    assert get_cli_values(
        "airline_clean", "list-airlines", "--cleaned", cleaned_path
    ) == ["NORDWING", "Nordwing", "Sudair"]
    assert get_cli_values(
        "tweet_id",
        "search-reviews",
        "--cleaned",
        cleaned_path,
        "--keyword",
        "lost|late",
    ) == [1, 2]
    assert get_cli_values(
        "tweet_id", "search-reviews", "--cleaned", cleaned_path, "--tenant", "sudair"
    ) == [5]
    assert get_cli_values(
        "ticket_id", "list-tickets", "--store", store_path, "--priority", "URGENT"
    ) == ["T4", "T1"]
