"""Boundary-value tests for the reports, using small synthetic inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from paxdesk.plans.catalog import named_queries
from paxdesk.sources.schemas import SCHEMAS_BY_TABLE
from tests.awkward_data import write_tables

NOON = datetime(2024, 2, 1, 12)
HOUR = timedelta(hours=1)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a function that runs a query and returns the selected columns as sorted rows. Omitted tables are empty."""

    def run_query(query: str, columns: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / query, {name: tables.get(name, []) for name in SCHEMAS_BY_TABLE}
        )
        return sorted(
            map(
                tuple,
                named_queries()[query](spark, data_dir)
                .select(*columns.split())
                .collect(),
            )
        )

    return run_query


def reviews(
    airline: str, sentiments: str, day: int = 0, reason: str | None = None
) -> list[tuple]:
    created_at = NOON + timedelta(day)
    return [
        (1, airline, sentiment, 1.0, reason, "some words", created_at)
        for sentiment in sentiments.split()
    ]


def make_ticket_row(
    ticket_id: str,
    created_at: datetime = NOON,
    status="Open",
    airline="A",
    updated_at=NOON,
    priority="LOW",
) -> tuple:
    return (
        ticket_id,
        airline,
        "Digital Support",
        priority,
        status,
        "negative",
        "app",
        "app",
        created_at,
        updated_at,
        None,
    )


def command(
    number: int,
    ticket_id: str,
    status: str = "Closed",
    issued_at: datetime = NOON,
    user=None,
) -> tuple:
    return number, ticket_id, "update", status, None, user, issued_at


def test_exactly_half_negative_does_not_trigger_alert(answer):
    rows = reviews("A", "negative negative positive Negative") + reviews(
        "B", "negative"
    )
    assert answer(
        "executive_dashboard", "scope negative_pct nss alert", raw_reviews=rows
    ) == [
        ("A", 50.0, -25.0, False),
        ("All Airlines", 60.0, -40.0, True),
        ("B", 100.0, -100.0, True),
    ]


def test_tied_scores_share_rank_and_target_is_exclusive(answer):
    rows = reviews("A", "positive neutral neutral") + reviews(
        "B", "positive " * 3 + "negative neutral neutral"
    )
    rows += reviews("C", "positive" + " neutral" * 9)
    assert answer(
        "airline_league_table", "airline nss_rank meets_target", raw_reviews=rows
    ) == [
        ("A", 1, True),
        ("All Airlines", None, True),
        ("B", 1, True),
        ("C", 3, False),
    ]


def test_exactly_three_times_baseline_is_not_a_spike(answer):
    rows = (
        reviews("A", "negative " * 7)
        + reviews("A", "negative " * 3, day=7)
        + reviews("B", "negative " * 7)
    )
    rows += reviews("B", "negative " * 2, 7, "Late") + reviews(
        "B", "negative " * 2, 7, "Bag"
    )
    rows += reviews("C", "negative " * 5, day=6) + reviews("D", "negative " * 2, day=8)
    columns = "tenant spike_date n_complaints baseline top_reason top_reason_count"
    assert answer("complaint_spikes", columns, raw_reviews=rows) == [
        ("b", date(2024, 2, 8), 4, 1.0, "Bag", 2)
    ]


def test_rolling_window_includes_six_preceding_calendar_days(answer):
    rows = (
        reviews("A", "negative")
        + reviews("a", "positive", day=6)
        + reviews("A", "neutral", day=7)
    )
    assert answer(
        "daily_sentiment_trend", "review_date nss n_reviews_7d nss_7d", raw_reviews=rows
    ) == [
        (date(2024, 2, 1), -100.0, 1, -100.0),
        (date(2024, 2, 7), 100.0, 2, 0.0),
        (date(2024, 2, 8), 0.0, 2, 50.0),
    ]


def test_gap_of_exactly_one_minute_extends_duplicate_chain(answer):
    offset_seconds = {"T1": 0, "T2": 60, "T3": 120, "T4": 180.000001, "T5": 180.000001}
    rows = [
        make_ticket_row(ticket_id, NOON + timedelta(seconds=offset))
        for ticket_id, offset in offset_seconds.items()
    ]
    assert answer(
        "duplicate_tickets",
        "ticket_id original_ticket_id seconds_after",
        support_tickets=rows,
    ) == [
        ("T2", "T1", 60.0),
        ("T3", "T1", 120.0),
        ("T5", "T4", 0.0),
    ]


def test_age_on_boundary_falls_into_older_bucket(answer):
    rows = [
        make_ticket_row(f"T{hours}", NOON - hours * HOUR)
        for hours in (-1, 23.999, 24, 167.999, 168, 719.999, 720)
    ]
    rows += [
        make_ticket_row("U720", NOON - 720 * HOUR),
        make_ticket_row("closed", NOON - 999 * HOUR, "Closed"),
    ]
    columns = "n_open under_1_day under_7_days under_30_days older oldest_ticket_id oldest_age_hours"
    assert answer("open_ticket_aging", columns, support_tickets=rows) == [
        (8, 2, 2, 2, 2, "T720", 720.0)
    ]


def test_status_history_keeps_zero_length_periods_and_merges_consecutive_equal_statuses(
    answer,
):
    later = NOON + HOUR
    updates = [
        command(2, "T", "Closed"),
        command(1, "T", "Resolved"),
        command(1, "T", "Resolved"),
    ]
    updates += [command(3, "T", "Closed", later), command(4, "T", "Open", later)]
    tables = {
        "support_tickets": [make_ticket_row("T", status="In Progress")],
        "ticket_commands": updates,
    }
    assert answer(
        "ticket_status_history", "period_no status valid_from valid_to", **tables
    ) == [
        (1, "Open", NOON, NOON),
        (2, "In Progress", NOON, NOON),
        (3, "Resolved", NOON, NOON),
        (4, "Closed", NOON, later),
        (5, "Open", later, None),
    ]


def test_backlog_assigns_midnight_change_to_new_day_and_counts_reopened_tickets(answer):
    updates = [
        command(1, "T", "Resolved", NOON + 12 * HOUR),
        command(2, "T", "Open", NOON + 72 * HOUR),
    ]
    tables = {
        "support_tickets": [make_ticket_row("T", airline=None, priority="URGENT")],
        "ticket_commands": updates,
    }
    assert answer(
        "daily_ticket_backlog",
        "airline backlog_date n_created backlog urgent_backlog",
        **tables,
    ) == [
        ("Unknown", date(2024, 2, 1), 1, 1, 1),
        ("Unknown", date(2024, 2, 2), 0, 0, 0),
        ("Unknown", date(2024, 2, 3), 0, 0, 0),
        ("Unknown", date(2024, 2, 4), 0, 1, 1),
    ]


def test_full_confidence_falls_into_last_bin(answer):
    cases = [(0, 1.0), (1, 0.9), (0, 0.0), (0, 1.01), (0, float("nan")), (None, 0.5)]
    rows = [
        (idx, "run", "A", label, 0, (prob, 0.0, 0.0))
        for idx, (label, prob) in enumerate(cases)
    ] * 2
    assert answer(
        "model_calibration",
        "confidence_bin n mean_confidence accuracy",
        holdout_predictions=rows,
    ) == [
        (0, 1, 0.0, 1.0),
        (9, 2, 0.95, 0.5),
    ]


def test_cross_tenant_audit_is_case_sensitive(answer):
    users = [
        ("ann", "a@example.org", "airline_admin", "A", None),
        ("sam", "s@example.org", "super_admin", "B", None),
    ]
    tickets = [
        make_ticket_row("own"),
        make_ticket_row("cased", airline="a"),
        make_ticket_row("ownerless", airline=None),
    ]
    cases = [
        ("own", "ann"),
        ("cased", "ann"),
        ("ownerless", "ann"),
        ("own", "sam"),
        ("own", "Ann"),
        ("own", None),
    ]
    commands = [
        command(idx, ticket_id, user=user)
        for idx, (ticket_id, user) in enumerate([*cases, ("missing", None)])
    ] * 2
    tables = {
        "portal_users": users,
        "support_tickets": tickets,
        "ticket_commands": commands,
    }
    assert answer("cross_tenant_command_audit", "command_id finding", **tables) == [
        (1, "other_tenant"),
        (2, "other_tenant"),
        (4, "unknown_user"),
        (5, "no_user"),
    ]


def test_split_clauses_treats_ascii_information_separators_as_whitespace(answer):
    request = (1, "\x1cseat broken\x1dbut\x1ecrew lovely\x1f", None, None, NOON, NOON)
    assert answer("split_clauses", "clause_idx clause", triage_requests=[request]) == [
        (0, "seat broken"),
        (1, "crew lovely"),
    ]
