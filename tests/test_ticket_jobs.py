"""Tests for ticket store jobs: outputs, reports, quarantined records and idempotency."""

import csv
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from paxdesk.jobs import tickets as jobs
from paxdesk.jobs import triage as triage_jobs
from paxdesk.operators import queues, tenancy
from paxdesk.sources import schemas
from paxdesk.sources.schemas import TICKET_COLUMNS
from paxdesk.sources.tables import load, local_table, read_table, table_path
from paxdesk.sources.ticket_store import TicketStore
from paxdesk.sources.versioned import VersionedFolder
from tests.awkward_data import START
from tests.comparing import assert_same_rows, read_report, records, run_reference_sql


@pytest.fixture
def inputs(awkward_data):
    return lambda *names: [table_path(awkward_data, name) for name in names]


@pytest.fixture
def store(spark, tmp_path, inputs) -> str:
    jobs.create_store(spark, f"{tmp_path}/store", *inputs("support_tickets"))
    return f"{tmp_path}/store"


def reasons(spark, results_dir: Path, record_type: str) -> Counter:
    return Counter(
        row.reason
        for row in load(spark, f"{results_dir}/quarantine/{record_type}").collect()
    )


def test_ticket_lifecycle(spark, tmp_path):
    store = f"{tmp_path}/store"
    results_dir = str(tmp_path)
    jobs.create_store(spark, store)
    # Synthetic review text.
    review = "Terrible, my flight was cancelled with no refund; friendly crew"
    request_df = local_table(
        spark, [(1, review, "Nordwing", True, START, START)], schemas.TRIAGE_REQUESTS
    )

    (ticket,) = jobs.dispatch_tickets(spark, request_df, store, results_dir).collect()
    assert re.fullmatch(r"TKT-20240310-[0-9A-F]{5,}", ticket.ticket_id)
    assert (ticket.status, ticket.priority, ticket.original_review) == (
        "Open",
        "HIGH",
        review,
    )

    def create_command_df(*fields):
        return local_table(
            spark,
            [(1, ticket.ticket_id, *fields, None, START)],
            schemas.TICKET_COMMANDS,
        )

    jobs.update_tickets(
        spark,
        create_command_df("update", "Resolved", "Refund sent."),
        store,
        results_dir,
    )
    (resolved_ticket,) = queues.list_tickets(
        TicketStore(spark, store).read("Nordwing"), status="Resolved"
    ).collect()
    assert resolved_ticket.resolution_notes == "Refund sent."

    (compliment,) = jobs.dispatch_tickets(
        spark, request_df, store, results_dir, all_clauses=True
    ).collect()
    assert (compliment.issue_description, compliment.priority) == (
        "friendly crew",
        "LOW",
    )

    assert jobs.delete_tickets(
        spark, create_command_df("delete", None, None), store, results_dir
    ).collect() == [compliment]
    assert read_report(tmp_path) == {"removed": 1, "not_found": 0}


def test_ticket_inserts_are_idempotent_and_preserve_existing_rows(
    spark, tmp_path, store, inputs
):
    def insert_tickets() -> int:
        dispatched_df = jobs.dispatch_tickets(
            spark, *inputs("triage_requests"), store, str(tmp_path)
        )
        manual_df = jobs.take_in_manual_tickets(
            spark, *inputs("manual_ticket_requests"), store, str(tmp_path)
        )
        return dispatched_df.count() + manual_df.count()

    before_df = load(spark, *inputs("support_tickets"))
    inserted_count = insert_tickets()
    assert insert_tickets() == 0

    after_df = TicketStore(spark, store).read()
    assert (
        after_df.count()
        == after_df.select("ticket_id").distinct().count()
        == before_df.count() + inserted_count
    )
    assert_same_rows(
        after_df.filter("origin = 'stored'").select(*TICKET_COLUMNS), before_df
    )
    assert set(reasons(spark, tmp_path, "requests")) == {"null_text", "short_text"}
    assert "missing_field: department" in reasons(spark, tmp_path, "forms")


def test_sync_reports_counts_and_is_idempotent(
    spark, tmp_path, store, inputs, awkward_data
):
    input_paths = inputs("ticket_commands", "purge_requests")
    expected = run_reference_sql("sync_ticket_store", awkward_data)
    before_df = TicketStore(spark, store).read()
    jobs.sync_store(spark, *input_paths, store, str(tmp_path))

    report = read_report(tmp_path)
    outcome_counts = Counter(
        row["outcome"]
        for row in run_reference_sql("ticket_command_outcomes", awkward_data)
    )
    assert (
        report["remaining"]
        == len(expected)
        == before_df.count() - report["deleted"] - report["purged"]
    )
    assert report["deleted"] == outcome_counts["deleted"]
    assert reasons(spark, tmp_path, "commands") == {
        reason: outcome_counts[reason]
        for reason in ("bad_command", "bad_status", "unknown_ticket")
    }
    assert_same_rows(
        jobs.sync_store(spark, *input_paths, store, str(tmp_path)).select(
            *TICKET_COLUMNS
        ),
        expected,
    )


def test_run_desk_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, store, inputs, awkward_data, monkeypatch
):
    job_args = (
        *inputs(
            "triage_requests",
            "manual_ticket_requests",
            "ticket_commands",
            "purge_requests",
        ),
        store,
    )

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TicketStore, "update", raise_interrupted)
        jobs.run_desk(spark, *job_args, str(tmp_path))
    assert_same_rows(
        load(spark, store).select(*TICKET_COLUMNS),
        load(spark, *inputs("support_tickets")),
    )

    for _ in range(2):
        workload_df = jobs.run_desk(spark, *job_args, str(tmp_path))
        assert_same_rows(
            workload_df, run_reference_sql("ticket_desk_run", awkward_data)
        )
    assert load(spark, store).groupBy("ticket_id").count().filter("count > 1").isEmpty()


def test_retriage_updates_only_department_and_priority_and_is_idempotent(
    spark, tmp_path, store
):
    before_df = TicketStore(spark, store).read()
    changed_df = jobs.retriage_tickets(spark, store, str(tmp_path))
    after_df = TicketStore(spark, store).read()

    assert_same_rows(
        after_df.drop("department", "priority"),
        before_df.drop("department", "priority"),
    )
    assert_same_rows(after_df.exceptAll(before_df), changed_df.select(after_df.columns))
    assert jobs.retriage_tickets(spark, store, str(tmp_path)).isEmpty()


def test_purge_summary_matches_remaining_ticket_count(spark, tmp_path, store, inputs):
    summary_df = jobs.purge_tickets(
        spark, *inputs("purge_requests"), store, str(tmp_path)
    )
    assert load(spark, store).count() == min(
        row.n_remaining for row in summary_df.collect()
    )


def test_read_by_airline_prunes_files(spark, store):
    all_tickets_df = jobs.compact_store(spark, store)
    for airline in ("Nordwing", "Aéro/Sud", "Nobody"):
        airline_df = TicketStore(spark, store).read(airline)
        assert_same_rows(
            airline_df, tenancy.filter_tickets_by_airline(all_tickets_df, airline)
        )
        assert len(airline_df.inputFiles()) < len(all_tickets_df.inputFiles())


def test_missing_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.retriage_tickets(spark, f"{tmp_path}/store", str(tmp_path))


def test_csv_export_round_trips_and_replaces_previous_export(
    spark, tmp_path, awkward_data
):
    tickets_df = read_table(spark, awkward_data, "support_tickets")
    jobs.export_tickets(spark, tickets_df.limit(2), str(tmp_path))
    exported_rows = records(
        jobs.export_tickets(spark, tickets_df, str(tmp_path)).fillna("")
    )

    csv_rows = []
    for part_path in Path(VersionedFolder(spark, str(tmp_path)).current_folder()).glob(
        "*.csv"
    ):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += csv.DictReader(csv_file)
    assert_same_rows(csv_rows, exported_rows)


def test_rejects_filters_with_out_of_range_limits(spark, tmp_path, inputs):
    filters_path, tickets_path = inputs("queue_filters", "support_tickets")
    jobs.answer_queue_filters(spark, filters_path, tickets_path, str(tmp_path))
    assert {
        row.row_limit for row in load(spark, f"{tmp_path}/quarantine/filters").collect()
    } == {-1, 0, 501}
    with pytest.raises(ValueError):
        queues.list_tickets(load(spark, tickets_path), limit=501)


def test_compliments_are_logged_once(spark, tmp_path, awkward_data):
    requests_df = read_table(spark, awkward_data, "triage_requests")
    triage_jobs.log_compliments(
        spark, requests_df.filter("request_id < 150"), str(tmp_path)
    )
    log_df = triage_jobs.log_compliments(spark, requests_df, str(tmp_path))
    assert_same_rows(log_df, run_reference_sql("compliment_log", awkward_data))


def test_analysis_falls_back_when_models_are_missing(
    spark, tmp_path, inputs, awkward_data
):
    missing_models = {
        "sentiment_model": f"{tmp_path}/no-terms",
        "routing_model": f"{tmp_path}/no-router",
    }
    paths = *inputs("triage_requests"), f"{tmp_path}/analyses", str(tmp_path)
    analyses_df = triage_jobs.analyse_requests(spark, *paths, **missing_models)
    assert_same_rows(analyses_df, run_reference_sql("triage_reviews", awkward_data))


def generate_requests(spark, *request_ids: int):
    """Return triage request and manual ticket request DataFrames, each with one row per request ID."""
    triage_rows = [
        (request_id, "They lost my luggage", "Nordwing", True, START, START)
        for request_id in request_ids
    ]
    manual_rows = [
        (
            request_id,
            "A call",
            "App broken",
            "Digital Support",
            None,
            None,
            "Aéro/Sud",
            START,
        )
        for request_id in request_ids
    ]
    manual_df = local_table(spark, manual_rows, schemas.MANUAL_TICKET_REQUESTS)
    return local_table(spark, triage_rows, schemas.TRIAGE_REQUESTS), manual_df


def create_ticket_commands(
    spark, ticket_ids: list[str], command_type: str, status: str | None = None
):
    rows = [
        (idx, ticket_id, command_type, status, None, None, START + timedelta(1))
        for idx, ticket_id in enumerate(ticket_ids)
    ]
    return local_table(spark, rows, schemas.TICKET_COMMANDS)


def create_purge_requests(spark, *airlines: str):
    rows = [
        (idx, airline, START + timedelta(999)) for idx, airline in enumerate(airlines)
    ]
    return local_table(spark, rows, schemas.PURGE_REQUESTS)


def test_redelivery_does_not_recreate_deleted_or_purged_tickets_even_after_compaction(
    spark, tmp_path
):
    store, results_dir, (triage_df, manual_df) = (
        f"{tmp_path}/store",
        str(tmp_path),
        generate_requests(spark, 1),
    )
    jobs.create_store(spark, store)
    (ticket,) = jobs.dispatch_tickets(spark, triage_df, store, results_dir).collect()
    assert (
        jobs.take_in_manual_tickets(spark, manual_df, store, results_dir).count() == 1
    )
    jobs.delete_tickets(
        spark,
        create_ticket_commands(spark, [ticket.ticket_id], "delete"),
        store,
        results_dir,
    )
    jobs.purge_tickets(
        spark, create_purge_requests(spark, "Aéro/Sud"), store, results_dir
    )

    for _ in range(2):
        assert jobs.dispatch_tickets(spark, triage_df, store, results_dir).isEmpty()
        assert jobs.take_in_manual_tickets(
            spark, manual_df, store, results_dir
        ).isEmpty()
        assert jobs.compact_store(spark, store).isEmpty()


def test_run_desk_resolves_tickets_from_previous_run(spark, tmp_path):
    store = f"{tmp_path}/store"
    jobs.create_store(spark, store)

    def run_batch(request_id: int, ids_to_resolve: list[str]) -> list[dict]:
        updates_df = create_ticket_commands(spark, ids_to_resolve, "update", "Resolved")
        jobs.run_desk(
            spark,
            *generate_requests(spark, request_id),
            updates_df,
            create_purge_requests(spark),
            store,
            str(tmp_path),
        )
        return records(load(spark, store))

    first_run_ids = [ticket["ticket_id"] for ticket in run_batch(1, [])]
    second_run_rows = run_batch(2, first_run_ids)
    assert Counter((row["request_id"], row["status"]) for row in second_run_rows) == {
        (1, "Resolved"): 2,
        (2, "Open"): 2,
    }
    assert_same_rows(run_batch(2, first_run_ids), second_run_rows)


def test_purge_and_sync_write_only_changed_rows(spark, tmp_path, store):
    def read_latest_part() -> list[dict]:
        return records(
            spark.read.parquet(
                f"{store}/{TicketStore(spark, store).table.version.parts[-1].location}"
            )
        )

    ids_to_purge = {
        row.ticket_id for row in TicketStore(spark, store).read("Nordwing").collect()
    }
    jobs.purge_tickets(
        spark, create_purge_requests(spark, "Nordwing"), store, str(tmp_path)
    )
    assert_same_rows(
        read_latest_part(),
        [{"ticket_id": ticket_id, "_deleted": True} for ticket_id in ids_to_purge],
    )

    ids_to_close = [row.ticket_id for row in load(spark, store).take(10)]
    jobs.sync_store(
        spark,
        create_ticket_commands(spark, ids_to_close, "update", "Closed"),
        create_purge_requests(spark),
        store,
        str(tmp_path),
    )
    assert sorted((row["ticket_id"], row["status"]) for row in read_latest_part()) == [
        (t, "Closed") for t in sorted(ids_to_close)
    ]


def test_analysis_includes_generated_tickets(spark, tmp_path):
    store = f"{tmp_path}/store"
    jobs.create_store(spark, store)
    # Synthetic review text.
    review = "They lost my luggage; friendly staff"
    request_rows = [
        (1, review, "Nordwing", True, START, START),
        (2, review, None, None, START, START),
    ] * 2
    job_args = (
        local_table(spark, request_rows, schemas.TRIAGE_REQUESTS),
        f"{tmp_path}/analyses",
        store,
        str(tmp_path),
    )
    with_dispatch, without_dispatch = records(
        jobs.analyse_and_dispatch(spark, *job_args).orderBy("request_id")
    )

    expected_ticket = {
        "ticket_id": "TKT-20240310-A00000000000000010",
        "clause_idx": 0,
        "department": "Baggage Services",
        "priority": "MEDIUM",
        "sentiment": "negative",
        "issue_description": "They lost my luggage",
    }
    assert (
        with_dispatch["generated_tickets"],
        without_dispatch["generated_tickets"],
    ) == ([expected_ticket], [])
    issue_details = [
        (issue["p_negative"], issue["p_positive"], issue["routing_engine"])
        for issue in with_dispatch["issues"]
    ]
    assert (
        issue_details == [(0.85, 0.05, "anchors"), (0.05, 0.85, "anchors")]
        and with_dispatch["overall_sentiment"] == "neutral"
    )
    assert_same_rows(
        jobs.analyse_and_dispatch(spark, *job_args), [with_dispatch, without_dispatch]
    )
    assert_same_rows(load(spark, store).select(*expected_ticket), [expected_ticket])


def test_analyse_and_dispatch_matches_separate_job_outputs(
    spark, tmp_path, store, inputs, awkward_data
):
    result_df = jobs.analyse_and_dispatch(
        spark, *inputs("triage_requests"), f"{tmp_path}/analyses", store, str(tmp_path)
    )
    expected_analyses, expected_tickets = (
        run_reference_sql(name, awkward_data)
        for name in ("triage_reviews", "dispatch_tickets")
    )
    assert_same_rows(
        load(spark, store).filter("origin = 'review'").select(*expected_tickets[0]),
        expected_tickets,
    )
    actual_analyses = records(result_df.select(*expected_analyses[0]))
    for analysis in actual_analyses:
        analysis["issues"] = [
            {name: issue[name] for name in expected_analyses[0]["issues"][0]}
            for issue in analysis["issues"]
        ]
    assert_same_rows(actual_analyses, expected_analyses)
