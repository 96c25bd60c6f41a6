"""Queries that modify a working store of the data directory's tickets, or report on those tickets."""

from pyspark.sql import DataFrame, SparkSession

from paxdesk.jobs import tickets as jobs
from paxdesk.operators import queues, sketches, ticket_history, ticket_reports
from paxdesk.plans.working_store import create_working_store
from paxdesk.sources.schemas import TICKET_COLUMNS
from paxdesk.sources.tables import read_table
from paxdesk.sources.workspace import scratch_folder


def dispatch_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tickets from complaints in live reviews and return those added to the store."""
    requests = read_table(spark, data_dir, "triage_requests")
    new_tickets = jobs.dispatch_tickets(
        spark, requests, *create_working_store(spark, data_dir)
    )
    return new_tickets.select("request_id", "clause_idx", *TICKET_COLUMNS)


def analyses_with_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live review's full analysis and the tickets it adds to the store."""
    requests, (store_path, results_dir) = read_table(
        spark, data_dir, "triage_requests"
    ), create_working_store(spark, data_dir)
    return jobs.analyse_and_dispatch(
        spark, requests, f"{results_dir}/analyses", store_path, results_dir
    )


def manual_ticket_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tickets from manual requests and return those added to the store."""
    manual_requests = read_table(spark, data_dir, "manual_ticket_requests")
    new_tickets = jobs.take_in_manual_tickets(
        spark, manual_requests, *create_working_store(spark, data_dir)
    )
    return new_tickets.select("request_id", *TICKET_COLUMNS)


def sync_ticket_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending updates, deletes and purges to the store and return the resulting tickets."""
    pending_changes = _read_commands(spark, data_dir), read_table(
        spark, data_dir, "purge_requests"
    )
    return jobs.sync_store(
        spark, *pending_changes, *create_working_store(spark, data_dir)
    ).select(*TICKET_COLUMNS)


def ticket_desk_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dispatch, manual intake, updates, deletes and purges, and return the resulting workload."""
    table_names = (
        "triage_requests",
        "manual_ticket_requests",
        "ticket_commands",
        "purge_requests",
    )
    inputs = [read_table(spark, data_dir, name) for name in table_names]
    return jobs.run_desk(spark, *inputs, *create_working_store(spark, data_dir))


def apply_ticket_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply valid updates and return each ticket's status and resolution notes."""
    updated = jobs.update_tickets(
        spark, _read_commands(spark, data_dir), *create_working_store(spark, data_dir)
    )
    return updated.select(
        "ticket_id", "status", "updated_at", "resolution_notes", "n_updates"
    )


def delete_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete commands to the store and return the remaining tickets."""
    remaining = jobs.delete_tickets(
        spark, _read_commands(spark, data_dir), *create_working_store(spark, data_dir)
    )
    return remaining.select(*TICKET_COLUMNS)


def purge_tenant_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply purge requests to the store and return the number of tickets each one deletes."""
    return jobs.purge_tickets(
        spark,
        read_table(spark, data_dir, "purge_requests"),
        *create_working_store(spark, data_dir),
    )


def retriage_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retriage open tickets with the current rules and return those whose department or priority changes."""
    return jobs.retriage_tickets(
        spark, *create_working_store(spark, data_dir)
    ).selectExpr(
        "ticket_id",
        "airline",
        "old_department",
        "department AS new_department",
        "old_priority",
        "priority AS new_priority",
    )


def ticket_command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each ticket command."""
    outcomes = jobs.answer_commands(
        spark,
        _read_commands(spark, data_dir),
        _tickets(spark, data_dir),
        scratch_folder(spark),
    )
    return outcomes.select("command_id", "ticket_id", "command_type", "outcome")


def ticket_queue_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickets for each saved filter, newest first."""
    filters = read_table(spark, data_dir, "queue_filters")
    tickets = _tickets(spark, data_dir).select(
        "ticket_id",
        "airline",
        "department",
        "priority",
        "status",
        "issue_description",
        "created_at",
    )
    return jobs.answer_queue_filters(spark, filters, tickets, scratch_folder(spark))


def newest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operator's unfiltered queue: the 100 newest tickets, formatted for display."""
    return queues.format_for_display(queues.list_tickets(_tickets(spark, data_dir)))


def export_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return all tickets, formatted for display."""
    return jobs.export_tickets(spark, _tickets(spark, data_dir), scratch_folder(spark))


def ticket_operations_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize support desk status per airline and overall."""
    return ticket_reports.operations_board(_tickets(spark, data_dir))


def ticket_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by status, priority and department, per airline and overall."""
    return ticket_reports.breakdowns(_tickets(spark, data_dir))


def open_ticket_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of open tickets per airline and priority."""
    return ticket_reports.aging(_tickets(spark, data_dir))


def duplicate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickets created by retried calls."""
    return ticket_reports.find_duplicate_tickets(_tickets(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate resolution time percentiles for resolved tickets, per airline and overall."""
    return sketches.resolution_percentiles(_tickets(spark, data_dir))


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's history as one row per status interval."""
    return ticket_history.status_periods(
        _tickets(spark, data_dir), _read_commands(spark, data_dir)
    )


def ticket_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status transitions per department."""
    return ticket_history.transitions(
        _tickets(spark, data_dir), _read_commands(spark, data_dir)
    )


def daily_ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and open tickets per airline and day."""
    return ticket_history.daily_backlog(
        _tickets(spark, data_dir), _read_commands(spark, data_dir)
    )


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to first resolution per department and priority, with exact percentiles."""
    return ticket_history.resolution_times(
        _tickets(spark, data_dir), _read_commands(spark, data_dir)
    )


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "support_tickets")


def _read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_commands")
