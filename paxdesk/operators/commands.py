"""Ticket update and delete commands.

Commands are applied in order of ``issued_at``, then ``command_id``. The net change to a ticket uses only max
aggregates, so it is idempotent and can be computed incrementally across tasks and batches. With partial aggregation,
even a heavily skewed ticket shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import STATUSES
from paxdesk.operators.skew import find_hot_keys, join_lookup, join_skewed
from paxdesk.sources.workspace import materialize

UPDATE, DELETE = "update", "delete"
ACCEPTED_OUTCOMES = ("updated", "deleted")


def deduplicate_commands(commands: DataFrame) -> DataFrame:
    """Deduplicate redelivered commands by ``command_id``."""
    return commands.dropDuplicates(["command_id"])


def is_valid_update() -> Column:
    """Check whether a command is an update to a known status. Never evaluates to null."""
    return (
        (F.col("command_type") == UPDATE)
        & F.isnotnull("status")
        & F.col("status").isin(*STATUSES)
    )


def is_delete() -> Column:
    """Check whether a command deletes its ticket."""
    return F.col("command_type") == DELETE


def net_changes(commands: DataFrame) -> DataFrame:
    """Aggregate valid commands into one row per ticket with ``last_update``, ``last_notes`` and ``deleted``."""
    return combine_changes(_as_changes(commands))


def net_updates_with_counts(commands: DataFrame) -> DataFrame:
    """Return the net changes from valid updates only, with the deduplicated update count in ``n_updates``."""
    updates = deduplicate_commands(commands.filter(is_valid_update()))
    return combine_changes(_as_changes(updates), F.count("*").alias("n_updates"))


def combine_changes(changes: DataFrame, *further: Column) -> DataFrame:
    """Merge changes into one row per ticket, adding any aggregate expressions in ``further``."""
    max_exprs = [
        F.max(name).alias(name) for name in ("last_update", "last_notes", "deleted")
    ]
    return changes.groupBy("ticket_id").agg(*max_exprs, *further)


def apply_changes(
    tickets: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply net changes to tickets and add the ``updated`` and ``deleted`` flags.

    An ``inner`` join keeps only the tickets that have changes.
    """
    return (
        tickets.join(changes, "ticket_id", how)
        .withColumns(
            {
                "status": F.coalesce("last_update.status", "status"),
                "updated_at": F.coalesce("last_update.issued_at", "updated_at"),
                "resolution_notes": F.coalesce(
                    "last_notes.resolution_notes", "resolution_notes"
                ),
                "updated": F.isnotnull("last_update"),
                "deleted": F.coalesce("deleted", F.lit(False)),
            }
        )
        .drop("last_update", "last_notes")
    )


def rejected_commands(commands: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the deduplicated commands that are invalid or reference an unknown ticket, with the ``reason``."""
    checked = commands.withColumn("reason", _rejection_reason())
    well_formed = checked.filter(F.isnull("reason"))
    unknown_ids = (
        well_formed.select("ticket_id")
        .distinct()
        .join(tickets.select("ticket_id"), "ticket_id", "left_anti")
    )
    unmatched = join_lookup(
        well_formed,
        materialize(unknown_ids),
        ["ticket_id"],
        "left_semi",
        ["command_id"],
    )
    rejected = checked.filter(F.isnotnull("reason")).unionByName(
        unmatched.withColumn("reason", F.lit("unknown_ticket"))
    )
    return deduplicate_commands(rejected)


def command_outcomes(commands: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the deduplicated commands with the ``outcome`` each would have if processed sequentially.

    The only state an outcome depends on is whether the ticket exists and its earliest delete, so no replay is needed.
    """
    sort_key = F.struct("issued_at", "command_id")
    first_deletes = (
        commands.filter(is_delete())
        .groupBy("ticket_id")
        .agg(F.min(sort_key).alias("first_delete"))
    )
    ticket_states = tickets.select("ticket_id", F.lit(True).alias("is_stored")).join(
        first_deletes, "ticket_id", "left"
    )
    outcome = (
        F.when(F.isnull("is_stored"), "unknown_ticket")
        .when(F.col("first_delete") < sort_key, "already_deleted")
        .when(is_delete(), "deleted")
        .otherwise("updated")
    )
    hot_keys = find_hot_keys(commands, ["ticket_id"])
    joined = join_skewed(
        deduplicate_commands(commands),
        ticket_states,
        ["ticket_id"],
        "left",
        ["command_id"],
        hot_keys,
    )
    return joined.select(
        *commands.columns, F.coalesce(_rejection_reason(), outcome).alias("outcome")
    )


def _rejection_reason() -> Column:
    unknown_type = ~F.col("command_type").isin(UPDATE, DELETE)
    return F.when(unknown_type, "bad_command").when(
        ~is_delete() & ~is_valid_update(), "bad_status"
    )


def _as_changes(commands: DataFrame) -> DataFrame:
    update_cond = is_valid_update()
    delete_cond = is_delete()
    has_notes = update_cond & F.isnotnull("resolution_notes")
    return commands.filter(update_cond | delete_cond).select(
        "ticket_id",
        F.when(update_cond, F.struct("issued_at", "command_id", "status")).alias(
            "last_update"
        ),
        F.when(
            has_notes, F.struct("issued_at", "command_id", "resolution_notes")
        ).alias("last_notes"),
        delete_cond.alias("deleted"),
    )
