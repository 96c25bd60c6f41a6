"""Ticket command streams. ``state`` is a per-stream folder for the checkpoint, summaries and quarantined rows.

Commands may arrive out of order or more than once. Each stream aggregates them into a table of per-ticket summaries
that is unaffected by ordering or duplicates, then recomputes its output from the summaries affected by each batch.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paxdesk.operators import commands as command_rules
from paxdesk.operators import monitoring
from paxdesk.operators.skew import filter_by_keys
from paxdesk.sources import schemas
from paxdesk.sources.daily_log import DailyLog, epoch_day
from paxdesk.sources.tables import Source, load
from paxdesk.sources.ticket_store import TicketStore
from paxdesk.sources.versioned import DELETED
from paxdesk.sources.workspace import cached, materialize
from paxdesk.streaming.runner import MicroBatch, Pace, read_stream, start

_KEY = ["ticket_id"]
_DEADLINES_SCHEMA = "ticket_id string, deadline timestamp_ntz"


def stream_commands(
    spark: SparkSession, commands: Source, store: str, state: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Apply incoming updates and deletes to the ticket store in the order they were issued."""

    def write_batch(batch: MicroBatch) -> None:
        ticket_store = TicketStore(batch.rows.sparkSession, store)
        change_table = batch.table(f"{state}/changes")
        with cached(
            filter_by_keys(ticket_store.read(), batch.rows, _KEY)
        ) as matched_tickets:
            known_ids = matched_tickets.select(_KEY)
            if change_table.exists:
                known_ids = known_ids.union(
                    filter_by_keys(
                        change_table.read().filter("deleted"), batch.rows, _KEY
                    ).select(_KEY)
                )
            rejected = command_rules.rejected_commands(batch.rows, known_ids)
            batch.table(f"{state}/quarantine/commands").merge(rejected, ["command_id"])

            batch_changes = command_rules.net_changes(batch.rows).join(
                known_ids, _KEY, "left_semi"
            )
            changes = batch.fold_into(
                change_table.path, batch_changes, _KEY, command_rules.combine_changes
            )
            ticket_store.update(
                command_rules.apply_changes(matched_tickets, changes, "inner"),
                deleted=F.col("deleted"),
            )

    return start(
        read_stream(spark, commands, schemas.TICKET_COMMANDS, pace),
        write_batch,
        state,
        pace,
    )


def stream_stalls(
    spark: SparkSession,
    commands: Source,
    tickets: str,
    stalled: str,
    state: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain the ``stalled`` table of updates that set a ticket in progress and had no follow-up for three days.

    The event-time clock is the latest command timestamp seen. A ticket is re-evaluated when it receives a command or a
    deadline passes. Pending deadlines are logged by day, so a batch reads only the days the clock advanced through.
    """

    def write_batch(batch: MicroBatch) -> None:
        stalled_table = batch.table(stalled)
        slots_path = f"{state}/slots"
        deadline_log = DailyLog(
            batch.rows.sparkSession, f"{state}/deadlines", _DEADLINES_SCHEMA, "deadline"
        )
        slots = batch.fold_into(
            slots_path,
            monitoring.action_slots(batch.rows),
            _KEY,
            monitoring.combine_action_slots,
        )
        previous_time = F.lit(stalled_table.version.notes.get("clock")).cast(
            "timestamp_ntz"
        )
        latest_time = F.greatest(F.max("issued_at"), previous_time)
        time_bounds = batch.rows.select(
            latest_time.cast("string"), epoch_day(previous_time), epoch_day(latest_time)
        )
        clock, first_day, last_day = time_bounds.first()
        now = F.lit(clock).cast("timestamp_ntz")
        deadline = F.col("deadline")

        deadline_log.append(
            slots.withColumn("deadline", monitoring.follow_up_deadline()).filter(
                deadline >= now
            )
        )
        if first_day is not None:
            candidate_deadlines = deadline_log.read(
                lambda day: first_day <= day <= last_day
            )
            expired = candidate_deadlines.filter(
                (deadline >= previous_time) & (deadline < now)
            )
            due_slots = filter_by_keys(
                batch.table(slots_path).read(),
                expired.join(slots, _KEY, "left_anti"),
                _KEY,
            )
            slots = materialize(slots.unionByName(due_slots))

        stored_tickets = load(batch.rows.sparkSession, tickets, schemas.SUPPORT_TICKETS)
        changes = monitoring.stalled_updates(
            slots, filter_by_keys(stored_tickets, slots, _KEY), now
        )
        if stalled_table.exists:
            tombstones = filter_by_keys(stalled_table.read(), slots, _KEY).withColumn(
                DELETED, F.lit(True)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        stalled_table.merge(changes, _KEY, {"clock": clock})

    return start(
        read_stream(spark, commands, schemas.TICKET_COMMANDS, pace),
        write_batch,
        state,
        pace,
    )
