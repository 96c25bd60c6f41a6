"""Incremental aggregates of complaints and ticket activity.

Each aggregate is mergeable, so a stream can update it batch by batch without dropping late data. Rows are aggregated
into fixed time buckets before any sorting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import IN_PROGRESS, URGENT
from paxdesk.functions.times import HOUR, floor_time, micros_between, plus_micros
from paxdesk.operators.commands import is_delete, is_valid_update

# A request is late if it arrives more than this long after it was submitted.
LATE_THRESHOLD = HOUR

# Maximum gap between consecutive urgent requests in the same burst.
BURST_GAP = 6 * HOUR

# A ticket set to In Progress is stalled if no other action follows within this time.
STALL_TIMEOUT = 72 * HOUR

VELOCITY_KEY = ("airline", "hour_start")
_VELOCITY_COUNTS = ("n_complaints", "n_urgent", "n_requests", "n_late")


def hourly_complaints(issues: DataFrame) -> DataFrame:
    """Count complaints per airline and submission hour. Late complaints are counted separately in ``n_late``."""
    event_time = F.col("submitted_at")
    on_time = micros_between(event_time, F.col("received_at")) <= LATE_THRESHOLD
    per_request = (
        issues.filter("is_actionable")
        .groupBy(
            "request_id", "airline", floor_time(event_time, HOUR).alias("hour_start")
        )
        .agg(
            F.count_if(on_time).alias("n_complaints"),
            F.count_if(on_time & (F.col("priority") == URGENT)).alias("n_urgent"),
            F.max(on_time.cast("int")).alias("n_requests"),
            F.count_if(~on_time).alias("n_late"),
        )
    )
    return combine_hourly_complaints(per_request)


def combine_hourly_complaints(counts: DataFrame) -> DataFrame:
    """Sum partial hourly counts computed from disjoint sets of requests."""
    return counts.groupBy(*VELOCITY_KEY).agg(
        *[F.sum(name).alias(name) for name in _VELOCITY_COUNTS]
    )


def urgent_spans(issues: DataFrame) -> DataFrame:
    """Aggregate urgent requests by airline and ``BURST_GAP`` time bucket.

    Requests in the same bucket always belong to the same burst.
    """
    ts = F.col("submitted_at")
    per_request = (
        issues.filter("is_actionable")
        .groupBy("request_id", "airline", "submitted_at")
        .agg(F.count_if(F.col("priority") == URGENT).alias("n_urgent_issues"))
        .filter("n_urgent_issues > 0")
        .withColumns(
            {
                "first_at": ts,
                "last_at": ts,
                "n_requests": F.lit(1),
                "span": floor_time(ts, BURST_GAP),
            }
        )
    )
    return _aggregate_spans(per_request)


def find_mergeable_bursts(bursts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``bursts`` that would merge with any of the ``spans``.

    Pre-filtering on the overall time range of the spans lets the scan skip most bursts.
    """
    padded_spans = spans.select(
        F.col("airline").alias("of_airline"),
        plus_micros(F.col("first_at"), -BURST_GAP).alias("earliest"),
        plus_micros(F.col("last_at"), BURST_GAP).alias("latest"),
    )

    def overlaps(earliest: Column, latest: Column) -> Column:
        return (F.col("last_at") >= earliest) & (F.col("first_at") <= latest)

    bounds = padded_spans.selectExpr(
        "string(min(earliest))", "string(max(latest))"
    ).first()
    candidates = bursts.filter(
        overlaps(*[F.lit(bound).cast("timestamp_ntz") for bound in bounds])
    )
    join_cond = (F.col("airline") == F.col("of_airline")) & overlaps(
        F.col("earliest"), F.col("latest")
    )
    return candidates.join(padded_spans, join_cond, "left_semi")


def combine_into_bursts(spans: DataFrame) -> DataFrame:
    """Merge each airline's spans or existing bursts that overlap or are at most ``BURST_GAP`` apart."""
    airline_window = Window.partitionBy("airline").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        airline_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_gap", micros_between(prev_max_end, F.col("first_at")) > BURST_GAP
    )
    return _aggregate_spans(
        flagged.withColumn("span", F.count_if("after_gap").over(airline_window))
    )


def action_slots(commands: DataFrame) -> DataFrame:
    """Return the first action time, last action and a delete flag per ticket and ``STALL_TIMEOUT`` time bucket.

    Only valid commands count. Every action but the last in a bucket is followed up within the timeout, so this is
    enough to detect stalls. Duplicate commands do not affect the result.
    """
    issued_at = F.col("issued_at")
    sets_in_progress = is_valid_update() & (F.col("status") == IN_PROGRESS)
    actions = commands.filter(is_valid_update() | is_delete()).select(
        "ticket_id",
        floor_time(issued_at, STALL_TIMEOUT).alias("slot"),
        issued_at.alias("first_at"),
        F.struct(
            "issued_at", "command_id", sets_in_progress.alias("starts_work")
        ).alias("last_action"),
        is_delete().alias("has_delete"),
    )
    return combine_action_slots(actions)


def combine_action_slots(slots: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per ticket and time bucket."""
    return slots.groupBy("ticket_id", "slot").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_action").alias("last_action"),
        F.max("has_delete").alias("has_delete"),
    )


def follow_up_deadline() -> Column:
    """Return the follow-up deadline for a bucket's last action, or null if it is not an update to ``In Progress``."""
    return F.when(
        F.col("last_action.starts_work"),
        plus_micros(F.col("last_action.issued_at"), STALL_TIMEOUT),
    )


def stalled_updates(slots: DataFrame, tickets: DataFrame, now: Column) -> DataFrame:
    """Return the ``In Progress`` updates on existing tickets that had no follow-up action by their deadline."""
    ticket_window = Window.partitionBy("ticket_id").orderBy("slot")
    return (
        slots.select(
            "ticket_id",
            "last_action.*",
            follow_up_deadline().alias("deadline"),
            F.lead("first_at").over(ticket_window).alias("next_action_at"),
            F.max("has_delete").over(ticket_window).alias("is_deleted"),
        )
        .filter(
            ~F.col("is_deleted")
            & (F.coalesce("next_action_at", now) > F.col("deadline"))
        )
        .join(tickets.select("ticket_id", "airline", "priority"), "ticket_id")
        .select(
            "command_id",
            "ticket_id",
            "airline",
            "priority",
            "issued_at",
            "deadline",
            "next_action_at",
        )
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("airline", "span")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_urgent_issues").alias("n_urgent_issues"),
        )
        .drop("span")
    )
