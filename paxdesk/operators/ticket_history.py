"""Ticket status history, rebuilt from the ticket store and valid updates. Deletes and purges are ignored."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import (
    NO_VALUE,
    OPEN,
    OPEN_STATUSES,
    RESOLVED_STATUSES,
    STATUSES,
    UNKNOWN_AIRLINE,
    URGENT,
)
from paxdesk.functions.cleaning import fill_null
from paxdesk.functions.times import HOUR, micros_between
from paxdesk.operators.commands import is_valid_update
from paxdesk.operators.percentiles import exact_percentiles
from paxdesk.operators.sequences import (
    lead_value,
    with_window_measures,
    max_overall,
    lag_value,
    sum_before,
    with_segments,
)
from paxdesk.operators.skew import find_hot_keys
from paxdesk.sources.workspace import materialize

# Timestamp ties are broken by event kind: creation, then the stored status, then updates.
_CREATED, _STORED, _UPDATED = range(3)
_KEY = ["ticket_id"]
_ORDER = ["valid_from", "kind", "command_id"]


def status_periods(tickets: DataFrame, commands: DataFrame) -> DataFrame:
    """Return one row per ticket and contiguous status period; ``valid_to`` is null for the current period."""
    changes = _status_events(tickets, commands, F.lit(True)).filter("is_change")
    periods = with_window_measures(
        changes,
        _KEY,
        _ORDER,
        earlier=sum_before(F.lit(1)),
        valid_to=lead_value(F.col("valid_from")),
    )
    return periods.selectExpr(
        "ticket_id", "int(earlier + 1) AS period_no", "status", "valid_from", "valid_to"
    )


def transitions(tickets: DataFrame, commands: DataFrame) -> DataFrame:
    """Aggregate status transitions per department, with counts, mean duration, and lifecycle and reopening flags."""
    changes = _status_events(tickets, commands, F.col("department")).filter("is_change")
    source = F.col("from_status")
    target = F.col("to_status")
    next_in_lifecycle = F.create_map(
        *[F.lit(status) for step in pairwise(STATUSES) for status in step]
    )
    return (
        with_window_measures(
            changes, _KEY, _ORDER, after=lead_value(F.struct("status", "valid_from"))
        )
        .filter(F.isnotnull("after"))
        .groupBy(
            F.col("detail").alias("department"),
            F.col("status").alias("from_status"),
            F.col("after.status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("ticket_id").alias("n_tickets"),
            F.avg(
                micros_between(F.col("valid_from"), F.col("after.valid_from")) / HOUR
            ).alias("mean_hours"),
        )
        .withColumn(
            "in_lifecycle",
            F.equal_null(F.try_element_at(next_in_lifecycle, source), target),
        )
        .withColumn(
            "is_reopening",
            source.isin(*RESOLVED_STATUSES) & target.isin(*OPEN_STATUSES),
        )
    )


def daily_backlog(tickets: DataFrame, commands: DataFrame) -> DataFrame:
    """Count created tickets and the end-of-day backlog per airline and calendar day.

    An event contributes +1 when it opens a ticket and -1 when it closes one. The backlog is the running sum of the
    daily deltas, so the cost per ticket does not depend on how long it stays open.
    """

    def is_open(status_col: str) -> Column:
        return F.when(F.col(status_col).isin(*OPEN_STATUSES), 1).otherwise(0)

    dimensions = F.struct(
        fill_null("airline", UNKNOWN_AIRLINE).alias("airline"),
        (F.col("priority") == URGENT).alias("is_urgent"),
    )
    backlog_delta = is_open("status") - is_open("previous_status")
    daily = materialize(
        _status_events(tickets, commands, dimensions)
        .groupBy(
            F.col("detail.airline").alias("airline"),
            F.col("valid_from").cast("date").alias("backlog_date"),
        )
        .agg(
            F.count_if(F.col("kind") == _CREATED).alias("n_created"),
            F.sum(backlog_delta).alias("backlog"),
            F.sum(F.when(F.col("detail.is_urgent"), backlog_delta)).alias(
                "urgent_backlog"
            ),
            F.bool_or("is_change").alias("has_change"),
        )
    )
    days = (
        daily.filter("has_change")
        .select(F.sequence(F.min("backlog_date"), F.max("backlog_date")))
        .scalar()
    )
    calendar = daily.select("airline").distinct().withColumn("days", days)
    cumulative_window = Window.partitionBy("airline").orderBy("backlog_date")
    return (
        calendar.select("airline", F.explode("days").alias("backlog_date"))
        .join(daily.drop("has_change"), ["airline", "backlog_date"], "left")
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("backlog", "urgent_backlog")
            }
        )
    )


def resolution_times(tickets: DataFrame, commands: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 of hours to first resolution, per department and priority."""
    is_resolved = F.col("status").isin(*RESOLVED_STATUSES)
    group_cols = ["department", "priority"]
    resolving_updates = commands.filter(is_valid_update() & is_resolved)
    first_updates = resolving_updates.groupBy("ticket_id").agg(
        F.min("issued_at").alias("first_update")
    )
    duration = micros_between(
        F.col("created_at"),
        F.least(F.when(is_resolved, F.col("updated_at")), "first_update"),
    )
    counts = materialize(
        tickets.fillna({"priority": NO_VALUE})
        .join(first_updates, "ticket_id", "left")
        .groupBy(
            *group_cols, F.when(duration < 0, 0).otherwise(duration).alias("value")
        )
        .agg(F.count("*").alias("n"))
    )
    summary = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("n_tickets"),
        F.sum(F.nvl2("value", "n", F.lit(0))).alias("n_resolved"),
        F.sum(F.col("value") / HOUR * F.col("n")).alias("total_hours"),
    )
    percentiles = exact_percentiles(
        counts.filter(F.isnotnull("value")), group_cols, {"median": 0.5, "p90": 0.9}
    )
    return summary.join(percentiles, group_cols, "left").select(
        *group_cols,
        "n_tickets",
        "n_resolved",
        F.try_divide("total_hours", "n_resolved").alias("mean_hours"),
        (F.col("median") / HOUR).alias("median_hours"),
        (F.col("p90") / HOUR).alias("p90_hours"),
    )


def _status_events(
    tickets: DataFrame, commands: DataFrame, detail: Column
) -> DataFrame:
    """Return the status events of stored tickets, with ``previous_status``, ``is_change`` and the ticket's ``detail``.

    ``detail`` must be non-null. The window that orders the events also propagates it to the updates, which avoids a
    join with the store and identifies updates with no matching ticket. A duplicate update sorts next to its original,
    so it does not count as a change.
    """

    def make_event(time_col: str, kind: int, status: Column) -> Column:
        return F.struct(
            F.col(time_col).alias("valid_from"),
            F.lit(kind).alias("kind"),
            status.alias("status"),
        )

    base_events = F.array(
        make_event("created_at", _CREATED, F.lit(OPEN)),
        make_event("updated_at", _STORED, F.col("status")),
    )
    stored = tickets.select(
        "ticket_id", detail.alias("own_detail"), F.inline(base_events)
    ).filter(F.isnotnull("status"))
    updates = commands.filter(is_valid_update()).select(
        "ticket_id",
        F.col("issued_at").alias("valid_from"),
        F.lit(_UPDATED).alias("kind"),
        "status",
        "command_id",
    )
    events = stored.unionByName(updates, allowMissingColumns=True)
    ordered = with_window_measures(
        with_segments(events, _KEY, _ORDER, find_hot_keys(commands, _KEY)),
        _KEY,
        _ORDER,
        previous_status=lag_value(F.col("status")),
        detail=max_overall(F.col("own_detail")),
    )
    return ordered.filter(F.isnotnull("detail")).withColumn(
        "is_change", ~F.equal_null("status", "previous_status")
    )
