"""Reports on the current state of the ticket store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import (
    ALL,
    IN_PROGRESS,
    NO_VALUE,
    OPEN,
    OPEN_STATUSES,
    PRIORITIES,
    RESOLVED_STATUSES,
    STATUSES,
    UNKNOWN_AIRLINE,
    URGENT,
)
from paxdesk.functions.times import DAY, HOUR, SECOND, micros_between
from paxdesk.lexicon import AIRLINE_LEXICON, Lexicon
from paxdesk.operators import triage
from paxdesk.operators.sequences import (
    with_window_measures,
    max_before,
    lag_value,
    with_segments,
)
from paxdesk.operators.shaping import compute_once, with_total_scope, with_totals
from paxdesk.operators.skew import find_hot_keys


def fill_missing_dimensions(tickets: DataFrame) -> DataFrame:
    """Replace a null airline, status or priority with its reporting placeholder."""
    return tickets.fillna(
        {"airline": UNKNOWN_AIRLINE, "status": NO_VALUE, "priority": NO_VALUE}
    )


def operations_board(tickets: DataFrame) -> DataFrame:
    """Count total, unassigned, in-progress, open, resolved and urgent tickets per airline and overall."""
    status = F.col("status")
    per_airline = (
        fill_missing_dimensions(tickets)
        .groupBy("airline")
        .agg(
            F.count("*").alias("total_tickets"),
            F.count_if(status == OPEN).alias("unassigned"),
            F.count_if(status == IN_PROGRESS).alias("in_progress"),
            F.count_if(status.isin(*OPEN_STATUSES)).alias("open_tickets"),
            F.count_if(status.isin(*RESOLVED_STATUSES)).alias("resolved_tickets"),
            F.count_if(F.col("priority") == URGENT).alias("urgent_tickets"),
        )
    )
    return with_totals(per_airline, "airline", ALL)


def breakdowns(tickets: DataFrame) -> DataFrame:
    """Count tickets by status, priority and department, per airline and overall.

    Known statuses and priorities are included even when their count is zero.
    """

    def make_entry(dimension: str, item: Column, n: Column) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"), item.alias("item"), n.alias("n")
        )

    count = F.zeroifnull("count")
    zero = F.lit(0).cast("bigint")
    entries = F.array(
        make_entry("total", F.lit("tickets"), count),
        *[
            make_entry(dimension, F.col(dimension), count)
            for dimension in ("status", "priority", "department")
        ],
        *[make_entry("status", F.lit(status), zero) for status in STATUSES],
        *[make_entry("priority", F.lit(priority), zero) for priority in PRIORITIES],
    )
    group_counts = (
        fill_missing_dimensions(tickets)
        .groupBy("airline", "status", "priority", "department")
        .count()
    )
    return (
        with_total_scope(group_counts, "airline", ALL, even_if_empty=True)
        .select("is_total", "airline", F.inline(entries))
        .filter(F.isnotnull("item"))
        .groupBy("is_total", "airline", "dimension", "item")
        .agg(F.sum("n").alias("n"))
    )


def workload(tickets: DataFrame) -> DataFrame:
    """Count stored tickets by origin, airline, department, status and priority.

    Each group also includes its earliest creation time and latest update time.
    """
    return (
        fill_missing_dimensions(tickets)
        .groupBy("origin", "airline", "department", "status", "priority")
        .agg(
            F.count("*").alias("n_tickets"),
            F.min("created_at").alias("oldest_created_at"),
            F.max("updated_at").alias("latest_updated_at"),
        )
    )


def aging(tickets: DataFrame) -> DataFrame:
    """Bucket open tickets by age as of the store's latest update, per airline and priority."""
    as_of = tickets.select(F.max("updated_at")).scalar()
    age = F.col("age")
    return (
        fill_missing_dimensions(tickets.filter(F.col("status").isin(*OPEN_STATUSES)))
        .withColumn("age", micros_between(F.col("created_at"), as_of))
        .groupBy("airline", "priority")
        .agg(
            F.count("*").alias("n_open"),
            F.count_if(age < DAY).alias("under_1_day"),
            F.count_if((age >= DAY) & (age < 7 * DAY)).alias("under_7_days"),
            F.count_if((age >= 7 * DAY) & (age < 30 * DAY)).alias("under_30_days"),
            F.count_if(age >= 30 * DAY).alias("older"),
            F.min(F.struct("created_at", "ticket_id"))["ticket_id"].alias(
                "oldest_ticket_id"
            ),
            (F.max(age) / HOUR).alias("oldest_age_hours"),
        )
    )


def find_duplicate_tickets(tickets: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Return tickets created within ``max_gap_seconds`` of the previous ticket with the same content.

    Each duplicate references the first ticket in its chain. Content is compared by SHA-256 hash to avoid shuffling the
    long text columns.
    """
    content = F.to_json(
        F.struct("airline", "department", "issue_description", "original_review")
    )
    keys = ["digest"]
    order_by = ["created_at", "ticket_id"]
    created_at = F.col("created_at")
    hashed = tickets.select(
        F.unhex(F.sha2(content, 256)).alias("digest"), *order_by, "airline", "status"
    )
    segmented = with_segments(hashed, keys, order_by, find_hot_keys(hashed, keys))

    lagged = with_window_measures(
        segmented, keys, order_by, before=lag_value(created_at)
    )
    is_duplicate = F.coalesce(
        micros_between(F.col("before"), created_at) <= max_gap_seconds * SECOND,
        F.lit(False),
    )
    linked = with_window_measures(
        lagged,
        keys,
        order_by,
        original=max_before(F.when(~is_duplicate, F.struct(*order_by))),
    )
    return linked.filter(is_duplicate).select(
        "ticket_id",
        F.col("original.ticket_id").alias("original_ticket_id"),
        "airline",
        "status",
        (micros_between(F.col("original.created_at"), created_at) / SECOND).alias(
            "seconds_after"
        ),
    )


def retriaged(tickets: DataFrame, lexicon: Lexicon = AIRLINE_LEXICON) -> DataFrame:
    """Return open tickets whose department or priority changes under the current triage rules.

    The stored values are preserved in ``old_department`` and ``old_priority``.
    """
    stored = tickets.filter(F.col("status").isin(*OPEN_STATUSES)).select(
        F.struct("*").alias("old"), "issue_description"
    )
    rescored = triage.assess_texts(stored, "issue_description", lexicon)
    return (
        compute_once(rescored, "new", F.struct("department", "priority"))
        .filter("new.department != old.department OR NOT new.priority <=> old.priority")
        .select("old.*", "new")
        .withColumnsRenamed(
            {"department": "old_department", "priority": "old_priority"}
        )
        .select("*", "new.*")
        .drop("new")
    )
