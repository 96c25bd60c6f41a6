"""Operator ticket queues, filtered by department, status, priority and airline and sorted newest first."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import ALL
from paxdesk.functions.arrays import literal_array
from paxdesk.functions.cleaning import fill_null, fill_null_or_empty
from paxdesk.functions.times import format_seconds
from paxdesk.operators.shaping import top_n_per_group, top_n_candidates
from paxdesk.operators.skew import join_lookup

FILTER_FIELDS = ("department", "status", "priority", "airline")
DEFAULT_LIMIT, MAX_LIMIT = 100, 500


def matching_tickets(tickets: DataFrame, **filters: str | None) -> DataFrame:
    """Filter tickets on ``FILTER_FIELDS``. A missing or empty value, or ``All``, acts as a wildcard."""
    if unknown_fields := sorted(set(filters) - set(FILTER_FIELDS)):
        raise ValueError(f"Tickets cannot be filtered by {', '.join(unknown_fields)}")
    for name, value in filters.items():
        if value and value != ALL:
            tickets = tickets.filter(F.col(name) == value)
    return tickets


def list_tickets(
    tickets: DataFrame, limit: int = DEFAULT_LIMIT, **filters: str | None
) -> DataFrame:
    """Return the ``limit`` most recent tickets that match ``filters`` (see ``matching_tickets``)."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, not {limit}")
    return matching_tickets(tickets, **filters).orderBy(*newest_first()).limit(limit)


def newest_first() -> list[Column]:
    """Return the sort order for all queues: newest first, with ``ticket_id`` as the tiebreaker."""
    return [F.desc("created_at"), F.asc("ticket_id")]


def rejected_filters(filters: DataFrame) -> DataFrame:
    """Return filters whose row limit is out of range, with a rejection ``reason``."""
    return filters.filter(~_limit().between(1, MAX_LIMIT)).withColumn(
        "reason", F.lit("limit_out_of_range")
    )


def queue_pages(tickets: DataFrame, filters: DataFrame) -> DataFrame:
    """Evaluate all ``filters`` in one batch, returning ``filter_id``, ``row_no`` and the ticket columns.

    Each of the four filter fields can be a wildcard, giving 16 possible bitmasks (``shape``). Tickets are replicated
    once per mask in use, with the wildcard fields nulled in the join key, so a single equi-join handles any number of
    filters. Filters with identical criteria share one ranking.
    """
    mask = sum(
        (fill_null_or_empty(name, ALL) == ALL).cast("int") * 2**bit
        for bit, name in enumerate(FILTER_FIELDS)
    )
    valid_filters = (
        filters.filter(_limit().between(1, MAX_LIMIT))
        .withColumn("shape", mask)
        .select(
            "filter_id",
            "shape",
            _limit().alias("row_limit"),
            _criteria().alias("criteria"),
        )
    )
    masks = valid_filters.select(F.collect_set("shape")).first()[0]
    exploded = tickets.withColumn(
        "shape", F.explode(literal_array(masks, "int"))
    ).withColumn("criteria", _criteria())
    queries = valid_filters.groupBy("criteria").agg(F.min("filter_id").alias("list_id"))
    matches = join_lookup(
        exploded, queries, ["criteria"], "inner", ["ticket_id"]
    ).select("list_id", *tickets.columns)
    candidates = top_n_candidates(matches, ["list_id"], newest_first(), MAX_LIMIT)
    return (
        top_n_per_group(candidates, ["list_id"], newest_first(), MAX_LIMIT, "row_no")
        .join(valid_filters.join(queries, "criteria"), "list_id")
        .filter("row_no <= row_limit")
        .select("filter_id", "row_no", *tickets.columns)
    )


def format_for_display(tickets: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the eight display columns plus ``keep``, with ``created_at`` as text and null notes as empty strings."""
    return tickets.select(
        "ticket_id",
        "airline",
        "priority",
        "department",
        "status",
        "issue_description",
        format_seconds(F.col("created_at")).alias("created_at"),
        fill_null("resolution_notes", "").alias("resolution_notes"),
        *keep,
    )


def _criteria() -> Column:
    """Build the join key from the ``shape`` bitmask and the values of the non-wildcard fields."""
    key_fields = [
        F.when(F.getbit("shape", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(FILTER_FIELDS)
    ]
    return F.struct("shape", *key_fields)


def _limit() -> Column:
    return F.coalesce("row_limit", F.lit(DEFAULT_LIMIT))
