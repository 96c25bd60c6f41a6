"""Process purge requests, which delete tickets created up to their issue time for one tenant or all tenants."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import ALL
from paxdesk.functions.cleaning import fill_null_or_empty
from paxdesk.functions.times import month_number
from paxdesk.operators.sequences import SEGMENT, with_window_measures, sum_before
from paxdesk.operators.skew import fits_broadcast, join_lookup
from paxdesk.sources.workspace import materialize

_PURGE_ORDER = ("issued_at", "purge_id")


def mark_purged(tickets: DataFrame, purges: DataFrame) -> DataFrame:
    """Add a ``purged`` flag. Only the airline's latest purge and the latest global purge need to be checked."""
    scoped = _with_scope(purges)
    cutoffs = scoped.groupBy(F.col("scope").alias("airline")).agg(
        F.max("issued_at").alias("cutoff")
    )
    global_cutoff = (
        scoped.filter(F.col("scope") == ALL).select(F.max("issued_at")).scalar()
    )
    is_purged = F.col("created_at") <= F.greatest("cutoff", global_cutoff)
    joined = join_lookup(tickets, cutoffs, ["airline"], "left", ["ticket_id"])
    return joined.select(
        *tickets.columns, F.coalesce(is_purged, F.lit(False)).alias("purged")
    )


def purge_counts(tickets: DataFrame, purges: DataFrame) -> DataFrame:
    """Count the tickets removed by and remaining after each purge, applying purges in issue order."""
    per_purge = (
        _with_first_purge(tickets.select("airline", "created_at"), purges)
        .groupBy("purge_id")
        .count()
    )
    counts = materialize(
        purges.join(per_purge, "purge_id", "full").withColumn(
            "n_removed", F.zeroifnull("count")
        )
    )
    n_stored = counts.select(F.sum("n_removed")).scalar()
    segmented = counts.filter(F.isnotnull("purge_id")).withColumn(
        SEGMENT, month_number("issued_at")
    )
    return with_window_measures(
        segmented, [], _PURGE_ORDER, removed_before=sum_before(F.col("n_removed"))
    ).select(
        "purge_id",
        "airline",
        "n_removed",
        (n_stored - F.col("removed_before") - F.col("n_removed")).alias("n_remaining"),
    )


def _with_first_purge(tickets: DataFrame, purges: DataFrame) -> DataFrame:
    """Add the ``purge_id`` of the earliest purge that applies to each ticket.

    Within a scope, each purge removes the tickets created since the previous one, so a ticket matches at most one
    airline purge and one global purge. Both are found with a range join binned by calendar month.
    """
    first_month = purges.select(F.min(month_number("issued_at"))).scalar()
    purge_ranges = materialize(_purge_ranges_by_month(purges, first_month))
    if fits_broadcast(purge_ranges):
        purge_ranges = F.broadcast(purge_ranges)
    created_at = F.col("created_at")
    matched = tickets.withColumn(
        "created_month", F.greatest(month_number(created_at), first_month)
    )
    for alias, scope in {"own": F.col("airline"), "general": F.lit(ALL)}.items():
        join_conditions = [
            F.col(f"{alias}.scope") == scope,
            F.col(f"{alias}.month") == F.col("created_month"),
            F.coalesce(F.col(f"{alias}.since") < created_at, F.lit(True)),
            F.col(f"{alias}.turn.issued_at") >= created_at,
        ]
        matched = matched.join(purge_ranges.alias(alias), join_conditions, "left")
    return matched.select(
        *tickets.columns,
        F.least("own.turn", "general.turn")["purge_id"].alias("purge_id"),
    )


def _purge_ranges_by_month(purges: DataFrame, first_month: Column) -> DataFrame:
    ranges = _with_scope(purges).withColumn(
        "since",
        F.lag("issued_at").over(Window.partitionBy("scope").orderBy(*_PURGE_ORDER)),
    )
    months = F.sequence(
        F.coalesce(month_number("since"), "first_month"), month_number("issued_at")
    )
    return ranges.withColumn("first_month", first_month).select(
        "scope",
        "since",
        F.struct(*_PURGE_ORDER).alias("turn"),
        F.explode(months).alias("month"),
    )


def _with_scope(purges: DataFrame) -> DataFrame:
    return purges.withColumn("scope", fill_null_or_empty("airline", ALL))
