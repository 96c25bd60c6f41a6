"""Ordered window functions for skewed keys that are too large for a single task.

Each hot key is range-partitioned into segments. The window runs within each segment, and each segment is also
aggregated to one summary row. Running the same window over the summaries gives the contribution of the other segments.
DataFrames without a ``SEGMENT`` column use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paxdesk.operators.skew import MAX_SLICES, HotKeys, join_lookup, with_slice_counts
from paxdesk.sources.workspace import materialize

SEGMENT = "_segment"

# Random boundaries produce uneven segments, so sample several for each slice allocated to a key.
_CUTS_PER_SLICE = 8
_MAX_CUTS = 2 * _CUTS_PER_SLICE * MAX_SLICES


@dataclass(frozen=True)
class WindowMeasure:
    """A window function on ``value``, with its per-segment aggregate and a function to combine both results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column) -> WindowMeasure:
    """Return a measure for the previous row's ``value``, null on a key's first row. ``value`` must be non-null."""
    return WindowMeasure(
        value,
        lambda v, window: F.lag(v).over(window),
        lambda order_by: F.max_by(value, order_by),
        F.coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Return a measure for the next row's ``value``, null on a key's last row. ``value`` must be non-null."""
    return WindowMeasure(
        value,
        lambda v, window: F.lead(v).over(window),
        lambda order_by: F.min_by(value, order_by),
        F.coalesce,
    )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the running sum of ``value`` per key, excluding the current row."""
    return _sum_measure(value, last_row=-1)


def sum_overall(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over all rows of a key."""
    measure = _sum_measure(value, last_row=Window.unboundedFollowing)
    return replace(measure, combine=lambda local, carry: F.coalesce(carry, local))


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the running maximum of ``value`` per key, excluding the current row."""
    return _max_measure(value, last_row=-1)


def max_overall(value: Column) -> WindowMeasure:
    """Return a measure for the maximum of ``value`` over all rows of a key."""
    return _max_measure(value, last_row=Window.unboundedFollowing)


def with_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add a ``SEGMENT`` column with the segment number for ``hot_keys`` and null for all other keys.

    Boundaries are sampled by row hash, so segments stay balanced even if most rows share a timestamp or are duplicates.
    No rows are dropped. Hot-key rows are materialized separately so that aggregating them does not rescan the rest.
    Keys must be non-null.
    """
    if hot_keys is None:
        return df
    sliced = with_slice_counts(df, keys, hot_keys)
    hot_rows = materialize(
        sliced.filter("_slices IS NOT NULL").withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    sort_key = F.struct(*order_by, "_serial")
    row_hash = F.xxhash64(*keys, *order_by, "_serial")
    boundaries = (
        hot_rows.filter(
            F.pmod(row_hash, F.lit(max(1, hot_keys.rows_per_slice // _CUTS_PER_SLICE)))
            == 0
        )
        .orderBy(row_hash)
        .limit(_MAX_CUTS)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    with_boundaries = hot_rows.withColumn("_position", sort_key).join(
        F.broadcast(boundaries), list(keys), "left"
    )
    segmented = materialize(
        _assign_segments(with_boundaries, F.col("_position")).select(
            *df.columns, SEGMENT
        )
    )
    return (
        sliced.filter("_slices IS NULL")
        .drop("_slices")
        .unionByName(segmented, allowMissingColumns=True)
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per window measure, partitioned by ``keys``. Only duplicate rows may tie on ``order_by``."""
    partition_cols = [*keys, SEGMENT] if SEGMENT in df.columns else list(keys)
    local_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    windowed = df.withColumns(
        {
            name: measure.over(measure.value, local_window)
            for name, measure in measures.items()
        }
    )
    if SEGMENT not in df.columns:
        return windowed

    carry_measures = {f"_carried_{name}": measure for name, measure in measures.items()}
    cross_segment_window = Window.partitionBy(*keys).orderBy(SEGMENT)
    summaries = (
        df.filter(F.isnotnull(SEGMENT))
        .groupBy(*partition_cols)
        .agg(
            *[
                measure.summarize(F.struct(*order_by)).alias(name)
                for name, measure in carry_measures.items()
            ]
        )
        .withColumns(
            {
                name: measure.over(F.col(name), cross_segment_window)
                for name, measure in carry_measures.items()
            }
        )
    )
    joined = join_lookup(
        windowed, materialize(summaries), partition_cols, "left", order_by
    )
    return joined.withColumns(
        {
            name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
    ).drop(*carry_measures)


def _assign_segments(df: DataFrame, sort_key: Column) -> DataFrame:
    """Set ``SEGMENT`` to the number of boundaries in ``_cuts`` at or before ``sort_key``, using binary search.

    The search is unrolled into projections rather than using a lambda, so it runs inside the join and the boundary
    array is never copied into each row.
    """
    df = df.withColumn(SEGMENT, F.lit(0))
    segment = F.col(SEGMENT)
    for bit in reversed(range(_MAX_CUTS.bit_length())):
        candidate = segment + (1 << bit)
        df = df.withColumn(
            SEGMENT,
            F.when(F.get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(
                segment
            ),
        )
    return df


def _sum_measure(value: Column, last_row: int) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, window: F.zeroifnull(
            F.sum(v).over(window.rowsBetween(Window.unboundedPreceding, last_row))
        ),
        lambda order_by: F.sum(value),
        lambda local, carry: local + F.zeroifnull(carry),
    )


def _max_measure(value: Column, last_row: int) -> WindowMeasure:
    return WindowMeasure(
        value,
        lambda v, window: F.max(v).over(
            window.rowsBetween(Window.unboundedPreceding, last_row)
        ),
        lambda order_by: F.max(value),
        F.greatest,
    )
