"""Compute exact percentiles without shuffling all of a group's values to a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each histogram bucket covers 2^24 consecutive integers, about 17 seconds for values in microseconds.
BUCKET_BITS = 24


def exact_percentiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, with one column for each entry in ``quantiles``.

    ``counts`` has one row per group and distinct integer ``value`` with its frequency ``n``, and is scanned twice. A
    histogram identifies the buckets containing the target ranks, and only those are sorted. The size of both windows
    is bounded by the value range rather than the row count.
    """
    bucketed = counts.withColumn("bucket", F.shiftright("value", BUCKET_BITS))
    ranks = {
        name: quantile * (F.col("total") - 1) for name, quantile in quantiles.items()
    }

    def count_preceding(partition_cols: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("n").over(window))

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("offset"), F.col("offset") + F.col("n") - 1)

    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "offset": count_preceding(keys, "bucket"),
                "total": F.sum("n").over(Window.partitionBy(*keys)),
            }
        )
        .filter(
            reduce(
                or_,
                [
                    contains_rank(fn(rank))
                    for rank in ranks.values()
                    for fn in (F.floor, F.ceil)
                ],
            )
        )
        .drop("n")
    )
    with_offsets = bucketed.join(target_buckets, [*keys, "bucket"]).withColumn(
        "offset", F.col("offset") + count_preceding([*keys, "bucket"], "value")
    )

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(F.when(contains_rank(fn(rank)), F.col("value")))
            for fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return with_offsets.groupBy(*keys).agg(
        *[interpolate(rank).alias(name) for name, rank in ranks.items()]
    )
