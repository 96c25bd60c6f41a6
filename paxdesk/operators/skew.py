"""Joins and writes that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paxdesk.domain import SEED
from paxdesk.functions.arrays import isin_sql

# Minimum row count for a hot key. Detection uses a sample in which a key of this size appears about 40 times.
HOT_KEY_ROWS = 20_000
SIGHTINGS_PER_HOT_KEY = 40

# Approximate limit on the total number of slices (salt buckets) across hot keys. Any key outside the MAX_SLICES
# largest fits in a single slice, so it does not need splitting.
MAX_SLICES = 4_096

# Size limits for broadcasting a lookup table.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 << 20

# Maximum number of keys to push down as a scan predicate.
FILTER_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Detected hot keys. ``keys`` holds up to ``MAX_SLICES`` keys, each with its salt bucket count in ``_slices``."""

    keys: DataFrame
    rows_per_slice: int


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Estimate from a sample which keys are too large for one task. This affects partitioning, never results."""
    rate = min(1.0, SIGHTINGS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts = (
        rows.select(*key)
        .sample(rate, SEED)
        .groupBy(*key)
        .agg(F.count("*").alias("_seen"))
    )
    hot_keys = (
        counts.filter(F.col("_seen") >= HOT_KEY_ROWS * rate)
        .orderBy(F.desc("_seen"))
        .limit(MAX_SLICES)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return None
    rows_per_slice = max(
        HOT_KEY_ROWS // 2,
        math.ceil(sum(hot_keys["_seen"].to_pylist()) / rate / MAX_SLICES),
    )
    num_slices = F.ceil(F.col("_seen") / (rate * rows_per_slice)).alias("_slices")
    return HotKeys(
        rows.sparkSession.createDataFrame(hot_keys, counts.schema).select(
            *key, num_slices
        ),
        rows_per_slice,
    )


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join that spreads the ``hot_keys`` of ``rows`` across tasks.

    The salt is a hash of ``salt_cols`` and the partition ID, so even exact duplicates are spread out.
    Only the rows of ``other`` that match a hot key are replicated.
    """
    if hot_keys is None:
        return rows.join(other, list(on), how)
    salted = _with_salt(
        rows,
        on,
        hot_keys,
        lambda n: F.pmod(F.xxhash64(*salt_cols, F.spark_partition_id()), n),
    )
    replicated = _with_salt(
        other, on, hot_keys, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def repartition_for_write(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rebalance by ``key`` before writing, sending each small key to one task and salting hot keys across many."""
    hot_keys = find_hot_keys(rows, key)
    if hot_keys is None:
        return rows.hint("rebalance", *key)
    salted = _with_salt(rows, key, hot_keys, lambda n: F.spark_partition_id() % n)
    return salted.hint("rebalance", *key, "_salt").select(*rows.columns)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and falling back to a salted shuffle join."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_skewed(rows, lookup, on, how, salt_cols, find_hot_keys(rows, on))


def filter_by_keys(rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` with ``lookup`` on ``key``. If the keys fit in a broadcast, ``rows`` is not shuffled.

    A small set of string keys is also pushed down as a predicate, so the scan skips most of any file sorted by them.
    """
    keys = lookup.select(*key).dropna().distinct()
    leading_col = key[0]
    key_count = keys.count()
    if key_count > FILTER_KEYS:
        return rows.join(
            F.broadcast(keys) if fits_broadcast(keys, key_count) else keys,
            list(key),
            "left_semi",
        )
    collected_keys = keys.toArrow()
    if keys.schema[leading_col].dataType == StringType():
        rows = rows.filter(
            isin_sql(leading_col, collected_keys[leading_col].unique().to_pylist())
        )
    return rows.join(
        rows.sparkSession.createDataFrame(collected_keys, keys.schema),
        list(key),
        "left_semi",
    )


def fits_broadcast(lookup: DataFrame, row_count: int | None = None) -> bool:
    """Check whether a table is small enough to broadcast. Byte size is measured only if the row count check passes."""
    if (lookup.count() if row_count is None else row_count) > BROADCAST_ROWS:
        return False
    return (
        lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    ) <= BROADCAST_BYTES


def with_slice_counts(
    rows: DataFrame, key: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add ``_slices``: the slice count for hot keys, otherwise null. The join is null-safe, as null keys can be hot."""
    slice_counts = hot_keys.keys.select(F.struct(*key).alias("_hot_key"), "_slices")
    join_conditions = [F.col(name).eqNullSafe(F.col("_hot_key")[name]) for name in key]
    return rows.join(F.broadcast(slice_counts), join_conditions, "left").drop(
        "_hot_key"
    )


def _with_salt(
    rows: DataFrame,
    key: Sequence[str],
    hot_keys: HotKeys,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    return (
        with_slice_counts(rows, key, hot_keys)
        .withColumn("_salt", salt_fn(F.coalesce("_slices", F.lit(1))))
        .drop("_slices")
    )
