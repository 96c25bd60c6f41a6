"""Deterministic sampling, train/test splits and cross-validation folds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from paxdesk.domain import LABELS, SEED
from paxdesk.functions.arrays import literal_array
from paxdesk.sources.workspace import materialize

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_SHARE = 0.2
SLICE_PERCENTS = (10, 25, 50, 100)

# A stratified split sorts only one of 2^14 hash buckets per label.
DRAW_RANGE_BITS = 14

# Rows with more duplicates than this are re-expanded across multiple tasks.
COPIES_PER_TASK = 20_000


def uniform(key: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the key and seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def assign_split(
    key: Column | str, test_fraction: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Assign each key to ``train`` or ``test``. The assignment is stable and independent of other rows."""
    return F.when(uniform(key, seed) < test_fraction, TEST).otherwise(TRAIN)


def filter_split(rows: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given ``split``."""
    return rows.filter(F.col("split") == split)


def assign_fold(key: Column | str, num_folds: int, seed: int = SEED) -> Column:
    """Assign a zero-based fold index. Rows with the same key go to the same fold."""
    return F.floor(uniform(key, seed) * num_folds).cast("int")


def with_sample_draw(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``slice_draw``, an independent value in [0, 100) per row. A p% sample keeps the rows with a value below p.

    The value is a hash of the row and its duplicate index, so it does not depend on file layout or partitioning.
    """
    random_value = uniform(F.struct(*sorted(rows.columns), "_copy"), seed)
    return _number_duplicates(rows).select(
        *rows.columns, (random_value * 100).alias("slice_draw")
    )


def nested_samples(
    rows: DataFrame, percents: Sequence[int] = SLICE_PERCENTS, seed: int = SEED
) -> DataFrame:
    """Build nested Bernoulli samples in one scan, emitting each row once per ``slice_pct`` that includes it."""
    exploded = with_sample_draw(rows, seed).select(
        F.explode(literal_array(percents, "int")).alias("slice_pct"), "*"
    )
    return exploded.filter("slice_draw < slice_pct").drop("slice_draw")


def stratified_split(
    rows: DataFrame,
    labels: Sequence[int] = LABELS,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning exactly ``test_fraction`` of each label in ``labels`` to ``test``, to the nearest row.

    Every row, including each duplicate, gets its own 64-bit hash, and the lowest hashes form the test set. A histogram
    locates the bucket containing each label's threshold, so only that bucket is sorted. Each collect returns at most
    one row per label to the driver.
    """
    row_hash = F.xxhash64(F.lit(seed), *sorted(rows.columns), "_copy")
    hashed = _number_duplicates(rows).withColumns(
        {"_draw": row_hash, "_range": F.shiftright(row_hash, 64 - DRAW_RANGE_BITS)}
    )

    def lookup_by_label(stats: list[Row], name: str) -> Column:
        return F.coalesce(
            *[F.when(F.col("label") == row.label, row[name]) for row in stats],
            F.lit(None).cast("long"),
        )

    label_window = Window.partitionBy("label")
    offset = F.sum("count").over(label_window.orderBy("_range")) - F.col("count")
    threshold_buckets = (
        hashed.filter(F.col("label").isin(*labels))
        .groupBy("label", "_range")
        .count()
        .withColumn(
            "_place",
            F.round(F.sum("count").over(label_window) * test_fraction).cast("long")
            - offset,
        )
        .filter("_place BETWEEN 1 AND count")
        .collect()
    )
    thresholds = (
        hashed.filter(F.col("_range") == lookup_by_label(threshold_buckets, "_range"))
        .select(
            "label",
            "_draw",
            F.row_number().over(label_window.orderBy("_draw")).alias("_place"),
        )
        .filter(F.col("_place") == lookup_by_label(threshold_buckets, "_place"))
        .collect()
    )
    split = F.when(
        F.col("_draw") <= lookup_by_label(thresholds, "_draw"), TEST
    ).otherwise(TRAIN)
    return hashed.select(*rows.columns, split.alias("split"))


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Number duplicate rows in ``_copy``. Rows are counted and re-expanded, so input order does not matter."""
    counts = materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies")))
    start_index = F.col("_first")
    num_copies = F.col("_copies")
    small_groups = counts.filter(num_copies <= COPIES_PER_TASK).withColumn(
        "_first", F.lit(1)
    )
    large_groups = (
        counts.filter(num_copies > COPIES_PER_TASK)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), num_copies, F.lit(COPIES_PER_TASK))),
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "_first", *rows.columns
        )
    )
    copy_indices = F.sequence(
        start_index, F.least(start_index + COPIES_PER_TASK - 1, num_copies)
    )
    return small_groups.union(large_groups).select(
        *rows.columns, F.explode(copy_indices).alias("_copy")
    )
