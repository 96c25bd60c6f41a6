"""Tests that skew-aware operators match their standard equivalents and distribute hot keys."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paxdesk.operators import sequences, skew
from paxdesk.operators.percentiles import exact_percentiles
from paxdesk.operators.shaping import top_n_per_group, top_n_candidates
from tests.comparing import assert_same_rows

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame where key 0 has a third of the rows, all with the same time value."""
    return spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id div 7 + 1) AS key",
        "if(id % 3 = 0, 5, id % 4) AS time",
        "id",
        "hash(id) % 1000 AS value",
    )


def assert_equal_bags(left_df, right_df):
    assert left_df.exceptAll(right_df).isEmpty() and left_df.count() == right_df.count()


def test_detects_only_hot_keys(lopsided):
    assert [
        row.key for row in skew.find_hot_keys(lopsided, ["key"]).keys.collect()
    ] == [0]
    assert skew.find_hot_keys(lopsided.filter("key > 0"), ["key"]) is None


def test_unsalted_keys_do_not_exceed_rows_per_slice(spark, as_if_large):
    df = spark.range(skew.MAX_SLICES + 500).selectExpr(
        "id AS key", "explode(sequence(1, 20 + id % 7))"
    )
    hot_keys = skew.find_hot_keys(df, ["key"])
    unsalted_counts_df = (
        df.join(hot_keys.keys, "key", "left_anti").groupBy("key").count()
    )
    assert unsalted_counts_df.agg(F.max("count")).first()[0] <= hot_keys.rows_per_slice


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, lopsided, how):
    right_df = spark.range(3000).selectExpr("id div 2 * 3 AS key", "id AS partner")
    joined_df = skew.join_skewed(
        lopsided, right_df, ["key"], how, ["id"], skew.find_hot_keys(lopsided, ["key"])
    )
    assert_equal_bags(joined_df, lopsided.join(right_df, "key", how))


def test_fits_broadcast_checks_row_count_and_byte_size(spark):
    assert skew.fits_broadcast(spark.range(10))
    assert not skew.fits_broadcast(spark.range(skew.BROADCAST_ROWS + 1))
    assert not skew.fits_broadcast(
        spark.range(40).selectExpr("repeat(string(id % 10), 1000000)")
    )


def test_segmented_windows_limit_skew_and_match_standard_windows(lopsided):
    key_cols = ["key"]
    order_cols = ["time", "id"]
    value = F.col("value")
    segmented_df = sequences.with_segments(
        lopsided, key_cols, order_cols, skew.find_hot_keys(lopsided, key_cols)
    )
    assert (
        segmented_df.groupBy("key", sequences.SEGMENT)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROW_COUNT / 4
    )

    actual_df = sequences.with_window_measures(
        segmented_df,
        key_cols,
        order_cols,
        a=sequences.lag_value(value),
        b=sequences.lead_value(value),
        c=sequences.sum_before(value),
        d=sequences.sum_overall(value),
        e=sequences.max_before(value),
        f=sequences.max_overall(value),
    )
    key_window = Window.partitionBy(key_cols)
    preceding_window = key_window.orderBy(order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = lopsided.select(
        "*",
        F.lag(value).over(key_window.orderBy(order_cols)),
        F.lead(value).over(key_window.orderBy(order_cols)),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.sum(value).over(key_window),
        F.max(value).over(preceding_window),
        F.max(value).over(key_window),
    )
    assert_equal_bags(actual_df.drop(sequences.SEGMENT), expected_df)


def test_top_n_candidates_include_all_top_n_rows(lopsided):
    order_cols = [F.desc("value"), "id"]
    assert_same_rows(
        top_n_per_group(
            top_n_candidates(lopsided, ["time"], order_cols, 20),
            ["time"],
            order_cols,
            20,
            "place",
        ),
        top_n_per_group(lopsided, ["time"], order_cols, 20, "place"),
    )


def test_percentiles_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = {
        "one": [7],
        "tied": [3] * 50 + [1 << 40],
        "dense": rng.integers(0, 1 << 26, 999).tolist(),
        "sparse": rng.integers(-(1 << 45), 1 << 45, 200).tolist(),
    }
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    values_df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]], ["name", "value"]
    )
    actual_df = exact_percentiles(
        values_df.groupBy("name", "value").agg(F.count("*").alias("n")),
        ["name"],
        quantiles,
    )
    expected = [
        {
            "name": name,
            **{
                column: float(np.quantile(values, p)) for column, p in quantiles.items()
            },
        }
        for name, values in groups.items()
    ]
    assert_same_rows(actual_df, expected)


def test_hot_null_key_is_distributed_across_salts(spark, lopsided):
    df = lopsided.withColumn("key", F.nullifzero("key"))
    hot_keys = skew.find_hot_keys(df, ["key"])
    salted_df = skew._with_salt(
        df, ["key"], hot_keys, lambda n_salts: F.pmod(F.xxhash64("id"), n_salts)
    )
    assert salted_df.filter("key IS NULL").select("_salt").distinct().count() >= 3

    right_df = spark.range(10).selectExpr("nullif(id, 0) AS key", "id AS partner")
    assert_equal_bags(
        skew.join_skewed(df, right_df, ["key"], "left", ["id"], hot_keys),
        df.join(right_df, "key", "left"),
    )


def test_segmentation_preserves_and_distributes_duplicate_rows(lopsided):
    duplicates_df = lopsided.select("key", "time")
    segmented_df = sequences.with_segments(
        duplicates_df, ["key"], ["time"], skew.find_hot_keys(duplicates_df, ["key"])
    )
    assert_equal_bags(segmented_df.drop(sequences.SEGMENT), duplicates_df)
    assert (
        segmented_df.groupBy("key", sequences.SEGMENT)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROW_COUNT / 4
    )


def test_small_key_filter_is_pushed_down_to_scan(spark, tmp_path, capsys):
    spark.range(3000).selectExpr("string(id) AS key").write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    filtered_df = skew.filter_by_keys(
        df, spark.sql("VALUES '7', '8', '8', NULL AS wanted(key)"), ["key"]
    )
    filtered_df.explain("formatted")
    assert "In(key, [7,8])" in capsys.readouterr().out and sorted(
        filtered_df.collect()
    ) == [("7",), ("8",)]
    assert (
        skew.filter_by_keys(df, df.filter("length(key) = 4"), ["key"]).count() == 2000
    )
