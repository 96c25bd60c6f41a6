"""Tests that samples and train/test splits are correctly sized, unbiased and deterministic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paxdesk.operators import sampling
from paxdesk.plans.models import queries
from tests.comparing import assert_same_rows, records, run_reference_sql

EXAMPLE_COLUMNS = ("tweet_id", "label", "clean_text")


@pytest.fixture(scope="module")
def examples(medium_data) -> list[dict]:
    return [
        {name: row[name] for name in EXAMPLE_COLUMNS}
        for row in run_reference_sql("clean_reviews", medium_data)
    ]


def bag(rows) -> Counter:
    return Counter(tuple(row[name] for name in EXAMPLE_COLUMNS) for row in rows)


def test_samples_preserve_label_distribution(spark, medium_data, examples):
    sampled_rows = records(queries.sample_review_slices(spark, medium_data))
    assert_same_rows(queries.sample_review_slices(spark, medium_data), sampled_rows)
    for pct in sampling.SLICE_PERCENTS:
        sample, fraction = [
            row for row in sampled_rows if row["slice_pct"] == pct
        ], pct / 100
        assert bag(sample) <= bag(examples)
        for label, total in Counter(row["label"] for row in examples).items():
            sample_count = sum(row["label"] == label for row in sample)
            assert abs(sample_count - total * fraction) <= 5 * math.sqrt(
                total * fraction * (1 - fraction)
            )
        median_id = sorted(row["tweet_id"] for row in examples)[len(examples) // 2]
        for is_below_median, total in Counter(
            row["tweet_id"] < median_id for row in examples
        ).items():
            sample_count = sum(
                (row["tweet_id"] < median_id) == is_below_median for row in sample
            )
            assert abs(sample_count - total * fraction) <= 5 * math.sqrt(
                total * fraction * (1 - fraction)
            )


def test_samples_are_independent_of_partition_count(spark, tmp_path):
    spark.range(4000, numPartitions=16).selectExpr(
        "greatest(id, 999) AS id"
    ).write.parquet(f"{tmp_path}/rows")
    results = []
    for n_partitions in (2, 8):
        session = spark.newSession()
        session.conf.set("spark.sql.files.minPartitionNum", n_partitions)
        df = session.read.parquet(f"{tmp_path}/rows")
        assert df.rdd.getNumPartitions() == n_partitions
        results.append(records(sampling.nested_samples(df)))
    assert_same_rows(*results)
    assert 60 <= results[0].count({"slice_pct": 10, "id": 999}) <= 140


def test_random_split_depends_only_on_id(spark, medium_data, examples):
    split_rows = records(queries.random_train_test_split(spark, medium_data))
    assignments = {(row["tweet_id"], row["split"]) for row in split_rows}
    assert bag(split_rows) == bag(examples)
    assert len(assignments) == len(dict(assignments))
    assert abs(
        sum(s == "test" for _, s in assignments) - 0.2 * len(assignments)
    ) <= 2 * math.sqrt(len(assignments))

    subset_df = spark.createDataFrame(
        sorted(assignments)[:50], "id long, before string"
    )
    assert subset_df.filter(sampling.assign_split("id") != F.col("before")).isEmpty()


def test_stratified_split_has_exact_sizes_and_no_id_bias(spark, medium_data, examples):
    split_rows = records(queries.stratified_train_test_split(spark, medium_data))
    assert bag(split_rows) == bag(examples)
    for label in range(3):
        splits = [
            row["split"]
            for row in sorted(split_rows, key=lambda row: row["tweet_id"])
            if row["label"] == label
        ]
        assert splits.count("test") == round(len(splits) / 5)
        assert (
            0.4
            <= splits[: len(splits) // 2].count("test") / splits.count("test")
            <= 0.6
        )


def test_stratified_split_distributes_duplicates_regardless_of_row_order(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 64)
    class_sizes = {0: 3003, 1: 2, 2: 3, 3: 8}
    rows = [
        (label, 0 if i < 1000 else i)
        for label, size in class_sizes.items()
        for i in range(size)
    ]
    split_rows = records(
        sampling.stratified_split(
            spark.createDataFrame(rows, "label int, id int"), list(class_sizes)
        )
    )

    test_rows = [
        (row["label"], row["id"]) for row in split_rows if row["split"] == "test"
    ]
    assert Counter(label for label, _ in test_rows) == {0: 601, 2: 1, 3: 2}
    assert 150 <= test_rows.count((0, 0)) <= 250
    reordered_df = spark.createDataFrame(rows[::-1], "label int, id int").repartition(3)
    assert_same_rows(
        sampling.stratified_split(reordered_df, list(class_sizes)), split_rows
    )
