"""End-to-end test of baseline model training on a large dataset, from cleaned reviews to predictions."""

from pyspark.sql import functions as F

from paxdesk.domain import PROBABILITY_COLUMNS
from paxdesk.jobs.classifiers import train_baseline_model
from tests.made_up_reviews import generate_reviews


def test_large_dataset_trains_within_job_limit_and_scores_all_rows(spark, tmp_path):
    reviews = generate_reviews(spark, 260_000, 300)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "long history")
    predictions = train_baseline_model(
        spark, reviews, f"{tmp_path}/model", str(tmp_path)
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("long history")) <= 50
    assert predictions.count() == 260_000

    # With hundreds of examples per text, regularization is negligible, so probabilities should match label frequencies.
    mean_residuals = [
        F.avg(F.col(name) - (F.col("label") == label).cast("int"))
        for label, name in enumerate(PROBABILITY_COLUMNS)
    ]
    residuals_by_text = (
        predictions.filter("split = 'train'")
        .groupBy("clean_text")
        .agg(*mean_residuals)
        .collect()
    )
    assert (
        max(abs(residual) for row in residuals_by_text for residual in row[1:]) < 0.02
    )
