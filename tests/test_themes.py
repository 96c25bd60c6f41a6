"""Tests for the execution cost of theme clustering."""

import pytest

from paxdesk.models import themes
from paxdesk.models.vocabulary import Vocabulary
from tests.made_up_reviews import generate_reviews


def test_each_iteration_runs_one_stage_without_shuffle(spark, monkeypatch):
    reviews_df = generate_reviews(spark, 500, 400)
    sc = spark.sparkContext
    vocabulary = Vocabulary.fit(reviews_df)
    tracker = sc.statusTracker()
    monkeypatch.setattr(themes, "UNSETTLED_SHARE", -1)

    def count_stages(iterations: int) -> int:
        monkeypatch.setattr(themes, "MAX_ITERATIONS", iterations)
        sc.setLocalProperty("spark.jobGroup.id", job_group := f"{iterations} passes")
        with pytest.raises(ArithmeticError):
            themes.cluster_reviews(reviews_df, vocabulary)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return sum(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(job_group)
        )

    assert count_stages(4) - count_stages(1) == 3
