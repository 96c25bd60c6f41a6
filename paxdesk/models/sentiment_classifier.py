"""The main sentiment classifier: softmax regression on hashed TF-IDF features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import LABELS
from paxdesk.functions.arrays import argmax
from paxdesk.functions.cleaning import clean_text
from paxdesk.functions.sentiment import model_prediction
from paxdesk.models.hashed_features import with_term_counts
from paxdesk.models.stop_list import StopList
from paxdesk.models.training import (
    fit_idf,
    fit_logistic_regression,
    held_for_fitting,
    find_saved_model,
    with_prediction,
)
from paxdesk.sources.schemas import STOP_WORDS
from paxdesk.sources.tables import local_table
from paxdesk.sources.versioned import VersionedFolder

L2_STRENGTH = 0.05
MAX_ITERATIONS = 30

_STOP_WORDS = "stop_words"


@dataclass(frozen=True)
class SentimentClassifier:
    """Removes the words in ``stop_list``, then applies IDF weighting and scores the term counts with ``pipeline``.

    Fitting and prediction expect a ``clean_text`` column. An existing ``term_counts`` column is reused, so an
    experiment with many fits tokenises only once.
    """

    stop_list: StopList
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        stop_list: StopList,
        l2: float = L2_STRENGTH,
        max_iterations: int = MAX_ITERATIONS,
    ) -> "SentimentClassifier":
        """Fit the IDF weights and a regression on ``label``. Empty input gives uniform class probabilities."""
        return cls.fit_each(df, stop_list, [l2], max_iterations)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        stop_list: StopList,
        l2_values: Sequence[float],
        max_iterations: int = MAX_ITERATIONS,
    ) -> list["SentimentClassifier"]:
        """Fit one model per L2 strength. All models share the same features and IDF weights."""
        with held_for_fitting(
            _ensure_term_counts(df, stop_list).select("label", "term_counts")
        ) as (train_df, count):
            if count == 0:
                placeholder_df = local_table(
                    df.sparkSession, list(zip(LABELS)), "label int"
                )
                train_df = _ensure_term_counts(
                    placeholder_df.withColumn("clean_text", F.lit("")), stop_list
                )
            idf = fit_idf(train_df)
            models = [
                fit_logistic_regression(
                    idf.transform(train_df), len(LABELS), l2, max_iterations
                )
                for l2 in l2_values
            ]
        return [cls(stop_list, PipelineModel([idf, model])) for model in models]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None
    ) -> "SentimentClassifier | None":
        """Load the latest classifier saved at ``path``, or return None if there is none."""
        if not (folder := find_saved_model(spark, path, _STOP_WORDS)):
            return None
        stop_words_df = spark.read.schema(STOP_WORDS).parquet(f"{folder}/{_STOP_WORDS}")
        return cls(StopList.of(stop_words_df), PipelineModel.load(folder))

    def save(self, path: str) -> None:
        """Publish this model at ``path``. Readers see the previous version until the write completes."""

        def write(folder: str) -> None:
            self.pipeline.save(folder)
            self.stop_list.words.write.parquet(f"{folder}/{_STOP_WORDS}")

        VersionedFolder(self.stop_list.words.sparkSession, path).publish(write)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and the class probabilities."""
        return with_prediction(self._with_chances(df), F.col("_chances"))

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Score raw text, adding ``clean_text`` and a ``verdict`` struct of sentiment, confidence and probabilities."""
        scored_df = self._with_chances(df.withColumn("clean_text", clean_text(text)))
        return scored_df.withColumn(
            "verdict", model_prediction(F.col("_chances"), argmax("_chances"))
        ).drop("_chances")

    def _with_chances(self, df: DataFrame) -> DataFrame:
        scored_df = self.pipeline.transform(_ensure_term_counts(df, self.stop_list))
        return scored_df.select(
            *df.columns, vector_to_array("probability").alias("_chances")
        )


def _ensure_term_counts(df: DataFrame, stop_list: StopList) -> DataFrame:
    return df if "term_counts" in df.columns else with_term_counts(df, stop_list)
