"""Classify text into categories, such as departments or complaint reasons. No category is dropped from training."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paxdesk.functions.arrays import literal_array
from paxdesk.models.training import (
    fit_idf,
    fit_logistic_regression,
    held_for_fitting,
    find_saved_model,
)
from paxdesk.operators.shaping import update_where
from paxdesk.operators.skew import join_lookup
from paxdesk.sources.versioned import VersionedFolder
from paxdesk.sources.workspace import materialize

MODEL_ENGINE = "model"

BUCKETS = 4_096
L2_STRENGTH = 0.05
MAX_ITERATIONS = 15

# Regression ships one coefficient per hash bucket and category to every task. Above this many categories, fall back to
# naive Bayes, whose model is stored as a table.
REGRESSION_CATEGORIES = 256

_NOT_LETTERS = r"\P{L}+"
_WORD_WEIGHTS = "word_weights"


class CategoryClassifier(ABC):
    """Predicts one of the categories seen in training. Confidences are comparable only within the same ``method``."""

    method: ClassVar[str]

    @staticmethod
    def fit(
        train: DataFrame, text_column: str, category_column: str
    ) -> "CategoryClassifier | None":
        """Fit a classifier on the text and category columns of ``train``, or return None if it is empty."""
        examples = train.select(
            F.lower(text_column).alias("_text"),
            F.col(category_column).alias("category"),
        )
        category_counts = (
            examples.groupBy("category").count().orderBy(F.desc("count"), "category")
        )
        categories = [
            row.category for row in category_counts.take(REGRESSION_CATEGORIES + 1)
        ]
        if len(categories) > REGRESSION_CATEGORIES:
            return _WordTable.learn(examples, fallback=categories[0])
        return _Regression.learn(examples, categories) if categories else None

    @staticmethod
    def load(spark: SparkSession, path: str | None) -> "CategoryClassifier | None":
        """Load the latest classifier saved at ``path``, or return None if there is none."""
        if folder := find_saved_model(spark, path, _WORD_WEIGHTS):
            return _WordTable(spark.read.parquet(f"{folder}/{_WORD_WEIGHTS}"))
        if folder := find_saved_model(spark, path, "stages"):
            return _Regression(PipelineModel.load(folder))
        return None

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this model to ``path``. Readers see the previous version until the write completes."""
        VersionedFolder(spark, path).publish(self._write)

    @abstractmethod
    def predict(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add the most probable ``category`` and its probability as ``confidence``."""

    def reroute(self, routed: DataFrame, text_column: str) -> DataFrame:
        """Triage scorer that overrides the department with the prediction, unless the text has no ASCII letters."""
        has_letters = F.rlike(text_column, F.lit(r"\p{Alpha}"))
        updates = {
            "department": F.col("category"),
            "department_confidence": F.col("confidence"),
            "routing_engine": F.lit(MODEL_ENGINE),
        }
        return update_where(
            self.predict(routed, text_column), has_letters, updates
        ).drop("category", "confidence")

    @abstractmethod
    def _write(self, folder: str) -> None:
        """Write the model to a new folder."""


@dataclass(frozen=True)
class _Regression(CategoryClassifier):
    """Softmax regression on hashed word features. Scoring is row-wise and needs no join."""

    method = "softmax_regression"

    pipeline: PipelineModel

    @classmethod
    def learn(cls, examples: DataFrame, categories: list[str]) -> "_Regression":
        feature_stages = [
            RegexTokenizer(
                inputCol="_text",
                outputCol="_words",
                pattern=_NOT_LETTERS,
                toLowercase=False,
            ),
            HashingTF(
                inputCol="_words",
                outputCol="term_counts",
                numFeatures=BUCKETS,
                binary=True,
            ),
        ]
        label = F.array_position(literal_array(categories), F.col("category")) - 1
        term_counts = (
            PipelineModel(feature_stages)
            .transform(examples)
            .select(label.alias("label"), "term_counts")
        )
        with held_for_fitting(term_counts) as (train, _):
            idf_model = fit_idf(train)
            lr_model = fit_logistic_regression(
                idf_model.transform(train), len(categories), L2_STRENGTH, MAX_ITERATIONS
            )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="category", labels=categories
        )
        return cls(PipelineModel([*feature_stages, idf_model, lr_model, label_decoder]))

    def predict(self, df: DataFrame, text_column: str) -> DataFrame:
        scored = self.pipeline.transform(df.withColumn("_text", F.lower(text_column)))
        return scored.select(
            *df.columns,
            "category",
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )

    def _write(self, folder: str) -> None:
        self.pipeline.save(folder)


@dataclass(frozen=True)
class _WordTable(CategoryClassifier):
    """Naive Bayes stored as a (word, category, prior, weight) table. Texts are scored by joining against it.

    Each category's word frequencies are interpolated 50/50 with the corpus frequencies. A word unseen in a category
    then has zero weight, so the table only needs the observed pairs. An empty-string sentinel token makes the most
    frequent category a candidate for every text.
    """

    method = "naive_bayes"

    weights: DataFrame

    @classmethod
    def learn(cls, examples: DataFrame, fallback: str) -> "_WordTable":
        counts = materialize(
            examples.select("category", _explode_words("_text"))
            .groupBy("category", "word")
            .count()
        )
        text_count = F.sum(F.when(F.col("word") == "", F.col("count")))
        word_count = F.sum("count")
        per_category = counts.groupBy("category").agg(
            text_count.alias("texts"), word_count.alias("words")
        )
        per_word = counts.groupBy("word").agg(word_count.alias("anywhere"))
        total_texts, total_words = counts.select(text_count, word_count).first()
        lift = (F.col("count") / F.col("words")) / (F.col("anywhere") / total_words)
        weights = (
            counts.filter((F.col("word") != "") | (F.col("category") == fallback))
            .join(per_category, "category")
            .join(per_word, "word")
            .select(
                "word",
                "category",
                (F.col("texts") / total_texts).alias("prior"),
                F.when(F.col("word") != "", F.log1p(lift))
                .otherwise(0.0)
                .alias("weight"),
            )
        )
        return cls(materialize(weights))

    def predict(self, df: DataFrame, text_column: str) -> DataFrame:
        keyed = df.withColumn("_text", F.lower(text_column)).withColumn(
            "_digest", F.sha2("_text", 256)
        )
        words = keyed.dropDuplicates(["_digest"]).select(
            "_digest", _explode_words("_text")
        )
        scores = (
            join_lookup(words, self.weights, ["word"], "inner", ["_digest"])
            .groupBy("_digest", "category", "prior")
            .agg(F.round(F.ln("prior") + F.sum("weight"), 9).alias("score"))
            .withColumn("best", F.max("score").over(Window.partitionBy("_digest")))
        )
        # Categories that share no words with a text contribute only their prior to the softmax denominator.
        unmatched_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(
            -F.max("best")
        )
        predictions = scores.groupBy("_digest").agg(
            F.min(F.when(F.col("score") == F.col("best"), F.col("category"))).alias(
                "category"
            ),
            (1 / (F.sum(F.exp(F.col("score") - F.col("best"))) + unmatched_mass)).alias(
                "confidence"
            ),
        )
        scored = join_lookup(
            keyed.drop("_text"), materialize(predictions), ["_digest"], "left", []
        )
        return scored.select(*df.columns, "category", "confidence")

    def _write(self, folder: str) -> None:
        self.weights.write.parquet(f"{folder}/{_WORD_WEIGHTS}")


def _explode_words(text_column: str) -> Column:
    """Explode already lowercased text into one row per distinct word, plus one for the empty-string sentinel."""
    return F.explode(
        F.array_union(F.split(text_column, _NOT_LETTERS), F.array(F.lit("")))
    ).alias("word")
