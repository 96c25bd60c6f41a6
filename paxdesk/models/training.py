"""Shared model utilities: preparing training data for iterative fitting and locating saved models."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import PROBABILITY_COLUMNS
from paxdesk.functions.arrays import argmax
from paxdesk.sources import files
from paxdesk.sources.versioned import VersionedFolder
from paxdesk.sources.workspace import cached

# An iteration takes under a microsecond per sparse example, so scheduling overhead would dominate smaller tasks.
EXAMPLES_PER_TASK = 15_000

CONCURRENT_FITS = 4


@contextmanager
def held_for_fitting(examples: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache ``examples`` for iterative fitting, and yield the coalesced DataFrame and its row count."""
    with cached(examples):
        count = examples.count()
        yield examples.coalesce(max(1, math.ceil(count / EXAMPLES_PER_TASK))), count


def with_label_metadata(examples: DataFrame, num_classes: int) -> DataFrame:
    """Set the number of classes in the ``label`` metadata, so the model includes classes that have no examples."""
    return examples.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def fit_idf(examples: DataFrame) -> Transformer:
    """Fit an IDF model that transforms the ``term_counts`` vector into ``features``."""
    return IDF(inputCol="term_counts", outputCol="features").fit(examples)


def fit_logistic_regression(
    features_df: DataFrame, num_classes: int, l2: float, max_iterations: int
) -> Transformer:
    """Fit a softmax regression on ``label`` and ``features``."""
    regression = LogisticRegression(
        family="multinomial", regParam=l2, maxIter=max_iterations
    )
    return regression.fit(with_label_metadata(features_df, num_classes))


def with_prediction(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add ``prediction`` and the three probability columns from an array of sentiment probabilities."""
    probability_cols = {
        name: F.get("_chances", label) for label, name in enumerate(PROBABILITY_COLUMNS)
    }
    probabilities_df = df.withColumn("_chances", probabilities)
    return probabilities_df.withColumns(
        {"prediction": argmax("_chances"), **probability_cols}
    ).drop("_chances")


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to ``items`` in a thread pool, so one fit can use the cores another leaves idle between passes."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def find_saved_model(
    spark: SparkSession, path: str | None, required_entry: str
) -> str | None:
    """Return the folder of the latest model saved at ``path``, or None if it is missing or lacks ``required_entry``."""
    versioned_folder = VersionedFolder(spark, path) if path else None
    folder = (
        versioned_folder.current_folder()
        if versioned_folder and versioned_folder.exists
        else None
    )
    return (
        folder if folder and files.exists(spark, f"{folder}/{required_entry}") else None
    )
