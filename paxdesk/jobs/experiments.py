"""Jobs that compare, tune and benchmark the sentiment classifiers."""

import json
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.functions.terms import term_words
from paxdesk.jobs.classifiers import (
    EXAMPLE_COLUMNS,
    train_baseline_model,
    train_sentiment_model,
)
from paxdesk.jobs.results import Results, Stopwatch
from paxdesk.models import baseline
from paxdesk.models.hashed_features import with_term_counts
from paxdesk.models.sentiment_classifier import SentimentClassifier
from paxdesk.models.stop_list import StopList
from paxdesk.models.training import run_concurrently
from paxdesk.models.vocabulary import Vocabulary
from paxdesk.operators import evaluation, sampling
from paxdesk.operators.sampling import TEST, TRAIN, filter_split
from paxdesk.sources import files, schemas
from paxdesk.sources.tables import Source, load, local_table
from paxdesk.sources.versioned import VersionedFolder
from paxdesk.sources.workspace import cached

HASHED = "hashed_logistic"
VOCABULARY = "vocabulary_logistic"
NAIVE_BAYES = "naive_bayes"

L2_STRENGTHS = (0.005, 0.05, 0.5)
FOLDS = 3

# Maximum training iterations for the main and baseline classifiers in the sweeps.
SWEEP_ITERATIONS = 25
BASELINE_SWEEP_ITERATIONS = 500

_SWEEP_SCHEMA = """
    classifier string, slice_pct int, n_rows bigint, train_rows bigint, test_rows bigint,
    feature_seconds double, training_seconds double, total_seconds double, accuracy double, weighted_f1 double
"""
_BENCHMARK_SCHEMA = """
    classifier string, n_rows bigint, train_rows bigint, test_rows bigint, confusion array<array<bigint>>,
    accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double,
    load_seconds double, feature_seconds double, training_seconds double, inference_seconds double, total_seconds double
"""
_TUNING_SCHEMA = """
    l2_strength double, fold int, n_train bigint, n_test bigint,
    accuracy double, weighted_f1 double, mean_f1 double, is_best boolean
"""

# Splits a sample, fits on the training set and returns headline test metrics, timing feature extraction and training.
Trial = Callable[[DataFrame, StopList, Stopwatch], dict]


def compare_runs(spark: SparkSession, predictions: Source, results: str) -> DataFrame:
    """Evaluate logged predictions per run and write a summary comparing the runs, with one row per metric."""
    predictions_df = load(spark, predictions, schemas.HOLDOUT_PREDICTIONS)
    return _publish_comparison(
        evaluation.valid_predictions(predictions_df), Results(spark, results)
    )


def compare_classifiers(
    spark: SparkSession, cleaned: Source, stop_words: Source, results: str
) -> DataFrame:
    """Fit all three classifiers on the same training set and compare their test metrics and ``fit_seconds``.

    Each fit time includes feature extraction.
    """
    stop_list = _load_stop_list(spark, stop_words)
    clock = Stopwatch()
    examples = (
        load(spark, cleaned)
        .select(*EXAMPLE_COLUMNS)
        .withColumn("split", sampling.assign_split("tweet_id"))
    )
    runs = {}
    with cached(examples):
        examples.count()
        with clock.phase(HASHED):
            runs[HASHED] = SentimentClassifier.fit(
                filter_split(examples, TRAIN), stop_list
            ).predict(filter_split(examples, TEST))
        with clock.phase("vocabulary_features"):
            vocabulary = Vocabulary.fit(filter_split(examples, TRAIN))
            vectorized = vocabulary.vectorize(examples)
        for name, fit in (
            (VOCABULARY, baseline.fit_logistic),
            (NAIVE_BAYES, baseline.fit_naive_bayes),
        ):
            with clock.phase(name):
                runs[name] = fit(filter_split(vectorized, TRAIN), vocabulary).predict(
                    filter_split(vectorized, TEST)
                )
        writer = Results(spark, results)
        writer.report(clock, "timings")
        run_dfs = [
            predictions.withColumn("run_name", F.lit(name))
            for name, predictions in runs.items()
        ]
        comparison = _publish_comparison(reduce(DataFrame.unionByName, run_dfs), writer)

    vocab_seconds = clock["vocabulary_features_seconds"]
    timings = [
        (
            name,
            round(
                clock[f"{name}_seconds"] + (0 if name == HASHED else vocab_seconds), 4
            ),
        )
        for name in runs
    ]
    return comparison.join(
        local_table(spark, timings, "run_name string, fit_seconds double"), "run_name"
    )


def benchmark_classifiers(
    spark: SparkSession, cleaned: Source, stop_words: Source, models: str, results: str
) -> DataFrame:
    """Train, save and evaluate the baseline and main classifiers, then compare their metrics and stage timings.

    Each has a folder under ``models`` and ``results``. They run sequentially to avoid competing for resources.
    """
    train_baseline_model(
        spark, cleaned, f"{models}/{VOCABULARY}", f"{results}/{VOCABULARY}"
    )
    train_sentiment_model(
        spark, cleaned, stop_words, f"{models}/{HASHED}", f"{results}/{HASHED}"
    )

    def build_record(name: str) -> tuple:
        report = files.read_json(spark, f"{results}/{name}/metrics.json")
        sizes = (report["train_size"], report["test_size"])
        times = report["timings"]
        confusion = report["confusion_matrix"] if all(sizes) else None
        metrics = [
            round(report[metric], 4) if all(sizes) else None
            for metric in evaluation.HEADLINE_METRICS
        ]
        stages = [
            times.get(f"{stage}_seconds", 0.0)
            for stage in ("load", "feature", "training")
        ]
        return (
            name,
            sum(sizes),
            *sizes,
            confusion,
            *metrics,
            *stages,
            times["scoring_seconds"],
            round(sum(stages), 4),
        )

    records = [build_record(VOCABULARY), build_record(HASHED)]
    df = local_table(spark, records, _BENCHMARK_SCHEMA)
    summary = [
        {"measure": name, VOCABULARY: vocab, HASHED: hashed}
        for name, vocab, hashed in zip(df.columns, *records)
    ]
    Results(spark, results).report(summary[1:], "summary")
    return df


def sweep_sentiment_model(
    spark: SparkSession, cleaned: Source, stop_words: Source, results: str
) -> DataFrame:
    """Train and evaluate the main classifier on review samples of increasing size, recording timings and metrics."""
    return _run_sweep(
        spark, cleaned, stop_words, results, {HASHED: _run_main_classifier_trial}
    )


def sweep_baseline_model(
    spark: SparkSession, cleaned: Source, stop_words: Source, results: str
) -> DataFrame:
    """Run the sample-size sweep for logistic regression on a unigram vocabulary with stop words removed."""
    return _run_sweep(
        spark, cleaned, stop_words, results, {VOCABULARY: _run_baseline_trial}
    )


def sweep_both_models(
    spark: SparkSession, cleaned: Source, stop_words: Source, results: str
) -> DataFrame:
    """Run both sweeps on the same samples and return the results in one table."""
    return _run_sweep(
        spark,
        cleaned,
        stop_words,
        results,
        {VOCABULARY: _run_baseline_trial, HASHED: _run_main_classifier_trial},
    )


def tune_sentiment_model(
    spark: SparkSession, cleaned: Source, stop_words: Source, model: str, results: str
) -> DataFrame:
    """Choose the main classifier's L2 strength by cross-validation, then fit it on all reviews and save it."""
    stop_list = _load_stop_list(spark, stop_words)
    fold_col = sampling.assign_fold("tweet_id", FOLDS)
    examples = with_term_counts(load(spark, cleaned), stop_list).select(
        "label", "term_counts", fold_col.alias("fold")
    )

    def evaluate_fold(fold: int) -> list[dict]:
        is_holdout = F.col("fold") == fold
        candidates = SentimentClassifier.fit_each(
            examples.where(~is_holdout), stop_list, L2_STRENGTHS
        )
        return [
            evaluation.collect_headline_metrics(
                candidate.predict(examples.where(is_holdout))
            )
            for candidate in candidates
        ]

    with cached(examples):
        total = examples.count()
        metrics_by_l2 = dict(
            zip(
                L2_STRENGTHS, zip(*run_concurrently(spark, evaluate_fold, range(FOLDS)))
            )
        )
        mean_f1 = {
            l2: sum(fold["weighted_f1"] or 0.0 for fold in folds) / FOLDS
            for l2, folds in metrics_by_l2.items()
        }
        best_l2 = max(L2_STRENGTHS, key=lambda l2: (mean_f1[l2], l2))
        SentimentClassifier.fit(examples, stop_list, best_l2).save(model)

    records = [
        (
            l2,
            fold,
            total - m["n"],
            m["n"],
            m["accuracy"] or 0.0,
            m["weighted_f1"] or 0.0,
            mean_f1[l2],
            l2 == best_l2,
        )
        for l2, folds in metrics_by_l2.items()
        for fold, m in enumerate(folds)
    ]
    return Results(spark, results).publish(
        "cross_validation", local_table(spark, records, _TUNING_SCHEMA)
    )


def _load_stop_list(spark: SparkSession, stop_words: Source) -> StopList:
    return StopList.of(load(spark, stop_words, schemas.STOP_WORDS))


def _run_main_classifier_trial(
    rows: DataFrame, stop_list: StopList, clock: Stopwatch
) -> dict:
    split_col = sampling.assign_split("slice_draw").alias("split")
    with cached(
        with_term_counts(rows, stop_list).select("label", "term_counts", split_col)
    ) as examples:
        with clock.phase("feature"):
            examples.count()
        with clock.phase("training"):
            model = SentimentClassifier.fit(
                filter_split(examples, TRAIN),
                stop_list,
                max_iterations=SWEEP_ITERATIONS,
            )
        return evaluation.collect_headline_metrics(
            model.predict(filter_split(examples, TEST))
        )


def _run_baseline_trial(rows: DataFrame, stop_list: StopList, clock: Stopwatch) -> dict:
    examples = sampling.stratified_split(rows)
    with clock.phase("feature"):
        examples = stop_list.with_tokens(examples, term_words(F.col("clean_text")))
        vocabulary = Vocabulary.fit(
            filter_split(examples, TRAIN), lambda _: F.col("tokens")
        )
        vectorized = vocabulary.vectorize(examples)
    with clock.phase("training"):
        model = baseline.fit_logistic(
            filter_split(vectorized, TRAIN), vocabulary, BASELINE_SWEEP_ITERATIONS
        )
    return evaluation.collect_headline_metrics(
        model.predict(filter_split(vectorized, TEST))
    )


def _run_sweep(
    spark: SparkSession,
    cleaned: Source,
    stop_words: Source,
    results: str,
    trials: dict[str, Trial],
) -> DataFrame:
    records = list(
        _run_timed_trials(
            load(spark, cleaned), _load_stop_list(spark, stop_words), trials
        )
    )
    sweep_df = local_table(spark, records, _SWEEP_SCHEMA)
    sweep_pdf = pd.DataFrame(records, columns=sweep_df.columns)
    files.write_text(spark, f"{results}/sweep.csv", sweep_pdf.to_csv(index=False))
    Results(spark, results).report(
        json.loads(sweep_pdf.to_json(orient="records")), "sweep"
    )
    return sweep_df


def _run_timed_trials(
    cleaned: DataFrame, stop_list: StopList, trials: dict[str, Trial]
) -> Iterator[tuple]:
    """Run the trials sequentially so that contention for the cluster does not distort their timings."""
    with cached(
        sampling.with_sample_draw(cleaned.select(*EXAMPLE_COLUMNS))
    ) as examples:
        sizes = examples.select(
            [F.count_if(F.col("slice_draw") < pct) for pct in sampling.SLICE_PERCENTS]
        ).first()
        for pct, size in zip(sampling.SLICE_PERCENTS, sizes):
            for name, trial in trials.items():
                clock = Stopwatch()
                with clock.phase("total"):
                    scores = trial(
                        examples.where(F.col("slice_draw") < pct), stop_list, clock
                    )
                n_test = scores["n"]
                timings = [
                    clock[f"{phase}_seconds"]
                    for phase in ("feature", "training", "total")
                ]
                metrics = [
                    round(scores[key], 4) if 0 < n_test < size else None
                    for key in ("accuracy", "weighted_f1")
                ]
                yield name, pct, size, size - n_test, n_test, *timings, *metrics


def _publish_comparison(predictions: DataFrame, writer: Results) -> DataFrame:
    comparison = writer.publish("comparison", evaluation.compare_runs(predictions))
    values_by_run = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("run_name", "metric_value")))
    )
    summary = comparison.groupBy("metric").agg(values_by_run.alias("runs"))
    VersionedFolder(writer.spark, f"{writer.folder}/summary").publish(
        summary.write.json
    )
    return comparison
