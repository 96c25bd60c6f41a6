"""Validate features and fitted models against dense reference implementations and holdout accuracy thresholds."""

import csv
import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from paxdesk.domain import NO_REASON, PROBABILITY_COLUMNS, SENTIMENTS
from paxdesk.jobs import classifiers, experiments
from paxdesk.jobs.triage import load_scorers
from paxdesk.lexicon import AIRLINE_LEXICON
from paxdesk.models import baseline, hashed_features, stop_list, themes
from paxdesk.models.category_classifier import CategoryClassifier
from paxdesk.models.sentiment_classifier import SentimentClassifier
from paxdesk.models.stop_list import StopList
from paxdesk.models.term_model import TermModel
from paxdesk.models.themes import cluster_reviews
from paxdesk.models.vocabulary import Vocabulary
from paxdesk.operators.triage import triage_issues
from paxdesk.plans.models import queries
from paxdesk.plans.reviews.queries import clean_reviews
from paxdesk.plans.triage.queries import triage_with_learned_router
from paxdesk.sources.tables import local_table, read_table, table_path
from tests.comparing import (
    assert_same_rows,
    read_report,
    records,
    run_in_threads,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def finished(spark, medium_data, small_data, awkward_data, tmp_path_factory):
    """Run all training jobs concurrently and return a function that maps a job name to its rows and output directory."""
    root = tmp_path_factory.mktemp("models")
    medium_df, small_df, edge_case_df = (
        clean_reviews(spark, data_dir)
        for data_dir in (medium_data, small_data, awkward_data)
    )
    stop_words_path = table_path(medium_data, "stop_words")
    tickets_path = table_path(medium_data, "support_tickets")
    jobs = {
        "both sweeps": lambda model_dir, out_dir: experiments.sweep_both_models(
            spark, small_df, stop_words_path, out_dir
        ),
        "baseline sweep": lambda model_dir, out_dir: experiments.sweep_baseline_model(
            spark, small_df, stop_words_path, out_dir
        ),
        "benchmark": lambda model_dir, out_dir: experiments.benchmark_classifiers(
            spark, medium_df, stop_words_path, model_dir, out_dir
        ),
        "refreshed": lambda model_dir, out_dir: queries.refresh_deployed_model(
            spark, small_data
        ),
        "tuning": lambda model_dir, out_dir: experiments.tune_sentiment_model(
            spark, medium_df, stop_words_path, model_dir, out_dir
        ),
        "comparison": lambda model_dir, out_dir: experiments.compare_classifiers(
            spark, medium_df, stop_words_path, out_dir
        ),
        "sweep": lambda model_dir, out_dir: experiments.sweep_sentiment_model(
            spark, medium_df, stop_words_path, out_dir
        ),
        "main": lambda model_dir, out_dir: classifiers.train_sentiment_model(
            spark, medium_df, stop_words_path, model_dir, out_dir
        ),
        "logistic": lambda model_dir, out_dir: classifiers.train_baseline_model(
            spark, small_df, model_dir, out_dir
        ),
        "awkward logistic": lambda model_dir, out_dir: classifiers.train_baseline_model(
            spark, edge_case_df, model_dir, out_dir
        ),
        "bayes": lambda model_dir, out_dir: classifiers.train_naive_bayes_model(
            spark, edge_case_df, model_dir, out_dir
        ),
        "themes": lambda model_dir, out_dir: classifiers.cluster_complaints(
            spark, medium_df, out_dir
        ),
        "themes again": lambda model_dir, out_dir: classifiers.cluster_complaints(
            spark, medium_df.repartition(3), out_dir
        ),
        "router": lambda model_dir, out_dir: classifiers.train_department_router(
            spark, tickets_path, model_dir, out_dir
        ),
        "reasons": lambda model_dir, out_dir: classifiers.train_reason_classifier(
            spark, medium_df, model_dir, out_dir
        ),
        "reloaded": lambda model_dir, out_dir: queries.reload_and_score_requests(
            spark, medium_data
        ),
        "rerouted": lambda model_dir, out_dir: triage_with_learned_router(
            spark, awkward_data
        ),
    }
    futures = run_in_threads(
        lambda name: records(jobs[name](f"{root}/{name}/model", f"{root}/{name}")), jobs
    )
    return lambda name: (futures[name].result(), root / name)


def create_empty_stop_list(spark) -> StopList:
    return StopList.of(local_table(spark, [], "word string"))


def compute_dense_features(texts: list[str], train_texts: list[str]) -> np.ndarray:
    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w{2,}", text)
        return Counter(words + [" ".join(pair) for pair in pairwise(words)])

    corpus_freq, doc_freq = Counter(), Counter()
    for counts in map(count_terms, train_texts):
        corpus_freq.update(counts)
        doc_freq.update(counts.keys())
    term_index = {
        term: idx
        for idx, term in enumerate(
            sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:5000]
        )
    }
    features = np.zeros((len(texts), len(term_index)))
    for row_idx, text in enumerate(texts):
        for term, count in count_terms(text).items():
            if term in term_index:
                features[row_idx, term_index[term]] = (1 + math.log(count)) * math.log(
                    len(train_texts) / doc_freq[term]
                )
    return features / np.maximum(
        np.linalg.norm(features, axis=1, keepdims=True), 1e-300
    )


def to_arrays(rows: list[dict]):
    train_mask = np.array([row["split"] == "train" for row in rows])
    texts = [row["clean_text"] for row in rows]
    features = compute_dense_features(
        texts, [text for text, is_train in zip(texts, train_mask) if is_train]
    )
    probs = np.array([[row[name] for name in PROBABILITY_COLUMNS] for row in rows])
    return features, np.eye(3)[[row["label"] for row in rows]], train_mask, probs


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_accuracy_over_baseline(
    rows: list[dict], label_col: str, prediction_col: str
) -> float:
    test_rows = [row for row in rows if row["split"] == "test"]
    n_correct = sum(row[label_col] == row[prediction_col] for row in test_rows)
    return (
        n_correct - max(Counter(row[label_col] for row in test_rows).values())
    ) / len(test_rows)


def test_hashed_features_match_classifier_hash_buckets(spark, awkward_data):
    actual = records(queries.hashed_tfidf_features(spark, awkward_data))
    tokens_df = local_table(
        spark,
        [(token,) for token in {row["token"] for row in actual}],
        "clean_text string",
    )
    hashed_rows = hashed_features.with_term_counts(
        tokens_df, create_empty_stop_list(spark)
    ).collect()
    bucket_by_token = {
        row.clean_text: int(row.term_counts.indices[0]) for row in hashed_rows
    }

    reviews = run_reference_sql("tokenize_reviews", awkward_data)
    expected = []
    doc_freq = Counter(
        bucket
        for review in reviews
        for bucket in {bucket_by_token[token] for token in review["tokens"]}
    )
    for review in reviews:
        bucket_counts = Counter(bucket_by_token[token] for token in review["tokens"])
        for token, count in Counter(review["tokens"]).items():
            bucket = bucket_by_token[token]
            idf = math.log((len(reviews) + 1) / (doc_freq[bucket] + 1))
            values = (
                review["tweet_id"],
                token,
                count,
                bucket,
                bucket_counts[bucket],
                idf,
                bucket_counts[bucket] * idf,
            )
            expected.append(dict(zip(actual[0], values)))
    assert_same_rows(actual, expected)


def test_sentiment_classifier_trains_reports_metrics_and_reloads(spark, finished):
    rows, out_dir = finished("main")
    assert compute_accuracy_over_baseline(rows, "label", "prediction") >= 0.05

    predictions_df = spark.createDataFrame(rows)
    report = read_report(out_dir, "metrics")
    test_df = predictions_df.filter("split = 'test'").selectExpr(
        "label", "double(prediction)"
    )
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_f1": "f1",
    }
    for report_key, mllib_name in metric_names.items():
        assert report[report_key] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(test_df)
        )
    assert (
        np.sum(report["confusion_matrix"])
        == report["test_size"]
        == len(rows) - report["train_size"]
    )
    assert set(report["timings"]) == {
        "load_seconds",
        "training_seconds",
        "scoring_seconds",
    }

    reloaded = SentimentClassifier.load(spark, f"{out_dir}/model")
    assert_same_rows(
        reloaded.predict(predictions_df.drop("prediction", *PROBABILITY_COLUMNS)), rows
    )


def compute_optimal_probabilities(
    features: np.ndarray, targets: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    # The optimal coefficients are a linear combination of the training rows, so gradient descent can use the kernel matrix.
    kernel = features @ features[train_mask].T
    weights = np.zeros((train_mask.sum(), 3))
    intercepts = np.zeros(3)
    step_size = 1 / (1 + np.linalg.eigvalsh(kernel[train_mask])[-1])
    for _ in range(3000):
        residuals = (
            softmax(kernel[train_mask] @ weights + intercepts) - targets[train_mask]
        )
        weights -= step_size * (residuals + weights)
        intercepts -= residuals.mean(axis=0)
    assert np.abs(residuals + weights).max() < 1e-6
    return softmax(kernel @ weights + intercepts)


@pytest.mark.parametrize("job", ["logistic", "awkward logistic"])
def test_baseline_converges_to_minimum_loss(finished, job):
    features, targets, train_mask, probs = to_arrays(finished(job)[0])
    assert (
        np.abs(
            compute_optimal_probabilities(features, targets, train_mask) - probs
        ).max()
        < 0.005
    )


def test_refresh_scores_each_clause_with_old_and_retrained_models(finished, small_data):
    rows = finished("refreshed")[0]
    reviews = run_reference_sql("upsert_cleaned_reviews", small_data)
    old_rows = run_reference_sql("triage_with_stored_model", small_data)
    old_rows_by_key = {(row["request_id"], row["clause_idx"]): row for row in old_rows}
    texts = [review["clean_text"] for review in reviews]
    features = compute_dense_features(
        texts + [row["issue_description"].lower() for row in rows], texts
    )
    targets = np.eye(3)[[review["label"] for review in reviews] + [0] * len(rows)]
    probs = compute_optimal_probabilities(
        features, targets, np.arange(len(features)) < len(texts)
    )[len(texts) :]

    assert len(rows) == len(old_rows_by_key) and any(
        row["sentiment"] != row["old_sentiment"] for row in rows
    )
    for row, row_probs in zip(rows, probs):
        old_row = old_rows_by_key[row["request_id"], row["clause_idx"]]
        assert (row["old_sentiment"], row["old_priority"]) == (
            old_row["sentiment"],
            old_row["priority"],
        )
        assert (row["decided_by"], row["department"]) == (
            old_row["decided_by"],
            old_row["department"],
        )
        if row["decided_by"] == "lexicon":
            assert (row["sentiment"], row["priority"]) == (
                old_row["sentiment"],
                old_row["priority"],
            )
        else:
            assert row["sentiment_confidence"] == pytest.approx(
                row_probs.max(), abs=0.01
            )
            assert row["sentiment_confidence"] == pytest.approx(
                row_probs[SENTIMENTS.index(row["sentiment"])], abs=0.01
            )


def test_trained_baseline_can_be_deployed_as_term_model(spark, finished):
    rows, out_dir = finished("logistic")
    texts_df = local_table(
        spark,
        list(enumerate(row["clean_text"] for row in rows)),
        "request_id bigint, text string",
    )
    for scored_row in (
        TermModel.load(spark, f"{out_dir}/model")
        .score(texts_df, F.col("text"))
        .collect()
    ):
        assert scored_row.verdict.p_negative == pytest.approx(
            rows[scored_row.request_id]["p_negative"], abs=6e-5
        )


def test_naive_bayes_matches_closed_form_solution(finished):
    rows, out_dir = finished("bayes")
    features, targets, train_mask, probs = to_arrays(rows)
    feature_sums = targets[train_mask].T @ features[train_mask]
    term_probs = (feature_sums + 1) / (
        feature_sums.sum(axis=1, keepdims=True) + features.shape[1]
    )
    assert probs == pytest.approx(
        softmax(
            features @ np.log(term_probs).T + np.log(targets[train_mask].mean(axis=0))
        )
    )
    assert [row["prediction"] for row in rows] == probs.argmax(axis=1).tolist()
    assert (
        read_report(out_dir, "metrics")["class_report"]["weighted avg"]["support"]
        == (~train_mask).sum()
    )


@pytest.mark.parametrize("labels", [[1], [0, 0], [0, 1, 0, 1]])
def test_class_indices_are_preserved_when_classes_are_missing(spark, labels):
    train_df = local_table(
        spark,
        [(label, f"word{label} !") for label in labels],
        "label int, clean_text string",
    )
    vocabulary = Vocabulary.fit(train_df)
    vectorized_df = vocabulary.vectorize(train_df)
    for predictions_df in (
        SentimentClassifier.fit(train_df, create_empty_stop_list(spark)).predict(
            train_df
        ),
        baseline.fit_logistic(vectorized_df, vocabulary).predict(vectorized_df),
        baseline.fit_naive_bayes(vectorized_df, vocabulary).predict(vectorized_df),
    ):
        for row in predictions_df.collect():
            assert row.prediction == row.label
            assert row.p_negative + row.p_neutral + row.p_positive == pytest.approx(1)


def test_single_distinct_text_can_be_classified_and_clustered(spark):
    reviews_df = local_table(
        spark, [("? ! ?", "Bag")] * 2, "clean_text string, reason string"
    )
    classifier = CategoryClassifier.fit(reviews_df, "clean_text", "reason")
    assert (
        classifier.predict(reviews_df, "clean_text")
        .select("category", "confidence")
        .collect()
        == [("Bag", 1.0)] * 2
    )
    members_df = cluster_reviews(reviews_df, Vocabulary.fit(reviews_df)).members
    assert members_df.select("cluster_id", "distance").collect() == [(0, 0.0)] * 2


def test_theme_clustering_converges_and_is_deterministic(finished, medium_data):
    rows, out_dir = finished("themes")
    all_texts = [
        review["clean_text"]
        for review in run_reference_sql("clean_reviews", medium_data)
    ]
    features = compute_dense_features([row["clean_text"] for row in rows], all_texts)
    cluster_ids, assignments = np.unique(
        [row["cluster_id"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [features[assignments == idx].mean(axis=0) for idx in range(len(cluster_ids))]
    )
    sq_distances = (
        (features**2).sum(axis=1)[:, None]
        - 2 * features @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]

    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.98
    assert [row["distance"] ** 2 for row in rows] == pytest.approx(
        assigned_sq_distances, abs=1e-9
    )
    assert len(cluster_ids) >= 10 and np.bincount(assignments).max() <= 0.75 * len(rows)
    assert [theme["size"] for theme in read_report(out_dir, "themes")] == np.bincount(
        assignments
    ).tolist()
    assert_same_rows(finished("themes again")[0], rows)


def test_learned_router_outperforms_anchor_words(finished):
    rows, out_dir = finished("router")
    report = read_report(out_dir, "metrics")
    test_rows = [row for row in rows if row["split"] == "test"]
    assert 0.15 <= len(test_rows) / len(rows) <= 0.25
    correct = [row["department"] == row["predicted_department"] for row in test_rows]
    assert report["accuracy"] == pytest.approx(np.mean(correct))
    assert report["accuracy"] > max(0.75, report["anchor_accuracy"])
    assert all(
        (row["split"] == "unlabelled")
        == (row["department"] not in AIRLINE_LEXICON.departments)
        for row in rows
    )


def test_triage_falls_back_to_anchors_for_text_without_ascii_letters(
    finished, awkward_data
):
    rows = finished("rerouted")[0]
    assert len(rows) == len(run_reference_sql("split_clauses", awkward_data))
    assert {row["routing_engine"] for row in rows} == {"model", "anchors"}
    for row in rows:
        assert (row["routing_engine"] == "model") == bool(
            re.search("[A-Za-z]", row["issue_description"])
        )
        assert (
            row["department"] in AIRLINE_LEXICON.departments
            and 0 < row["department_confidence"] <= 1
        )


def test_reason_classifier_outperforms_majority_class_and_predicts_known_reasons(
    finished,
):
    rows = finished("reasons")[0]
    assert (
        compute_accuracy_over_baseline(rows, "negativereason_clean", "predicted_reason")
        >= 0.15
    )
    assert {row["predicted_reason"] for row in rows} <= {
        row["negativereason_clean"] for row in rows
    } - {"", NO_REASON}
    assert all(
        (row["split"] == "unlabelled")
        == (row["negativereason_clean"] in ("", NO_REASON))
        for row in rows
    )


def test_reloaded_classifier_agrees_with_lexicon_on_complaints(finished, medium_data):
    rows_by_id = {row["request_id"]: row for row in finished("reloaded")[0]}
    lexicon_scores = run_reference_sql("score_sentiment", medium_data)
    complaints = [
        rows_by_id[score["request_id"]]
        for score in lexicon_scores
        if score["sentiment"] == "negative"
    ]
    assert len(rows_by_id) == len(lexicon_scores)
    assert np.mean([row["sentiment"] == "negative" for row in complaints]) >= 0.75
    assert min(
        Counter(row["sentiment"] for row in rows_by_id.values()).values()
    ) >= 0.05 * len(rows_by_id)
    assert all(
        row["confidence"] == row[f"p_{row['sentiment']}"] for row in rows_by_id.values()
    )


def test_tuning_saves_l2_strength_with_best_mean_f1(spark, finished):
    rows, out_dir = finished("tuning")
    f1_by_strength = defaultdict(list)
    for row in rows:
        f1_by_strength[row["l2_strength"]].append(row["weighted_f1"])
        assert 0.28 <= row["n_test"] / (row["n_train"] + row["n_test"]) <= 0.39
    best_strength = max(
        f1_by_strength, key=lambda strength: np.mean(f1_by_strength[strength])
    )
    assert [row["l2_strength"] for row in rows if row["is_best"]] == [best_strength] * 3
    assert np.mean(f1_by_strength[best_strength]) >= 0.62
    assert (
        SentimentClassifier.load(spark, f"{out_dir}/model")
        .pipeline.stages[-1]
        .getRegParam()
        == best_strength
    )


@pytest.mark.parametrize("job", ["sweep", "baseline sweep"])
def test_sweep_records_every_slice(finished, job):
    rows, out_dir = finished(job)
    assert [row["slice_pct"] for row in rows] == [10, 25, 50, 100]
    assert all(row["train_rows"] + row["test_rows"] == row["n_rows"] for row in rows)
    assert all(0 < row["training_seconds"] <= row["total_seconds"] for row in rows)
    assert 0.15 <= rows[-1]["test_rows"] / rows[-1]["n_rows"] <= 0.25
    assert rows[-1]["accuracy"] >= 0.62
    assert read_report(out_dir, "sweep") == rows
    with open(out_dir / "sweep.csv", newline="") as csv_file:
        assert [float(csv_row["accuracy"]) for csv_row in csv.DictReader(csv_file)] == [
            row["accuracy"] for row in rows
        ]


def test_three_classifiers_are_compared_on_same_rows(finished):
    rows, out_dir = finished("comparison")
    assert len(rows) == 12 and len({row["n"] for row in rows}) == 1
    assert all(
        0.62 <= row["metric_value"] <= row["best_value"] and row["fit_seconds"] > 0
        for row in rows
    )
    assert (
        sum(
            len(part_file.read_text().splitlines())
            for part_file in out_dir.glob("summary/data-*/*.json")
        )
        == 4
    )


def test_combined_sweep_uses_same_slices_for_both_classifiers(finished):
    rows = finished("both sweeps")[0]
    assert [row["classifier"] for row in rows] == [
        experiments.VOCABULARY,
        experiments.HASHED,
    ] * 4
    assert [row["n_rows"] for row in rows[::2]] == [row["n_rows"] for row in rows[1::2]]
    assert all(
        0 < row["feature_seconds"] < row["total_seconds"] - row["training_seconds"]
        for row in rows
    )


def test_benchmark_report_is_consistent(spark, finished, medium_data):
    rows, out_dir = finished("benchmark")
    for row, min_score in zip(rows, (0.73, 0.62), strict=True):
        assert (
            row["train_rows"] + row["test_rows"]
            == row["n_rows"]
            == len(run_reference_sql("clean_reviews", medium_data))
        )
        assert np.sum(row["confusion"]) == row["test_rows"]
        assert (
            row["accuracy"]
            == round(np.trace(row["confusion"]) / row["test_rows"], 4)
            >= min_score
            <= row["weighted_f1"]
        )
        total_stage_seconds = (
            row["load_seconds"] + row["feature_seconds"] + row["training_seconds"]
        )
        assert row["total_seconds"] == pytest.approx(total_stage_seconds, abs=0.001)
        summary = {
            entry["measure"]: entry[row["classifier"]]
            for entry in read_report(out_dir, "summary")
        }
        assert {"classifier": row["classifier"], **summary} == row
    assert TermModel.load(spark, f"{out_dir}/model/{experiments.VOCABULARY}")
    assert SentimentClassifier.load(spark, f"{out_dir}/model/{experiments.HASHED}")


def test_reloaded_classifier_predicts_all_300_imbalanced_categories(spark, tmp_path):
    categories = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{number:03}")
        for number in range(300)
    ]
    train_rows = [
        (f"My {name} again", name)
        for idx, name in enumerate(categories)
        for _ in range(1 + (299 - idx) // 30)
    ]
    test_rows = [(f"again, my {name}!", name) for name in categories] + [("?", "aaa")]
    train_df, test_df = (
        local_table(spark, rows, "text string, own string")
        for rows in (train_rows, test_rows)
    )
    CategoryClassifier.fit(train_df, "text", "own").save(spark, str(tmp_path))
    predictions = (
        CategoryClassifier.load(spark, str(tmp_path)).predict(test_df, "text").collect()
    )
    assert len(predictions) == 301 and all(
        row.category == row.own and 0 < row.confidence <= 1 for row in predictions
    )


@pytest.mark.parametrize(
    ("reasons", "method"), [(256, "softmax_regression"), (257, "naive_bayes")]
)
def test_reason_report_records_training_method(spark, tmp_path, reasons, method):
    reason_expr = f"translate(string(id % {reasons}), '0123456789', 'abcdefghij')"
    columns = (
        "id AS tweet_id",
        "0 AS label",
        f"{reason_expr} AS clean_text",
        f"{reason_expr} AS negativereason_clean",
    )
    reviews_df = spark.range(20 * reasons).selectExpr(*columns)
    classifiers.train_reason_classifier(
        spark, reviews_df, f"{tmp_path}/model", str(tmp_path)
    )
    assert read_report(tmp_path, "metrics")["method"] == method


def test_stop_list_too_large_to_inline_produces_same_tokens(spark, awkward_data):
    filler_df = spark.range(100_001).selectExpr("concat('Filler', id) AS word")
    large_stop_list = StopList.of(
        filler_df.union(read_table(spark, awkward_data, "stop_words"))
    )
    expected = run_reference_sql("tokenize_reviews", awkward_data)
    assert large_stop_list.inline is None
    tokenized_df = hashed_features.tokenize(
        clean_reviews(spark, awkward_data), large_stop_list
    )
    assert_same_rows(tokenized_df.select(*expected[0]), expected)


def test_saved_classifier_predictions_are_unchanged_when_stop_list_is_joined(
    spark, finished, monkeypatch
):
    rows, out_dir = finished("main")
    monkeypatch.setattr(stop_list, "INLINE_WORDS", 3)
    texts_df = spark.createDataFrame(rows[:200]).drop(
        "prediction", *PROBABILITY_COLUMNS
    )
    assert_same_rows(
        SentimentClassifier.load(spark, f"{out_dir}/model").predict(texts_df),
        rows[:200],
    )


def test_theme_clustering_raises_when_not_converged(spark, small_data, monkeypatch):
    monkeypatch.setattr(themes, "MAX_ITERATIONS", 2)
    reviews_df = clean_reviews(spark, small_data).select("clean_text")
    with pytest.raises(ArithmeticError, match="not settled"):
        cluster_reviews(reviews_df, Vocabulary.fit(reviews_df))
