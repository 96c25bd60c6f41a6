"""Queries for sampling, feature extraction, model training and evaluation on historical reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import NEGATIVE_LABEL
from paxdesk.jobs import classifiers, experiments
from paxdesk.models import hashed_features
from paxdesk.models.stop_list import StopList
from paxdesk.models.vocabulary import Vocabulary
from paxdesk.operators import evaluation, sampling, sketches
from paxdesk.plans.reviews.queries import clean_reviews, upsert_cleaned_reviews
from paxdesk.sources import files, schemas
from paxdesk.sources.tables import read_table_repartitioned, read_table, table_path
from paxdesk.sources.versioned import VersionedTable
from paxdesk.sources.workspace import scratch_folder

_EXAMPLE_COLUMNS = ("tweet_id", "label", "clean_text")


def sample_review_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reproducible random samples of 10, 25, 50 and 100 percent of the cleaned reviews."""
    return sampling.nested_samples(
        clean_reviews(spark, data_dir).select(*_EXAMPLE_COLUMNS)
    )


def random_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned reviews to a random 80/20 train/test split by ID."""
    return clean_reviews(spark, data_dir).select(
        *_EXAMPLE_COLUMNS, sampling.assign_split("tweet_id").alias("split")
    )


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cleaned reviews to an exact 80/20 train/test split, stratified by label."""
    return sampling.stratified_split(
        clean_reviews(spark, data_dir).select(*_EXAMPLE_COLUMNS)
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned reviews and remove stop words."""
    stop_list = StopList.of(_read_stop_words(spark, data_dir))
    tokenized = hashed_features.tokenize(clean_reviews(spark, data_dir), stop_list)
    return tokenized.select("tweet_id", "label", "tokens", "n_tokens", "n_removed")


def hashed_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main classifier's hashed TF-IDF features per token."""
    return hashed_features.token_features(tokenize_reviews(spark, data_dir))


def approx_top_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in negative reviews, with approximate counts."""
    return sketches.frequent_tokens(
        tokenize_reviews(spark, data_dir).filter(F.col("label") == NEGATIVE_LABEL)
    )


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the 5,000 most frequent unigrams and bigrams with their inverse document frequency."""
    return classifiers.save_vocabulary(
        spark, clean_reviews(spark, data_dir), scratch_folder(spark)
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned review's sublinear TF-IDF weights over the vocabulary."""
    cleaned = clean_reviews(spark, data_dir)
    return Vocabulary.fit(cleaned).feature_rows(cleaned)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the main classifier and return its prediction for every cleaned review."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    return classifiers.train_sentiment_model(
        spark, *inputs, *_model_and_results_paths(spark)
    )


def train_baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline logistic regression and return its prediction for every cleaned review."""
    return classifiers.train_baseline_model(
        spark, clean_reviews(spark, data_dir), *_model_and_results_paths(spark)
    )


def naive_bayes_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a naive Bayes classifier and return its prediction for every cleaned review."""
    return classifiers.train_naive_bayes_model(
        spark, clean_reviews(spark, data_dir), *_model_and_results_paths(spark)
    )


def reload_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the main classifier, then score every valid request."""
    model_path, scores_path = _model_and_results_paths(spark)
    classifiers.release_sentiment_model(
        spark,
        clean_reviews(spark, data_dir),
        _read_stop_words(spark, data_dir),
        model_path,
    )
    return classifiers.score_requests(
        spark, read_table(spark, data_dir, "triage_requests"), model_path, scores_path
    )


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main classifier's cross-validation metrics for three L2 regularization strengths."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    return experiments.tune_sentiment_model(
        spark, *inputs, *_model_and_results_paths(spark)
    )


def scalability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main classifier's runtime and metrics at increasing sample sizes."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    sweep = experiments.sweep_sentiment_model(spark, *inputs, scratch_folder(spark))
    return sweep.drop("classifier", "feature_seconds")


def baseline_scalability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline logistic regression's runtime and metrics at increasing sample sizes."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    return experiments.sweep_baseline_model(spark, *inputs, scratch_folder(spark)).drop(
        "classifier"
    )


def combined_scalability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both classifiers' feature extraction time, training time and metrics on shared samples of increasing size."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    return experiments.sweep_both_models(spark, *inputs, scratch_folder(spark))


def classifier_benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sizes, test metrics and stage timings for the baseline and main classifiers."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    return experiments.benchmark_classifiers(
        spark, *inputs, *_model_and_results_paths(spark)
    )


def refresh_deployed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the deployed model on historical and uploaded reviews, scoring every live clause before and after."""
    (model_path, results_dir), deployed_model_path = _model_and_results_paths(
        spark
    ), table_path(data_dir, "model_terms")
    if files.exists(spark, deployed_model_path):
        VersionedTable(spark, model_path).adopt(
            deployed_model_path, schemas.MODEL_TERMS
        )
    inputs = upsert_cleaned_reviews(spark, data_dir), read_table(
        spark, data_dir, "triage_requests"
    )
    return classifiers.refresh_deployed_model(spark, *inputs, model_path, results_dir)


def compare_trained_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics and training times of the three sentiment classifiers, trained on the same reviews."""
    inputs = clean_reviews(spark, data_dir), _read_stop_words(spark, data_dir)
    return experiments.compare_classifiers(spark, *inputs, scratch_folder(spark))


def learned_department_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a router on historical tickets and return each ticket's predicted department."""
    tickets = read_table_repartitioned(spark, data_dir, "support_tickets")
    return classifiers.train_department_router(
        spark, tickets, *_model_and_results_paths(spark)
    ).drop("anchor_department")


def complaint_reason_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict a complaint category for every negative review."""
    return classifiers.train_reason_classifier(
        spark, clean_reviews(spark, data_dir), *_model_and_results_paths(spark)
    )


def cluster_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the negative reviews into twelve topics."""
    return classifiers.cluster_complaints(
        spark, clean_reviews(spark, data_dir), scratch_folder(spark)
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for every logged run."""
    return experiments.compare_runs(
        spark, read_table(spark, data_dir, "holdout_predictions"), scratch_folder(spark)
    )


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every logged run."""
    return evaluation.confusion_matrix(
        _read_valid_predictions(spark, data_dir), ["run_name"]
    )


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per class for every logged run."""
    return evaluation.class_report(
        model_confusion_matrix(spark, data_dir), ["run_name"]
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction confidence with observed accuracy for every logged run."""
    return evaluation.calibration(_read_valid_predictions(spark, data_dir))


def model_quality_by_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the shift in net sentiment score per logged run and tenant."""
    return evaluation.metrics_by_tenant(_read_valid_predictions(spark, data_dir))


def _read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def _read_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.valid_predictions(
        read_table(spark, data_dir, "holdout_predictions")
    )


def _model_and_results_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = scratch_folder(spark)
    return f"{scratch_dir}/model", f"{scratch_dir}/results"
