"""Jobs that train, save and apply models. ``cleaned`` is a table of cleaned reviews."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import NEGATIVE_LABEL, NO_REASON
from paxdesk.jobs.results import Results, Stopwatch
from paxdesk.jobs.triage import load_scorers, sentiment_scorer
from paxdesk.lexicon import AIRLINE_LEXICON
from paxdesk.models import baseline
from paxdesk.models.category_classifier import CategoryClassifier
from paxdesk.models.sentiment_classifier import L2_STRENGTH, SentimentClassifier
from paxdesk.models.stop_list import StopList
from paxdesk.models.themes import cluster_reviews
from paxdesk.models.vocabulary import Vocabulary, fit_vocabulary
from paxdesk.operators import evaluation, triage
from paxdesk.operators.sampling import (
    TEST,
    TRAIN,
    UNLABELLED,
    filter_split,
    assign_split,
    stratified_split,
)
from paxdesk.sources import schemas
from paxdesk.sources.tables import Source, load
from paxdesk.sources.versioned import VersionedTable
from paxdesk.sources.workspace import cached

EXAMPLE_COLUMNS = ("tweet_id", "clean_text", "label")


def train_sentiment_model(
    spark: SparkSession, cleaned: Source, stop_words: Source, model: str, results: str
) -> DataFrame:
    """Train, save and evaluate the main classifier with a random 80/20 split; return predictions for all reviews."""
    stopwatch = Stopwatch()
    examples = (
        load(spark, cleaned)
        .select(*EXAMPLE_COLUMNS)
        .withColumn("split", assign_split("tweet_id"))
    )
    with cached(examples):
        with stopwatch.phase("load"):
            stop_list = StopList.of(load(spark, stop_words, schemas.STOP_WORDS))
            examples.count()
        with stopwatch.phase("training"):
            classifier = SentimentClassifier.fit(
                filter_split(examples, TRAIN), stop_list
            )
        classifier.save(model)
        return _score_and_report(
            classifier.predict(examples), Results(spark, results), stopwatch
        )


def train_baseline_model(
    spark: SparkSession, cleaned: Source, model: str, results: str
) -> DataFrame:
    """Train TF-IDF logistic regression with a stratified 80/20 split, save it as a term table and evaluate it."""
    return _train_on_vocabulary(spark, cleaned, model, results, baseline.fit_logistic)


def train_naive_bayes_model(
    spark: SparkSession, cleaned: Source, model: str, results: str
) -> DataFrame:
    """Train TF-IDF naive Bayes with a stratified 80/20 split, save it as a term table and evaluate it."""
    return _train_on_vocabulary(
        spark, cleaned, model, results, baseline.fit_naive_bayes
    )


def release_sentiment_model(
    spark: SparkSession,
    cleaned: Source,
    stop_words: Source,
    model: str,
    l2: float = L2_STRENGTH,
) -> None:
    """Train the main classifier on all reviews and save it, overwriting any existing model."""
    stop_list = StopList.of(load(spark, stop_words, schemas.STOP_WORDS))
    SentimentClassifier.fit(load(spark, cleaned), stop_list, l2).save(model)


def refresh_deployed_model(
    spark: SparkSession, cleaned: Source, requests: Source, model: str, results: str
) -> DataFrame:
    """Retrain the term model on all reviews and deploy it to ``model``; return old and new predictions per live clause.

    The vocabulary, IDF weights and coefficients share one table that is replaced atomically, so triage never reads
    mixed versions. If there are no reviews, the deployed model is left unchanged.
    """
    previous_scorer = sentiment_scorer(spark, model)
    with cached(load(spark, cleaned).select("clean_text", "label")) as examples:
        if not examples.isEmpty():
            vocabulary = Vocabulary.fit(examples)
            classifier = baseline.fit_logistic(
                vocabulary.vectorize(examples), vocabulary
            )
            VersionedTable(spark, model).replace(classifier.as_term_table(spark))

    scorers = [triage.comparison_scorer(previous_scorer), *load_scorers(spark, model)]
    issues = triage.triage_issues(
        load(spark, requests, schemas.TRIAGE_REQUESTS), scorers=scorers
    )
    clause_cols = ("request_id", "clause_idx", "issue_description", "department")
    prediction_cols = (
        "old_sentiment",
        "old_priority",
        "decided_by",
        "sentiment",
        "sentiment_confidence",
        "priority",
    )
    return Results(spark, results).publish(
        "before_and_after", issues.select(*clause_cols, *prediction_cols)
    )


def score_requests(
    spark: SparkSession, requests: Source, model: str, scores: str
) -> DataFrame:
    """Score all valid requests with the saved main classifier and write them to the ``scores`` table."""
    texts = triage.valid_requests(
        load(spark, requests, schemas.TRIAGE_REQUESTS)
    ).select("request_id", "text")
    if not (classifier := SentimentClassifier.load(spark, model)):
        raise FileNotFoundError(f"There is no sentiment classifier at {model}")
    scored_df = classifier.score(texts, F.col("text")).select(
        "request_id", "clean_text", "verdict.*"
    )
    return VersionedTable(spark, scores).replace(
        scored_df.withColumnRenamed("sentiment_confidence", "confidence")
    )


def save_vocabulary(spark: SparkSession, cleaned: Source, vocabulary: str) -> DataFrame:
    """Fit the unigram and bigram vocabulary and save it as a table from which ``Vocabulary`` can be built."""
    return VersionedTable(spark, vocabulary).replace(
        fit_vocabulary(load(spark, cleaned))
    )


def train_department_router(
    spark: SparkSession, tickets: Source, model: str, results: str
) -> DataFrame:
    """Train a router on historical tickets, save it and compare it with anchor word routing; return its predictions."""
    is_known_department = F.col("department").isin(AIRLINE_LEXICON.departments)
    examples = load(spark, tickets, schemas.SUPPORT_TICKETS).select(
        "ticket_id",
        "issue_description",
        F.col("department").alias("stored"),
        F.when(is_known_department, assign_split("ticket_id"))
        .otherwise(UNLABELLED)
        .alias("split"),
    )
    routed_df = triage.route_departments(examples, "issue_description")
    routed_df = routed_df.withColumn("anchor_department", F.col("department"))
    router = CategoryClassifier.fit(
        filter_split(examples, TRAIN), "issue_description", "stored"
    )
    if router:
        router.save(spark, model)
        routed_df = router.reroute(routed_df, "issue_description")

    writer = Results(spark, results)
    predictions = writer.publish(
        "predictions",
        routed_df.selectExpr(
            "ticket_id",
            "stored AS department",
            "split",
            "department AS predicted_department",
            "department_confidence AS confidence",
            "routing_engine AS engine",
            "anchor_department",
        ),
    )
    prediction_cols = {
        "accuracy": "predicted_department",
        "anchor_accuracy": "anchor_department",
    }
    writer.report(
        _compute_test_accuracy(predictions, "department", prediction_cols), "metrics"
    )
    return predictions


def train_reason_classifier(
    spark: SparkSession, cleaned: Source, model: str, results: str
) -> DataFrame:
    """Train, save and evaluate a complaint category classifier; return a prediction for each negative review.

    The metrics include the training ``method``, which depends on the number of categories.
    """
    reason_col = "negativereason_clean"
    writer = Results(spark, results)
    split = F.when(F.col(reason_col).isin("", NO_REASON), UNLABELLED).otherwise(
        assign_split("tweet_id")
    )
    complaints = load(spark, cleaned).filter(F.col("label") == NEGATIVE_LABEL)
    with cached(
        complaints.select("tweet_id", "clean_text", reason_col, split.alias("split"))
    ) as examples:
        classifier = CategoryClassifier.fit(
            filter_split(examples, TRAIN), "clean_text", reason_col
        )
        if classifier:
            classifier.save(spark, model)
            scored_df = classifier.predict(examples, "clean_text")
        else:
            scored_df = examples.selectExpr(
                "*", "string(NULL) AS category", "double(NULL) AS confidence"
            )
        predictions = writer.publish(
            "predictions", scored_df.withColumnRenamed("category", "predicted_reason")
        )
    metrics = _compute_test_accuracy(
        predictions, reason_col, {"accuracy": "predicted_reason"}
    )
    writer.report(
        {**metrics, "method": classifier.method if classifier else None}, "metrics"
    )
    return predictions


def cluster_complaints(spark: SparkSession, cleaned: Source, results: str) -> DataFrame:
    """Cluster negative reviews into themes and report each theme's size and top-weighted terms."""
    writer = Results(spark, results)
    with cached(load(spark, cleaned).select(*EXAMPLE_COLUMNS)) as reviews:
        themes = cluster_reviews(
            reviews.filter(F.col("label") == NEGATIVE_LABEL).drop("label"),
            Vocabulary.fit(reviews),
        )
    writer.report(themes.summary, "themes")
    return writer.publish("members", themes.members)


def _train_on_vocabulary(
    spark: SparkSession,
    cleaned: Source,
    model: str,
    results: str,
    fit_fn: Callable[[DataFrame, Vocabulary], baseline.LinearClassifier],
) -> DataFrame:
    stopwatch = Stopwatch()
    with stopwatch.phase("load"):
        examples = stratified_split(load(spark, cleaned).select(*EXAMPLE_COLUMNS))
    with stopwatch.phase("feature"):
        vocabulary = Vocabulary.fit(filter_split(examples, TRAIN))
        examples = vocabulary.vectorize(examples)
    with stopwatch.phase("training"):
        classifier = fit_fn(filter_split(examples, TRAIN), vocabulary)
    VersionedTable(spark, model).replace(classifier.as_term_table(spark))
    return _score_and_report(
        classifier.predict(examples), Results(spark, results), stopwatch
    )


def _score_and_report(
    scored_df: DataFrame, writer: Results, stopwatch: Stopwatch
) -> DataFrame:
    with stopwatch.phase("scoring"):
        predictions = writer.publish("predictions", scored_df)
    writer.report(
        {**evaluation.evaluate_split(predictions), "timings": stopwatch}, "metrics"
    )
    return predictions


def _compute_test_accuracy(
    predictions: DataFrame, label_col: str, prediction_cols: dict[str, str]
) -> dict:
    aggs = [
        F.avg((F.col(col) == F.col(label_col)).cast("int")).alias(name)
        for name, col in prediction_cols.items()
    ]
    return (
        filter_split(predictions, TEST)
        .select(F.count("*").alias("test_size"), *aggs)
        .first()
        .asDict()
    )
