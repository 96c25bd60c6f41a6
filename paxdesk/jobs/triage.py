"""Jobs that analyse live reviews without creating tickets."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.functions.routing import ANCHOR_ENGINE, ranked_candidates
from paxdesk.jobs.results import Results
from paxdesk.lexicon import AIRLINE_LEXICON
from paxdesk.models.category_classifier import CategoryClassifier
from paxdesk.models.entailment import EntailmentRouter
from paxdesk.models.sentiment_classifier import SentimentClassifier
from paxdesk.models.term_model import TermModel
from paxdesk.operators import issue_reports, triage
from paxdesk.sources import schemas
from paxdesk.sources.tables import Source, load
from paxdesk.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def sentiment_scorer(
    spark: SparkSession, model_path: str | None
) -> triage.Scorer | None:
    """Load a scorer from a saved classifier or term table, or return None to fall back to the lexicon."""
    model = SentimentClassifier.load(spark, model_path) or TermModel.load(
        spark, model_path
    )
    return (
        triage.model_fallback_scorer(model.score)
        if model
        else _warn_missing_model(model_path)
    )


def department_scorer(
    spark: SparkSession, model_path: str | None
) -> triage.Scorer | None:
    """Load a scorer from a category classifier or entailment model, or return None to fall back to anchor words."""
    model = CategoryClassifier.load(spark, model_path) or EntailmentRouter.load(
        spark, model_path
    )
    return model.reroute if model else _warn_missing_model(model_path)


def load_scorers(
    spark: SparkSession,
    sentiment_model: str | None = None,
    routing_model: str | None = None,
) -> list[triage.Scorer]:
    """Load the sentiment and routing scorers, skipping missing models."""
    scorers = sentiment_scorer(spark, sentiment_model), department_scorer(
        spark, routing_model
    )
    return [scorer for scorer in scorers if scorer]


def analyse_requests(
    spark: SparkSession,
    requests: Source,
    analyses: str,
    results: str,
    sentiment_model: str | None = None,
    routing_model: str | None = None,
) -> DataFrame:
    """Write one nested analysis per valid request to the table ``analyses`` and quarantine invalid requests."""
    requests_df = load(spark, requests, schemas.TRIAGE_REQUESTS)
    Results(spark, results).quarantine(triage.invalid_requests(requests_df), "requests")
    analyses_df = triage.triage_reviews(
        requests_df,
        sentiment_scorer=sentiment_scorer(spark, sentiment_model),
        department_scorer=department_scorer(spark, routing_model),
    )
    return VersionedTable(spark, analyses).replace(analyses_df)


def route_clauses(
    spark: SparkSession, requests: Source, routing_model: str, results: str
) -> DataFrame:
    """Route each clause with a model and report how many fell back to anchor-word routing.

    ``candidates`` ranks the departments by ``share`` (0 to 1), regardless of which engine routed the clause.
    """
    writer = Results(spark, results)
    requests_df = load(spark, requests, schemas.TRIAGE_REQUESTS)
    issues = triage.triage_issues(
        requests_df, scorers=load_scorers(spark, routing_model=routing_model)
    )
    candidates = F.transform(
        ranked_candidates(F.col("department_scores"), AIRLINE_LEXICON),
        lambda entry: F.struct(
            entry["candidate"].alias("department"), entry["score_share"].alias("share")
        ),
    )
    columns = (
        "request_id",
        "clause_idx",
        "issue_description",
        "department",
        "department_confidence",
        "routing_engine",
    )
    routed = writer.publish(
        "routing", issues.select(*columns, candidates.alias("candidates"))
    )
    n_fallbacks = F.count_if(F.col("routing_engine") == ANCHOR_ENGINE)
    writer.report(
        routed.select(F.count("*").alias("clauses"), n_fallbacks.alias("fallbacks"))
        .first()
        .asDict()
    )
    return routed


def log_compliments(spark: SparkSession, requests: Source, log: str) -> DataFrame:
    """Append compliments to the table ``log``, skipping requests already logged, and return the full table."""
    table = VersionedTable(spark, log)
    compliments = issue_reports.compliments(
        triage.triage_issues(load(spark, requests, schemas.TRIAGE_REQUESTS))
    )
    table.append(
        compliments.join(table.read(), "request_id", "left_anti")
        if table.exists
        else compliments
    )
    return table.read()


def _warn_missing_model(model_path: str | None) -> None:
    if model_path:
        logger.warning(
            "There is no model at %s; the word lists take its place", model_path
        )
