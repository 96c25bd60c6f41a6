"""Queries that triage reviews and audit the triage rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import PROBABILITY_COLUMNS
from paxdesk.jobs import classifiers
from paxdesk.jobs import triage as jobs
from paxdesk.models.term_model import TermModel
from paxdesk.operators import cleaning, issue_reports, rule_audits, triage
from paxdesk.plans.reviews.queries import clean_reviews
from paxdesk.sources.tables import read_table_repartitioned, read_table, table_path
from paxdesk.sources.workspace import scratch_folder

# Spark config key for the entailment model; defaults to the entailment_model table in the data directory.
ENTAILMENT_MODEL_SETTING = "spark.paxdesk.entailmentModel"

_CLAUSE_COLUMNS = ("request_id", "clause_idx", "issue_description")
_ROUTING_COLUMNS = ("department", "department_confidence", "routing_engine")


def split_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every valid request into clauses, indexed by position."""
    clauses = triage.split_clauses(
        triage.valid_requests(_read_requests(spark, data_dir)), into="clause"
    )
    return clauses.select("request_id", "clause_idx", "clause")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full text of every valid request with the sentiment lexicon."""
    return triage.score_sentiment(
        triage.valid_requests(_read_requests(spark, data_dir)), "text"
    ).selectExpr(
        "request_id",
        "positive_hits",
        "negative_hits",
        "sentiment",
        "sentiment_confidence AS confidence",
        *PROBABILITY_COLUMNS,
    )


def route_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each ticket to a department by matching anchor keywords in its description."""
    return triage.route_departments(
        _tickets(spark, data_dir), "issue_description"
    ).selectExpr(
        "ticket_id",
        "department",
        "array_max(department_scores) AS score",
        "department_confidence AS confidence",
    )


def department_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ticket's description against every candidate department."""
    candidates = triage.department_candidates(
        _tickets(spark, data_dir), "issue_description"
    )
    return candidates.select(
        "ticket_id", "department", "score", "score_share", "candidate_rank", "is_routed"
    )


def score_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticket's priority from its description and stored department."""
    with_sentiment = triage.score_sentiment(
        _tickets(spark, data_dir), "issue_description"
    )
    with_priority = triage.score_priority(with_sentiment, "issue_description")
    return with_priority.selectExpr(
        "ticket_id", "sentiment", "sentiment_confidence AS confidence", "priority"
    )


def triage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clause of every valid request with its sentiment, department and priority."""
    return _load_issues(spark, data_dir).select(
        "request_id",
        "clause_idx",
        "airline",
        "issue_description",
        "sentiment",
        "sentiment_confidence",
        *PROBABILITY_COLUMNS,
        "department",
        "department_confidence",
        "priority",
        "is_actionable",
        "routing_engine",
    )


def triage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one analysis per valid request, with its issues nested."""
    scratch_dir = scratch_folder(spark)
    return jobs.analyse_requests(
        spark, _read_requests(spark, data_dir), f"{scratch_dir}/analyses", scratch_dir
    )


def compliment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the compliments in live reviews."""
    return jobs.log_compliments(
        spark, _read_requests(spark, data_dir), scratch_folder(spark)
    )


def dispatch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issues from live reviews by department, sentiment and priority."""
    return issue_reports.dispatch_matrix(_load_issues(spark, data_dir))


def hidden_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with a complaint that document-level sentiment scoring would miss."""
    return issue_reports.hidden_complaints(_read_requests(spark, data_dir))


def department_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the department pairs that co-occur in a single request's complaints."""
    return issue_reports.department_pairs(_load_issues(spark, data_dir))


def unrouted_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words in complaints that match no anchor keyword."""
    return issue_reports.unrouted_terms(
        _load_issues(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def backfill_department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage all historical reviews and compute each airline's score per department."""
    return issue_reports.department_scorecard(
        cleaning.clean_reviews(read_table(spark, data_dir, "raw_reviews"))
    )


def lexicon_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each sentiment lexicon word agrees with the annotated labels."""
    return rule_audits.word_audit(clean_reviews(spark, data_dir))


def lexicon_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon predictions against annotated labels."""
    return rule_audits.sentiment_confusion(clean_reviews(spark, data_dir))


def reason_routing_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate routed departments against annotated complaint categories."""
    return rule_audits.reason_crosstab(clean_reviews(spark, data_dir))


def score_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full text of every valid request with the deployed model."""
    model = TermModel(read_table(spark, data_dir, "model_terms"))
    requests = triage.valid_requests(_read_requests(spark, data_dir)).select(
        "request_id", "text"
    )
    return model.score(requests, F.col("text")).selectExpr(
        "request_id",
        "verdict.known_terms",
        "verdict.sentiment",
        "verdict.sentiment_confidence AS confidence",
        *[f"verdict.{name}" for name in PROBABILITY_COLUMNS],
    )


def triage_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triaged issues, falling back to the deployed model for clauses where the lexicon is inconclusive."""
    scorers = jobs.load_scorers(
        spark, sentiment_model=table_path(data_dir, "model_terms")
    )
    return triage.triage_issues(
        _read_requests(spark, data_dir), scorers=scorers
    ).select(
        *_CLAUSE_COLUMNS,
        "decided_by",
        "sentiment",
        "sentiment_confidence",
        "department",
        "priority",
        "is_actionable",
    )


def triage_reviews_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested analyses, using the deployed model for reviews and clauses where the lexicon is inconclusive."""
    scratch_dir = scratch_folder(spark)
    model_path = table_path(data_dir, "model_terms")
    return jobs.analyse_requests(
        spark,
        _read_requests(spark, data_dir),
        f"{scratch_dir}/analyses",
        scratch_dir,
        sentiment_model=model_path,
    )


def triage_with_learned_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triaged issues, with departments assigned by a router trained on the stored tickets."""
    scratch_dir = scratch_folder(spark)
    classifiers.train_department_router(
        spark, _tickets(spark, data_dir), f"{scratch_dir}/router", scratch_dir
    )
    scorers = jobs.load_scorers(spark, routing_model=f"{scratch_dir}/router")
    issues = triage.triage_issues(_read_requests(spark, data_dir), scorers=scorers)
    return issues.select(
        *_CLAUSE_COLUMNS, "sentiment", *_ROUTING_COLUMNS, "priority", "is_actionable"
    )


def zero_shot_department_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every clause with an entailment model, falling back to anchor keywords if it is missing or fails."""
    model_path = spark.conf.get(
        ENTAILMENT_MODEL_SETTING, table_path(data_dir, "entailment_model")
    )
    return jobs.route_clauses(
        spark, _read_requests(spark, data_dir), model_path, scratch_folder(spark)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triage_requests")


def _load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.triage_issues(_read_requests(spark, data_dir))


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_repartitioned(spark, data_dir, "support_tickets")
