"""Create tickets from triaged reviews and manually entered forms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import MEDIUM, NEGATIVE, OPEN, PROBABILITY_COLUMNS, UNKNOWN_AIRLINE
from paxdesk.functions.cleaning import fill_null_or_empty
from paxdesk.lexicon import AIRLINE_LEXICON, Lexicon
from paxdesk.operators import triage
from paxdesk.sources.schemas import STORE_COLUMNS

# Ticket origins and the hex digit that encodes each one in the ticket ID.
REVIEW, MANUAL = "review", "manual"
ORIGIN_DIGITS = {REVIEW: "A", MANUAL: "B"}

REQUIRED_FORM_FIELDS = ("original_review", "issue_description", "department")

_REQUEST_DIGITS = 16


def ticket_id(
    origin: str, created_at: Column, request_id: Column, clause_idx: Column
) -> Column:
    """Build a ticket ID: ``TKT-yyyyMMdd-`` followed by the origin, request ID and clause index in hexadecimal.

    The ID encodes the ticket's source directly. It is deterministic and, unlike a hash, cannot collide at any volume.
    """
    request_hex = F.lpad(F.hex(request_id), _REQUEST_DIGITS, "0")
    return F.concat_ws(
        "",
        _id_prefix(created_at),
        F.lit(ORIGIN_DIGITS[origin]),
        request_hex,
        F.hex(clause_idx),
    )


def candidate_ticket_filter(requests: DataFrame) -> Column:
    """Build a scan predicate on ``ticket_id`` date and length that matches every ID ``requests`` can generate."""
    bounds = requests.select(
        _id_prefix(F.min("received_at")), _id_prefix(F.max("received_at"))
    ).first()
    lower, upper = (bound or "" for bound in bounds)
    return F.col("ticket_id").between(lower, upper + "G") & (
        F.length("ticket_id") > len(lower) + _REQUEST_DIGITS
    )


def tickets_from_reviews(
    requests: DataFrame,
    actionable_only: bool = True,
    lexicon: Lexicon = AIRLINE_LEXICON,
    scorers: Sequence[triage.Scorer] = (),
) -> DataFrame:
    """Create one open ticket per clause for requests with ``create_tickets`` set.

    With ``actionable_only``, clauses that are not complaints are skipped.
    """
    issues = triage.triage_issues(requests.filter("create_tickets"), lexicon, scorers)
    selected_issues = issues.filter("is_actionable") if actionable_only else issues
    return _to_open_tickets(
        selected_issues.withColumnRenamed("text", "original_review"), REVIEW
    )


def analyses_with_tickets(
    requests: DataFrame,
    sentiment_scorer: triage.Scorer | None = None,
    department_scorer: triage.Scorer | None = None,
) -> DataFrame:
    """Triage each valid request, including per-clause probabilities and routing engine, and add ``generated_tickets``.

    The array is empty unless the request has ``create_tickets`` set and contains an actionable issue.
    """
    analyses = triage.triage_reviews(
        requests,
        sentiment_scorer=sentiment_scorer,
        department_scorer=department_scorer,
        issue_fields=(*triage.ISSUE_FIELDS, *PROBABILITY_COLUMNS, "routing_engine"),
        keep=("text", "received_at", "create_tickets"),
    )

    def build_ticket(issue: Column) -> Column:
        id_col = ticket_id(
            REVIEW, F.col("received_at"), F.col("request_id"), issue["clause_idx"]
        )
        copied_fields = (
            "clause_idx",
            "department",
            "priority",
            "sentiment",
            "issue_description",
        )
        return F.struct(
            id_col.alias("ticket_id"),
            *[issue[name].alias(name) for name in copied_fields]
        )

    selected_issues = F.filter(
        "issues", lambda issue: F.col("create_tickets") & issue["is_actionable"]
    )
    return analyses.withColumn(
        "generated_tickets", F.transform(selected_issues, build_ticket)
    ).drop("create_tickets")


def tickets_from_analyses(analyses: DataFrame) -> DataFrame:
    """Explode the ``generated_tickets`` from ``analyses_with_tickets`` into rows with the ticket store schema."""
    review = F.col("text").alias("original_review")
    exploded = analyses.select(
        "request_id", "airline", "received_at", review, F.inline("generated_tickets")
    )
    return _to_open_tickets(exploded, REVIEW)


def tickets_from_forms(forms: DataFrame) -> DataFrame:
    """Create one open ticket per complete, deduplicated form, filling optional fields with defaults."""
    with_defaults = triage.deduplicate_requests(
        forms.dropna(subset=list(REQUIRED_FORM_FIELDS))
    ).withColumns(
        {
            "airline": fill_null_or_empty("airline", UNKNOWN_AIRLINE),
            "priority": F.upper(fill_null_or_empty("priority", MEDIUM)),
            "sentiment": F.lower(fill_null_or_empty("sentiment", NEGATIVE)),
            "clause_idx": F.lit(None).cast("int"),
        }
    )
    return _to_open_tickets(with_defaults, MANUAL)


def incomplete_forms(forms: DataFrame) -> DataFrame:
    """Return forms with null required fields, listing the missing fields in ``reason``."""
    missing_fields = F.concat_ws(
        ", ", *[F.when(F.isnull(name), name) for name in REQUIRED_FORM_FIELDS]
    )
    incomplete = triage.deduplicate_requests(forms.filter(missing_fields != ""))
    return incomplete.withColumn(
        "reason", F.concat(F.lit("missing_field: "), missing_fields)
    )


def _id_prefix(created_at: Column) -> Column:
    return F.concat(
        F.lit("TKT-"),
        F.replace(created_at.cast("date").cast("string"), F.lit("-")),
        F.lit("-"),
    )


def _to_open_tickets(df: DataFrame, origin: str) -> DataFrame:
    received_at = F.col("received_at")
    return df.withColumns(
        {
            "ticket_id": ticket_id(
                origin, received_at, F.col("request_id"), F.col("clause_idx")
            ),
            "status": F.lit(OPEN),
            "created_at": received_at,
            "updated_at": received_at,
            "resolution_notes": F.lit(None).cast("string"),
            "origin": F.lit(origin),
        }
    ).select(*STORE_COLUMNS)
