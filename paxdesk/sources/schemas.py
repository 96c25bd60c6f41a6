"""DDL schemas for the input tables. All timestamps are UTC."""

RAW_REVIEWS = """
    tweet_id bigint, airline string, airline_sentiment string, airline_sentiment_confidence double,
    negativereason string, text string, tweet_created timestamp_ntz
"""

REVIEW_FILES = (
    "file_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string"
)

TRIAGE_REQUESTS = """
    request_id bigint, text string, airline string, create_tickets boolean,
    submitted_at timestamp_ntz, received_at timestamp_ntz
"""

MANUAL_TICKET_REQUESTS = """
    request_id bigint, original_review string, issue_description string, department string,
    priority string, sentiment string, airline string, received_at timestamp_ntz
"""

SUPPORT_TICKETS = """
    ticket_id string, airline string, department string, priority string, status string, sentiment string,
    issue_description string, original_review string, created_at timestamp_ntz, updated_at timestamp_ntz,
    resolution_notes string
"""

TICKET_COLUMNS = tuple(column.split()[0] for column in SUPPORT_TICKETS.split(","))

# The persistent store also tracks lineage: each ticket's source request and clause.
TICKET_STORE = SUPPORT_TICKETS + ", origin string, request_id bigint, clause_idx int"
STORE_COLUMNS = (*TICKET_COLUMNS, "origin", "request_id", "clause_idx")

TICKET_COMMANDS = """
    command_id bigint, ticket_id string, command_type string, status string, resolution_notes string,
    username string, issued_at timestamp_ntz
"""

HOLDOUT_PREDICTIONS = """
    example_id bigint, run_name string, airline string, label int, prediction int,
    probabilities struct<negative: double, neutral: double, positive: double>
"""

PORTAL_USERS = "username string, email string, role string, airline string, created_at timestamp_ntz"

PURGE_REQUESTS = "purge_id bigint, airline string, issued_at timestamp_ntz"

QUEUE_FILTERS = "filter_id bigint, department string, status string, priority string, airline string, row_limit int"

STOP_WORDS = "word string"

MODEL_TERMS = "term string, idf double, coef_negative double, coef_neutral double, coef_positive double"

SCHEMAS_BY_TABLE = {
    "raw_reviews": RAW_REVIEWS,
    "review_files": REVIEW_FILES,
    "triage_requests": TRIAGE_REQUESTS,
    "manual_ticket_requests": MANUAL_TICKET_REQUESTS,
    "support_tickets": SUPPORT_TICKETS,
    "ticket_commands": TICKET_COMMANDS,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "portal_users": PORTAL_USERS,
    "purge_requests": PURGE_REQUESTS,
    "queue_filters": QUEUE_FILTERS,
    "stop_words": STOP_WORDS,
    "model_terms": MODEL_TERMS,
}
