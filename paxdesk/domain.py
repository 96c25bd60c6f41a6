"""Domain constants for reviews, tickets and accounts."""

# Sentiment classes. Each class's index is its numeric label.
NEGATIVE, NEUTRAL, POSITIVE = SENTIMENTS = ("negative", "neutral", "positive")
NEGATIVE_LABEL, NEUTRAL_LABEL, POSITIVE_LABEL = LABELS = (0, 1, 2)
PROBABILITY_COLUMNS = ("p_negative", "p_neutral", "p_positive")

# Ticket statuses, in intended lifecycle order.
OPEN, IN_PROGRESS, RESOLVED, CLOSED = STATUSES = (
    "Open",
    "In Progress",
    "Resolved",
    "Closed",
)
OPEN_STATUSES = (OPEN, IN_PROGRESS)
RESOLVED_STATUSES = (RESOLVED, CLOSED)

# Priorities, from highest to lowest.
URGENT, HIGH, MEDIUM, LOW = PRIORITIES = ("URGENT", "HIGH", "MEDIUM", "LOW")

# Display placeholders for missing values.
UNKNOWN_AIRLINE = "Unknown"
NO_REASON = "Not Specified / Non-Negative"
NO_VALUE = "(none)"

# Cross-tenant scopes: one for tickets, filters and accounts, and one for reviews.
ALL = "All"
ALL_AIRLINES = "All Airlines"

# Role with access to all tenants.
SUPER_ADMIN = "super_admin"

# Shared random seed, for reproducible runs.
SEED = 42
