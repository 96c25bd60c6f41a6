"""Keyword search over cleaned reviews. Keywords are lowercased and treated as regular expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import ALL_AIRLINES
from paxdesk.operators.shaping import (
    top_n_per_group,
    top_n_candidates,
    with_total_scope,
)
from paxdesk.operators.tenancy import with_tenant

# The most common operator search terms and the default number of results.
OPERATIONAL_KEYWORDS = ("luggage", "delayed", "refund", "gate", "staff", "Lost|Missing")
PAGE_SIZE = 150

# Search result columns, which also define the sort order.
LEDGER_COLUMNS = (
    "tweet_id",
    "airline_clean",
    "clean_text",
    "airline_sentiment",
    "negativereason_clean",
)


def search_reviews(
    cleaned: DataFrame, keyword: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``limit`` reviews that match ``keyword``."""
    return (
        cleaned.filter(_matches(keyword))
        .select(*LEDGER_COLUMNS)
        .orderBy(*LEDGER_COLUMNS)
        .limit(limit)
    )


def search_ledger(
    cleaned: DataFrame,
    keywords: Sequence[str] = OPERATIONAL_KEYWORDS,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first ``limit`` matches for each keyword, per tenant and overall, in a single scan.

    The overall top N is a subset of the per-tenant top N, so both are ranked from the same candidates.
    """
    matched_keywords = F.array_compact(
        F.array(*[F.when(_matches(keyword), keyword) for keyword in keywords])
    )
    matches = with_tenant(
        cleaned.select(F.explode(matched_keywords).alias("keyword"), *LEDGER_COLUMNS),
        "scope",
    )
    keys = ["scope", "keyword"]
    candidates = with_total_scope(
        top_n_candidates(matches, keys, LEDGER_COLUMNS, limit), "scope", ALL_AIRLINES
    )
    ranked = top_n_per_group(candidates, keys, LEDGER_COLUMNS, limit, "match_no")
    return ranked.select(*keys, "match_no", *LEDGER_COLUMNS)


def _matches(keyword: str) -> Column:
    return F.rlike("clean_text", F.lit(keyword.lower()))
