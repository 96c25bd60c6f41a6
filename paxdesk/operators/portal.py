"""Build operator portal views: tenant metrics, complaint categories, review ledger and ticket queue.

Each section is computed once per scope rather than per account, and lists are limited before being collected to arrays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import ALL, ALL_AIRLINES, OPEN_STATUSES, RESOLVED_STATUSES, URGENT
from paxdesk.functions.rates import (
    is_majority_negative,
    net_sentiment,
    percent,
    sentiment_counts,
)
from paxdesk.operators import kpis, queues, search
from paxdesk.operators.shaping import (
    top_n_per_group,
    top_n_candidates,
    with_total_scope,
    with_totals,
)
from paxdesk.operators.tenancy import is_global_account, with_tenant

QUEUE_LENGTH = 250


def portal_views(
    accounts: DataFrame,
    cleaned: DataFrame,
    tickets: DataFrame,
    keyword: str = "",
    **filters: str | None,
) -> DataFrame:
    """Return one row per account, summarising the reviews and tickets it can access.

    ``keyword`` filters only ``ledger``, and ``filters`` (see ``queues.matching_tickets``) apply only to ``queue``. Both
    are applied before rows are assigned to scopes, so neither can expose data outside an account's scope.
    """
    is_global = is_global_account()
    views = accounts.select(
        "username",
        is_global.alias("is_total"),
        F.when(is_global, ALL_AIRLINES).otherwise(F.lower("airline")).alias("scope"),
        F.when(is_global, ALL).otherwise(F.col("airline")).alias("owner"),
    )
    reviews_by_scope = with_tenant(
        cleaned.select("airline_clean", "airline_sentiment"), "scope"
    ).groupBy("scope")
    for section in (
        with_totals(
            reviews_by_scope.agg(*sentiment_counts()), "scope", ALL_AIRLINES
        ).drop("is_total"),
        _collect_ordered_list(
            kpis.top_complaint_reasons(cleaned),
            ["scope"],
            "reason_rank",
            ["reason", "n"],
            "top_reasons",
        ),
        _collect_ordered_list(
            search.search_ledger(cleaned, [keyword]),
            ["scope"],
            "match_no",
            search.LEDGER_COLUMNS,
            "ledger",
        ),
    ):
        views = views.join(section, "scope", "left")
    for section in (
        _ticket_counts(tickets),
        _queues(queues.matching_tickets(tickets, **filters)),
    ):
        views = views.join(section, ["is_total", "owner"], "left")

    return views.select(
        "username",
        F.zeroifnull("n_reviews").alias("total_reviews"),
        percent("n_negative", "n_reviews").alias("negative_pct"),
        percent("n_positive", "n_reviews").alias("positive_pct"),
        net_sentiment("n_positive", "n_negative", "n_reviews").alias("nss"),
        is_majority_negative("n_negative", F.nullifzero("n_reviews")).alias("alert"),
        *[
            F.zeroifnull(f"{kind}_tickets").alias(f"{kind}_tickets")
            for kind in ("total", "open", "resolved", "urgent")
        ],
        *[
            F.coalesce(name, F.array()).alias(name)
            for name in ("top_reasons", "ledger", "queue")
        ],
    )


def _ticket_counts(tickets: DataFrame) -> DataFrame:
    counts_by_owner = tickets.groupBy(F.col("airline").alias("owner")).agg(
        F.count("*").alias("total_tickets"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_tickets"),
        F.count_if(F.col("status").isin(*RESOLVED_STATUSES)).alias("resolved_tickets"),
        F.count_if(F.col("priority") == URGENT).alias("urgent_tickets"),
    )
    return with_totals(counts_by_owner, "owner", ALL)


def _queues(tickets: DataFrame) -> DataFrame:
    keys = ["is_total", "owner"]
    order_by = queues.newest_first()
    columns = queues.format_for_display(tickets).columns
    with_owner = tickets.select(F.col("airline").alias("owner"), *columns)
    candidates = with_total_scope(
        top_n_candidates(with_owner, ["owner"], order_by, QUEUE_LENGTH), "owner", ALL
    )
    ranked = top_n_per_group(candidates, keys, order_by, QUEUE_LENGTH, "row_no")
    return _collect_ordered_list(
        queues.format_for_display(ranked, keep=[*keys, "row_no"]),
        keys,
        "row_no",
        columns,
        "queue",
    )


def _collect_ordered_list(
    df: DataFrame,
    keys: list[str],
    rank_col: str,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Collect each group's rows into an array of structs ordered by ``rank_col``. Groups must be small."""
    entries = F.sort_array(
        F.collect_list(F.struct(rank_col, F.struct(*fields).alias("entry")))
    )
    return df.groupBy(*keys).agg(entries["entry"].alias(output_col))
