"""KPIs for cleaned reviews. Each report first aggregates the reviews to a few counts per airline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.domain import ALL_AIRLINES, NEGATIVE, OPEN_STATUSES, SENTIMENTS
from paxdesk.functions.rates import (
    is_majority_negative,
    net_sentiment,
    percent,
    sentiment_counts,
)
from paxdesk.operators.shaping import top_n_per_group, with_total_scope, with_totals

# The net sentiment score that an airline is expected to exceed.
NSS_TARGET = 10

_COUNTS = ("n_reviews", "n_negative", "n_neutral", "n_positive")


def executive_dashboard(cleaned: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute sentiment rates, net sentiment score, alert flag and ticket counts per airline and overall.

    Airline names are matched case-insensitively for reviews but case-sensitively for tickets.
    """
    review_counts = cleaned.groupBy(F.col("airline_clean").alias("scope")).agg(
        *sentiment_counts()
    )
    tenant_window = Window.partitionBy("is_total", F.lower("scope"))
    reviews = with_totals(review_counts, "scope", ALL_AIRLINES).withColumns(
        {name: F.sum(name).over(tenant_window) for name in _COUNTS}
    )
    ticket_counts = tickets.groupBy(F.col("airline").alias("scope")).agg(
        F.count("*").alias("total_tickets"),
        F.count_if(F.col("status").isin(*OPEN_STATUSES)).alias("open_tickets"),
    )
    return reviews.join(
        with_totals(ticket_counts, "scope", ALL_AIRLINES), ["is_total", "scope"], "left"
    ).select(
        "is_total",
        "scope",
        F.col("n_reviews").alias("total_reviews"),
        F.col("n_negative").alias("complaints"),
        F.col("n_positive").alias("compliments"),
        *_sentiment_rates(),
        is_majority_negative("n_negative", F.nullifzero("n_reviews")).alias("alert"),
        F.zeroifnull("total_tickets").alias("total_tickets"),
        F.zeroifnull("open_tickets").alias("open_tickets"),
    )


def rank_airlines(cleaned: DataFrame, target: int = NSS_TARGET) -> DataFrame:
    """Rank airlines by net sentiment score and include an unranked total row."""
    per_airline = cleaned.groupBy(F.col("airline_clean").alias("airline")).agg(
        *sentiment_counts()
    )
    net_positive = F.col("n_positive") - F.col("n_negative")
    total = F.col("n_reviews")
    # Doubles produce false ties from about 10^8 reviews; 25 decimal places distinguish scores up to 10^12 reviews.
    exact_score = net_positive.cast("decimal(38, 25)") / total.cast("decimal(13, 0)")
    rank = F.rank().over(Window.partitionBy("is_total").orderBy(exact_score.desc()))
    return (
        with_totals(per_airline, "airline", ALL_AIRLINES)
        .filter(total > 0)
        .select(
            "is_total",
            "airline",
            "n_reviews",
            *_sentiment_rates(),
            (100 * net_positive > target * total).alias("meets_target"),
            F.when(~F.col("is_total"), rank).alias("nss_rank"),
        )
    )


def sentiment_distribution(cleaned: DataFrame) -> DataFrame:
    """Count reviews by raw ``airline_sentiment`` value, per airline and overall."""
    counts = cleaned.groupBy(
        F.col("airline_clean").alias("airline"), "airline_sentiment"
    ).count()
    return (
        with_total_scope(counts, "airline", ALL_AIRLINES)
        .groupBy("is_total", "airline", "airline_sentiment")
        .agg(F.sum("count").alias("n"))
        .withColumn(
            "share_pct",
            percent("n", F.sum("n").over(Window.partitionBy("is_total", "airline"))),
        )
    )


def top_complaint_reasons(cleaned: DataFrame, limit: int = 8) -> DataFrame:
    """Return the top complaint reasons per tenant and overall, with individual and cumulative shares.

    Each scope's total is ranked together with its reasons and sorts first, so rows outside the top N can be pruned
    before the scope is shuffled to a single task.
    """
    per_tenant = (
        cleaned.filter(F.col("airline_sentiment") == NEGATIVE)
        .groupBy(
            F.lower("airline_clean").alias("scope"),
            F.col("negativereason_clean").alias("reason"),
        )
        .count()
    )
    counts = (
        with_total_scope(per_tenant, "scope", ALL_AIRLINES)
        .groupingSets([["scope", "reason"], ["scope"]], "scope", "reason")
        .agg(F.sum("count").alias("n"))
    )
    cumulative_window = Window.partitionBy("scope").orderBy("place")
    total = F.first("n").over(cumulative_window)
    return (
        top_n_per_group(
            counts,
            ["scope"],
            [F.desc("n"), F.asc_nulls_first("reason")],
            limit + 1,
            "place",
        )
        .select(
            "scope",
            (F.col("place") - 1).alias("reason_rank"),
            "reason",
            "n",
            percent("n", total).alias("share_pct"),
            percent(F.sum("n").over(cumulative_window) - total, total).alias(
                "cumulative_pct"
            ),
        )
        .filter("reason_rank > 0")
    )


def _sentiment_rates() -> list[Column]:
    shares = [
        percent(f"n_{name}", "n_reviews").alias(f"{name}_pct") for name in SENTIMENTS
    ]
    return [
        *shares,
        net_sentiment("n_positive", "n_negative", "n_reviews").alias("nss"),
    ]
