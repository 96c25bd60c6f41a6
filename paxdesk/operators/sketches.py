"""Approximate aggregations with bounded error that shuffle fixed-size sketches instead of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import ALL, ALL_AIRLINES, RESOLVED_STATUSES, UNKNOWN_AIRLINE
from paxdesk.functions.cleaning import fill_null
from paxdesk.functions.times import HOUR, format_month, micros_between
from paxdesk.operators.shaping import lane, with_total_scope

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14

# This KLL sketch size keeps the rank error of an estimated percentile below 0.15 percent.
PERCENTILE_SKETCH_SIZE = 2_000
RESOLUTION_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def resolution_percentiles(tickets: DataFrame) -> DataFrame:
    """Estimate percentiles of the hours from creation to last update for resolved tickets, per airline and overall."""
    hours = (
        F.greatest(micros_between(F.col("created_at"), F.col("updated_at")), F.lit(0))
        / HOUR
    )
    resolved = tickets.filter(F.col("status").isin(*RESOLVED_STATUSES)).select(
        fill_null("airline", UNKNOWN_AIRLINE).alias("airline"), hours.alias("hours")
    )
    keys = ["is_total", "airline"]
    merge_agg = F.kll_merge_agg_double("sketch", PERCENTILE_SKETCH_SIZE).alias("sketch")
    salted_groups = with_total_scope(
        resolved.withColumn("lane", lane()), "airline", ALL
    ).groupBy(*keys, "lane")
    sketches = salted_groups.agg(
        F.kll_sketch_agg_double("hours", PERCENTILE_SKETCH_SIZE).alias("sketch")
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile)).alias(name)
        for name, quantile in RESOLUTION_PERCENTILES.items()
    ]
    ticket_count = F.kll_sketch_get_n_double("sketch").alias("n_tickets")
    return (
        sketches.groupBy(*keys).agg(merge_agg).select(*keys, ticket_count, *estimates)
    )


def distinct_reviews(cleaned: DataFrame) -> DataFrame:
    """Count rows and estimate distinct IDs and texts per tenant and month, with subtotals and a grand total.

    Sketches are built once per tenant and month, then merged to produce the totals.
    """
    sketch_inputs = {
        "distinct_ids": F.col("tweet_id"),
        "distinct_texts": F.xxhash64("clean_text"),
    }

    def estimate_distinct(name: str) -> Column:
        return F.least(
            F.hll_sketch_estimate(F.hll_union_agg(name)), F.sum("n_rows")
        ).alias(name)

    return (
        cleaned.select(
            F.lower("airline_clean").alias("scope"),
            fill_null(format_month(F.col("tweet_created")), "undated").alias("period"),
            *[value.alias(name) for name, value in sketch_inputs.items()],
        )
        .groupBy("scope", "period")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name)
                for name in sketch_inputs
            ],
        )
        .cube("scope", "period")
        .agg(F.sum("n_rows").alias("n_rows"), *map(estimate_distinct, sketch_inputs))
        .fillna({"scope": ALL_AIRLINES, "period": "all"})
    )


def frequent_tokens(
    tokenized: DataFrame, min_share: float = 0.0025, max_error: float = 0.0004
) -> DataFrame:
    """Return the ``tokens`` whose estimated share of all occurrences is at least ``min_share``.

    The error of each estimate is at most ``max_error`` times the total token count, regardless of cardinality.
    """
    # A frequent-items sketch that tracks m tokens has an error bound of 3.5 / m.
    max_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    return (
        # With a plain explode, Catalyst would infer a non-empty filter that tokenises every text a second time.
        tokenized.select(lane().alias("lane"), F.explode_outer("tokens").alias("token"))
        .dropna()
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so that input without tokens yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("total_tokens"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (token, estimated_count)",
            "total_tokens",
        )
        .filter(F.col("estimated_count") >= min_share * F.col("total_tokens"))
    )
