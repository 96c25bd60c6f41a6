"""Tenant isolation and access control for reviews and tickets.

Reviews are scoped by the lower-cased airline name, whereas tickets are scoped by the case-sensitive airline name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.domain import ALL, ALL_AIRLINES, SUPER_ADMIN, UNKNOWN_AIRLINE
from paxdesk.functions.cleaning import fill_null
from paxdesk.functions.rates import sentiment_counts
from paxdesk.operators.commands import deduplicate_commands
from paxdesk.operators.shaping import with_total_scope
from paxdesk.operators.skew import find_hot_keys, join_lookup, join_skewed


def with_tenant(reviews: DataFrame, output_col: str = "tenant") -> DataFrame:
    """Prepend a tenant column, the lower-cased airline name, to cleaned reviews."""
    return reviews.select(F.lower("airline_clean").alias(output_col), "*")


def filter_reviews_by_tenant(reviews: DataFrame, tenant: str) -> DataFrame:
    """Filter cleaned reviews by tenant, ignoring case. ``All Airlines`` disables the filter."""
    return (
        reviews
        if tenant == ALL_AIRLINES
        else reviews.filter(F.lower("airline_clean") == F.lower(F.lit(tenant)))
    )


def filter_tickets_by_airline(tickets: DataFrame, airline: str | None) -> DataFrame:
    """Filter tickets by exact airline name. ``All``, ``None`` or an empty string disables the filter."""
    return (
        tickets
        if airline in (None, "", ALL)
        else tickets.filter(F.col("airline") == airline)
    )


def list_airlines(reviews: DataFrame) -> DataFrame:
    """Return the sorted, distinct airline names in the cleaned reviews."""
    return reviews.select("airline_clean").distinct().orderBy("airline_clean")


def is_global_account() -> Column:
    """Return a predicate that matches accounts with access to every tenant."""
    return (F.col("role") == SUPER_ADMIN) | (F.col("airline") == ALL)


def tenant_directory(
    cleaned_reviews: DataFrame, all_tickets: DataFrame, users: DataFrame
) -> DataFrame:
    """List each tenant with its name variants and its review, ticket and account counts."""
    sources = {
        "n_reviews": cleaned_reviews.select("airline_clean"),
        "n_tickets": all_tickets.select(fill_null("airline", UNKNOWN_AIRLINE)),
        "n_accounts": users.filter(F.col("airline") != ALL).select("airline"),
    }
    reviews, tickets, accounts = (
        df.toDF("name").withColumn("kind", F.lit(kind)) for kind, df in sources.items()
    )
    return (
        reviews.union(tickets)
        .union(accounts)
        .groupBy("name")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in sources])
        .groupBy(F.lower("name").alias("tenant"))
        .agg(
            F.sort_array(F.collect_list("name")).alias("spellings"),
            *[F.sum(kind).alias(kind) for kind in sources],
        )
    )


def visible_tickets(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per ticket and ``username`` authorised to view it.

    Each ticket is replicated into its airline scope and the global scope. Every account has exactly one scope, so
    access can be resolved with an equi-join.
    """
    scoped = with_total_scope(
        tickets.withColumn("scope", F.col("airline")), "scope", ALL
    )
    joined = join_lookup(
        scoped,
        _account_scopes(users, F.col("airline")),
        ["is_total", "scope"],
        "inner",
        ["ticket_id"],
    )
    return joined.select("username", *tickets.columns)


def review_scopes(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Summarise the cleaned reviews that each account can access."""
    count_cols = ["n_reviews", "n_negative", "n_positive"]
    per_airline = reviews.groupBy("airline_clean").agg(
        *sentiment_counts(), F.max("tweet_created").alias("latest")
    )
    per_scope = (
        with_total_scope(with_tenant(per_airline, "scope"), "scope", ALL)
        .groupBy("is_total", "scope")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            F.count("*").alias("n_airlines"),
            F.max("latest").alias("latest_review"),
        )
    )
    return (
        _account_scopes(users, F.lower("airline"))
        .join(per_scope, ["is_total", "scope"], "left")
        .select(
            "username",
            F.col("is_total").alias("is_global"),
            *count_cols,
            "n_airlines",
            "latest_review",
        )
        .fillna(0)
    )


def unauthorised_commands(
    commands: DataFrame, tickets: DataFrame, users: DataFrame
) -> DataFrame:
    """Return commands on stored tickets whose user is null, unknown or from another tenant, with the ``finding``."""
    owners = tickets.select("ticket_id", F.col("airline").alias("ticket_airline"))
    accounts = users.select(
        "username",
        F.col("airline").alias("user_airline"),
        is_global_account().alias("is_global"),
    )
    candidates = join_lookup(
        commands, accounts, ["username"], "left", ["command_id"]
    ).filter("is_global IS NOT TRUE")
    hot_keys = find_hot_keys(commands, ["ticket_id"])
    finding = (
        F.when(F.isnull("username"), "no_user")
        .when(F.isnull("user_airline"), "unknown_user")
        .when(~F.equal_null("ticket_airline", "user_airline"), "other_tenant")
    )
    return deduplicate_commands(
        join_skewed(
            candidates, owners, ["ticket_id"], "inner", ["command_id"], hot_keys
        )
        .select(
            "command_id",
            "ticket_id",
            "command_type",
            "username",
            "issued_at",
            "ticket_airline",
            "user_airline",
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )


def _account_scopes(users: DataFrame, tenant_scope: Column) -> DataFrame:
    scope = F.when(is_global_account(), ALL).otherwise(tenant_scope)
    return users.select(
        "username", is_global_account().alias("is_total"), scope.alias("scope")
    )
