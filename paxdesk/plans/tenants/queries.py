"""Queries on tenants and tenant isolation."""

from pyspark.sql import DataFrame, SparkSession

from paxdesk.jobs.portal import all_portal_views
from paxdesk.jobs.reviews import publish_by_tenant
from paxdesk.jobs.tickets import sync_store
from paxdesk.operators import tenancy
from paxdesk.operators.cleaning import clean_reviews
from paxdesk.plans.working_store import create_working_store
from paxdesk.sources.tables import read_table


def tenant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each tenant's name variants, reviews, tickets and accounts."""
    raw_reviews, tickets, users = _read_tables(
        spark, data_dir, "raw_reviews", "support_tickets", "portal_users"
    )
    return tenancy.tenant_directory(clean_reviews(raw_reviews), tickets, users)


def user_visible_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickets each account is authorized to view."""
    tickets, users = _read_tables(spark, data_dir, "support_tickets", "portal_users")
    return tenancy.visible_tickets(
        tickets.select("ticket_id", "airline", "department", "priority", "status"),
        users,
    )


def user_review_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reviews each account is authorized to view."""
    raw_reviews, users = _read_tables(spark, data_dir, "raw_reviews", "portal_users")
    return tenancy.review_scopes(clean_reviews(raw_reviews), users)


def cross_tenant_command_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commands issued by users who were not authorized to view the ticket."""
    return tenancy.unauthorised_commands(
        *_read_tables(
            spark, data_dir, "ticket_commands", "support_tickets", "portal_users"
        )
    )


def operator_portal_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's portal view from the published reviews and the synced ticket store."""
    raw_reviews, users, *pending_changes = _read_tables(
        spark,
        data_dir,
        "raw_reviews",
        "portal_users",
        "ticket_commands",
        "purge_requests",
    )
    store_path, results_dir = create_working_store(spark, data_dir)
    publish_by_tenant(spark, clean_reviews(raw_reviews), f"{results_dir}/published")
    sync_store(spark, *pending_changes, store_path, results_dir)
    return all_portal_views(spark, users, f"{results_dir}/published", store_path)


def _read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]
