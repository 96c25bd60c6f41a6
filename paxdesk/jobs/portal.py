"""Read-only queries for the operator portal. Single-tenant queries read only that tenant's partitions.

``published`` is the table written by ``reviews.publish_by_tenant``, and ``store`` is the ticket store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import ALL, ALL_AIRLINES
from paxdesk.operators import portal, queues, search, tenancy
from paxdesk.sources import schemas
from paxdesk.sources.tables import Source, load, local_table
from paxdesk.sources.tenant_folders import read_tenant_reviews
from paxdesk.sources.ticket_store import TicketStore


def all_portal_views(
    spark: SparkSession, users: Source, published: str, store: str
) -> DataFrame:
    """Return the portal view for every account."""
    accounts = load(spark, users, schemas.PORTAL_USERS)
    return portal.portal_views(
        accounts,
        read_tenant_reviews(spark, published),
        TicketStore(spark, store).read(),
    )


def tenant_view(
    spark: SparkSession,
    published: str,
    store: str,
    tenant: str = ALL,
    keyword: str = "",
    department: str = ALL,
    status: str = ALL,
    priority: str = ALL,
    airline: str = ALL,
) -> DataFrame:
    """Return the portal view for one or all tenants. The keyword applies to reviews and the filters to tickets."""
    account = local_table(
        spark,
        [(None, "", tenant or ALL)],
        "username string, role string, airline string",
    )
    filters = {
        "department": department,
        "status": status,
        "priority": priority,
        "airline": airline,
    }
    return _build_portal_view(account, published, store, keyword, filters).drop(
        "username"
    )


def account_view(
    spark: SparkSession,
    users: Source,
    published: str,
    store: str,
    username: str,
    keyword: str = "",
    department: str = ALL,
    status: str = ALL,
    priority: str = ALL,
    airline: str = ALL,
) -> DataFrame:
    """Return the portal view for one account, enforcing tenant isolation regardless of the keyword or filters.

    Raises ``LookupError`` if the username is unknown.
    """
    account = load(spark, users, schemas.PORTAL_USERS).filter(
        F.col("username") == username
    )
    if account.isEmpty():
        raise LookupError(f"There is no account named {username}")
    filters = {
        "department": department,
        "status": status,
        "priority": priority,
        "airline": airline,
    }
    return _build_portal_view(account, published, store, keyword, filters)


def list_airlines(spark: SparkSession, cleaned: Source) -> DataFrame:
    """Return the sorted names of airlines that have reviews."""
    return tenancy.list_airlines(load(spark, cleaned))


def search_reviews(
    spark: SparkSession,
    cleaned: Source,
    keyword: str = "",
    tenant: str = ALL_AIRLINES,
    limit: int = search.PAGE_SIZE,
) -> DataFrame:
    """Return the first ``limit`` cleaned reviews, optionally filtered by keyword and tenant."""
    return search.search_reviews(
        tenancy.filter_reviews_by_tenant(load(spark, cleaned), tenant), keyword, limit
    )


def list_tickets(
    spark: SparkSession,
    store: str,
    airline: str = ALL,
    department: str = ALL,
    status: str = ALL,
    priority: str = ALL,
    limit: int = queues.DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest tickets that match the filters, formatted for display."""
    tickets = TicketStore(spark, store).read(airline)
    return queues.format_for_display(
        queues.list_tickets(
            tickets, limit, department=department, status=status, priority=priority
        )
    )


def _build_portal_view(
    account: DataFrame,
    published: str,
    store: str,
    keyword: str,
    filters: dict[str, str],
) -> DataFrame:
    spark, (is_global, tenant) = (
        account.sparkSession,
        account.select(tenancy.is_global_account(), "airline").first(),
    )
    reviews = read_tenant_reviews(
        spark, published, ALL_AIRLINES if is_global else tenant
    )
    tickets = TicketStore(spark, store).read(ALL if is_global else tenant)
    return portal.portal_views(account, reviews, tickets, keyword, **filters)
