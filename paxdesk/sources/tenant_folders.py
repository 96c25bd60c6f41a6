"""Helpers for tables partitioned by tenant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxdesk.domain import ALL_AIRLINES
from paxdesk.sources.versioned import VersionedTable

_LABEL_LENGTH = 40


def tenant_folder(name: Column | str) -> Column:
    """Build a partition folder name from a readable slug and a hash of the exact tenant name.

    Raw names are unsafe as folder names: Spark writes empty strings and nulls to the same partition, and some file
    systems are case-insensitive or limit name length.
    """
    slug = F.left(F.regexp_replace(F.lower(name), r"\W+", "-"), F.lit(_LABEL_LENGTH))
    return F.concat_ws("-", slug, F.sha1(name))


def read_tenant_reviews(
    spark: SparkSession, path: str, tenant: str = ALL_AIRLINES
) -> DataFrame:
    """Read published reviews from one tenant's partition (case-insensitive), or all reviews for ``All Airlines``."""
    table = VersionedTable(spark, path)
    if tenant == ALL_AIRLINES:
        return table.read()
    normalized_tenant = F.lower(F.lit(tenant))
    return table.read(tenant_folder(normalized_tenant)).filter(
        F.col("tenant") == normalized_tenant
    )
