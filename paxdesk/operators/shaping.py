"""General-purpose DataFrame transformations shared by the reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxdesk.functions.arrays import element_counts

# Number of buckets that a group's partial results are spread across before the final merge.
SALT_BUCKETS = 64


def lane() -> Column:
    """Return a salt that is constant within a partition, for use as a grouping key in two-stage aggregation."""
    return F.spark_partition_id() % SALT_BUCKETS


def compute_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate its expression.

    Catalyst pushes a predicate below a projection by inlining the projected expression. It cannot do that with the
    output of a generator.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def explode_counted(
    df: DataFrame, values: Column, element_col: str, count_col: str
) -> DataFrame:
    """Explode an array into one row per distinct element, with its occurrence count.

    Exploding a precomputed column instead of a lambda expression uses codegen, avoiding a row copy per element.
    """
    return (
        compute_once(df, "_found", element_counts(values))
        .select("*", F.posexplode("_found.distinct").alias("_at", element_col))
        .withColumn(count_col, F.coalesce(F.get("_found.counts", "_at"), F.lit(1)))
        .drop("_found", "_at")
    )


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update existing columns in the rows that match ``condition``."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def with_total_scope(
    df: DataFrame, scope_col: str, total_label: str, even_if_empty: bool = False
) -> DataFrame:
    """Emit each row twice: once in its own scope, and once with ``is_total`` set and ``total_label`` as its scope.

    With ``even_if_empty``, add a row of nulls to the total scope so that it always appears after grouping.
    """
    exploded = df.select(F.explode(F.expr("array(false, true)")).alias("is_total"), "*")
    if even_if_empty:
        exploded = exploded.unionByName(
            df.sparkSession.sql("VALUES true AS total(is_total)"),
            allowMissingColumns=True,
        )
    return exploded.withColumn(
        scope_col, F.when(F.col("is_total"), total_label).otherwise(F.col(scope_col))
    )


def with_totals(counts: DataFrame, scope_col: str, total_label: str) -> DataFrame:
    """Add a grand total row to per-scope counts, even if ``counts`` is empty."""
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts.columns
        if name != scope_col
    ]
    return (
        with_total_scope(counts, scope_col, total_label, even_if_empty=True)
        .groupBy("is_total", scope_col)
        .agg(*sums)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered from 1 in ``rank_col``.

    For limits up to 1,000, Spark applies the limit within each partition before the shuffle. Call
    ``top_n_candidates`` first if a group can span a very large number of partitions.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def top_n_candidates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Reduce each group to at most ``SALT_BUCKETS * limit`` rows that include its top ``limit`` rows."""
    salted = df.withColumn("_lane", lane())
    return top_n_per_group(salted, [*keys, "_lane"], order_by, limit, "_place").drop(
        "_lane", "_place"
    )


def top_n_overall(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_col``, without a full global sort."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
