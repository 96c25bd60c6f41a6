"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdesk.llm.frames import stored


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each node's ``component``, identified by an arbitrary member, given the undirected ``edges`` (a, b).

    Each node is mapped to the node with the lowest hash among itself and its neighbours. This shrinks the graph by a
    constant factor on average, even for path graphs, and the contracted graph is solved recursively with a new hash
    seed. Skew from high-degree nodes is handled by partial aggregation and joins that adaptive execution can split.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(depth))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("other", hash_node("other")).alias("other")
    )
    representative = F.when(
        hash_node("node") < hash_node("other"), F.col("node")
    ).otherwise(F.col("other"))
    components = stored(
        min_neighbours.select("node", representative.alias("component"))
    )

    cross_edges = map_to_components(
        map_to_components(edges, "a", components), "b", components
    ).filter("a != b")
    contracted = stored(
        cross_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
    if contracted.isEmpty():
        return components
    return stored(
        map_to_components(
            components, "component", connected_components(contracted, depth + 1)
        )
    )


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs, leaving unmatched nodes unchanged."""
    mapping = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .select(*df.columns)
    )
