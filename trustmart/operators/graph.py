"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths
shrink geometrically and the edge count never grows. Each step is a partial aggregation and a join
whose skewed partitions can be split, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.operators.joins import lookup_join
from trustmart.session import materialize


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    grandparents = _min_parents(edges).toDF("parent", "least")
    return lookup_join(edges, grandparents, ["parent"]).select(
        "child", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_child = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    with_min_parent = lookup_join(edges, _min_parents(edges), ["child"], "inner")
    return with_min_parent.select(
        new_child.alias("child"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(
        F.stack(F.lit(2), "child", F.lit(True), "parent", F.lit(False)).alias(
            "node", "is_child"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return nodes.filter("is_child AND edges > 1").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``. The minimum node itself has no row."""
    endpoints = [
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    ]
    forest = materialize(edges.select(*endpoints).filter("child <> parent").distinct())
    while not _is_star_forest(forest):
        forest = materialize(_small_star(_large_star(forest)))
    return forest.toDF("node", "component")
