"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of a component's size rather than with its diameter, and no step
collects all of a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the ``root`` of its component.

    The root is the smallest node in the component. Self-loops are ignored.
    """
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    current_edges = checkpoint(oriented.filter("high != low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(checkpoint(_large_star(current_edges))))
    roots = current_edges.selectExpr("low AS node", "low AS root").distinct()
    return current_edges.selectExpr("high AS node", "low AS root").unionByName(roots)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return nodes.filter("tangled").isEmpty()


def _with_min_neighbour(edges: DataFrame, of: str) -> DataFrame:
    """Add ``lowest``, the minimum of the smaller neighbours of each edge's ``of`` endpoint."""
    min_neighbours = edges.groupBy(col("high").alias(of)).agg(
        F.min("low").alias("lowest")
    )
    return join_hot_keys(edges, min_neighbours, [of], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, of="low")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(edges, of="high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
