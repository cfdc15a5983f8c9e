"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
list never grows, and a chain of n nodes converges in about log n iterations instead of n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_lake.operators.joins import with_group_summary
from market_lake.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``parent``) edges to one edge from each node to its component's root.

    The root is the smallest node in the component and has no row of its own.
    """
    edges = materialize(_orient_edges(input_edges, "node", "parent"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("parent")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.min(F.least("node", "neighbour")).alias("smallest")
    edges_with_min = with_group_summary(
        _symmetrize_edges(edges), "node", "neighbour", min_node
    )
    return _orient_edges(
        edges_with_min.filter(F.col("neighbour") > F.col("node")),
        "neighbour",
        "smallest",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_summary(
        edges, "node", "parent", F.min("parent").alias("smallest")
    )
    relinked_node = F.when(
        F.col("parent") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("parent"))
    return _orient_edges(
        edges_with_min.withColumn("moved", relinked_node), "moved", "smallest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    not_converged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
