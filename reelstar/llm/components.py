"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from reelstar.operators.graph import find_roots
from reelstar.operators.joins import lookup_join
from reelstar.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``root``, the component's smallest node.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees
    to their roots, at least halving the number of connected nodes every two iterations. High-degree
    nodes are only aggregated or looked up. Every iteration is materialized, so losing an executor
    requires recomputing only one step.
    """
    min_node = least("a", "b")
    max_node = greatest("a", "b")
    edges = materialize(edges)
    levels = []
    while not edges.isEmpty():
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), min_node.alias("parent")
        )
        roots = find_roots(
            materialize(candidates.groupBy("node").agg(F.min("parent").alias("parent")))
        )
        levels.append(roots)
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", roots), "b", roots
        ).filter(min_node < max_node)
        edges = materialize(
            contracted.select(min_node.alias("a"), max_node.alias("b")).distinct()
        )
    if not levels:
        return edges.select(col("a").alias("node"), col("b").alias("root"))
    components = levels.pop()
    while levels:
        components = _replace_with_roots(levels.pop(), "root", components)
    return components


def _replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    lookup_df = roots.select(col("node").alias(node_col), col("root").alias("renamed"))
    joined_df = lookup_join(df, lookup_df, node_col, "left")
    return joined_df.withColumn(node_col, coalesce("renamed", node_col)).drop("renamed")
