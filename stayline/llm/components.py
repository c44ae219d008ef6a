"""Find the connected components of an edge list by hooking nodes to smaller neighbours and contracting the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stayline.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges between ``node`` and ``root``.

    Every two iterations at least halve the number of nodes that still have edges. No step collects a component or
    an adjacency list: minima are aggregated map-side, and adaptive query execution splits skewed joins on hub nodes.
    """
    edges = _orient_edges(input_edges)
    roots = None
    while not edges.isEmpty():
        parents = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("root").alias("root")))
        )
        roots = (
            parents
            if roots is None
            else materialize(
                replace_with_roots(roots, "root", parents).unionByName(parents)
            )
        )
        edges = _orient_edges(
            replace_with_roots(
                replace_with_roots(edges, "node", parents), "root", parents
            )
        )
    return edges if roots is None else roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    joined = df.join(
        roots.select(col("node").alias(column), col("root").alias("_root")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.filter("node <> root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    return materialize(oriented.distinct())


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Map every node in a forest to its root by pointer jumping, halving the depth with each join."""
    while True:
        grandparents = materialize(
            replace_with_roots(
                parents.withColumn("parent", col("root")), "root", parents
            )
        )
        if grandparents.filter("root <> parent").isEmpty():
            return parents
        parents = grandparents.drop("parent")
