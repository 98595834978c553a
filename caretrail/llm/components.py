"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges are stored as `(node, parent)`, with the smaller endpoint as the parent. Each step is a `min` with
map-side partial aggregation followed by a skew-tolerant join, so no task has to hold all the neighbours
of a node. The number of iterations grows logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.tables import ScratchDir
from caretrail.operators.joins import skew_join


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return skew_join(edges, grandparents, "parent").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join(edges, _get_min_parents(edges), "node")
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent must have no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1").alias("tangled")
    )
    return node_status.where("tangled").isEmpty()


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return `(node, component)` for every node except each component's smallest, which is the component id.

    `input_edges` must have two columns of the same orderable type. Edge direction, duplicate edges, self-loops
    and edges with a null endpoint are ignored. The result is backed by a table in `scratch`.
    """
    oriented_edges = (
        input_edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges = scratch.table(oriented_edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
