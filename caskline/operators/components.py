"""Connected components of a graph.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). It converges in few iterations even on long chains, and the number of edges never grows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
)

from caskline.operators.joins import is_hot_key, join_hot_keys_apart, join_per_key
from caskline.session import materialize


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes get no row of their own. Each iteration is materialised in the shared scratch directory.
    """
    endpoints = edge_list.toDF("a", "b").filter("a <> b")
    edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()
    edges = materialize(edges, "components")
    while True:
        needs_iteration, has_hot_key = _check_convergence_and_skew(edges)
        if not needs_iteration:
            return edges
        join_fn = join_hot_keys_apart if has_hot_key else join_per_key
        edges = materialize(
            _small_star(_large_star(edges, join_fn), join_fn), "components"
        )


def _check_convergence_and_skew(edges: DataFrame) -> Row:
    """Return whether any non-root node has multiple edges (not converged), and whether any node is a hot key."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("root", lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return nodes.agg(
        expr("bool_or(points AND degree > 1)"), bool_or(is_hot_key("degree"))
    ).first()


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    joined = join_fn(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        join_fn(edges, min_neighbours, "node")
        .select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )
