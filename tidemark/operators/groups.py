"""Connected components, computed with the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, a path of any length needs only a logarithmic number of iterations, and each step is a
partial aggregation plus a `lookup`, so a high-degree node is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.sql import quoted
from tidemark.operators.joins import lookup
from tidemark.runtime import materialize


def connected_groups(
    nodes_df: DataFrame, node_col: str, links_df: DataFrame
) -> DataFrame:
    """Add ``group_key``, the smallest node in each node's connected component, and ``group_size``.

    ``nodes_df`` has one row per node. ``links_df`` has two node columns and is treated as an undirected edge list.
    """
    src, dst = map(quoted, links_df.columns)
    edges_df = links_df.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))

    sizes_df = edges_df.groupBy(expr("low AS group_key")).agg(
        expr("count(*) + 1 AS group_size")
    )
    labelled_df = lookup(
        nodes_df, edges_df, {"high": quoted(node_col)}, "left"
    ).selectExpr("* EXCEPT (low)", f"coalesce(low, {quoted(node_col)}) AS group_key")
    return lookup(labelled_df, sizes_df, ["group_key"], "left").fillna(
        1, ["group_size"]
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(expr("high AS node")).agg(expr("min(low) AS smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(
        edges_df, _find_min_neighbours(edges_df), {"node": "low"}, "left"
    )
    return joined_df.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = lookup(edges_df, _find_min_neighbours(edges_df), {"node": "high"})
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf with a single edge to a root, or a root with no outgoing edge."""
    endpoints_df = edges_df.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    return (
        endpoints_df.groupBy("node")
        .agg(expr("max(points) = 1 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
