"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, count_if, expr

from geoconflate.llm.frames import join_aggregate
from geoconflate.storage.scratch import materialize

MAX_BROADCAST_NODES = 100_000


def connected_components(
    links: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> DataFrame:
    """Return (node, component) for every node connected to a smaller one by `links`, a two-column edge list.

    `component` is the smallest reachable node, which gets no row itself. Self-loops and edges with a null
    endpoint are ignored. Both steps use a partially aggregated minimum and a many-to-one join, so the
    neighbours of a high-degree node are never collected. Each iteration is materialized to truncate lineage.
    The minima are broadcast if the graph has at most `max_broadcast_nodes` nodes, and shuffled otherwise.
    """
    pairs = links.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        n_nodes, n_unconverged = _count_nodes(edges)
        if not n_unconverged:
            return edges.selectExpr("high AS node", "low AS component")
        use_broadcast = n_nodes <= max_broadcast_nodes
        edges = materialize(
            _small_star(_large_star(edges, use_broadcast), use_broadcast)
        )


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add the component of the node in `node_col`, defaulting to its own id if it is not in `components`."""
    return df.join(components.toDF(node_col, output_col), node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, use_broadcast: bool
) -> DataFrame:
    """Add `lowest`, the minimum neighbour of the node in `endpoint_col`, or null if it has no smaller neighbour."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest")
    )
    return (
        edges.join(broadcast(min_neighbours), endpoint_col, "left")
        if use_broadcast
        else join_aggregate(edges, min_neighbours, endpoint_col, "left")
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(edges, "low", use_broadcast).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbour(edges, "high", use_broadcast)
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _count_nodes(edges: DataFrame) -> tuple[int, int]:
    """Return the total and unconverged node counts. An unconverged node has a smaller neighbour and degree > 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.agg(count("*"), count_if("unsettled")).first()
