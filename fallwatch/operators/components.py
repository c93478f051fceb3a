"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fallwatch.operators.skew import salted_join
from fallwatch.session import IterationCheckpoint


def build_edges_by_key(node_keys: DataFrame) -> DataFrame:
    """Build edges (key, a, b) that connect all nodes sharing a key, given (node, key) rows.

    Each node is linked only to the minimum node for its key, so the edge count is linear rather than
    quadratic in the number of nodes per key.
    """
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b < last")
    )
    return (
        salted_join(node_keys, hubs, ["key"], ["node"], lanes=2)
        .filter("node != b")
        .selectExpr("key", "node AS a", "b")
    )


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``root``, the minimum node in the connected component, to each distinct ``node``, given edges (a, b).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The iteration count is logarithmic in the path length, and the
    edge count never increases.
    """
    checkpoint = IterationCheckpoint(nodes.sparkSession, "components")
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low", "true AS moved"
    )
    edges = checkpoint.advance(edges.distinct())
    while not edges.filter("moved").isEmpty():
        edges = checkpoint.advance(_small_star(_large_star(edges)))
    roots = edges.selectExpr("high AS node", "low AS root")
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum lower neighbour, if it has one."""
    joined = salted_join(
        edges,
        _min_neighbours(edges, "low"),
        ["low"],
        ["high"],
        "left",
        lanes=2,
        may_broadcast=True,
    )
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and relink its other lower neighbours to that minimum."""
    joined = salted_join(
        edges,
        _min_neighbours(edges, "high"),
        ["high"],
        ["low"],
        lanes=2,
        may_broadcast=True,
    )
    relinked = joined.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.bool_or("moved").alias("moved"))
