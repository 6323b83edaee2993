"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, least

from wardhouse.llm.rows import skew_join_groups, store
from wardhouse.sources.scratch import delete_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    ``input_edges`` has two integer columns. Each step replaces one endpoint of every edge with that endpoint's
    smallest neighbour, so the edge count never grows, and paths shorten geometrically until only stars remain.
    """
    oriented_edges = input_edges.select(
        greatest(*input_edges.columns).alias("high"),
        least(*input_edges.columns).alias("low"),
    )
    edges = store(oriented_edges.filter("high > low").distinct())
    for step in cycle([_large_star, _small_star]):
        nodes = store(_aggregate_neighbourhoods(edges))
        if nodes.filter("smallest < node AND size > 1").isEmpty():
            delete_materialized(nodes)
            return edges.toDF("node", "root")
        previous_edges = edges
        edges = store(step(edges, nodes).toDF("high", "low").distinct())
        delete_materialized(previous_edges, nodes)


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"), count("*").alias("size")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = skew_join_groups(
        edges.withColumn("node", col("low")), nodes, "node", "smallest", "high"
    )
    return edges_with_min.select("high", "smallest")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = skew_join_groups(
        edges.withColumn("node", col("high")), nodes, "node", "smallest", "low"
    )
    return edges_with_min.select(expr("if(low = smallest, high, low)"), "smallest")
