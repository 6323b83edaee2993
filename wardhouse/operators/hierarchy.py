"""Resolve root ancestors in a parent-child hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from wardhouse.operators.parallelism import salted_join
from wardhouse.sources.scratch import delete_materialized, materialize


def resolve_ancestors(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``node`` until it is null or references a missing node.

    Returns ``node``, the last parent as ``ancestor``, the number of edges traversed as ``depth``,
    and ``has_ended``, which is false for paths that lead into a cycle.

    Uses pointer jumping, so a path of n edges takes about log2(n) joins. Each iteration resolves
    at least the shortest unresolved acyclic path, so if one makes no progress, only cycles
    remain. The joins are salted because a tree's nodes all converge on its root, a hot key.
    """
    paths = materialize(
        edges.select(
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("long").alias("depth"),
            isnull("parent").alias("has_ended"),
        )
    )
    previous_count = None
    unresolved_count = paths.filter(~col("has_ended")).count()
    while unresolved_count not in (0, previous_count):
        previous_paths = paths
        paths = materialize(paths.filter("has_ended").union(_jump_pointers(paths)))
        delete_materialized(previous_paths)
        previous_count = unresolved_count
        unresolved_count = paths.filter(~col("has_ended")).count()
    return paths


def _jump_pointers(paths: DataFrame) -> DataFrame:
    next_hops = paths.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "has_ended").alias("next"),
    )
    joined = salted_join(
        paths.filter(~col("has_ended")), next_hops, "ancestor", "node", "left"
    )
    return joined.select(
        "node",
        when(isnull("next"), col("ancestor"))
        .otherwise(col("next.ancestor"))
        .alias("ancestor"),
        (col("depth") + zeroifnull("next.depth")).alias("depth"),
        coalesce("next.has_ended", lit(True)).alias("has_ended"),
    )
