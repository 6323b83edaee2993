"""Deterministic k-means clustering that is independent of partitioning.

Each iteration is one aggregation that returns a row per cluster. There is no sampling: initial
centroids are spaced along the data's diagonal, and sums use decimals so they are order-independent.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    lit,
    nullifzero,
)

from wardhouse.sources.scratch import materialize

Point = tuple[float, ...]


def with_clusters(
    df: DataFrame, features: Sequence[str], num_clusters: int, output_column: str
) -> DataFrame:
    """Add each row's cluster ID, numbered from 1 in centroid order.

    Iterates until assignments converge, which is guaranteed as each reassignment lowers within-cluster variance.
    All clusters are used if there are enough distinct points. Feature values must be below one million.
    """
    points = materialize(df)
    centroids = _initial_centroids(points, features, num_clusters)
    if not centroids:
        return points.withColumn(output_column, lit(1))
    centroid_history = []
    while centroids not in centroid_history:
        centroid_history.append(centroids)
        clusters = _assign_clusters(points, features, centroids)
        means = [tuple(cluster.mean) for cluster in clusters]
        centroids = (
            _split_largest_cluster(clusters, means)
            if len(clusters) < num_clusters
            else means
        )
    sorted_ids = [
        cluster.centre_no
        for cluster in sorted(clusters, key=lambda cluster: cluster.mean)
    ]
    return points.withColumn(
        output_column,
        array_position(
            lit(sorted_ids), _nearest_centroid(features, centroid_history[-1])
        ).cast("int"),
    )


def _initial_centroids(
    points: DataFrame, features: Sequence[str], num_clusters: int
) -> list[Point]:
    means, mean_squares = points.agg(
        array(*(_mean(col(name)) for name in features)),
        array(*(_mean(F.pow(name, 2)) for name in features)),
    ).first()
    if None in means:
        return []
    stddevs = [
        max(mean_square - mean**2, 0) ** 0.5
        for mean, mean_square in zip(means, mean_squares)
    ]
    z_scores = [
        NormalDist().inv_cdf((i + 0.5) / num_clusters) for i in range(num_clusters)
    ]
    return [
        tuple(mean + z_score * stddev for mean, stddev in zip(means, stddevs))
        for z_score in z_scores
    ]


def _assign_clusters(
    points: DataFrame, features: Sequence[str], centroids: list[Point]
) -> list[Row]:
    """Assign each point to its nearest centroid and collect summary statistics per cluster."""
    summaries = points.groupBy(
        _nearest_centroid(features, centroids).alias("centre_no")
    ).agg(
        count("*").alias("size"),
        array(*(_mean(col(name)) for name in features)).alias("mean"),
        F.min(array(*features)).alias("lowest"),
        F.max(array(*features)).alias("highest"),
    )
    return sorted(summaries.collect())


def _split_largest_cluster(clusters: list[Row], means: list[Point]) -> list[Point]:
    """Replace an empty cluster by splitting the largest cluster with at least two distinct points."""
    splittable = [cluster for cluster in clusters if cluster.lowest != cluster.highest]
    if not splittable:
        return means
    largest = max(splittable, key=lambda cluster: cluster.size)
    other_means = [
        mean for cluster, mean in zip(clusters, means) if cluster is not largest
    ]
    return [*other_means, tuple(largest.lowest), tuple(largest.highest)]


def _nearest_centroid(features: Sequence[str], centroids: list[Point]) -> Column:
    distances = (
        " + ".join(f"pow(`{name}` - {x!r}D, 2)" for name, x in zip(features, centroid))
        for centroid in centroids
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {n} AS centre_no)"
        for n, distance in enumerate(distances)
    )
    return expr(f"array_min(array({candidates})).centre_no")


def _mean(values: Column) -> Column:
    return F.sum(values.cast("decimal(28, 15)")).cast("double") / nullifzero(
        count(values)
    )
