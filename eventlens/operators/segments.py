"""K-means initialized from equal-frequency buckets: no seed, and never a worse fit than them.

MLlib's ``KMeans`` does not accept initial centroids from Python. Each Lloyd iteration is one
grouped aggregation, and only the centroids are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.timeline import RunningAggregate, Timeline

Centroids = list[tuple[float, ...]]

_WEIGHT = "_weight"
# Fitting stops once at most this fraction of the points would change cluster.
_CONVERGENCE_THRESHOLD = 0.01


def nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return the index of the centroid closest to each row; ties go to the lowest index."""
    if not centroids:
        return F.lit(None).cast("int")
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int) -> Centroids:
    """Fit up to ``k`` centroids, sorted by the mean first feature of the rows assigned to each."""
    points = df.groupBy(*features).agg(F.count("*").alias(_WEIGHT)).persist()
    try:
        centroids = _initialize_centroids(points, features, k)
        return (
            _run_lloyd_iterations(points, features, centroids, k) if centroids else []
        )
    finally:
        points.unpersist()


def _initialize_centroids(
    points: DataFrame, features: Sequence[str], k: int
) -> Centroids:
    """Return the means of ``k`` near-equal buckets of the rows, sorted by their features.

    As with ``ntile``, the larger buckets come first.
    """
    total_weight = points.agg(F.sum(_WEIGHT)).first()[0]
    if not total_weight:
        return []
    bucket_size, remainder = divmod(total_weight, k)
    timeline = Timeline.of(points, [], features)
    ranked_df = timeline.running(
        _through=RunningAggregate.sum(F.col(_WEIGHT))
    ).new_rows()

    def get_offset(bucket: Column) -> Column:
        return bucket.cast("long") * bucket_size + F.least(bucket, F.lit(remainder))

    bucket = F.col("_group")
    cumulative_weight = F.col("_through")
    overlap = F.least(cumulative_weight, get_offset(bucket + 1)) - F.greatest(
        cumulative_weight - F.col(_WEIGHT), get_offset(bucket)
    )
    bucketed_df = ranked_df.withColumn("_group", F.explode(F.lit(list(range(k)))))
    bucketed_df = bucketed_df.withColumn(_WEIGHT, overlap).where(F.col(_WEIGHT) > 0)
    centroids_df = bucketed_df.groupBy("_group").agg(_centroid_aggregate(features))
    return sorted(tuple(row.mean) for row in centroids_df.collect())


def _run_lloyd_iterations(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Run Lloyd's algorithm until the fraction of reassigned rows is within the threshold."""
    prev_centroids: Centroids | None = None
    aggregates = _centroid_aggregate(features), F.sum(_WEIGHT).alias("weight")
    while True:
        cluster = nearest_centroid(features, centroids)
        is_reassigned = (
            F.lit(True)
            if prev_centroids is None
            else cluster != nearest_centroid(features, prev_centroids)
        )
        reassigned_weight = F.sum(is_reassigned.cast("long") * F.col(_WEIGHT)).alias(
            "moved"
        )
        clusters_df = points.groupBy(cluster.alias("segment")).agg(
            *aggregates, reassigned_weight
        )
        clusters = sorted(clusters_df.collect())
        reassigned_fraction = sum(row.moved for row in clusters) / sum(
            row.weight for row in clusters
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            return [
                centroid
                for _, centroid in sorted(zip(centroids, prev_centroids, strict=True))
            ]

        cluster_means = [tuple(row.mean) for row in clusters]
        replacement = (
            _find_farthest_point(points, features, cluster_means)
            if len(clusters) < k
            else None
        )
        prev_centroids = (
            None if replacement else [centroids[row.segment] for row in clusters]
        )
        centroids = [*cluster_means, replacement] if replacement else cluster_means


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> tuple | None:
    """Return the farthest point to reseed an empty cluster, or None if each has its own centroid."""
    if points.limit(len(centroids) + 1).count() <= len(centroids):
        return None
    distance = F.array_min(_squared_distances(features, centroids))
    return tuple(points.agg(F.max(F.struct(distance, *features))).first()[0][1:])


def _squared_distances(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a row's squared distance to each centroid, built as SQL to need only one JVM call."""
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - {value!r}D, 2)"
            for name, value in zip(features, centroid, strict=True)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})")


def _centroid_aggregate(features: Sequence[str]) -> Column:
    weighted_means = (
        F.sum(F.col(name) * F.col(_WEIGHT)) / F.sum(_WEIGHT) for name in features
    )
    return F.array(*weighted_means).alias("mean")
