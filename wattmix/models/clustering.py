"""Cluster plants by their seasonal generation profile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    count,
    lit,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from wattmix.operators.cleaning import filter_with_period
from wattmix.operators.lookups import broadcast_if_small

_MAX_ITERATIONS = 100
# K-means has converged once no centroid coordinate changes by more than this.
_CONVERGENCE_TOLERANCE = 1e-4


def _monthly_array_sql(template: str) -> str:
    return f"array({', '.join(template.format(month) for month in range(12))})"


def seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Return each plant's ``profile``: its twelve monthly means divided by their average.

    Plants without data for all twelve calendar months are excluded.
    """
    monthly_means = F.expr(
        _monthly_array_sql("avg(avg_mw) FILTER (WHERE month = {} + 1)")
    )
    return (
        filter_with_period(facts)
        .groupBy("plant_id")
        .agg(monthly_means.alias("means"))
        .withColumn(
            "level", aggregate("means", lit(0.0), lambda acc, mw: acc + mw) / 12
        )
        .filter(col("level") > 0)
        .select(
            "plant_id",
            transform("means", lambda mw: mw / col("level")).alias("profile"),
        )
    )


def _run_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means on a sample and return the final centroids and each point's squared distance."""
    for _ in range(_MAX_ITERATIONS):
        assignments = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        membership = np.eye(len(centroids))[assignments].T
        sizes = membership.sum(axis=1, keepdims=True)
        new_centroids = np.where(
            sizes > 0, membership @ points / np.maximum(sizes, 1), centroids
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids, ((points - centroids[assignments]) ** 2).sum(axis=1)


def _init_centroids(
    points: np.ndarray, num_clusters: int, num_swaps: int
) -> np.ndarray:
    """Choose initial centroids with random-swap k-means to escape local optima.

    Each swap moves a centroid to a point sampled in proportion to its squared distance, and is
    kept only if it reduces the sum of squared distances.
    """
    rng = np.random.default_rng(0)
    centroids, sq_dists = _run_kmeans(points, rng.choice(points, num_clusters))
    for _ in range(num_swaps):
        if not sq_dists.any():
            break
        candidate = centroids.copy()
        candidate[rng.integers(num_clusters)] = rng.choice(
            points, p=sq_dists / sq_dists.sum()
        )
        centroids, sq_dists = min(
            (centroids, sq_dists),
            _run_kmeans(points, candidate),
            key=lambda fit: fit[1].sum(),
        )
    return centroids


def _nearest_centroid_id(centroids: np.ndarray) -> Column:
    sq_dist_exprs = [
        " + ".join(
            f"pow(profile[{month}] - {value}D, 2)"
            for month, value in enumerate(centroid)
        )
        for centroid in centroids
    ]
    candidates = [
        f"struct({expr} AS square, {i} AS id)" for i, expr in enumerate(sq_dist_exprs)
    ]
    return F.expr(f"array_min(array({', '.join(candidates)})).id")


def assign_clusters(
    profiles: DataFrame,
    num_clusters: int = 6,
    sample_size: int = 5000,
    num_swaps: int = 300,
) -> DataFrame:
    """Add ``cluster_id`` by running k-means over all profiles, which should be materialized.

    Only the initial centroids are fitted on a sample, of at most ``sample_size`` plants.
    """
    sample = profiles.orderBy(xxhash64("plant_id")).select("profile").take(sample_size)
    if not sample:
        return profiles.withColumn("cluster_id", lit(0))
    centroids = _init_centroids(
        np.array([row.profile for row in sample]), num_clusters, num_swaps
    )
    for _ in range(_MAX_ITERATIONS):
        members = profiles.withColumn("cluster_id", _nearest_centroid_id(centroids))
        new_centroids = centroids.copy()
        for row in compute_centroids(members).collect():
            new_centroids[row.cluster_id] = row.centre
        if np.abs(new_centroids - centroids).max() <= _CONVERGENCE_TOLERANCE:
            break
        centroids = new_centroids
    return members


def compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's size and centroid (``centre``), the mean profile of its members."""
    centroid = F.expr(_monthly_array_sql("avg(profile[{}])"))
    return members.groupBy("cluster_id").agg(
        count("*").alias("plants"), centroid.alias("centre")
    )


def describe_members(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each plant's peak monthly index, cluster and Euclidean distance to its centroid."""
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    return members.join(broadcast_if_small(centroids), "cluster_id").select(
        "plant_id",
        array_max("profile").alias("peak_index"),
        "cluster_id",
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
