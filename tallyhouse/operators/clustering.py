"""K-means clustering on a few numeric columns, using a small number of table scans.

K-means is sensitive to initialization, and with outliers most runs converge to poor local optima.
Each run on the full table would take dozens of scans, so initializations are evaluated on a grid
summary of bounded size, and only the best is refined on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

NUM_INITS = 30
MAX_ITERATIONS = 300
# Refinement stops once an iteration reassigns at most this fraction of the rows.
CONVERGENCE_TOLERANCE = 0.005
# Number of grid cells on each side of a column's mean. Cells widen with distance from the mean.
_CELLS_PER_SIDE = 16


def add_clusters(
    df: DataFrame, cols: Sequence[str], k: int, output_col: str
) -> DataFrame:
    """Add a cluster ID to each row, numbered from 1 in ascending lexicographic order of the centroids.

    `cols` must be non-null. They are standardized to unit variance, and constant columns are ignored.
    Fewer than `k` clusters are produced only if there are fewer than `k` distinct points. `df` is
    scanned several times, so it should be materialized.
    """
    features = _standardize_columns(df, cols)
    if not features:
        return df.withColumn(output_col, lit(1))
    cluster_id, centroids = _refine_centroids(
        df, features, _select_initial_centroids(df, features, k), k
    )
    sorted_ids = sorted(centroids, key=centroids.get)
    return df.withColumn(
        output_col, array_position(lit(sorted_ids), cluster_id).cast("int")
    )


def _standardize_columns(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    moments = [
        when(F.min(name) < F.max(name), array(avg(name), stddev_pop(name)))
        for name in cols
    ]
    return [
        (col(name) - stats[0]) / stats[1]
        for name, stats in zip(cols, df.select(moments).first())
        if stats
    ]


def _select_initial_centroids(
    df: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Run k-means `NUM_INITS` times on the grid summary and return the centroids with the lowest inertia."""
    max_index = lit(_CELLS_PER_SIDE)
    cell_indices = [
        greatest(least(floor(4 * asinh(feature)), max_index), -max_index)
        for feature in features
    ]
    summary_df = df.groupBy(*cell_indices).agg(
        count("*").alias("rows"), array(*map(avg, features)).alias("mean")
    )
    cells = sorted(summary_df.collect())
    points = np.array([row.mean for row in cells])
    weights = np.array([row.rows for row in cells])
    fits = [
        _fit_weighted_kmeans(points, weights, k, np.random.default_rng(seed))
        for seed in range(NUM_INITS)
    ]
    return min(fits)[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Fit weighted k-means with k-means++ initialization and return the inertia and centroids."""

    def squared_distances(centroids: list) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum()).tolist()
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        cluster_masks = [
            assignments == cluster_id for cluster_id in np.unique(assignments)
        ]
        previous, centroids = centroids, [
            np.average(points[mask], 0, weights[mask]).tolist()
            for mask in cluster_masks
        ]
        if centroids == previous:
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    df: DataFrame, features: list[Column], initial_centroids: list[list[float]], k: int
) -> tuple[Column, dict[int, list[float]]]:
    """Run k-means on all rows until convergence. Return the cluster ID expression and the centroids by ID."""
    centroids = dict(enumerate(initial_centroids))
    previous_cluster_id = lit(-1)
    for _ in range(MAX_ITERATIONS):
        nearest = _find_nearest_centroid(features, centroids)
        clusters = (
            df.groupBy(nearest["cluster"].alias("cluster"))
            .agg(
                count("*").alias("rows"),
                count_if(nearest["cluster"] != previous_cluster_id).alias("moved"),
                array(*map(avg, features)).alias("mean"),
                F.max(
                    struct(nearest["distance"], array(*features).alias("point"))
                ).alias("farthest"),
                (F.min(array(*features)) != F.max(array(*features))).alias("divisible"),
            )
            .collect()
        )
        centroids = {row.cluster: row.mean for row in clusters}
        split_candidates = [row.farthest for row in clusters if row.divisible]
        if len(centroids) < k and split_candidates:
            centroids[max(centroids) + 1] = max(split_candidates).point
        elif sum(row.moved for row in clusters) <= CONVERGENCE_TOLERANCE * sum(
            row.rows for row in clusters
        ):
            return nearest["cluster"], centroids
        previous_cluster_id = nearest["cluster"]
    raise RuntimeError(f"The clusters did not settle within {MAX_ITERATIONS} passes")


def _find_nearest_centroid(
    features: list[Column], centroids: dict[int, list[float]]
) -> Column:
    """Return a struct with each row's nearest `cluster` and the squared `distance` to its centroid."""

    def build_candidate(cluster_id: int) -> Column:
        distance = sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroids[cluster_id])
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))

    return array_min(array(*map(build_candidate, centroids)))
