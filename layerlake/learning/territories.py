"""Cluster brewery locations into compact territories with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, lit, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType

from layerlake.functions.geo import has_valid_coordinates
from layerlake.schemas import COORDINATES, schema_of
from layerlake.session import cached, create_local_df

Point = tuple[float, float]

_TERRITORY_SCHEMA = schema_of(
    territory=IntegerType(),
    longitude=DoubleType(),
    latitude=DoubleType(),
    point_count=LongType(),
    squared_distance=DoubleType(),
)


def cluster_territories(
    df: DataFrame, k: int = 12, tolerance: float = 0.005, seed: int = 7
) -> DataFrame:
    """Return up to `k` centroids for the distinct coordinates in `df`, numbered from west to east.

    MLlib provides the initial centroids but guarantees neither `k` non-empty clusters nor convergence.
    They are refined until no cluster is empty and another update would reduce the total
    `squared_distance` by at most the fraction `tolerance`. Distances are in degrees.
    """
    with cached(
        df.filter(has_valid_coordinates()).select(*COORDINATES).distinct()
    ) as points:
        k = min(k, points.count())
        territories = (
            _refine_centroids(points, _init_centroids(points, k, seed), k, tolerance)
            if k
            else []
        )
    return create_local_df(df.sparkSession, territories, _TERRITORY_SCHEMA)


def _refine_centroids(
    points: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> list[tuple]:
    """Run Lloyd's algorithm to convergence, reseeding an empty cluster with the point farthest from its centroid.

    Every iteration reduces the total squared distance, so the loop terminates.
    """
    while True:
        centroids = sorted(centroids)
        clusters = _assign_clusters(points, centroids)
        if len(clusters) == k and _has_converged(clusters, centroids, tolerance):
            return [
                (i + 1, *centroids[i], row["points"], row["cost"])
                for i, row in enumerate(clusters)
            ]
        centroids = [tuple(cluster["mean"]) for cluster in clusters]
        if len(centroids) < k:
            centroids.append(
                tuple(max(cluster["farthest"] for cluster in clusters)[1:])
            )


def _init_centroids(points: DataFrame, k: int, seed: int) -> list[Point]:
    first_points = points.take(k + 1)
    if len(first_points) <= k or k == 1:
        return [tuple(point) for point in first_points[:k]]
    vectors = points.select(array_to_vector(array(*COORDINATES)).alias("features"))
    model = KMeans(k=k, seed=seed, tol=0.01).fit(vectors)
    return [
        (float(longitude), float(latitude))
        for longitude, latitude in model.clusterCenters()
    ]


def _assign_clusters(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Assign each point to its nearest centroid, breaking ties by the lowest index.

    Returns one row of statistics per non-empty cluster, ordered by centroid index.
    """
    candidates = []
    for index, (longitude, latitude) in enumerate(centroids):
        dx = col("longitude") - longitude
        dy = col("latitude") - latitude
        candidates.append(
            struct((dx * dx + dy * dy).alias("cost"), lit(index).alias("centre"))
        )
    cluster_stats = (
        points.withColumn("nearest", array_min(array(*candidates)))
        .groupBy(col("nearest.centre").alias("centre"))
        .agg(
            count("*").alias("points"),
            F.sum("nearest.cost").alias("cost"),
            array(*map(avg, COORDINATES)).alias("mean"),
            F.max(array("nearest.cost", *COORDINATES)).alias("farthest"),
        )
    )
    return sorted(cluster_stats.collect())


def _has_converged(
    clusters: list[Row], centroids: list[Point], tolerance: float
) -> bool:
    cost_reduction = sum(
        row["points"] * math.dist(row["mean"], centroids[row["centre"]]) ** 2
        for row in clusters
    )
    return cost_reduction <= tolerance * sum(row["cost"] for row in clusters)
