"""Store segmentation: k-means (Lloyd 1982) over demand volume and volatility.

Store data stays distributed, and each iteration collects one row per segment to the driver. The
algorithm is implemented here because MLlib's k-means may return fewer clusters than requested.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    element_at,
    hypot,
    lit,
    stddev_pop,
    struct,
    when,
)

from shelfcast.functions.numbers import exact_mean, ratio
from shelfcast.session import checkpointed

Point = tuple[float, float]

FEATURES = {"x": "mean_daily_units", "y": "volatility"}
EPSILON = 1e-12


def store_demand_profiles(sales: DataFrame) -> DataFrame:
    """Compute each store's observed day count, mean daily units and coefficient of variation."""
    daily = (
        sales.where(col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(F.sum("units_sold").alias("units"))
    )
    mean = exact_mean("units")
    return daily.groupBy("store_id").agg(
        count("*").alias("sale_days"),
        mean.alias("mean_daily_units"),
        when(mean > 0, ratio(stddev_pop("units"), mean))
        .otherwise(0.0)
        .alias("volatility"),
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    moments = [
        array(avg(name), stddev_pop(name)).alias(name) for name in FEATURES.values()
    ]
    stats = profiles.agg(*moments).first()

    def z_score(name: str) -> Column:
        mean, stddev = stats[name]
        is_constant = not stddev or stddev <= EPSILON * abs(mean)
        return lit(0.0) if is_constant else (col(name) - mean) / stddev

    return profiles.withColumns(
        {axis: z_score(name) for axis, name in FEATURES.items()}
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's `distance` and 1-based index (`segment`)."""
    candidates = [
        struct(
            hypot(col("x") - x, col("y") - y).alias("distance"),
            lit(index).alias("segment"),
        )
        for index, (x, y) in enumerate(centroids, start=1)
    ]
    return array_min(array(*candidates))


def _seed_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[Point]:
    """Add centroids by farthest-first traversal until there are `k` or no new points remain."""
    while len(centroids) < k:
        distance = _nearest_centroid(centroids)["distance"].alias("distance")
        farthest = points.agg(F.max(struct(distance, "x", "y"))).first()[0]
        if farthest is None or farthest.distance <= EPSILON:
            break
        centroids = [*centroids, (farthest.x, farthest.y)]
    return centroids


def _fit_centroids(points: DataFrame, k: int) -> list[Point]:
    """Run k-means until the assignments converge, reseeding any empty cluster."""
    centroids = [(0.0, 0.0)]
    while True:
        centroids = _seed_centroids(points, centroids, k)
        clusters = points.groupBy(_nearest_centroid(centroids)["segment"]).agg(
            avg("x"), avg("y")
        )
        means = [(x, y) for _, x, y in sorted(clusters.collect())]
        shifts = map(math.dist, centroids, means)
        if not means or (len(means) == len(centroids) and max(shifts) <= EPSILON):
            return centroids
        centroids = means


def store_segments(
    sales: DataFrame, stores: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Cluster stores into `num_segments` segments, numbered from 1 by ascending volume.

    `sales` is the fact table or staged sales. If there are fewer distinct stores than segments,
    each gets its own segment.
    """
    points = _standardise_features(
        checkpointed(store_demand_profiles(sales).join(stores, "store_id"))
    )
    centroids = _fit_centroids(points, num_segments)
    segment_ids = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    segment = element_at(lit(segment_ids), _nearest_centroid(centroids)["segment"])
    return points.select(
        "store_id",
        "state_id",
        "sale_days",
        *FEATURES.values(),
        segment.alias("segment")
    )
