"""K-means segmentation of members by meal time."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayledger.functions.clock import FRIDAY, weekday_of
from trayledger.storage.scratch import materialize

MEAL_TIMES = ("morning", "midday", "evening", "weekend")

_CONVERGENCE_TOLERANCE = 0.005

Centroid = tuple[float, ...]


def eating_profiles(attendance: DataFrame, min_meals: int) -> DataFrame:
    """Return each regular diner's ``meals`` count and its share in each of the `MEAL_TIMES`."""
    meal_time = (
        F.when(weekday_of(F.col("date")) >= FRIDAY, "weekend")
        .when(F.hour("first_time") < 11, "morning")
        .when(F.hour("first_time") < 17, "midday")
        .otherwise("evening")
    )
    shares = [
        (F.count_if(meal_time == name) / F.count("*")).alias(name)
        for name in MEAL_TIMES
    ]
    profiles = attendance.groupBy("userid").agg(F.count("*").alias("meals"), *shares)
    return profiles.filter(F.col("meals") >= min_meals)


def diner_segments(attendance: DataFrame, min_meals: int = 5) -> DataFrame:
    """Assign each eating profile to one of four segments using k-means.

    The initial centroids group members by their largest share, and iterating can only improve on
    that. MLlib's k-means does not accept initial centroids, and its random initialisation depends
    on the partitioning. Each iteration is one aggregation that returns four rows, repeated until
    the centroids converge.
    """
    profiles = materialize(eating_profiles(attendance, min_meals))
    centroids = [
        tuple(float(name == dominant) for name in MEAL_TIMES) for dominant in MEAL_TIMES
    ]
    while True:
        previous = centroids
        centroids = _update_centroids(profiles, centroids)
        if max(map(_chebyshev_distance, previous, centroids)) < _CONVERGENCE_TOLERANCE:
            return profiles.withColumn("segment", _nearest_centroid(centroids))


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = F.array(*map(_squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distance(centroid: Centroid) -> Column:
    deltas = (
        F.col(name) - share for name, share in zip(MEAL_TIMES, centroid, strict=True)
    )
    return reduce(add, (delta * delta for delta in deltas))


def _update_centroids(profiles: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Recompute each centroid as its cluster's mean. An empty cluster keeps its centroid.

    Shares are summed as decimals, so the means do not depend on row order.
    """
    means = [
        F.avg(F.col(name).cast("decimal(8, 7)")).cast("double") for name in MEAL_TIMES
    ]
    rows = profiles.groupBy(_nearest_centroid(centroids)).agg(*means).collect()
    updated = {segment: tuple(mean) for segment, *mean in rows}
    return [
        updated.get(segment, centroid) for segment, centroid in enumerate(centroids)
    ]


def _chebyshev_distance(a: Centroid, b: Centroid) -> float:
    return max(abs(x - y) for x, y in zip(a, b, strict=True))
