"""Sample initial centroids for model fitting."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.clustering.points import (
    Centroids,
    Point,
    WeightedPoints,
    manhattan_distance,
)
from playworth.operators.joins import union_by_name

# The candidate pool grows by this many random points for each successive centroid.
_CANDIDATES_PER_CENTROID = 16


def sample_initial_centroids(
    points: WeightedPoints, num_centroids: int, seeds: Sequence[int]
) -> dict[int, Centroids]:
    """Sample ``num_centroids`` random points per seed, or all points if there are fewer.

    Any point can be sampled, and the first k results do not depend on ``num_centroids``. Duplicate
    centroids would leave a cluster empty, so a point is repeated only after all distinct points
    have been used.
    """
    centroids_by_seed = {}
    for seed, weights in _sample_candidates(
        points, num_centroids * _CANDIDATES_PER_CENTROID, seeds
    ).items():
        distinct_points = _kmeans_plus_plus(
            list(weights), num_centroids, random.Random(seed)
        )
        duplicates = [
            point
            for point in distinct_points
            for _ in range(min(weights[point] - 1, num_centroids))
        ]
        centroids_by_seed[seed] = tuple(distinct_points + duplicates)[:num_centroids]
    return centroids_by_seed


def _sample_candidates(
    points: WeightedPoints, sample_size: int, seeds: Sequence[int]
) -> dict[int, dict[Point, int]]:
    """Return a weighted random sample per seed, as an ordered mapping from point to weight.

    The sort key uses a seeded hash of the coordinates, so the sample is independent of row order
    and partitioning.
    """

    def sample_for_seed(seed: int) -> DataFrame:
        hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *points.features), 12)
        sort_key = (-F.log((hash_bits + 0.5) / 2.0**52) / F.col("weight")).alias("turn")
        point = points.coordinates.alias("point")
        keyed_df = points.rows.select(
            F.lit(seed).alias("seed"), sort_key, point, "weight"
        )
        return keyed_df.orderBy("turn", "point").limit(sample_size)

    candidates: dict[int, dict[Point, int]] = {seed: {} for seed in seeds}
    for seed, _, point, weight in sorted(
        union_by_name(map(sample_for_seed, seeds)).collect()
    ):
        candidates[seed][tuple(point)] = weight
    return candidates


def _kmeans_plus_plus(
    candidates: Sequence[Point], num_centroids: int, rng: random.Random
) -> list[Point]:
    """Sample each centroid with probability proportional to its distance from those already chosen.

    This is the seeding from Arthur and Vassilvitskii, "k-means++" (SODA 2007). Well-separated
    initial centroids converge sooner, which saves passes over the data.
    """
    centroids = list(candidates[:1])

    def sampling_key(point: Point) -> float:
        return (
            min(manhattan_distance(point, centroid) for centroid in centroids)
            / rng.expovariate()
        )

    while len(centroids) < min(num_centroids, len(candidates)):
        centroids.append(
            max(
                candidates[: (len(centroids) + 1) * _CANDIDATES_PER_CENTROID],
                key=sampling_key,
            )
        )
    return centroids
