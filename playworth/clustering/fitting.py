"""Fit multiple clustering models concurrently by alternating assignment and centroid updates.

With Manhattan distance and medians this is the k-medians algorithm of Bradley, Mangasarian and
Street, "Clustering via Concave Minimization" (NIPS 1996). Models share scans of the points and
drop out as they converge, so fitting fifteen models takes as long as fitting the slowest one.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import NamedTuple, Self

from pyspark.sql import functions as F

from playworth.clustering.assignment import ClusterAssigner, DistanceMetric
from playworth.clustering.medians import KMediansStep
from playworth.clustering.points import Centroids, WeightedPoints
from playworth.functions.numbers import deterministic_sum
from playworth.session import run_concurrently

MAX_ITERATIONS = 100

# A fit has converged when no coordinate would change by more than the absolute tolerance plus the
# relative tolerance times its magnitude.
ABSOLUTE_TOLERANCE = 1e-8
RELATIVE_TOLERANCE = 1e-5

# Maximum number of model batches fitted concurrently. Batching overlaps one batch's query planning
# with another's execution, and avoids padding small models to the centroid count of large ones.
_LANES = 4

# One pass over the points: takes each model's current centroids and returns updated centroids for
# the models whose update is complete.
UpdateStep = Callable[[Mapping[int, Centroids]], dict[int, Centroids]]


@dataclass(frozen=True)
class FitResult:
    """The state of a model after a number of ``iterations``.

    ``assigned_by`` holds the centroids used for the last assignment. They equal ``centres`` on
    convergence, and lag by one update if the fit reached the iteration limit. ``proposed`` holds
    the centroids computed from that assignment, even if the change is within tolerance.
    """

    centres: Centroids
    assigned_by: Centroids
    iterations: int = 0
    converged: bool = False
    proposed: Centroids = ()

    def advanced(self, proposed_centroids: Centroids, tolerance: float) -> Self:
        """Return the state after one more iteration. An update within tolerance is not applied."""
        converged = all(
            abs(new - old) <= tolerance + RELATIVE_TOLERANCE * abs(old)
            for old, new in zip(
                chain(*self.centres), chain(*proposed_centroids), strict=True
            )
        )
        centroids = self.centres if converged else proposed_centroids
        return type(self)(
            centroids, self.centres, self.iterations + 1, converged, proposed_centroids
        )


class ClusterStats(NamedTuple):
    """A cluster's point count and the sum of its points' Manhattan distances to the centroid."""

    point_count: int = 0
    cost: float = 0.0


class KMeansStep:
    """K-means update step that, unlike MLlib's, supports custom initial centroids."""

    def __init__(self, points: WeightedPoints, clusters: int) -> None:
        weight = F.col("weight")
        self._assign = ClusterAssigner(
            points, clusters, DistanceMetric.SQUARED_EUCLIDEAN
        )
        self._means = [
            deterministic_sum(F.col(name) * weight) / F.sum(weight)
            for name in points.features
        ]

    def __call__(self, models: Mapping[int, Centroids]) -> dict[int, Centroids]:
        """Update each centroid to the weighted mean of its points; empty clusters are unchanged."""
        updated_centroids = {
            model_id: list(centroids) for model_id, centroids in models.items()
        }
        means_df = self._assign(models).groupBy("model", "cluster").agg(*self._means)
        for model_id, cluster, *mean in means_df.collect():
            updated_centroids[model_id][cluster] = tuple(mean)
        return {
            model_id: tuple(centroids)
            for model_id, centroids in updated_centroids.items()
        }


def fit_models(
    points: WeightedPoints,
    initial_centroids: Mapping[int, Centroids],
    step_factory: Callable[[WeightedPoints, int], UpdateStep] = KMediansStep,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> dict[int, FitResult]:
    """Fit each model from its initial centroids until convergence or ``max_iterations``."""

    def fit_batch(models: tuple[int, ...]) -> dict[int, FitResult]:
        step = step_factory(
            points, max(len(initial_centroids[model_id]) for model_id in models)
        )
        fits = {
            model_id: FitResult(
                initial_centroids[model_id], initial_centroids[model_id]
            )
            for model_id in models
        }
        while active_models := {
            model_id: fit.centres
            for model_id, fit in fits.items()
            if not fit.converged and fit.iterations < max_iterations
        }:
            for model_id, proposed_centroids in step(active_models).items():
                fits[model_id] = fits[model_id].advanced(proposed_centroids, tolerance)
        return fits

    batches = batched(
        initial_centroids, math.ceil(len(initial_centroids) / _LANES) or 1
    )
    batch_results = run_concurrently(
        points.rows.sparkSession, *[partial(fit_batch, batch) for batch in batches]
    )
    return {model_id: fit for fits in batch_results for model_id, fit in fits.items()}


def get_final_centroids(fits: Mapping[int, FitResult]) -> dict[int, Centroids]:
    """Return the final centroids of each fit."""
    return {model_id: fit.centres for model_id, fit in fits.items()}


def get_assignment_centroids(fits: Mapping[int, FitResult]) -> dict[int, Centroids]:
    """Return the centroids used for each fit's last assignment."""
    return {model_id: fit.assigned_by for model_id, fit in fits.items()}


def compute_cluster_stats(
    points: WeightedPoints, models: Mapping[int, Centroids]
) -> dict[int, list[ClusterStats]]:
    """Compute the size and cost of every cluster of every model in a single pass."""
    stats_by_model = {
        model_id: [ClusterStats()] * len(centroids)
        for model_id, centroids in models.items()
    }
    if models:
        assigner = ClusterAssigner(points, max(map(len, models.values())))
        stats_df = (
            assigner(models)
            .groupBy("model", "cluster")
            .agg(
                F.sum("weight"), deterministic_sum(F.col("distance") * F.col("weight"))
            )
        )
        for model_id, cluster, *metrics in stats_df.collect():
            stats_by_model[model_id][cluster] = ClusterStats(*metrics)
    return stats_by_model


def compute_total_costs(
    points: WeightedPoints, models: Mapping[int, Centroids]
) -> dict[int, float]:
    """Compute each model's total distance from all points to their nearest centroid."""
    return {
        model_id: math.fsum(stats.cost for stats in cluster_stats)
        for model_id, cluster_stats in compute_cluster_stats(points, models).items()
    }
