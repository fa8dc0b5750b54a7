"""Model selection: choose k by the elbow method and pick the best of several random restarts."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import functions as F

from playworth.clustering.assignment import ClusterAssigner, nearest_cluster
from playworth.clustering.fitting import (
    MAX_ITERATIONS,
    FitResult,
    get_final_centroids,
    fit_models,
    get_assignment_centroids,
    compute_total_costs,
)
from playworth.clustering.points import WeightedPoints
from playworth.clustering.seeding import sample_initial_centroids


class CostCurvePoint(NamedTuple):
    """The fit with ``k`` clusters and its position on the cost curve."""

    k: int
    fit: FitResult
    cost: float
    line_distance: float
    is_chosen: bool


class RestartResult(NamedTuple):
    """The fit from one seed. ``agreement`` is its Rand index against the best fit."""

    seed: int
    fit: FitResult
    cost: float
    is_best: bool
    agreement: float


def cost_curve(
    points: WeightedPoints,
    max_clusters: int,
    seed: int,
    max_iterations: int = MAX_ITERATIONS,
) -> list[CostCurvePoint]:
    """Fit a model for every k from 1 to ``max_clusters`` and flag the one at the elbow.

    If k exceeds the number of points, the fit has no centroids and a cost of 0. Fits converge to
    local optima, so cost may not decrease monotonically with k.
    """
    sampled_centroids = sample_initial_centroids(points, max_clusters, [seed])[seed]
    initial_centroids = {
        k: sampled_centroids[:k] for k in range(1, len(sampled_centroids) + 1)
    }
    fits = fit_models(points, initial_centroids, max_iterations=max_iterations)
    costs_by_k = compute_total_costs(points, get_assignment_centroids(fits))
    costs = [costs_by_k.get(k, 0.0) for k in range(1, max_clusters + 1)]
    elbow_k = find_elbow(costs)
    return [
        CostCurvePoint(k, fits.get(k, FitResult((), ())), cost, distance, k == elbow_k)
        for k, (cost, distance) in enumerate(
            zip(costs, distances_to_chord(costs), strict=True), 1
        )
    ]


def distances_to_chord(costs: Sequence[float]) -> list[float]:
    """Return the distance from each (k, cost), for k from 1, to the line through the endpoints."""
    dx, dy = len(costs) - 1, costs[-1] - costs[0]
    chord_length = math.hypot(dx, dy) or 1.0
    return [
        abs(dx * (cost - costs[0]) - dy * i) / chord_length
        for i, cost in enumerate(costs)
    ]


def find_elbow(costs: Sequence[float]) -> int:
    """Return the k farthest from the chord. Ties go to the smallest, so a linear curve gives 1."""
    distances = distances_to_chord(costs)
    return distances.index(max(distances)) + 1


def run_restarts(
    points: WeightedPoints,
    num_clusters: int,
    seeds: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
) -> list[RestartResult]:
    """Fit one randomly initialised model per seed and flag the one with the lowest cost.

    The result is empty if there are fewer points than clusters.
    """
    if points.count < num_clusters:
        return []
    fits = fit_models(
        points,
        sample_initial_centroids(points, num_clusters, seeds),
        max_iterations=max_iterations,
    )
    models = get_final_centroids(fits)
    costs = compute_total_costs(points, models)
    best_seed = min(costs, key=lambda seed: (costs[seed], seed))
    contingency_df = (
        ClusterAssigner(points, num_clusters)(models)
        .groupBy(
            "model", "cluster", nearest_cluster(points.features, models[best_seed])
        )
        .agg(F.sum("weight"))
    )
    contingency_tables = defaultdict(dict)
    for seed, cluster, best_cluster, count in contingency_df.collect():
        contingency_tables[seed][cluster, best_cluster] = count
    return [
        RestartResult(
            seed,
            fits[seed],
            costs[seed],
            seed == best_seed,
            rand_index(contingency_tables[seed]),
        )
        for seed in seeds
    ]


def rand_index(contingency_table: Mapping[tuple[int, int], int]) -> float:
    """Return the fraction of point pairs that two clusterings both group together or both separate.

    The index is computed from the point count per label pair, without enumerating point pairs.
    """
    row_totals, column_totals = Counter(), Counter()
    for (label_a, label_b), count in contingency_table.items():
        row_totals[label_a] += count
        column_totals[label_b] += count
    pairs_in_a, pairs_in_b, pairs_in_both = (
        sum(math.comb(count, 2) for count in counts.values())
        for counts in (row_totals, column_totals, contingency_table)
    )
    total_pairs = math.comb(row_totals.total(), 2)
    return (
        1 - (pairs_in_a + pairs_in_b - 2 * pairs_in_both) / total_pairs
        if total_pairs
        else 1.0
    )
