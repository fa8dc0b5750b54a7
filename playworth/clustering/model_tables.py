"""Fit clustering models and return the results as DataFrames. Input features must be finite."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.clustering import selection
from playworth.clustering.assignment import DistanceMetric, nearest_cluster
from playworth.clustering.fitting import (
    MAX_ITERATIONS,
    ClusterStats,
    FitResult,
    KMeansStep,
    compute_cluster_stats,
    fit_models,
    get_assignment_centroids,
)
from playworth.clustering.medians import KMediansStep
from playworth.clustering.points import Centroids, held_points, manhattan_distance
from playworth.functions.literals import create_literal_df
from playworth.functions.numbers import stable_mean
from playworth.operators.joins import union_by_name
from playworth.session import run_concurrently
from playworth.sources.scratch import materialise

# Fit groups in batches to limit the number of centroids sent to executors on each pass.
GROUPS_PER_BATCH = 512


def fit_kmedians(
    df: DataFrame,
    features: Sequence[str],
    start: Centroids,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit exact k-medians from the initial centroids ``start`` and return one row per cluster.

    The result is empty if there are fewer points than centroids. Sizes and costs come from the
    final assignment step, and ``rounds`` is the number of assignment steps.
    """
    with held_points(df, features) as points:
        fits = fit_models(points, {0: start}, max_iterations=max_iterations)
        stats = compute_cluster_stats(points, get_assignment_centroids(fits))
    return create_literal_df(
        df.sparkSession, _fit_to_rows(fits[0], stats[0]), **_fit_schema(features)
    )


def fit_kmedians_approx(
    df: DataFrame,
    features: Sequence[str],
    start: Centroids,
    min_improvement: float = 0.005,
) -> DataFrame:
    """Approximate :func:`fit_kmedians` in fewer passes by stopping early once the cost plateaus.

    Shifting a centroid reduces the cost per point by at most the length of the shift. The median
    precision and convergence tolerance are therefore set to the fraction ``min_improvement`` of the
    mean distance to the centroids; the final update is still applied. Fitting repeats until the
    cost falls by less than that fraction. Sizes and costs are exact for the returned centroids.
    """
    with held_points(df, features) as points:
        centroids, previous_cost = start, math.inf
        while True:
            stats = compute_cluster_stats(points, {0: centroids})[0]
            cost = math.fsum(stat.cost for stat in stats)
            if not 0 < cost < (1 - min_improvement) * previous_cost:
                break
            precision = min_improvement * cost / (points.count * len(features))
            approx_step = partial(KMediansStep, precision=precision)
            fit = fit_models(points, {0: centroids}, approx_step, tolerance=precision)[
                0
            ]
            centroids, previous_cost = fit.proposed, cost
    rows = _fit_to_rows(FitResult(centroids, centroids), stats)
    result_df = create_literal_df(df.sparkSession, rows, **_fit_schema(features))
    return result_df.drop("rounds", "converged")


def fit_kmedians_by_group(
    df: DataFrame,
    features: Sequence[str],
    group_col: str,
    start: Centroids,
    groups_per_batch: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Run :func:`fit_kmedians` separately for each non-null value of string column ``group_col``.

    Groups in a batch share each pass over the data. A large group is distributed across partitions
    just as an ungrouped dataset would be.
    """
    spark = df.sparkSession
    schema = {group_col: "string", **_fit_schema(features)}
    result_dfs = [create_literal_df(spark, [], **schema)]
    for group_keys in _iter_distinct_batches(df, group_col, groups_per_batch):
        group_index = F.array_position(F.lit(group_keys), F.col(group_col)) - 1
        with held_points(
            df.where(F.col(group_col).isin(group_keys)), features, group=group_index
        ) as points:
            fits = fit_models(points, dict.fromkeys(range(len(group_keys)), start))
            stats = compute_cluster_stats(points, get_assignment_centroids(fits))
        rows = [
            (group_keys[i], *row)
            for i, fit in fits.items()
            for row in _fit_to_rows(fit, stats[i])
        ]
        result_dfs.append(materialise(create_literal_df(spark, rows, **schema)))
    return union_by_name(result_dfs)


def compute_centroid_drift(
    df: DataFrame, features: Sequence[str], saved_centroids: Centroids
) -> DataFrame:
    """Return each saved centroid's position and Manhattan ``drift`` after one exact iteration."""
    with held_points(df, features) as points:
        step, updated_centroids = KMediansStep(points, len(saved_centroids)), {}
        while not updated_centroids:
            updated_centroids = step({0: saved_centroids})
        stats = compute_cluster_stats(points, {0: saved_centroids})[0]
    rows = [
        (cluster, *stat, *new, manhattan_distance(old, new))
        for cluster, (old, new, stat) in enumerate(
            zip(saved_centroids, updated_centroids[0], stats, strict=True)
        )
    ]
    return create_literal_df(
        df.sparkSession,
        rows,
        cluster="int",
        point_count="bigint",
        cost="double",
        **_centroid_schema(features, "double"),
        drift="double",
    )


def compute_cost_curve(
    df: DataFrame, features: Sequence[str], max_clusters: int, seed: int
) -> DataFrame:
    """Return centroids and cost per k up to ``max_clusters``; ``is_chosen`` flags the elbow."""
    with held_points(df, features) as points:
        curve = selection.cost_curve(points, max_clusters, seed)
    rows = [
        (
            k,
            *_by_axis(fit.centres, features),
            cost,
            fit.converged,
            line_distance,
            is_chosen,
        )
        for k, fit, cost, line_distance, is_chosen in curve
    ]
    return create_literal_df(
        df.sparkSession,
        rows,
        k="int",
        **_centroid_schema(features, "array<double>"),
        cost="double",
        converged="boolean",
        line_distance="double",
        is_chosen="boolean",
    )


def evaluate_restarts(
    df: DataFrame, features: Sequence[str], clusters: int, seeds: Sequence[int]
) -> DataFrame:
    """Return each seed's centroids, cost and ``agreement`` with the lowest-cost fit."""
    with held_points(df, features) as points:
        restarts = selection.run_restarts(points, clusters, seeds)
    rows = [
        (
            seed,
            *_by_axis(fit.centres, features),
            cost,
            fit.converged,
            is_best,
            agreement,
        )
        for seed, fit, cost, is_best, agreement in restarts
    ]
    return create_literal_df(
        df.sparkSession,
        rows,
        seed="int",
        **_centroid_schema(features, "array<double>"),
        cost="double",
        converged="boolean",
        is_best="boolean",
        agreement="double",
    )


def compare_with_kmeans(
    df: DataFrame, features: Sequence[str], start: Centroids, value_col: str
) -> DataFrame:
    """Fit k-means from ``start`` and return each cluster with the ``mean_value`` of ``value_col``.

    ``shared_count`` is the number of its points that k-medians assigns to the same cluster ID.
    """
    spark = df.sparkSession
    with held_points(df, features) as points:
        kmeans_fit, kmedians_fit = run_concurrently(
            spark,
            lambda: fit_models(points, {0: start}, KMeansStep)[0],
            lambda: fit_models(points, {0: start}, KMediansStep)[0],
        )
    kmeans_label = nearest_cluster(
        features, kmeans_fit.assigned_by, DistanceMetric.SQUARED_EUCLIDEAN
    )
    kmedians_label = nearest_cluster(features, kmedians_fit.assigned_by)
    stats_df = df.groupBy(kmeans_label.alias("cluster")).agg(
        F.count("*").alias("point_count"),
        stable_mean(F.col(value_col)).alias("mean_value"),
        F.count_if(kmeans_label == kmedians_label).alias("shared_count"),
    )
    centroids = kmeans_fit.centres if points.count >= len(start) else ()
    centroid_rows = [(cluster, *centroid) for cluster, centroid in enumerate(centroids)]
    return (
        create_literal_df(
            spark, centroid_rows, cluster="int", **_centroid_schema(features, "double")
        )
        .join(stats_df, "cluster", "left")
        .fillna(0, subset=["point_count", "shared_count"])
    )


def _iter_distinct_batches(
    df: DataFrame, column: str, batch_size: int
) -> Iterator[list[str]]:
    """Yield a column's distinct non-null values in ascending order, ``batch_size`` at a time."""
    remaining_df = distinct_df = df.select(column).where(F.isnotnull(column)).distinct()
    while batch := [
        value for (value,) in remaining_df.orderBy(column).limit(batch_size).collect()
    ]:
        yield batch
        if len(batch) < batch_size:
            return
        remaining_df = distinct_df.where(F.col(column) > batch[-1])


def _fit_to_rows(fit: FitResult, stats: Sequence[ClusterStats]) -> list[tuple]:
    if sum(stat.point_count for stat in stats) < len(stats):
        return []
    return [
        (cluster, *centroid, *stat, fit.iterations, fit.converged)
        for cluster, (centroid, stat) in enumerate(zip(fit.centres, stats, strict=True))
    ]


def _fit_schema(features: Sequence[str]) -> dict[str, str]:
    return {
        "cluster": "int",
        **_centroid_schema(features, "double"),
        "point_count": "bigint",
        "cost": "double",
        "rounds": "int",
        "converged": "boolean",
    }


def _centroid_schema(features: Sequence[str], sql_type: str) -> dict[str, str]:
    return {f"centre_{name}": sql_type for name in features}


def _by_axis(centroids: Centroids, features: Sequence[str]) -> list[list[float]]:
    return [[centroid[axis] for centroid in centroids] for axis in range(len(features))]
