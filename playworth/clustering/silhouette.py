"""Compute exact silhouette scores under Manhattan distance without a pairwise self-join.

Manhattan distance is a sum over axes. Along one axis, a point's total distance to all members of a
cluster can be derived from the running count and running sum of their coordinates. One distributed
sort per axis therefore replaces the quadratic comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.functions.numbers import ratio_or_null, ratio_or_zero, deterministic_sum
from playworth.operators.ordered import RangePartitionedRows


def compute_mean_silhouettes(
    labelled_df: DataFrame, features: Sequence[str], clusters: int
) -> DataFrame:
    """Return the size and mean ``silhouette`` of each non-empty ``cluster``.

    Cluster IDs must be in ``range(clusters)``. A point in a singleton cluster scores 0. If there is
    only one cluster, the mean is null.
    """
    points_df = (
        labelled_df.groupBy("cluster", *features)
        .agg(F.count("*").alias("weight"))
        .withColumns({f"distance_{cluster}": F.lit(0.0) for cluster in range(clusters)})
    )
    for axis in features:
        points_df = _add_axis_distances(points_df, axis, features, clusters)

    own_cluster = F.col("cluster")
    total_distances = F.array(*[f"distance_{c}" for c in range(clusters)])
    inter_cluster_distances = [
        F.when(
            own_cluster != other,
            ratio_or_null(F.col(f"distance_{other}"), F.col("sizes")[other]),
        )
        for other in range(clusters)
    ]
    mean_distances_df = points_df.select(
        "cluster",
        "weight",
        ratio_or_null(
            total_distances[own_cluster], F.col("sizes")[own_cluster] - 1
        ).alias("within"),
        F.array_min(F.array(*inter_cluster_distances)).alias("between"),
    )
    score = ratio_or_zero(
        F.col("between") - F.col("within"), F.greatest("within", "between")
    )
    silhouette = F.when(F.isnotnull("between"), score)
    return mean_distances_df.groupBy("cluster").agg(
        F.sum("weight").alias("point_count"),
        (deterministic_sum(silhouette * F.col("weight")) / F.sum("weight")).alias(
            "silhouette"
        ),
    )


def _add_axis_distances(
    points_df: DataFrame, axis: str, features: Sequence[str], clusters: int
) -> DataFrame:
    """Accumulate each point's distance to each cluster along ``axis`` and add cluster ``sizes``."""
    value = F.col(axis)
    sum_exprs = {}
    for cluster in range(clusters):
        member_weight = F.when(F.col("cluster") == cluster, F.col("weight")).otherwise(
            0
        )
        sum_exprs |= {
            f"count_{cluster}": member_weight,
            f"sum_{cluster}": member_weight * value,
        }
    sort_cols = [axis, *(name for name in features if name != axis), "cluster"]
    running_sums_df = (
        RangePartitionedRows.of(points_df, sort_cols)
        .with_running_sums(**sum_exprs)
        .rows
    )

    distance_cols = []
    for cluster in range(clusters):
        count_below_minus_above = 2 * F.col(f"count_{cluster}") - F.col(
            f"count_{cluster}_total"
        )
        sum_above_minus_below = F.col(f"sum_{cluster}_total") - 2 * F.col(
            f"sum_{cluster}"
        )
        axis_distance = value * count_below_minus_above + sum_above_minus_below
        distance_cols.append(
            (F.col(f"distance_{cluster}") + axis_distance).alias(f"distance_{cluster}")
        )
    cluster_sizes = F.array(*[f"count_{cluster}_total" for cluster in range(clusters)])
    return running_sums_df.select(
        "cluster", *features, "weight", *distance_cols, cluster_sizes.alias("sizes")
    )
