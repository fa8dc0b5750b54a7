"""Pack points into runs so that each pass only has to explode a small fraction of them.

Mean days per week has low cardinality, so a large audience lies on a small number of lines parallel
to the first axis. A *run* is a sequence of adjacent points on one line. If a run falls within a
single cluster and histogram bin, its two endpoints represent all its points without loss of
accuracy. Only runs near a cluster boundary or median need to be exploded, and their proportion
shrinks as the audience grows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.functions.numbers import integer_divide

_MIN_RUN_LENGTH = 48
_MAX_RUN_LENGTH = 1024

# Allow for floating-point error when comparing distances.
_TOLERANCE_FACTOR = 1 + 1e-9


def choose_run_length(point_count: int, line_count: int) -> int:
    """Return the length that balances checking and exploding runs, or 0 if packing won't help."""
    run_length = min(math.isqrt(point_count // max(2 * line_count, 1)), _MAX_RUN_LENGTH)
    return run_length if run_length >= _MIN_RUN_LENGTH else 0


def pack_runs(points_df: DataFrame, axis: str, run_length: int) -> DataFrame:
    """Pack distinct weighted points into runs of at most ``run_length`` points along ``axis``.

    Each run has the coordinates of its first point, plus ``end``, total ``weight`` and ``members``.
    """
    line_cols = [name for name in points_df.columns if name not in (axis, "weight")]
    run_id = integer_divide(F.monotonically_increasing_id(), run_length)
    return (
        points_df.orderBy(*line_cols, axis)
        .withColumn("stretch", run_id)
        .groupBy(*line_cols, "stretch")
        .agg(
            F.min(axis).alias(axis),
            F.max(axis).alias("end"),
            F.sum("weight").alias("weight"),
            F.collect_list(F.struct(axis, "weight")).alias("members"),
        )
        .drop("stretch")
    )


def representative_points(axis: str, in_one_bin: Column) -> Column:
    """Explode a run into its endpoints if it lies in one cluster and bin, or else all its members.

    The run's first point must already be assigned to a cluster. Distances vary along a run by at
    most its span, so a centroid that is nearest to the first point by a margin of more than twice
    the span is nearest to every point in the run.
    """
    other_distances = F.array_remove("distances", F.col("distance"))
    has_unique_nearest = F.size(other_distances) == F.size("distances") - 1
    distance_threshold = (
        F.col("distance") + 2 * (F.col("end") - F.col(axis))
    ) * _TOLERANCE_FACTOR
    in_one_cluster = has_unique_nearest & F.coalesce(
        F.array_min(other_distances) > distance_threshold, F.lit(True)
    )
    endpoints = F.array(
        F.struct(F.col(axis), (F.col("weight") - 1).alias("weight")),
        F.struct(F.col("end").alias(axis), F.lit(1).cast("bigint").alias("weight")),
    )
    return F.inline(
        F.when(in_one_cluster & in_one_bin, endpoints).otherwise(F.col("members"))
    )
