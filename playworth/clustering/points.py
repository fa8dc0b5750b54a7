"""Deduplicate and cache points for iterative model fitting."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.clustering.runs import pack_runs, choose_run_length
from playworth.sources.scratch import materialise

Point = tuple[float, ...]
Centroids = tuple[Point, ...]

MIN_POINTS_PER_TASK = 5_000
MAX_POINTS_PER_TASK = 4_000_000


def manhattan_distance(left: Point, right: Point) -> float:
    """Return the Manhattan (L1) distance between two points."""
    return sum(abs(a - b) for a, b in zip(left, right, strict=True))


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct points, each with its occurrence count as ``weight``. The weights sum to ``count``.

    Models are identified by an integer ID. Each model is fitted on all points unless they have a
    ``group`` column, in which case it uses only the group matching its ID. When it improves
    performance, the same points are also cached in packed form as ``runs``.

    Each feature is a numeric column. When the dimensionality depends on the data, there is instead
    a single array feature of length ``vector_length``, which keeps the query plan size constant.
    """

    rows: DataFrame
    features: tuple[str, ...]
    count: int
    runs: DataFrame | None = None
    vector_length: int = 0

    @property
    def dimensions(self) -> int:
        """The number of coordinates per point."""
        return self.vector_length or len(self.features)

    @property
    def coordinates(self) -> Column:
        """The point's coordinates as an array column."""
        return F.col(*self.features) if self.vector_length else F.array(*self.features)


@contextmanager
def held_points(
    rows: DataFrame,
    features: Sequence[str],
    group: Column | None = None,
    vector_length: int = 0,
) -> Iterator[WeightedPoints]:
    """Cache the finite ``features`` of ``rows`` as :class:`WeightedPoints` until the context exits.

    Duplicate points are aggregated, so a value shared by most users takes only one row. The points
    are checkpointed before caching, so partitions lost with an executor are reloaded instead of
    recomputed from the upstream lineage.
    """
    group_keys = (
        list(features)
        if group is None
        else [*features, group.cast("int").alias("group")]
    )
    weighted_df = materialise(
        rows.groupBy(*group_keys).agg(F.count("*").alias("weight"))
    )
    line_hash = F.xxhash64(F.lit(0), *weighted_df.drop(features[0], "weight").columns)
    distinct_count, total_count, line_count = weighted_df.agg(
        F.count("*"), F.sum("weight"), F.approx_count_distinct(line_hash)
    ).first()

    # Points are small but CPU-intensive, so size partitions by row count rather than bytes.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, distinct_count // MIN_POINTS_PER_TASK),
        distinct_count // MAX_POINTS_PER_TASK + 1,
    )
    with ExitStack() as stack:

        def repartition_and_cache(df: DataFrame) -> DataFrame:
            df = df.repartition(num_partitions, *features).persist()
            stack.callback(df.unpersist)
            # coalesce(1) tells the planner there is a single partition, so it skips shuffles.
            return df.coalesce(1) if num_partitions == 1 else df

        run_length = (
            0 if vector_length else choose_run_length(distinct_count, line_count)
        )
        runs_df = (
            repartition_and_cache(
                materialise(pack_runs(weighted_df, features[0], run_length))
            )
            if run_length
            else None
        )
        yield WeightedPoints(
            repartition_and_cache(weighted_df),
            tuple(features),
            total_count or 0,
            runs_df,
            vector_length,
        )
