"""Compute coordinate-wise medians for clusters of any size without sorting their points.

Medians are found by iterative histogram refinement. Each pass counts a cluster's values in
equal-width bins over a search range, plus an underflow and an overflow bin, and records each bin's
minimum and maximum. Cumulative counts identify the bins containing the median ranks. If those ranks
are first or last in a bin, or the bin holds a single value, the median is exact. Otherwise that bin
becomes the next search range, which narrows the search by a factor of thousands per pass.

Each task emits at most one row per bin, so shuffle size is bounded regardless of the point count.
Centroids move less with each iteration, so a range around the previous one usually needs one pass.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from playworth.clustering.assignment import ClusterAssigner
from playworth.clustering.points import Centroids, WeightedPoints
from playworth.clustering.runs import representative_points
from playworth.functions.frames import unbounded_frame

NUM_BINS = 8192


class _SearchRange(NamedTuple):
    start: float
    width: float


class _HistogramBin(NamedTuple):
    """A bin's minimum, maximum and rank range, with the cluster's ``total`` point count."""

    least: float
    greatest: float
    first_rank: int
    last_rank: int
    total: int

    def value_at(self, rank: int, precision: float) -> float | None:
        if rank == self.first_rank:
            return self.least
        if rank == self.last_rank:
            return self.greatest
        value_range = self.greatest - self.least
        return self.least + value_range / 2 if value_range <= precision else None


class KMediansStep:
    """Update each centroid to the median of the points nearest to it by Manhattan distance.

    Medians are exact unless ``precision`` is positive. A *cell* is one coordinate of one centroid,
    indexed by its position in the model's flattened list of centroids.
    """

    def __init__(
        self,
        points: WeightedPoints,
        clusters: int,
        precision: float = 0.0,
        bins: int = NUM_BINS,
    ) -> None:
        self._points = points
        self._assign = ClusterAssigner(points, clusters)
        self._precision = precision
        self._next_ranges: dict[int, list[_SearchRange]] = {}

        def cell_index(axis: Column | int) -> Column:
            return F.col("cluster") * points.dimensions + axis

        def bin_index(value_col: str, axis: Column | int) -> Column:
            fraction = (F.col(value_col) - F.get("starts", cell_index(axis))) / F.get(
                "widths", cell_index(axis)
            )
            return F.floor(
                F.least(F.greatest(fraction * bins, F.lit(-1.0)), F.lit(bins + 1.0))
            )

        run_axis, *other_features = points.features
        run_points = representative_points(
            run_axis, in_one_bin=bin_index(run_axis, 0) == bin_index("end", 0)
        )
        self._unpacked = [
            "model",
            "centres",
            "starts",
            "widths",
            *other_features,
            run_points,
        ]
        self._by_axis = [
            F.col("*"),
            F.posexplode(points.coordinates).alias("axis", "value"),
        ]
        axis = F.col("axis")
        self._bin_key = [
            "model",
            cell_index(axis).alias("cell"),
            bin_index("value", axis).alias("bin"),
        ]
        self._bin_figures = [
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            F.sum("weight").alias("size"),
        ]
        running_window = Window.partitionBy("model", "cell").orderBy("bin")
        full_window = unbounded_frame(running_window)
        self._ranks = {
            "rank": F.sum("size").over(running_window),
            "total": F.sum("size").over(full_window),
        }

    def __call__(self, models: Mapping[int, Centroids]) -> dict[int, Centroids]:
        """Run one pass and return updated centroids for models whose medians are all resolved.

        The remaining models resume with narrower search ranges when passed in again. The centroid
        of an empty cluster is left unchanged.
        """
        search_ranges = {
            model: self._next_ranges.get(model)
            or _initial_search_ranges(centroids, centroids)
            for model, centroids in models.items()
        }
        medians = {
            model: list(chain(*centroids)) for model, centroids in models.items()
        }
        pending_models = set()
        for (model, cell), bins in self._middle_bins(models, search_ranges).items():
            total = bins[0].total
            lower = bins[0].value_at((total + 1) // 2, self._precision)
            upper = bins[-1].value_at(total // 2 + 1, self._precision)
            if lower is None or upper is None:
                search_ranges[model][cell] = _SearchRange(
                    bins[0].least, bins[0].greatest - bins[0].least
                )
                pending_models.add(model)
            else:
                medians[model][cell] = lower / 2 + upper / 2

        updated_centroids = {}
        for model in models.keys() - pending_models:
            updated_centroids[model] = tuple(
                batched(medians[model], self._points.dimensions)
            )
            search_ranges[model] = _initial_search_ranges(
                updated_centroids[model], models[model]
            )
        self._next_ranges |= search_ranges
        return updated_centroids

    def _middle_bins(
        self,
        models: Mapping[int, Centroids],
        search_ranges: Mapping[int, Sequence[_SearchRange]],
    ) -> dict[tuple[int, int], list[_HistogramBin]]:
        """Return the one or two bins containing the median ranks per model and non-empty cell."""
        runs_df = self._points.runs
        paired_df = self._assign.pair(
            self._points.rows if runs_df is None else runs_df,
            models,
            starts={
                model: [r.start for r in ranges]
                for model, ranges in search_ranges.items()
            },
            widths={
                model: [r.width for r in ranges]
                for model, ranges in search_ranges.items()
            },
        )
        assigned_df = self._assign.label(paired_df)
        if runs_df is not None:
            assigned_df = self._assign.label(assigned_df.select(*self._unpacked))
        median_bins_df = (
            assigned_df.select(*self._by_axis)
            .groupBy(*self._bin_key)
            .agg(*self._bin_figures)
            .withColumns(self._ranks)
            .where("2 * rank >= total AND 2 * (rank - size) <= total")
        )
        bins_by_cell = defaultdict(list)
        for model, cell, _, min_value, max_value, size, rank, total in sorted(
            median_bins_df.collect()
        ):
            bins_by_cell[model, cell].append(
                _HistogramBin(min_value, max_value, rank - size + 1, rank, total)
            )
        return bins_by_cell


def _initial_search_ranges(
    centroids: Centroids, previous_centroids: Centroids
) -> list[_SearchRange]:
    """Build ranges with a radius of twice each axis's largest shift. A miss only costs a pass."""
    max_shifts = [
        max(
            abs(new[axis] - old[axis])
            for new, old in zip(centroids, previous_centroids, strict=True)
        )
        for axis in range(len(centroids[0]))
    ]
    radii = [2 * (shift or 1.0) for shift in max_shifts]
    return [
        _SearchRange(value - radius, 2 * radius)
        for centroid in centroids
        for value, radius in zip(centroid, radii, strict=True)
    ]
