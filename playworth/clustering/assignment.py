"""Nearest-centroid assignment. Ties are broken by the lowest cluster index."""

import json
from collections.abc import Mapping, Sequence
from enum import Enum
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.clustering.points import Centroids, WeightedPoints


class DistanceMetric(Enum):
    """SQL template for the per-dimension term of a distance."""

    MANHATTAN = "abs({0})"
    SQUARED_EUCLIDEAN = "({0}) * ({0})"


def nearest_cluster(
    feature_cols: Sequence[str],
    centroids: Centroids,
    metric: DistanceMetric = DistanceMetric.MANHATTAN,
) -> Column:
    """Return the index of the centroid nearest to each row's features."""
    return _argmin(
        _feature_distances(feature_cols, _to_sql_literals(centroids), metric)
    )


def nearest_cluster_for_vector(vector_col: str, centroids: Centroids) -> Column:
    """Like :func:`nearest_cluster`, but for features stored in a single array column."""
    centroids_sql = (
        f"from_json('{json.dumps(list(chain(*centroids)))}', 'array<double>')"
    )
    return _argmin(
        _vector_distances(
            vector_col, len(centroids[0]), centroids_sql, DistanceMetric.MANHATTAN
        )
    )


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add the nearest ``cluster`` and the Manhattan ``distance`` to its centroid."""
    distances = _feature_distances(
        feature_cols, _to_sql_literals(centroids), DistanceMetric.MANHATTAN
    )
    return df.withColumns(
        {"cluster": _argmin(distances), "distance": F.array_min(distances)}
    )


class ClusterAssigner:
    """Assigns points to clusters for multiple models in a single scan per iteration.

    The expressions are built once, for models with up to ``clusters`` centroids. Only the centroid
    literal changes between iterations, so Spark reuses the same generated code.
    """

    def __init__(
        self,
        points: WeightedPoints,
        clusters: int,
        metric: DistanceMetric = DistanceMetric.MANHATTAN,
    ) -> None:
        self._points = points
        self._grouped = "group" in points.rows.columns
        self._measured = [
            F.col("*"),
            _model_distances(points, clusters, metric).alias("distances"),
        ]
        self._labelled = [
            F.col("*"),
            _argmin(F.col("distances")).alias("cluster"),
            F.array_min("distances").alias("distance"),
        ]

    def __call__(self, models: Mapping[int, Centroids]) -> DataFrame:
        """Return one row per point and ``model``, with the nearest ``cluster`` and ``distance``."""
        return self.label(self.pair(self._points.rows, models))

    def pair(
        self,
        df: DataFrame,
        models: Mapping[int, Centroids],
        **model_params: Mapping[int, Sequence[float]],
    ) -> DataFrame:
        """Explode each row by applicable ``model``, adding ``centres`` and parameter arrays."""
        models_by_group: list[list[dict]] = [
            [] for _ in range(max(models) + 1 if self._grouped else 1)
        ]
        for model_id, centroids in models.items():
            param_arrays = {
                name: values[model_id] for name, values in model_params.items()
            }
            model_record = {
                "model": model_id,
                "centres": list(chain(*centroids)),
                **param_arrays,
            }
            models_by_group[model_id if self._grouped else 0].append(model_record)
        fields_ddl = ", ".join(
            f"{name}: array<double>" for name in ("centres", *model_params)
        )
        lookup_sql = f"from_json('{json.dumps(models_by_group)}', 'array<array<struct<model: int, {fields_ddl}>>>')"
        return df.selectExpr(
            "*", f"inline(get({lookup_sql}, {'`group`' if self._grouped else 0}))"
        )

    def label(self, paired_df: DataFrame) -> DataFrame:
        """Add ``distances``, the nearest ``cluster`` and its ``distance`` to point-model pairs."""
        return paired_df.select(*self._measured).select(*self._labelled)


def _model_distances(
    points: WeightedPoints, clusters: int, metric: DistanceMetric
) -> Column:
    """Return the distances from a point to each centroid in its model's ``centres`` column."""
    num_dims = points.dimensions
    if points.vector_length:
        return _vector_distances(points.features[0], num_dims, "centres", metric)
    # For models with fewer centroids, the distances array is padded with nulls.
    centroid_exprs = [
        [f"get(centres, {cluster * num_dims + dim})" for dim in range(num_dims)]
        for cluster in range(clusters)
    ]
    return _feature_distances(points.features, centroid_exprs, metric)


def _vector_distances(
    vector_col: str, num_dims: int, centroids_sql: str, metric: DistanceMetric
) -> Column:
    """Return the distances from an array column to each centroid in a flattened SQL array."""
    offsets_sql = f"sequence(1, size({centroids_sql}), {num_dims})"
    slice_sql = f"slice({centroids_sql}, start, {num_dims})"
    term_sql = metric.value.format("own - other")
    terms_sql = f"zip_with(`{vector_col}`, {slice_sql}, (own, other) -> {term_sql})"
    return F.expr(
        f"transform({offsets_sql}, start -> aggregate({terms_sql}, 0D, (sum, one) -> sum + one))"
    )


def _to_sql_literals(centroids: Centroids) -> list[list[str]]:
    return [[f"({float(value)!r}D)" for value in centroid] for centroid in centroids]


def _feature_distances(
    feature_cols: Sequence[str],
    centroid_exprs: Sequence[Sequence[str]],
    metric: DistanceMetric,
) -> Column:
    """Return a row's centroid distances, built as one SQL string to avoid a JVM call per term."""

    def build_distance_sql(centroid: Sequence[str]) -> str:
        coordinate_pairs = zip(feature_cols, centroid, strict=True)
        return " + ".join(
            metric.value.format(f"`{name}` - {value}")
            for name, value in coordinate_pairs
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroid_exprs))})")


def _argmin(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
