"""The feature space for clustering users: log-scaled weekly value and active days per week.

The features are deliberately not standardised, so a tenfold increase in value carries the same
weight as one extra day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.clustering.assignment import assign_clusters
from playworth.clustering.points import Centroids
from playworth.functions.numbers import is_finite, log_scale
from playworth.operators.offers import DAYS_COL, THEO_COL
from playworth.operators.users import meets_theo_threshold
from playworth.sources import files

FEATURES = ("log_theo", "days")


def add_features(users_df: DataFrame) -> DataFrame:
    """Add the ``log_theo`` and ``days`` feature columns."""
    return users_df.withColumns(
        {"log_theo": log_scale(F.col(THEO_COL)), "days": F.col(DAYS_COL)}
    )


def prepare_user_features(users_df: DataFrame, min_weekly_theo: float) -> DataFrame:
    """Filter to users with finite metrics who meet the value threshold, and add their features."""
    has_finite_metrics = is_finite(F.col(THEO_COL)) & is_finite(F.col(DAYS_COL))
    return add_features(
        users_df.where(has_finite_metrics & meets_theo_threshold(min_weekly_theo))
    )


def label_users(
    users_df: DataFrame, centroids: Centroids, min_weekly_theo: float
) -> DataFrame:
    """Apply :func:`prepare_user_features`, then add the nearest ``cluster`` and ``distance``."""
    return assign_clusters(
        prepare_user_features(users_df, min_weekly_theo), FEATURES, centroids
    )


def save_centroids(spark: SparkSession, path: str, centroids: Centroids) -> None:
    """Write centroids as a JSON list so that new users can be labelled without refitting."""
    files.write_json(
        spark,
        path,
        [dict(zip(FEATURES, centroid, strict=True)) for centroid in centroids],
    )


def load_centroids(spark: SparkSession, path: str) -> Centroids:
    """Read centroids written by :func:`save_centroids`. Cluster labels index them from 0."""
    records = files.read_json(spark, path)
    return tuple(tuple(record[name] for name in FEATURES) for record in records)
