"""Queries that assign the uploaded cohort to saved centroids, and fit and evaluate clusters."""

from pyspark.sql import DataFrame, SparkSession

from playworth.clustering import model_tables, segments
from playworth.clustering.silhouette import compute_mean_silhouettes
from playworth.clustering.value_space import FEATURES
from playworth.operators.offers import THEO_COL
from playworth.queries.standard import (
    CAMPAIGN,
    SAVED_CENTROIDS,
    SEED,
    load_cohort_features,
    load_clustered_cohort,
)

_POINTS_QUERY = """
SELECT * EXCLUDE (cluster), log10(avg_weekly_theo_win + 1) AS log_theo,
       avg_weekly_days_played AS days
FROM cohort WHERE isfinite(avg_weekly_theo_win) AND isfinite(avg_weekly_days_played)
  AND avg_weekly_theo_win >= 10
"""
_SAVED_CENTRES_ARRAY = f"{[list(centroid) for centroid in SAVED_CENTROIDS]}::DOUBLE[][]"
_MANHATTAN = "abs(log_theo - centre[1]) + abs(days - centre[2])"
_EUCLIDEAN = "sqrt(pow(log_theo - centre[1], 2) + pow(days - centre[2], 2))"
_DISTANCES = f"[{_MANHATTAN} FOR centre IN {_SAVED_CENTRES_ARRAY}]"
NEAREST_SAVED_CENTRE = (
    f"(list_position({_DISTANCES}, list_min({_DISTANCES})) - 1)::INTEGER"
)

LABELLED_COHORT_SQL = f"""
SELECT *, {NEAREST_SAVED_CENTRE} AS cluster, list_min({_DISTANCES}) AS distance FROM ({_POINTS_QUERY})
"""


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cohort user to the nearest saved centroid without refitting."""
    return load_clustered_cohort(spark, data_dir).select(
        "row_no", "ggpass_id", "log_theo", "cluster", "distance"
    )


ASSIGN_CLUSTERS_SQL = f"""
SELECT row_no, ggpass_id, log_theo, cluster, distance FROM ({LABELLED_COHORT_SQL})
"""


def update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift between each saved centroid and the median of its assigned users."""
    return model_tables.compute_centroid_drift(
        load_cohort_features(spark, data_dir), FEATURES, SAVED_CENTROIDS
    )


CENTRE_DRIFT_SQL = f"""
SELECT cluster, count(row_no) AS point_count, coalesce(sum(distance), 0) AS cost,
       coalesce(median(log_theo), centre[1]) AS centre_log_theo,
       coalesce(median(days), centre[2]) AS centre_days,
       abs(centre_log_theo - centre[1]) + abs(centre_days - centre[2]) AS drift
FROM (SELECT unnest(range(4))::INTEGER AS cluster, unnest({_SAVED_CENTRES_ARRAY}) AS centre)
LEFT JOIN ({LABELLED_COHORT_SQL}) USING (cluster) GROUP BY cluster, centre
"""


def _fit_sql(model: str, distance: str, centroid_agg: str) -> str:
    """Build SQL that fits one model per value of ``model`` and returns its final iteration.

    Each fit is initialised from the saved centroids.
    """
    distances_expr = f"[{distance} FOR centre IN centres]"
    return f"""
    WITH RECURSIVE points AS (SELECT *, {model} AS model FROM ({_POINTS_QUERY})), steps AS (
        SELECT model, 0 AS rounds, false AS converged, unnest(range(4))::INTEGER AS cluster,
               unnest({_SAVED_CENTRES_ARRAY}) AS position, []::BIGINT[] AS members, 0::DOUBLE AS cost
        FROM (SELECT model FROM points GROUP BY model HAVING count(model) >= 4)
        UNION ALL (
            WITH running AS (FROM steps WHERE NOT converged AND rounds < 100), assigned AS (
                SELECT model, row_no, log_theo, days, list_min({distances_expr}) AS distance,
                       list_position({distances_expr}, distance) - 1 AS cluster
                FROM points JOIN (SELECT model, list(position ORDER BY cluster) AS centres
                                  FROM running GROUP BY model) USING (model)
            ), proposed AS (
                SELECT model, rounds, cluster, position, coalesce(sum(distance), 0) AS cost,
                       coalesce(list(row_no) FILTER (row_no IS NOT NULL), []) AS members,
                       [coalesce({centroid_agg}(log_theo), position[1]),
                        coalesce({centroid_agg}(days), position[2])] AS moved
                FROM running LEFT JOIN assigned USING (model, cluster)
                GROUP BY model, rounds, cluster, position
            )
            SELECT model, rounds + 1,
                   bool_and(abs(moved[1] - position[1]) <= 1e-8 + 1e-5 * abs(position[1])
                            AND abs(moved[2] - position[2]) <= 1e-8 + 1e-5 * abs(position[2]))
                       OVER (PARTITION BY model) AS settled,
                   cluster, if(settled, position, moved), members, cost
            FROM proposed
        )
    )
    SELECT model, cluster, position[1] AS centre_log_theo, position[2] AS centre_days,
           len(members) AS point_count, cost, rounds, converged, members
    FROM steps WHERE converged OR rounds = 100
    """


def fit_kmedians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four k-medians clusters, iterating from the saved centroids until convergence."""
    return model_tables.fit_kmedians(
        load_cohort_features(spark, data_dir), FEATURES, SAVED_CENTROIDS
    )


_KMEDIANS_QUERY = _fit_sql("'all'", _MANHATTAN, "median")
FIT_KMEDIANS_SQL = f"SELECT * EXCLUDE (model, members) FROM ({_KMEDIANS_QUERY})"


def fit_kmedians_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate four-cluster k-medians model for each brand in a single run."""
    features_df = load_cohort_features(spark, data_dir)
    return model_tables.fit_kmedians_by_group(
        features_df, FEATURES, "brand_id", SAVED_CENTROIDS
    )


FIT_KMEDIANS_BY_BRAND_SQL = f"""
SELECT model AS brand_id, * EXCLUDE (model, members)
FROM ({_fit_sql("brand_id", _MANHATTAN, "median")})
"""


def kmeans_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from the saved centroids and count the assignments that match k-medians."""
    features_df = load_cohort_features(spark, data_dir)
    comparison_df = model_tables.compare_with_kmeans(
        features_df, FEATURES, SAVED_CENTROIDS, THEO_COL
    )
    return comparison_df.withColumnRenamed("mean_value", "mean_theo")


KMEANS_BASELINE_SQL = f"""
SELECT cluster, a.centre_log_theo, a.centre_days, a.point_count,
       (SELECT avg(avg_weekly_theo_win) FROM cohort WHERE list_contains(a.members, row_no))
           AS mean_theo,
       len(list_intersect(a.members, b.members)) AS shared_count
FROM ({_fit_sql("'all'", _EUCLIDEAN, "favg")}) a JOIN ({_KMEDIANS_QUERY}) b USING (cluster)
"""


def approx_kmedians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four approximate k-medians clusters, reaching near-exact cost in fewer data passes."""
    return model_tables.fit_kmedians_approx(
        load_cohort_features(spark, data_dir), FEATURES, SAVED_CENTROIDS
    )


def cost_curve_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-medians cost for each k up to 15 and identify the elbow of the curve."""
    max_clusters = CAMPAIGN.segmentation.max_clusters
    return model_tables.compute_cost_curve(
        load_cohort_features(spark, data_dir), FEATURES, max_clusters, SEED
    )


def kmedians_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters from ten random initialisations to assess segment stability."""
    seeds = range(SEED, SEED + 10)
    return model_tables.evaluate_restarts(
        load_cohort_features(spark, data_dir), FEATURES, clusters=4, seeds=seeds
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each saved segment to measure cluster separation."""
    return compute_mean_silhouettes(
        load_clustered_cohort(spark, data_dir), FEATURES, len(SAVED_CENTROIDS)
    )


def segment_personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each saved segment by brand, site and game category against the overall cohort."""
    attribute_cols = ("brand_id", "site_id", "top_category")
    return segments.profile_segments(
        load_clustered_cohort(spark, data_dir), attribute_cols
    )


SEGMENT_PERSONAS_SQL = f"""
WITH labelled AS ({LABELLED_COHORT_SQL})
SELECT cluster, attribute_name, attribute_value, count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cluster, attribute_name) AS share,
       share * (SELECT count(*) FROM labelled)
           / sum(count(*)) OVER (PARTITION BY attribute_name, attribute_value) AS share_index
FROM (SELECT cluster, unnest(['brand_id', 'site_id', 'top_category']) AS attribute_name,
             unnest([brand_id, site_id, top_category]) AS attribute_value FROM labelled)
GROUP BY cluster, attribute_name, attribute_value
"""
