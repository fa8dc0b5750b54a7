"""Segment users by behaviour, profile the segments and track migration between them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playworth.clustering.assignment import nearest_cluster, nearest_cluster_for_vector
from playworth.clustering.fitting import FitResult, fit_models
from playworth.clustering.points import Centroids, WeightedPoints, held_points
from playworth.clustering.seeding import sample_initial_centroids
from playworth.clustering.selection import cost_curve
from playworth.clustering.value_space import FEATURES, add_features
from playworth.config import Segmentation
from playworth.functions.frames import unbounded_frame
from playworth.functions.nulls import all_not_null
from playworth.operators.joins import join_dimension
from playworth.operators.offers import compute_cluster_offers
from playworth.operators.play import has_stake
from playworth.operators.users import compute_user_averages, meets_theo_threshold
from playworth.sources.scratch import materialise


class SegmentationResult(NamedTuple):
    """Users with ``cluster`` and ``cb_amount`` columns, plus the centroids in cluster order."""

    users: DataFrame
    chosen_k: int
    centres: Centroids
    converged: bool


def segment_users(
    users_df: DataFrame, config: Segmentation = Segmentation()
) -> SegmentationResult:
    """Cluster users by value and frequency, and assign each cluster a bonus amount.

    Unless configured, k is chosen by the elbow method. Non-empty clusters are numbered from 1 by
    ascending mean value, so there can be fewer than k. If there are fewer users than a configured
    k, they form one cluster with no centroid. ``users_df`` is read several times and should be
    materialised.
    """
    features_df = add_features(users_df)
    with held_points(features_df, FEATURES) as points:
        k, fit = _select_and_fit_model(points, config)
    label = nearest_cluster(FEATURES, fit.assigned_by) if fit.assigned_by else F.lit(0)
    labelled_df = features_df.withColumn("cluster", label)

    # There are at most k offers, so collect them and inline them in the plan as literals.
    offers = compute_cluster_offers(labelled_df, config.offer).collect()
    offers.sort(key=lambda row: (row.cluster_mean, row.cluster))
    ranked_clusters = F.lit([row.cluster for row in offers]).cast("array<int>")
    rank = F.array_position(ranked_clusters, F.col("cluster")).cast("int")
    offer_amounts = F.lit([row.offer_amount for row in offers]).cast("array<bigint>")
    segmented_df = labelled_df.select(
        "ggpass_id",
        rank.alias("cluster"),
        F.get(offer_amounts, rank - 1).alias("cb_amount"),
        *users_df.drop("ggpass_id").columns,
    )
    centroids = tuple(fit.centres[row.cluster] for row in offers if fit.centres)
    return SegmentationResult(segmented_df, k, centroids, fit.converged)


def segment_by_category_mix(
    gameplay_df: DataFrame, clusters: int, seed: int
) -> DataFrame:
    """Cluster users by ``shares``, their fraction of stakes per game category in name order.

    If there are fewer distinct share vectors than ``clusters``, all users go in cluster 0.
    """
    shares_df, category_count = _compute_category_shares(gameplay_df)
    label = F.lit(0)
    if category_count:
        with held_points(shares_df, ["shares"], vector_length=category_count) as points:
            initial_centroids = sample_initial_centroids(points, clusters, [seed])[seed]
            if len(set(initial_centroids)) == clusters:
                label = nearest_cluster_for_vector(
                    "shares", fit_models(points, {0: initial_centroids})[0].assigned_by
                )
    return shares_df.withColumn("cluster", label)


def profile_segments(labelled_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute the frequency distribution of each of the ``attributes`` within each cluster.

    ``share_index`` is a value's share of the cluster divided by its share of all users. An index
    above 1 means the value is over-represented in the cluster.
    """
    attribute_cols = ("attribute_name", "attribute_value")
    counts_df = (
        labelled_df.unpivot("cluster", list(attributes), *attribute_cols)
        .groupBy("cluster", *attribute_cols)
        .agg(F.count("*").alias("user_count"))
    )
    # These window partitions stay small, with one row per cluster.
    cluster_sizes_df = (
        counts_df.groupBy("cluster", "attribute_name")
        .agg(F.sum("user_count").alias("cluster_size"))
        .withColumn(
            "all_users",
            F.sum("cluster_size").over(Window.partitionBy("attribute_name")),
        )
    )
    overall_share = F.sum("user_count").over(
        Window.partitionBy(*attribute_cols)
    ) / F.col("all_users")
    share = F.col("user_count") / F.col("cluster_size")
    return join_dimension(
        counts_df, cluster_sizes_df, ["cluster", "attribute_name"]
    ).select(
        *counts_df.columns,
        share.alias("share"),
        (share / overall_share).alias("share_index"),
    )


def compute_segment_migration(
    user_weeks_df: DataFrame, centroids: Centroids, min_weekly_theo: float
) -> DataFrame:
    """Count month-over-month user transitions between each pair of segments.

    A user is ``idle`` in a month with no active week, ``low`` if below the value threshold, and
    otherwise ``c<n>`` for the nearest saved centroid. Users idle in both months are not counted.
    """
    user_months_df = compute_user_averages(
        user_weeks_df.withColumn("month", F.trunc("game_week", "month")), ["month"]
    )
    cluster_name = F.concat(
        F.lit("c"), nearest_cluster(FEATURES, centroids).cast("string")
    )
    segment = F.when(meets_theo_threshold(min_weekly_theo), cluster_name).otherwise(
        "low"
    )
    # Emit each month twice: as the target of one transition and as the source of the next.
    transitions_df = add_features(user_months_df).select(
        "ggpass_id",
        segment.alias("segment"),
        F.posexplode(F.array("month", F.add_months("month", 1))).alias(
            "is_start", "to_month"
        ),
    )

    def segment_or_idle(is_start: int) -> Column:
        active_segment = F.max(F.when(F.col("is_start") == is_start, F.col("segment")))
        return F.coalesce(active_segment, F.lit("idle"))

    counts_df = (
        transitions_df.groupBy("ggpass_id", "to_month")
        .agg(
            segment_or_idle(1).alias("from_segment"),
            segment_or_idle(0).alias("to_segment"),
        )
        .groupBy("to_month", "from_segment", "to_segment")
        .agg(F.count("*").alias("user_count"))
    )
    # Drop transitions into the first month and out of the last, where one side is unobserved.
    month = F.col("to_month")
    full_window = unbounded_frame(Window.orderBy(month))
    is_observed = (month > F.min(month).over(full_window)) & (
        month < F.max(month).over(full_window)
    )
    return (
        counts_df.withColumn("observed", is_observed).where("observed").drop("observed")
    )


def _select_and_fit_model(
    points: WeightedPoints, config: Segmentation
) -> tuple[int, FitResult]:
    k = config.clusters
    seed = config.seed
    max_iterations = config.max_iterations
    if k is None:
        curve = cost_curve(points, config.max_clusters, seed, max_iterations)
        return next((point.k, point.fit) for point in curve if point.is_chosen)
    if points.count < k:
        return k, FitResult((), ())
    return (
        k,
        fit_models(
            points,
            sample_initial_centroids(points, k, [seed]),
            max_iterations=max_iterations,
        )[seed],
    )


def _compute_category_shares(gameplay_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each user's ``shares`` and the category count, which bounds every collected array."""
    stakes_df = materialise(
        gameplay_df.where(all_not_null("ggpass_id", "category_id") & has_stake())
        .groupBy("ggpass_id", "category_id")
        .agg(
            (F.sum("bet") * 10 ** gameplay_df.schema["bet"].dataType.scale).alias(
                "units"
            )
        )
    )
    categories_df = stakes_df.select("category_id").distinct()
    sorted_categories = categories_df.agg(
        F.sort_array(F.collect_list("category_id"))
    ).scalar()
    # Integers cast to double exactly, so equal proportions produce identical shares.
    stake_entries = F.collect_list(
        F.struct("category_id", F.col("units").cast("double"))
    )
    user_stakes_df = stakes_df.groupBy("ggpass_id").agg(
        F.map_from_entries(stake_entries).alias("parts"),
        F.sum("units").cast("double").alias("total"),
    )

    def category_share(category: Column) -> Column:
        return F.coalesce(F.try_element_at("parts", category), F.lit(0.0)) / F.col(
            "total"
        )

    shares = F.transform("categories", category_share).alias("shares")
    return (
        user_stakes_df.withColumn("categories", sorted_categories).select(
            "ggpass_id", shares
        ),
        categories_df.count(),
    )
