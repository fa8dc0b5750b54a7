"""Compute offers and summary statistics per cluster, and select an audience within a budget.

A *user list* has a row per user with ``avg_weekly_theo_win`` and ``avg_weekly_days_played``, and
where needed a ``cluster`` and a bonus ``cb_amount``. Uploaded lists may contain duplicate users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.config import Assumptions, OfferPolicy
from playworth.functions.money import offer_amount
from playworth.functions.numbers import finite_or_null, is_finite, stable_mean
from playworth.operators.joins import broadcast_if_small, join_dimension
from playworth.operators.ordered import RangePartitionedRows, compute_exact_medians
from playworth.operators.versions import get_first_per_key

THEO_COL = "avg_weekly_theo_win"
DAYS_COL = "avg_weekly_days_played"

SUMMARY_COLUMNS = (
    "cluster",
    "avg_weekly_theo_win_mean",
    "avg_weekly_theo_win_median",
    "avg_weekly_theo_win_min",
    "avg_weekly_theo_win_max",
    "user_count",
    "avg_weekly_days_played_mean",
    "avg_weekly_days_played_median",
    "cb_amount",
    "avg_weekly_days_played_min",
    "avg_weekly_days_played_max",
)


def compute_cluster_means(users: DataFrame) -> DataFrame:
    """Compute each cluster's mean weekly theoretical win as ``cluster_mean``."""
    return (
        _filter_valid_users(users)
        .groupBy("cluster")
        .agg(stable_mean(F.col(THEO_COL)).alias("cluster_mean"))
    )


def compute_cluster_offers(
    users: DataFrame, policy: OfferPolicy = OfferPolicy()
) -> DataFrame:
    """Add each cluster's ``offer_amount`` to the result of :func:`compute_cluster_means`."""
    offer = offer_amount(F.col("cluster_mean"), policy)
    return compute_cluster_means(users).withColumn("offer_amount", offer)


def rank_clusters(users: DataFrame, policy: OfferPolicy = OfferPolicy()) -> DataFrame:
    """Rank the result of :func:`compute_cluster_offers` by ascending mean, starting at 1.

    Scales to any number of clusters.
    """
    ordered_clusters = RangePartitionedRows.of(
        compute_cluster_offers(users, policy), ["cluster_mean", "cluster"]
    )
    return ordered_clusters.with_running_sums(place=F.lit(1)).rows.select(
        "cluster",
        F.col("place").cast("int").alias("cluster_rank"),
        "cluster_mean",
        "offer_amount",
    )


def assign_offers(users: DataFrame, policy: OfferPolicy = OfferPolicy()) -> DataFrame:
    """Join the cluster rank, mean and offer to users with a cluster and a finite theoretical win."""
    cluster_offers = broadcast_if_small(rank_clusters(users, policy))
    return join_dimension(
        _filter_valid_users(users), cluster_offers, ["cluster"], "inner"
    )


def cluster_summary(users: DataFrame) -> DataFrame:
    """Compute each cluster's size, bonus, and exact theoretical win and days played statistics.

    Non-finite theoretical win and days played values are ignored.
    """
    cleaned_users = users.where(F.isnotnull("cluster")).withColumns(
        {name: finite_or_null(F.col(name)) for name in (THEO_COL, DAYS_COL)}
    )
    statistics = cleaned_users.groupBy("cluster").agg(
        F.count(THEO_COL).alias("user_count"),
        F.max("cb_amount").alias("cb_amount"),
        *[
            agg_func(F.col(name)).alias(f"{name}_{suffix}")
            for name in (THEO_COL, DAYS_COL)
            for suffix, agg_func in (
                ("mean", stable_mean),
                ("min", F.min),
                ("max", F.max),
            )
        ],
    )
    unpivoted = cleaned_users.unpivot(
        "cluster", [THEO_COL, DAYS_COL], "measure", "value"
    )
    medians = (
        compute_exact_medians(unpivoted, ["cluster", "measure"], "value")
        .groupBy("cluster")
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(
                    f"{name}_median"
                )
                for name in (THEO_COL, DAYS_COL)
            ]
        )
    )
    return statistics.join(medians, "cluster", "left").select(*SUMMARY_COLUMNS)


def compare_policies(
    users: DataFrame,
    policy: OfferPolicy = OfferPolicy(),
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compare the cost and fit of four bonus policies: manual, flat, per cluster and per user.

    ``mean_gap`` is the mean absolute difference between an offer and the user's theoretical win
    times the policy rate, unrounded. ``overpaid`` and ``underpaid`` count the users offered more
    and less than under the per-user policy.
    """
    theo = F.col(THEO_COL)
    individual_offer = offer_amount(theo, policy)
    cluster_means = broadcast_if_small(compute_cluster_means(users))
    offers = join_dimension(
        _filter_valid_users(users), cluster_means, ["cluster"], "inner"
    ).select(
        THEO_COL,
        F.coalesce("cb_amount", F.lit(0)).alias("manual"),
        offer_amount(
            _filter_valid_users(users).agg(stable_mean(theo)).scalar(), policy
        ).alias("flat"),
        offer_amount(F.col("cluster_mean"), policy).alias("segment"),
        individual_offer.alias("individual"),
    )
    offer = F.col("offer")
    expected_cost = (
        F.sum(offer) * assumptions.redemption_rate * assumptions.cash_conversion
    )
    return (
        offers.unpivot(THEO_COL, None, "policy", "offer")
        .groupBy("policy")
        .agg(
            F.sum(offer).alias("total_bonus"),
            expected_cost.alias("expected_cost"),
            stable_mean(F.abs(offer - theo * policy.rate)).alias("mean_gap"),
            F.count_if(offer > individual_offer).alias("overpaid"),
            F.count_if(offer < individual_offer).alias("underpaid"),
        )
    )


def select_audience_within_budget(users: DataFrame, budget_share: float) -> DataFrame:
    """Select users by descending ``score`` within a budget of ``budget_share`` of all bonuses.

    ``score`` is a user's theoretical win per day played divided by their bonus. Selection stops at
    the first user who would exceed the budget, even if a later, smaller bonus would fit.
    """
    eligible_users = users.where(F.isnotnull("ggpass_id") & (F.col("cb_amount") > 0))
    for name in (THEO_COL, DAYS_COL):
        eligible_users = eligible_users.where(
            is_finite(F.col(name)) & (F.col(name) > 0)
        )
    adt = (F.col(THEO_COL) / F.col(DAYS_COL)).alias("adt")
    deduplicated_users = get_first_per_key(
        eligible_users.select("ggpass_id", "row_no", "cb_amount", adt),
        "ggpass_id",
        "row_no",
    )
    score = F.col("adt") / F.col("cb_amount")
    candidates = deduplicated_users.withColumns({"score": score, "best_first": -score})
    return (
        RangePartitionedRows.of(candidates, order=["best_first", "row_no"])
        .with_running_sums(priority=F.lit(1), running_bonus=F.col("cb_amount"))
        .rows.where(
            F.col("running_bonus") <= F.col("running_bonus_total") * budget_share
        )
        .select("ggpass_id", "priority", "cb_amount", "adt", "score", "running_bonus")
    )


def _filter_valid_users(users: DataFrame) -> DataFrame:
    return users.where(F.isnotnull("cluster") & is_finite(F.col(THEO_COL)))
