"""Aggregate weekly rows to one row per user and select campaign audiences."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import Assumptions
from playworth.functions.numbers import (
    ratio_or_null,
    ratio_or_zero,
    stable_mean,
    deterministic_sum,
)
from playworth.functions.picks import first_non_null
from playworth.operators.joins import join_dimension
from playworth.operators.play import has_stake

USER_ATTRIBUTES = ("brand_id", "site_id", "nickname", "cid", "top_category")


def meets_theo_threshold(min_weekly_theo: float) -> Column:
    """Check whether a user's mean weekly theoretical win meets the bonus threshold."""
    return F.col("avg_weekly_theo_win") >= min_weekly_theo


def compute_user_averages(weekly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``week_rows``, mean theoretical win and mean days played per user.

    Accepts a batch or streaming DataFrame. Means cover existing rows only; inactive weeks are not
    zero-filled. Rows with a null user id are ignored.
    """
    return (
        weekly.where(F.isnotnull("ggpass_id"))
        .groupBy(*by, "ggpass_id")
        .agg(F.count("*").alias("week_rows"), *_weekly_mean_exprs(weekly))
    )


def build_user_features(
    weekly: DataFrame, min_weekly_theo: float, position: str = "line_no"
) -> DataFrame:
    """Aggregate cleaned weekly rows into averages, attributes and totals per user.

    Only users who meet ``min_weekly_theo`` are returned. Each attribute independently takes its
    first non-null value, ordered by ``position``. ``avg_weekly_adt`` is the mean of the weekly
    ratios, while ``overall_adt`` is the ratio of the sums, which gives busy weeks more weight.
    """
    theo = deterministic_sum(F.col("theo_win"))
    days = deterministic_sum(F.col("days_played"))
    return (
        weekly.where(F.isnotnull("ggpass_id"))
        .groupBy("ggpass_id")
        .agg(
            *_weekly_mean_exprs(weekly),
            stable_mean(F.col("adt")).alias("avg_weekly_adt"),
            *[first_non_null(name, position).alias(name) for name in USER_ATTRIBUTES],
            theo.alias("overall_theo_win"),
            ratio_or_zero(theo, days).alias("overall_adt"),
            days.alias("overall_days_played"),
        )
        .where(meets_theo_threshold(min_weekly_theo))
    )


def find_lapsed_users(
    weekly: DataFrame,
    gameplay: DataFrame,
    today: date,
    min_idle_days: int,
    min_weekly_theo: float,
) -> DataFrame:
    """Find users in the weekly extract who meet the theo threshold but no longer bet anywhere."""
    idle_users = (
        gameplay.where(has_stake())
        .groupBy("ggpass_id")
        .agg(F.max("aggregated_at").alias("last_played"))
        .withColumn("idle_days", F.datediff(F.lit(today), "last_played"))
        .where(F.col("idle_days") >= min_idle_days)
    )
    target_users = compute_user_averages(_filter_valid_user_ids(weekly)).where(
        meets_theo_threshold(min_weekly_theo)
    )
    return target_users.drop("week_rows").join(idle_users, "ggpass_id")


def summarise_provider_audiences(
    provider_weeks: DataFrame,
    min_weekly_theo: float,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Summarise the size and value of the campaign audience for each ``provider``.

    ``exclusive_users`` counts the targeted users who are not targeted for any other provider.
    """
    users = compute_user_averages(
        _filter_valid_user_ids(provider_weeks), by=["provider"]
    )
    is_targeted = meets_theo_threshold(min_weekly_theo)
    campaign_counts = users.groupBy("ggpass_id").agg(
        F.count_if(is_targeted).alias("campaigns")
    )
    pooled_adt = ratio_or_null(
        deterministic_sum(F.when(is_targeted, F.col("avg_weekly_theo_win"))),
        deterministic_sum(F.when(is_targeted, F.col("avg_weekly_days_played"))),
    )
    extra_days = (
        F.col("targeted_users") * assumptions.redemption_rate * assumptions.lift_days
    )
    return (
        join_dimension(users, campaign_counts, ["ggpass_id"], "inner")
        .groupBy("provider")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(is_targeted).alias("targeted_users"),
            F.count_if(is_targeted & (F.col("campaigns") == 1)).alias(
                "exclusive_users"
            ),
            pooled_adt.alias("pooled_adt"),
        )
        .withColumn("gross_lift", extra_days * F.col("pooled_adt"))
    )


def _filter_valid_user_ids(weekly: DataFrame) -> DataFrame:
    """Drop rows with a null or empty user id, as the CSV export treats both as missing."""
    return weekly.where(F.col("ggpass_id") != "")


def _weekly_mean_exprs(weekly: DataFrame) -> list[Column]:
    dtypes = dict(weekly.dtypes)
    means = []
    for name in ("theo_win", "days_played"):
        # Decimal and integer sums are already exact, so only doubles need deterministic_sum.
        total = (
            deterministic_sum(F.col(name)) if dtypes[name] == "double" else F.sum(name)
        )
        means.append(ratio_or_null(total, F.count(name)).alias(f"avg_weekly_{name}"))
    return means
