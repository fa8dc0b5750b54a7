"""Point-in-time features describing a user's recent activity at a given ``as_of`` date.

Features only use gameplay dated before ``as_of``, which prevents data leakage. They are scaled so
that 0 represents a user with no recent activity.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.functions.dates import count_days, day_bit
from playworth.functions.numbers import log_scale, deterministic_sum
from playworth.operators.play import (
    get_daily_play_around_dates,
    get_daily_play_around_user_dates,
)

LOOKBACK_DAYS = 56
ACTIVE_DAYS = 28

_LOOKBACK_OFFSETS = range(-LOOKBACK_DAYS, 0)

ACTIVITY_FEATURES = (
    "log_days_7",
    "log_days_14",
    "log_days_28",
    "log_days_56",
    "freshness",
    "log_tenure",
    "log_amount_7",
    "log_amount_28",
    "log_daily_amount",
)


def compute_activity_features(
    gameplay: DataFrame, as_of_dates: Sequence[date | str], amount_col: str
) -> DataFrame:
    """Compute :data:`ACTIVITY_FEATURES` for users who played in each ``as_of`` date's lookback.

    ``amount_col`` is the monetary column to aggregate. The result also includes ``idle_days``,
    ``active_days`` and ``daily_amount``, the average amount per active day.
    """
    return _aggregate_activity_features(
        get_daily_play_around_dates(
            gameplay, amount_col, as_of_dates, _LOOKBACK_OFFSETS
        )
    )


def compute_point_in_time_features(
    gameplay: DataFrame, user_dates: DataFrame, amount_col: str
) -> DataFrame:
    """Compute activity features for only the ``ggpass_id`` and ``as_of`` pairs in ``user_dates``.

    The columns are the same as for :func:`compute_activity_features`.
    """
    return _aggregate_activity_features(
        get_daily_play_around_user_dates(
            gameplay, amount_col, user_dates, _LOOKBACK_OFFSETS
        )
    )


def build_active_user_snapshots(
    gameplay: DataFrame, as_of: date, horizon_days: int, amount_col: str
) -> DataFrame:
    """Return features and outcomes for the users active on ``as_of`` and one horizon earlier.

    The earlier snapshot is flagged ``is_training``: its horizon ends the day before ``as_of``. The
    outcomes ``later_rows`` and ``later_amount`` are null for users with no play in the horizon.
    """
    horizon = timedelta(days=horizon_days)
    training_date = as_of - horizon
    play_date = F.col("aggregated_at")
    outcomes = (
        gameplay.where((play_date >= training_date) & (play_date < as_of + horizon))
        .groupBy(
            "ggpass_id",
            F.when(play_date < as_of, training_date).otherwise(as_of).alias("as_of"),
        )
        .agg(F.count("*").alias("later_rows"), F.sum(amount_col).alias("later_amount"))
    )
    return (
        compute_activity_features(gameplay, [training_date, as_of], amount_col)
        .where(F.col("idle_days") <= ACTIVE_DAYS)
        .join(outcomes, ["ggpass_id", "as_of"], "left")
        .withColumn("is_training", F.col("as_of") < as_of)
    )


def _aggregate_activity_features(daily_play: DataFrame) -> DataFrame:
    days_ago = -F.col("offset")

    def count_active_days(days: int) -> Column:
        return count_days(F.bit_or(day_bit(days_ago - 1)).bitwiseAND(2**days - 1))

    def sum_amount(days: int) -> Column:
        return F.greatest(
            deterministic_sum(F.when(days_ago <= days, F.col("amount"))), F.lit(0.0)
        )

    daily_amount = sum_amount(LOOKBACK_DAYS) / count_active_days(LOOKBACK_DAYS)
    return daily_play.groupBy("ggpass_id", "as_of").agg(
        *[
            F.log1p(count_active_days(days)).alias(f"log_days_{days}")
            for days in (7, 14, 28, 56)
        ],
        F.log((LOOKBACK_DAYS + 1) / F.min(days_ago)).alias("freshness"),
        F.log1p(F.max(days_ago)).alias("log_tenure"),
        *[log_scale(sum_amount(days)).alias(f"log_amount_{days}") for days in (7, 28)],
        log_scale(daily_amount).alias("log_daily_amount"),
        F.min(days_ago).alias("idle_days"),
        count_active_days(LOOKBACK_DAYS).alias("active_days"),
        daily_amount.alias("daily_amount"),
    )
