"""Assign holdout groups and estimate the projection's assumptions from past campaigns."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.config import Assumptions
from playworth.functions.dates import count_days, day_bit
from playworth.functions.nulls import all_not_null
from playworth.functions.numbers import (
    ratio_or_null,
    stable_mean,
    deterministic_sum,
    integer_divide,
)
from playworth.operators.joins import join_dimension, union_by_name
from playworth.operators.ordered import RangePartitionedRows
from playworth.operators.play import get_daily_play_around_user_dates
from playworth.operators.versions import get_first_per_key

# Length of the window in which a campaign's effect on play is measured.
RESPONSE_DAYS = 7


def assign_holdout(users: DataFrame, control_share: Fraction, seed: int) -> DataFrame:
    """Flag a random share of each cluster, rounded down, as ``is_control``.

    Duplicate users take the cluster of their first row. Users are ranked by a seeded hash of
    their id, so the assignment does not depend on row order or partitioning. A user is held out
    at each rank where ``floor(rank * control_share)`` increases.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share is a share between 0 and 1")
    valid_users = users.where(F.isnotnull("ggpass_id")).select(
        "ggpass_id", "row_no", "cluster"
    )
    hashed_users = get_first_per_key(valid_users, "ggpass_id", "row_no").select(
        "ggpass_id", "cluster", F.xxhash64(F.lit(seed), "ggpass_id").alias("lot")
    )
    ordered_users = RangePartitionedRows.of(
        hashed_users, order=["lot", "ggpass_id"], group=["cluster"]
    )

    def count_controls(user_count: Column) -> Column:
        return integer_divide(
            user_count * control_share.numerator, control_share.denominator
        )

    is_control = count_controls(F.col("place")) > count_controls(F.col("place") - 1)
    return ordered_users.with_running_sums(place=F.lit(1)).rows.select(
        "ggpass_id", "cluster", is_control.alias("is_control")
    )


def compute_conversion_rates(bonus_offers: DataFrame) -> DataFrame:
    """Compute redemption and cash conversion rates per bonus amount and overall.

    The overall row has a null ``cb_amount``. The conversion factor is the product of
    ``success_rate`` (the share of redeemers with a cash payout) and ``premium`` (the cash paid to
    those users per unit of bonus).
    """
    sent_offers = bonus_offers.where(~F.col("is_control") & (F.col("cb_amount") > 0))
    is_redeemed = F.isnotnull("redeemed_at")
    is_cashed = is_redeemed & (F.col("cash_paid") > 0)
    total_cash = _sum_where("cash_paid", is_cashed)
    agg_exprs = [
        F.count("*").alias("offers"),
        F.count_if(is_redeemed).alias("redeemed"),
        F.count_if(is_cashed).alias("cashed"),
        ratio_or_null(F.count_if(is_redeemed), F.count("*")).alias("redemption_rate"),
        ratio_or_null(F.count_if(is_cashed), F.count_if(is_redeemed)).alias(
            "success_rate"
        ),
        ratio_or_null(total_cash, _sum_where("cb_amount", is_cashed)).alias("premium"),
        ratio_or_null(total_cash, _sum_where("cb_amount", is_redeemed)).alias(
            "cash_conversion_factor"
        ),
    ]
    # A rollup would omit the total row when there are no offers.
    return union_by_name(
        [sent_offers.groupBy("cb_amount").agg(*agg_exprs), sent_offers.agg(*agg_exprs)]
    )


def get_dated_offers(bonus_offers: DataFrame) -> DataFrame:
    """Return offers with a non-null user, experiment arm and send time, adding ``send_date``."""
    return bonus_offers.where(
        all_not_null("ggpass_id", "sent_at", "is_control")
    ).withColumn("send_date", F.col("sent_at").cast("date"))


def was_sent() -> Column:
    """Check whether a bonus was sent.

    If ``is_control`` is null, a positive bonus amount or a redemption counts as sent.
    """
    has_bonus_or_redemption = (F.col("cb_amount") > 0).eqNullSafe(True) | F.isnotnull(
        "redeemed_at"
    )
    return F.coalesce(~F.col("is_control"), has_bonus_or_redemption)


def get_user_send_dates(bonus_offers: DataFrame) -> DataFrame:
    """Select ``ggpass_id`` and the send date, as ``as_of``, from :func:`get_dated_offers`."""
    return get_dated_offers(bonus_offers).select(
        "ggpass_id", F.col("send_date").alias("as_of")
    )


def compute_pre_post_play(
    valued_play: DataFrame, bonus_offers: DataFrame, window_days: int
) -> DataFrame:
    """Compare each user's play before and after each of their send dates.

    ``days_after`` counts the days played in the ``window_days`` starting on ``send_date``.
    ``days_change`` and ``theo_change`` compare this window with the preceding one of equal length.
    Send dates with no play in either window are omitted.
    """
    offsets = range(-window_days, window_days)
    daily_play = get_daily_play_around_user_dates(
        valued_play, "theo_win", get_user_send_dates(bonus_offers), offsets
    )
    is_after = F.col("offset") >= 0
    theo = F.coalesce("amount", F.lit(0.0))
    day_mask = F.bit_or(day_bit(F.col("offset") + window_days))
    days_after = count_days(F.shiftright(day_mask, window_days))
    return (
        daily_play.withColumn("signed_theo", F.when(is_after, 1).otherwise(-1) * theo)
        .groupBy("ggpass_id", F.col("as_of").alias("send_date"))
        .agg(
            days_after.alias("days_after"),
            (2 * days_after - count_days(day_mask)).alias("days_change"),
            deterministic_sum(F.col("signed_theo")).alias("theo_change"),
        )
    )


def measure_lift(
    bonus_offers: DataFrame, valued_play: DataFrame, window_days: int = RESPONSE_DAYS
) -> DataFrame:
    """Estimate each campaign's lift in days played and theoretical win per offer.

    Uses difference-in-differences. An offer's change is the user's play in the ``window_days``
    starting on the send date minus their play in the preceding ``window_days``. Lift is the mean
    change in the treatment group minus the mean change in the control group.
    """
    is_treated = ~F.col("is_control")
    redeemed_count = F.count_if(is_treated & F.isnotnull("redeemed_at"))
    response_rate = ratio_or_null(redeemed_count, F.count_if(is_treated))
    lift_days = lift_over_controls("days_change")
    return (
        _with_play_changes(bonus_offers, valued_play, window_days)
        .groupBy("send_date")
        .agg(
            F.count_if(is_treated).alias("treated_offers"),
            F.count_if(~is_treated).alias("control_offers"),
            lift_days.alias("lift_days"),
            lift_over_controls("theo_change").alias("lift_theo"),
            ratio_or_null(lift_days, response_rate).alias("lift_days_per_responder"),
        )
    )


def compute_realised_roi(
    bonus_offers: DataFrame,
    valued_play: DataFrame,
    window_days: int = RESPONSE_DAYS,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compute each campaign's realised ROI from its measured lift and cash cost.

    ``gross_lift`` is the theoretical win lift from :func:`measure_lift`, totalled over all treated
    offers. A few high rollers can dominate it, so its standard error is also reported.
    ``unsettled_claims`` have no ``cash_paid`` yet, but ``offer_cost`` still includes their bonuses
    at the conversion rate of the campaign's settled claims, or the assumed rate if there are none.
    """
    is_treated = ~F.col("is_control")
    is_claimed = is_treated & F.isnotnull("redeemed_at")
    is_settled = is_claimed & all_not_null("cash_paid", "cb_amount")
    is_unsettled = is_claimed & F.isnull("cash_paid")
    observed_rate = ratio_or_null(
        _sum_where("cash_paid", is_settled), _sum_where("cb_amount", is_settled)
    )
    conversion_rate = F.coalesce(observed_rate, F.lit(assumptions.cash_conversion))
    cost = (
        _sum_where("cash_paid", is_treated)
        + _sum_where("cb_amount", is_unsettled) * conversion_rate
    )
    treated_count = F.count_if(is_treated)
    gross_lift = treated_count * lift_over_controls("theo_change")
    return (
        _with_play_changes(bonus_offers, valued_play, window_days)
        .groupBy("send_date")
        .agg(
            treated_count.alias("treated_offers"),
            gross_lift.alias("gross_lift"),
            (treated_count * lift_standard_error("theo_change")).alias(
                "gross_lift_error"
            ),
            F.count_if(is_unsettled).alias("unsettled_claims"),
            cost.alias("offer_cost"),
            (gross_lift - cost).alias("net_lift"),
            ratio_or_null(gross_lift - cost, cost).alias("roi"),
        )
    )


def lift_over_controls(metric_col: str) -> Column:
    """Return an aggregate expression for a column's treatment mean minus its control mean."""
    is_control = F.col("is_control")
    value = F.col(metric_col)
    return stable_mean(F.when(~is_control, value)) - stable_mean(
        F.when(is_control, value)
    )


def lift_standard_error(metric_col: str) -> Column:
    """Return the standard error of :func:`lift_over_controls`."""
    arms = [
        F.when(F.col("is_control") == arm, F.col(metric_col)) for arm in (False, True)
    ]
    return F.sqrt(sum(F.try_divide(F.var_samp(arm), F.count(arm)) for arm in arms))


def _with_play_changes(
    bonus_offers: DataFrame, valued_play: DataFrame, window_days: int
) -> DataFrame:
    play_changes = compute_pre_post_play(valued_play, bonus_offers, window_days)
    offers = join_dimension(
        get_dated_offers(bonus_offers), play_changes, ["ggpass_id", "send_date"]
    )
    return offers.fillna(0, subset=["days_change", "theo_change"])


def _sum_where(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
