"""Measure the uplift of each bonus size from test mailings with randomly assigned sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playworth.functions.nulls import all_not_null
from playworth.functions.numbers import ratio_or_null, deterministic_sum
from playworth.operators.joins import join_dimension
from playworth.operators.play import get_daily_play_around_user_dates

# Lower bounds of the user value bands, in weekly theoretical win.
VALUE_BANDS = (10, 100, 1000)

_LOOKBACK_WEEKS = 4


def compute_bonus_size_returns(
    trials: DataFrame, gameplay_with_theo: DataFrame, bands: Sequence[int] = VALUE_BANDS
) -> DataFrame:
    """Compute the mean outcome relative to the control group, per value band and bonus size.

    ``value_band`` is the highest of ``bands`` reached by a user's weekly theoretical win over the
    four weeks before the mailing, or 0. ``net_uplift`` is incremental theoretical win minus
    incremental cash paid, reported with its standard error. ``is_best`` flags the highest net
    uplift in each band, if it is positive. Sizes were assigned with equal probability regardless of
    user history, so they can be compared without a model.
    Trials with a null in any column are dropped, and a band without controls has null effects.
    """
    send_date = F.col("sent_at").cast("date")
    valid_trials = trials.where(all_not_null(*trials.columns)).withColumn(
        "as_of", send_date
    )
    baseline = (
        get_daily_play_around_user_dates(
            gameplay_with_theo, "theo_win", valid_trials, range(-7 * _LOOKBACK_WEEKS, 0)
        )
        .groupBy("ggpass_id", "as_of")
        .agg(
            (deterministic_sum(F.col("amount")) / _LOOKBACK_WEEKS).alias("weekly_theo")
        )
    )
    band = F.greatest(
        F.lit(0), *[F.when(F.col("weekly_theo") >= bound, bound) for bound in bands]
    )
    net_theo = F.col("theo_win") - F.col("cash_paid")
    arm_size = F.count("*")
    outcomes = {
        "extra_days": "days_played",
        "extra_theo": "theo_win",
        "net_uplift": net_theo,
    }
    arms = (
        join_dimension(valid_trials, baseline, ["ggpass_id", "as_of"])
        .groupBy(band.alias("value_band"), "cb_amount")
        .agg(
            arm_size.alias("trials"),
            *[
                ratio_or_null(F.sum(value), arm_size).alias(name)
                for name, value in outcomes.items()
            ],
            (F.var_samp(net_theo) / arm_size).alias("variance"),
        )
    )
    # Each window partition holds only one row per bonus size.
    band_window = Window.partitionBy("value_band")
    is_control = F.col("cb_amount") == 0
    control = F.max(F.when(is_control, F.struct(*outcomes, "variance"))).over(
        band_window
    )
    is_top_ranked = (
        F.row_number().over(band_window.orderBy(F.desc("net_uplift"), "cb_amount")) == 1
    )
    return (
        arms.withColumn("control", control)
        .where(~is_control)
        .select(
            "value_band",
            "cb_amount",
            "trials",
            *[
                (F.col(name) - F.col(f"control.{name}")).alias(name)
                for name in outcomes
            ],
            F.sqrt(F.col("variance") + F.col("control.variance")).alias(
                "net_uplift_error"
            ),
        )
        .withColumn(
            "is_best", is_top_ranked & (F.col("net_uplift") > 0).eqNullSafe(True)
        )
    )
