"""Uplift model that selects the bonus maximising each user's net incremental theoretical win.

A bonus affects play only if it is redeemed, so its effect is estimated in two stages. The first
model predicts the probability that a user redeems a bonus of a given amount. The second regresses
active days in the week after a mailing on the user's activity features and that probability, which
is 0 for the randomised control group. The probability's coefficient is the incremental play per
redemption. Large bonuses historically went to highly active players; both models include activity
features and the control group provides a baseline, so this selection bias is not counted as uplift.
"""

from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playworth.functions.numbers import ratio_or_zero
from playworth.models.habits import ACTIVITY_FEATURES, compute_activity_features
from playworth.models.quality import UpliftMetrics
from playworth.models.redemption import (
    build_offer_features,
    fit_redemption,
    with_bonus_features,
)
from playworth.models.scorecard import Scorecard
from playworth.operators.experiments import (
    RESPONSE_DAYS,
    lift_standard_error,
    lift_over_controls,
    compute_pre_post_play,
)
from playworth.operators.joins import join_dimension
from playworth.sources.scratch import materialise


class _ResponseModel(NamedTuple):
    """A redemption probability model and the incremental active days per redemption."""

    redemption: Scorecard
    days_per_redemption: float

    @classmethod
    def fit(cls, offers: DataFrame) -> Self:
        redemption_model = fit_redemption(offers)
        probability = F.when(F.col("is_control"), 0.0).otherwise(
            redemption_model.score()
        )
        feature_cols = (*ACTIVITY_FEATURES, "active_days", "chance")
        train_df = offers.withColumn("chance", probability)
        activity_model = Scorecard.fit(
            train_df, feature_cols, F.col("days_after"), logistic=False
        )
        return cls(redemption_model, activity_model.weights.get("chance", 0.0))


def get_completed_offers(
    bonus_offers: DataFrame, gameplay_with_theo: DataFrame, as_of: date
) -> DataFrame:
    """Return offers whose response window ended by ``as_of``, with user features and outcomes."""
    completed = bonus_offers.where(
        F.date_add(F.col("sent_at").cast("date"), RESPONSE_DAYS) <= as_of
    )
    features = build_offer_features(completed, gameplay_with_theo, "theo_win")
    outcomes = compute_pre_post_play(gameplay_with_theo, completed, RESPONSE_DAYS).drop(
        "theo_change"
    )
    offers = join_dimension(features, outcomes, ["ggpass_id", "send_date"])
    return materialise(offers.fillna(0, subset=["days_after", "days_change"]))


def select_best_offers(
    offers: DataFrame, gameplay_with_theo: DataFrame, as_of: date
) -> DataFrame:
    """Select the bonus amount with the highest expected net uplift for each recently active user.

    Candidate amounts come from ``offers``, the output of :func:`get_completed_offers`.
    ``cb_amount`` is 0 if no bonus has a positive net uplift. The other columns are expected values
    for the selected bonus: incremental days are valued at the user's daily theoretical win, and
    cost is the amount times the redemption probability times the observed cash conversion rate.
    """
    model = _ResponseModel.fit(offers)
    sent = offers.where(~F.col("is_control") & (F.col("cb_amount") > 0))
    # Bonus amounts are integers, so the maximum amount bounds the size of the collected set.
    amounts = sent.agg(
        F.array_append(F.collect_set("cb_amount"), F.lit(0).cast("bigint"))
    ).scalar()
    users = compute_activity_features(
        gameplay_with_theo, [as_of], "theo_win"
    ).withColumn("sizes", amounts)
    candidates = with_bonus_features(users.withColumn("cb_amount", F.explode("sizes")))
    probability = F.when(F.col("cb_amount") > 0, model.redemption.score()).otherwise(
        0.0
    )
    extra_days = F.col("probability") * model.days_per_redemption
    extra_theo = extra_days * F.col("daily_amount")
    cost = (
        F.col("probability")
        * F.col("cb_amount")
        * sent.agg(_cash_conversion_rate()).first()[0]
    )
    offer_struct = F.struct(
        "cb_amount",
        "probability",
        extra_days.alias("extra_days"),
        extra_theo.alias("extra_theo"),
        cost.alias("expected_cost"),
        (extra_theo - cost).alias("net_uplift"),
    )
    return (
        candidates.withColumn("probability", probability)
        .groupBy("ggpass_id")
        .agg(
            F.min_by(offer_struct, F.struct(cost - extra_theo, "cb_amount")).alias(
                "best"
            )
        )
        .select("ggpass_id", "best.*")
    )


def evaluate_holdout_uplift(offers: DataFrame) -> UpliftMetrics:
    """Hold out the latest mailing and compare its predicted lift with the observed lift.

    ``offers`` is the output of :func:`get_completed_offers`.
    """
    (holdout_date,) = offers.agg(F.max("send_date").cast("string")).first()
    is_holdout = F.col("send_date") == F.lit(holdout_date).cast("date")
    model = _ResponseModel.fit(offers.where(~is_holdout))
    is_treated = ~F.col("is_control")
    metrics = offers.where(is_holdout).agg(
        F.count_if(is_treated),
        F.avg(F.when(is_treated, model.redemption.score())) * model.days_per_redemption,
        lift_over_controls("days_change"),
        lift_standard_error("days_change"),
    )
    return UpliftMetrics(holdout_date, *metrics.first())


def _cash_conversion_rate() -> Column:
    """Return an aggregate expression for the cash paid per unit of bonus on settled claims."""
    is_settled = F.col("redeemed") & F.isnotnull("cash_paid")
    paid, offered = (
        F.sum(F.when(is_settled, F.col(name))) for name in ("cash_paid", "cb_amount")
    )
    return ratio_or_zero(paid, offered)
