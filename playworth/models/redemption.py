"""Predict bonus redemption from the bonus amount and the user's activity before the send date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.models.habits import ACTIVITY_FEATURES, compute_point_in_time_features
from playworth.models.scorecard import Scorecard
from playworth.operators.experiments import get_dated_offers, get_user_send_dates
from playworth.operators.joins import join_dimension
from playworth.sources.scratch import materialise

_FEATURES = (*ACTIVITY_FEATURES, "log_bonus", "bonus_unknown")


def with_bonus_features(offers: DataFrame) -> DataFrame:
    """Add the features derived from ``cb_amount``."""
    return offers.withColumns(
        {
            "log_bonus": F.log1p(F.greatest("cb_amount", F.lit(0))),
            "bonus_unknown": F.isnull("cb_amount").cast("double"),
        }
    )


def build_offer_features(
    bonus_offers: DataFrame, gameplay: DataFrame, amount_col: str = "bet"
) -> DataFrame:
    """Return offers with the model's features as of their send date and the ``redeemed`` label."""
    offers = get_dated_offers(bonus_offers).withColumn(
        "redeemed", F.isnotnull("redeemed_at")
    )
    activity_features = compute_point_in_time_features(
        gameplay, get_user_send_dates(bonus_offers), amount_col
    )
    activity_features = activity_features.withColumnRenamed("as_of", "send_date")
    offer_features = join_dimension(
        offers, activity_features, ["ggpass_id", "send_date"]
    )
    return with_bonus_features(
        offer_features.fillna(0, subset=[*ACTIVITY_FEATURES, "active_days"])
    )


def fit_redemption(offer_features: DataFrame) -> Scorecard:
    """Fit the redemption model on sent offers, excluding the control group."""
    sent_offers = offer_features.where(~F.col("is_control"))
    return Scorecard.fit(sent_offers, _FEATURES, F.col("redeemed"), logistic=True)


def score_offers(offer_features: DataFrame, model: Scorecard) -> DataFrame:
    """Return the ``probability`` that each offer is redeemed."""
    return offer_features.select(
        "offer_id", "ggpass_id", "redeemed", model.score().alias("probability")
    )


def predict_redemption_propensity(
    bonus_offers: DataFrame, gameplay: DataFrame, cutoff: date
) -> tuple[Scorecard, DataFrame]:
    """Train on the offers sent before ``cutoff`` and score those sent on or after it."""
    offer_features = materialise(
        build_offer_features(bonus_offers.where(~F.col("is_control")), gameplay)
    )
    model = fit_redemption(offer_features.where(F.col("send_date") < cutoff))
    return model, score_offers(
        offer_features.where(F.col("send_date") >= cutoff), model
    )
