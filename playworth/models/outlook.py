"""Predict lapse (churn) risk and future theoretical win for active users.

Both models are trained on the users who were active one horizon before ``as_of``, whose outcomes
are known by ``as_of``, and score the users active on ``as_of``. Gameplay from ``as_of`` onwards is
only used for the actual-outcome columns.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playworth.functions.money import get_sum_type
from playworth.functions.numbers import log_scale
from playworth.models.habits import ACTIVITY_FEATURES, build_active_user_snapshots
from playworth.models.scorecard import Scorecard
from playworth.sources.scratch import materialise

# Cap on log10 forecasts: no theoretical win total has more digits than this.
_MAX_LOG_THEO = 27.0


def predict_lapse_risk(
    gameplay: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Return each active user's ``probability`` of no play in the horizon, and if they ``lapsed``."""
    snapshots = materialise(
        build_active_user_snapshots(gameplay, as_of, horizon_days, "bet").drop(
            "later_amount"
        )
    )
    lapsed = F.isnull("later_rows")
    model = Scorecard.fit(
        snapshots.where("is_training"), ACTIVITY_FEATURES, lapsed, logistic=True
    )
    return snapshots.where(~F.col("is_training")).select(
        "ggpass_id", lapsed.alias("lapsed"), model.score().alias("probability")
    )


def forecast_theo(
    gameplay_with_theo: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Return each active user's ``predicted_theo`` and ``actual_theo`` over the horizon.

    The model is fitted on a log scale, so it predicts a user's typical value and a few high
    rollers do not dominate the fit.
    """
    snapshots = materialise(
        build_active_user_snapshots(gameplay_with_theo, as_of, horizon_days, "theo_win")
    )
    actual = F.greatest("later_amount", F.lit(0)).cast(
        get_sum_type(gameplay_with_theo, "theo_win")
    )
    model = Scorecard.fit(
        snapshots.where("is_training"),
        ACTIVITY_FEATURES,
        log_scale(actual),
        logistic=False,
    )
    log_theo = F.least(F.greatest(model.score(), F.lit(0.0)), F.lit(_MAX_LOG_THEO))
    return snapshots.where(~F.col("is_training")).select(
        "ggpass_id",
        actual.alias("actual_theo"),
        (F.pow(10.0, log_theo) - 1).alias("predicted_theo"),
    )
