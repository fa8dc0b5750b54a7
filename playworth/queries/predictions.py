"""Queries that train predictive models and evaluate each on a held-out time period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from playworth.plans import learn
from playworth.queries.standard import REPORT_DATE
from playworth.sources.scratch import new_scratch_path
from playworth.sources.warehouse import Warehouse

# Offers sent on or after this date are scored and excluded from training.
OFFER_CUTOFF = date(2026, 1, 1)

# The prediction horizon covers the last four weeks of gameplay, so it can be backtested on actuals.
HORIZON_DAYS = 28
PREDICTION_DATE = REPORT_DATE - timedelta(days=HORIZON_DAYS - 1)


def redemption_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent offer's redemption probability, replacing the flat redemption rate.

    Also saves the trained model.
    """
    output_dir = new_scratch_path(spark, "redemption")
    return learn.run_redemption_model(
        Warehouse(spark, data_dir), OFFER_CUTOFF, output_dir
    )


def lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's probability of not playing in the next four weeks."""
    output_dir = new_scratch_path(spark, "lapse-risk")
    return learn.run_lapse_model(
        Warehouse(spark, data_dir), PREDICTION_DATE, HORIZON_DAYS, output_dir
    )


def theo_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active user's theoretical win over the next four weeks."""
    output_dir = new_scratch_path(spark, "forecast")
    return learn.run_value_forecast(
        Warehouse(spark, data_dir), PREDICTION_DATE, HORIZON_DAYS, output_dir
    )


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each user's bonus for the next mailing to maximise theoretical win net of cost."""
    as_of = REPORT_DATE + timedelta(days=1)
    output_dir = new_scratch_path(spark, "uplift")
    return learn.run_uplift_model(Warehouse(spark, data_dir), as_of, output_dir)
