"""Model training jobs. Each job returns its predictions and reports evaluation metrics.

Metrics are logged and written to ``quality.json`` in the job's output folder. They are meaningful
only once the prediction period has ended.
"""

import logging
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playworth.config import DEFAULT_RTP
from playworth.functions.numbers import log_scale
from playworth.models import outlook, redemption, uplift
from playworth.models.quality import evaluate_forecast, evaluate_ranking
from playworth.operators.play import with_theo
from playworth.sources import files
from playworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_redemption_model(warehouse: Warehouse, cutoff: date, folder: str) -> DataFrame:
    """Train on the offers sent before ``cutoff``, save ``model.json``, and score the rest."""
    tables = warehouse.tables(["bonus_offers", "gameplay"])
    model, scored = redemption.predict_redemption_propensity(**tables, cutoff=cutoff)
    model.save(warehouse.spark, f"{folder}/model.json")
    _save_metrics(warehouse.spark, evaluate_ranking(scored, "redeemed"), folder)
    return scored


def run_lapse_model(
    warehouse: Warehouse, as_of: date, horizon_days: int, folder: str
) -> DataFrame:
    """Predict which of the users active on ``as_of`` will not play within the horizon."""
    scored = outlook.predict_lapse_risk(
        warehouse.table("gameplay"), as_of, horizon_days
    )
    _save_metrics(warehouse.spark, evaluate_ranking(scored, "lapsed"), folder)
    return scored


def run_value_forecast(
    warehouse: Warehouse,
    as_of: date,
    horizon_days: int,
    folder: str,
    default_rtp: Decimal = DEFAULT_RTP,
) -> DataFrame:
    """Forecast theoretical win for the users active on ``as_of`` and evaluate on the log scale."""
    gameplay_with_theo = with_theo(
        **warehouse.tables(["gameplay", "game_rtp"]), default_rtp=default_rtp
    )
    scored = outlook.forecast_theo(gameplay_with_theo, as_of, horizon_days)
    actual = log_scale(F.col("actual_theo"))
    predicted = log_scale(F.col("predicted_theo"))
    _save_metrics(warehouse.spark, evaluate_forecast(scored, actual, predicted), folder)
    return scored


def run_uplift_model(
    warehouse: Warehouse, as_of: date, folder: str, default_rtp: Decimal = DEFAULT_RTP
) -> DataFrame:
    """Select each active user's best bonus. Evaluation uses the latest past mailing as a holdout."""
    gameplay_with_theo = with_theo(
        **warehouse.tables(["gameplay", "game_rtp"]), default_rtp=default_rtp
    )
    offers = uplift.get_completed_offers(
        warehouse.table("bonus_offers"), gameplay_with_theo, as_of
    )
    _save_metrics(warehouse.spark, uplift.evaluate_holdout_uplift(offers), folder)
    return uplift.select_best_offers(offers, gameplay_with_theo, as_of)


def _save_metrics(spark: SparkSession, metrics: NamedTuple, folder: str) -> None:
    files.write_json(spark, f"{folder}/quality.json", metrics._asdict())
    log.info("%s, saved in %s", metrics, folder)
