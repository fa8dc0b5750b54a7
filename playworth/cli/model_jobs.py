"""Subcommands for model training and scoring."""

from argparse import Namespace

from pyspark.sql import SparkSession

from playworth.cli import options
from playworth.cli.options import (
    OUTPUT_OPTIONS,
    TABLE_OUTPUT_OPTIONS,
    WAREHOUSE_OPTIONS,
    Options,
    date_option,
    optional_option,
    source,
)
from playworth.cli.registry import CommandRegistry
from playworth.clustering.model_store import ModelStore
from playworth.clustering.value_space import load_centroids
from playworth.config import Segmentation
from playworth.models import redemption
from playworth.models.scorecard import Scorecard
from playworth.operators.play import with_theo
from playworth.plans import learn
from playworth.plans.refit import refit_weekly
from playworth.sources import schemas
from playworth.sources.warehouse import read_table, write_table

_AS_OF_OPTIONS: Options = {
    "--as-of": date_option("first day that the model must not learn from")
}
_HORIZON_OPTIONS: Options = {
    "--horizon-days": optional_option("length of the predicted period", 28)
}

COMMANDS = CommandRegistry()


@COMMANDS.add("learn-redemption", WAREHOUSE_OPTIONS, _AS_OF_OPTIONS, OUTPUT_OPTIONS)
def _learn_redemption(spark: SparkSession, args: Namespace) -> None:
    """Train the redemption model on past offers and score later offers."""
    predictions_df = learn.run_redemption_model(
        options.warehouse(spark, args), args.as_of, args.output
    )
    write_table(predictions_df, f"{args.output}/predictions")


@COMMANDS.add(
    "score-offers",
    {
        "--model": source("file of a saved redemption model"),
        "--offers": source("the offers' Parquet path, or table:<name>"),
    },
    WAREHOUSE_OPTIONS,
    TABLE_OUTPUT_OPTIONS,
)
def _score_offers(spark: SparkSession, args: Namespace) -> None:
    """Predict the redemption probability of each offer in a mailing."""
    offers_df = read_table(spark, args.offers, schemas.BONUS_OFFERS)
    gameplay_df = options.warehouse(spark, args).table("gameplay")
    features_df = redemption.build_offer_features(offers_df, gameplay_df)
    write_table(
        redemption.score_offers(features_df, Scorecard.load(spark, args.model)),
        args.output,
    )


@COMMANDS.add(
    "predict-lapse", WAREHOUSE_OPTIONS, _AS_OF_OPTIONS, _HORIZON_OPTIONS, OUTPUT_OPTIONS
)
def _predict_lapse(spark: SparkSession, args: Namespace) -> None:
    """Predict which active users are likely to churn."""
    warehouse = options.warehouse(spark, args)
    predictions_df = learn.run_lapse_model(
        warehouse, args.as_of, args.horizon_days, args.output
    )
    write_table(predictions_df, f"{args.output}/predictions")


@COMMANDS.add(
    "predict-value",
    WAREHOUSE_OPTIONS,
    _AS_OF_OPTIONS,
    _HORIZON_OPTIONS,
    OUTPUT_OPTIONS,
    options.RTP_OPTIONS,
)
def _predict_value(spark: SparkSession, args: Namespace) -> None:
    """Forecast each active user's theoretical win."""
    warehouse = options.warehouse(spark, args)
    predictions_df = learn.run_value_forecast(
        warehouse, args.as_of, args.horizon_days, args.output, args.default_rtp
    )
    write_table(predictions_df, f"{args.output}/predictions")


@COMMANDS.add(
    "recommend-offers",
    WAREHOUSE_OPTIONS,
    _AS_OF_OPTIONS,
    OUTPUT_OPTIONS,
    options.RTP_OPTIONS,
)
def _recommend_offers(spark: SparkSession, args: Namespace) -> None:
    """Recommend the bonus with the highest expected net uplift for each active user."""
    warehouse = options.warehouse(spark, args)
    recommendations_df = learn.run_uplift_model(
        warehouse, args.as_of, args.output, args.default_rtp
    )
    write_table(recommendations_df, f"{args.output}/predictions")


@COMMANDS.add(
    "refit",
    WAREHOUSE_OPTIONS,
    {
        "--models": options.output_option("the table of models"),
        "--model-name": options.required_option("name under which the models are kept"),
        "--first-day": date_option("first day of the range whose Mondays get a model"),
        "--last-day": date_option("last day of that range"),
        "--first-centres": source(
            "JSON file of the start to use without an earlier model"
        ),
    },
    options.THRESHOLD_OPTIONS,
    options.OFFER_OPTIONS,
    options.RTP_OPTIONS,
)
def _refit(spark: SparkSession, args: Namespace) -> None:
    """Refit segments for each Monday, warm-starting from the previous model. Runs are resumable."""
    tables = options.warehouse(spark, args).tables(["gameplay", "game_rtp"])
    refit_weekly(
        with_theo(**tables, default_rtp=args.default_rtp),
        ModelStore(spark, args.models, args.model_name),
        args.first_day,
        args.last_day,
        load_centroids(spark, args.first_centres),
        Segmentation(args.min_weekly_theo, offer=options.offer(args)),
    ).show()
