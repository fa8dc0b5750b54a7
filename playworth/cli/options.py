"""Shared command-line option groups and helpers that build config objects from them."""

from argparse import Namespace
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import Any

from pyspark.sql import SparkSession

from playworth.clustering.model_store import ModelStore
from playworth.clustering.points import Centroids
from playworth.clustering.value_space import load_centroids
from playworth.config import (
    DEFAULT_RTP,
    Assumptions,
    ContactRules,
    OfferPolicy,
    PlayScope,
    Segmentation,
)
from playworth.sources.warehouse import Warehouse

# Maps each flag to its keyword arguments for argparse's add_argument.
Options = dict[str, dict[str, Any]]


class InputPath(str):
    """Argument type for a path or table that a job reads."""


class OutputPath(str):
    """Argument type for a path or table that a job writes. It must not overlap any input."""


def source(description: str) -> dict[str, Any]:
    """Define a required :class:`InputPath` option."""
    return required_option(description, type=InputPath)


def output_option(description: str) -> dict[str, Any]:
    """Define a required :class:`OutputPath` option."""
    return required_option(description, type=OutputPath)


def date_option(description: str) -> dict[str, Any]:
    """Define a required ISO date option."""
    return required_option(description, type=date.fromisoformat)


def required_option(description: str, **kwargs: Any) -> dict[str, Any]:
    """Define a required option."""
    return {"required": True, "help": description, **kwargs}


def optional_option(description: str, default: Any) -> dict[str, Any]:
    """Define an option whose type is inferred from its default."""
    return {
        "default": default,
        "type": type(default),
        "help": f"{description} (default {default})",
    }


def flag_option(description: str) -> dict[str, Any]:
    """Define a boolean flag."""
    return {"action": "store_true", "help": description}


def rate(text: str) -> Decimal:
    """Parse a rate as a Decimal, raising ValueError so that argparse reports invalid input."""
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


def named_location(text: str) -> tuple[str, str]:
    """Parse ``NAME=LOCATION`` into a table name and its location."""
    name, location = text.split("=", 1)
    return name, location


WAREHOUSE_OPTIONS: Options = {
    "--warehouse": {
        "default": "",
        "help": "folder of <table>.parquet inputs, or table:<database>",
    },
    "--source": {
        "action": "append",
        "default": [],
        "type": named_location,
        "metavar": "NAME=LOCATION",
        "help": "Parquet path or table:<name> of an input that is kept elsewhere; repeatable",
    },
}
OUTPUT_OPTIONS: Options = {"--output": output_option("output folder")}
TABLE_OUTPUT_OPTIONS: Options = {
    "--output": output_option("Parquet path, or table:<name>")
}
CENTROID_OPTIONS: Options = {
    "--centres": source(
        "JSON file of saved centres or, with --model-name, a table of models"
    ),
    "--model-name": {"help": "name of the model in that table"},
    "--model-date": {
        "default": date.max,
        "type": date.fromisoformat,
        "help": "take the newest model up to this day, rather than the newest of all",
    },
}
COHORT_OPTIONS: Options = {
    "--cohort": source("the user list's Parquet path, or table:<name>")
}
SINGLE_LINE_OPTIONS: Options = {
    "--single-line": flag_option(
        "no cell holds a line break, so large files can be split"
    )
}
HISTORY_START_OPTIONS: Options = {
    "--history-start": date_option("first day for profiles and nicknames")
}
RTP_OPTIONS: Options = {
    "--default-rtp": optional_option("rate of games without one", DEFAULT_RTP)
    | {"type": rate}
}
THRESHOLD_OPTIONS: Options = {
    "--min-weekly-theo": optional_option(
        "least mean weekly value", Segmentation.min_weekly_theo
    )
}
SEED_OPTIONS: Options = {
    "--seed": optional_option("seed of random draws", Segmentation.seed)
}

CONTACT_RULE_OPTIONS: Options = {
    "--channel": optional_option("channel that needs consent", ContactRules.channel),
    "--product": optional_option("product that needs consent", ContactRules.product),
    "--strict-exclusions": flag_option(
        "let a restriction under any brand rule a player out"
    ),
}

SCOPE_OPTIONS: Options = {
    **HISTORY_START_OPTIONS,
    "--kpi-start": date_option("first day of the weekly figures"),
    "--sites": required_option("the sites that count", nargs="+"),
    "--provider": required_option("the game provider to promote"),
    **RTP_OPTIONS,
}

OFFER_OPTIONS: Options = {
    "--offer-rate": optional_option(
        "bonus as a share of weekly value", OfferPolicy.rate
    ),
    "--offer-step": optional_option(
        "multiple that bonuses are raised to", OfferPolicy.step
    ),
}

SEGMENTATION_OPTIONS: Options = {
    **THRESHOLD_OPTIONS,
    "--clusters": {
        "type": int,
        "help": "number of tiers, instead of choosing it at the elbow",
    },
    "--max-clusters": optional_option("largest k to try", Segmentation.max_clusters),
    "--max-iterations": optional_option(
        "most iterations per fit", Segmentation.max_iterations
    ),
    **SEED_OPTIONS,
    **OFFER_OPTIONS,
}

PAYOUT_OPTIONS: Options = {
    "--redemption-rate": optional_option(
        "share of users who redeem", Assumptions.redemption_rate
    ),
    "--cash-conversion": optional_option(
        "cash paid per unit redeemed", Assumptions.cash_conversion
    ),
}

ASSUMPTION_OPTIONS: Options = {
    "--label": required_option("name of the audience in the report"),
    **PAYOUT_OPTIONS,
    "--lift-days": optional_option(
        "extra days of play per redeemer", Assumptions.lift_days
    ),
}


def warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Build the warehouse from :data:`WAREHOUSE_OPTIONS`."""
    return Warehouse(spark, args.warehouse, dict(args.source))


def centres(spark: SparkSession, args: Namespace) -> Centroids:
    """Load the saved centroids specified by :data:`CENTROID_OPTIONS`."""
    if not args.model_name:
        return load_centroids(spark, args.centres)
    if centroids := ModelStore(spark, args.centres, args.model_name).centres(
        args.model_date
    ):
        return centroids
    raise FileNotFoundError(f"{args.centres} has no such model named {args.model_name}")


def offer(args: Namespace) -> OfferPolicy:
    """Build the offer policy from :data:`OFFER_OPTIONS`."""
    return OfferPolicy(args.offer_rate, args.offer_step)


def rules(args: Namespace) -> ContactRules:
    """Build the contact rules from :data:`CONTACT_RULE_OPTIONS`."""
    return ContactRules(
        channel=args.channel, product=args.product, strict=args.strict_exclusions
    )


def scope(args: Namespace) -> PlayScope:
    """Build the gameplay scope from :data:`SCOPE_OPTIONS`."""
    sites = tuple(args.sites)
    return PlayScope(
        args.history_start, args.kpi_start, sites, args.provider, args.default_rtp
    )


def segmentation(args: Namespace) -> Segmentation:
    """Build the segmentation config from :data:`SEGMENTATION_OPTIONS`."""
    return Segmentation(
        min_weekly_theo=args.min_weekly_theo,
        max_clusters=args.max_clusters,
        max_iterations=args.max_iterations,
        seed=args.seed,
        offer=offer(args),
        clusters=args.clusters,
    )


def assumptions(args: Namespace) -> Assumptions:
    """Build the projection assumptions from :data:`ASSUMPTION_OPTIONS`."""
    return Assumptions(args.redemption_rate, args.cash_conversion, args.lift_days)
