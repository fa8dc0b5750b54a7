"""Subcommands for the batch jobs."""

from argparse import Namespace
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import SparkSession

from playworth.cli import options
from playworth.cli.options import (
    CENTROID_OPTIONS,
    OUTPUT_OPTIONS,
    CONTACT_RULE_OPTIONS,
    TABLE_OUTPUT_OPTIONS,
    WAREHOUSE_OPTIONS,
    OutputPath,
    optional_option,
    required_option,
    source,
    flag_option,
    output_option,
)
from playworth.cli.registry import CommandRegistry
from playworth.clustering.model_store import ModelStore
from playworth.clustering.value_space import label_users, save_centroids
from playworth.config import Campaign
from playworth.operators.eligibility import ACCOUNT_TABLES
from playworth.operators.versions import HISTORIES
from playworth.plans import (
    campaign,
    extract,
    freeze,
    load,
    project,
    publish,
    segment,
    upkeep,
)
from playworth.queries.catalog import discover_queries
from playworth.sources import schemas
from playworth.sources.keyed_table import KeyedTable
from playworth.sources.warehouse import (
    Warehouse,
    read_table,
    require_inputs_not_overwritten,
    write_table,
)

_HISTORIES_BY_NAME = {history.name: history for history in HISTORIES}
_UPLOAD_OPTIONS = {
    "--input": source("the user list as a CSV file or folder"),
    "--cohort": output_option("the campaign table's Parquet path, or table:<name>"),
    "--quarantine": output_option("folder for the rows that are set aside"),
    **options.SINGLE_LINE_OPTIONS,
}
_DELIVERY_OPTIONS = {
    "--delivery": source("Parquet path of the delivered play, or table:<name>"),
    "--name": required_option("unique name of the delivery"),
}

COMMANDS = CommandRegistry()


@COMMANDS.add(
    "plan",
    WAREHOUSE_OPTIONS,
    OUTPUT_OPTIONS,
    options.SCOPE_OPTIONS,
    CONTACT_RULE_OPTIONS,
    options.SEGMENTATION_OPTIONS,
    options.ASSUMPTION_OPTIONS,
)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run extraction, segmentation and projection, resuming an interrupted run."""
    config = Campaign(
        label=args.label,
        scope=options.scope(args),
        rules=options.rules(args),
        segmentation=options.segmentation(args),
        assumptions=options.assumptions(args),
    )
    report_df = campaign.plan_campaign(
        options.warehouse(spark, args), config, args.output
    )
    report_df.show(vertical=True, truncate=False)


@COMMANDS.add(
    "extract",
    WAREHOUSE_OPTIONS,
    OUTPUT_OPTIONS,
    options.SCOPE_OPTIONS,
    CONTACT_RULE_OPTIONS,
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Export weekly metrics for contactable players."""
    warehouse = options.warehouse(spark, args)
    extract.run_extraction(
        warehouse, options.scope(args), args.output, options.rules(args)
    )


@COMMANDS.add(
    "segment",
    {
        "--input": source("the weekly CSV file or folder"),
        "--users": output_option("output folder of the user list"),
        "--summary": output_option("output folder of the cluster summary"),
        "--quarantine": {
            "type": OutputPath,
            "help": "for unreadable lines, if not beside --users",
        },
        "--centres": {
            "type": OutputPath,
            "help": "JSON file in which to save the clusters' centres",
        },
        "--models": {
            "type": OutputPath,
            "help": "table in which to save centres and bonuses",
        },
        "--model-name": optional_option("name of that model", "segments"),
        "--model-date": {
            "type": date.fromisoformat,
            "help": "date of that model (default today)",
        },
        "--strict": flag_option("stop if any theoretical win is unreadable"),
    },
    options.SINGLE_LINE_OPTIONS,
    options.SEGMENTATION_OPTIONS,
)
def _segment(spark: SparkSession, args: Namespace) -> None:
    """Cluster the users in a weekly export and assign a bonus to each cluster."""
    result = segment.run_segmentation(
        spark,
        args.input,
        args.users,
        args.summary,
        options.segmentation(args),
        quarantine_folder=args.quarantine,
        strict=args.strict,
        single_line=args.single_line,
    )
    if args.centres:
        save_centroids(spark, args.centres, result.centres)
    if args.models:
        store = ModelStore(spark, args.models, args.model_name)
        segment.save_segments(result, store, args.model_date or date.today())


@COMMANDS.add(
    "label",
    options.COHORT_OPTIONS,
    CENTROID_OPTIONS,
    TABLE_OUTPUT_OPTIONS,
    options.THRESHOLD_OPTIONS,
)
def _label(spark: SparkSession, args: Namespace) -> None:
    """Assign users to clusters using saved centroids, without refitting."""
    users_df = read_table(spark, args.cohort, schemas.COHORT)
    centroids = options.centres(spark, args)
    write_table(label_users(users_df, centroids, args.min_weekly_theo), args.output)


@COMMANDS.add("publish", _UPLOAD_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV user list into the campaign table, with one row per user."""
    publish.publish_user_list(
        spark, args.input, args.cohort, args.quarantine, args.single_line
    )


@COMMANDS.add("import", _UPLOAD_OPTIONS, options.OFFER_OPTIONS)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Load a spreadsheet's user list into the campaign table, restoring its bonuses."""
    outcomes_df = publish.import_user_list(
        spark,
        args.input,
        args.cohort,
        args.quarantine,
        options.offer(args),
        args.single_line,
    )
    outcomes_df.groupBy("outcome").count().show()


@COMMANDS.add(
    "project", options.COHORT_OPTIONS, OUTPUT_OPTIONS, options.ASSUMPTION_OPTIONS
)
def _project(spark: SparkSession, args: Namespace) -> None:
    """Report the cost, lift and return of a campaign for a user list."""
    assumptions = options.assumptions(args)
    report_df = project.run_projection(
        spark, args.cohort, args.label, args.output, assumptions
    )
    report_df.show(vertical=True, truncate=False)


@COMMANDS.add("suppress", WAREHOUSE_OPTIONS, OUTPUT_OPTIONS, CONTACT_RULE_OPTIONS)
def _suppress(spark: SparkSession, args: Namespace) -> None:
    """Export the do-not-contact list."""
    warehouse = options.warehouse(spark, args)
    publish.export_suppression_list(warehouse, args.output, options.rules(args))


@COMMANDS.add(
    "holdout",
    options.COHORT_OPTIONS,
    OUTPUT_OPTIONS,
    {
        "--control-share": optional_option(
            "share of each cluster to hold back", Fraction(1, 10)
        )
    },
    options.SEED_OPTIONS,
)
def _holdout(spark: SparkSession, args: Namespace) -> None:
    """Split a user list into a mailing list and a control list."""
    users_df = read_table(spark, args.cohort, schemas.COHORT)
    publish.export_holdout(users_df, args.output, args.control_share, args.seed)


@COMMANDS.add(
    "freeze",
    WAREHOUSE_OPTIONS,
    {
        "--cutoff": required_option(
            "first moment that is left out", type=datetime.fromisoformat
        )
    },
    OUTPUT_OPTIONS,
)
def _freeze(spark: SparkSession, args: Namespace) -> None:
    """Write a point-in-time snapshot of the source tables to a new warehouse directory."""
    freeze.freeze_sources(
        options.warehouse(spark, args), args.cutoff, args.output
    ).show()


@COMMANDS.add(
    "load",
    _DELIVERY_OPTIONS,
    {"--warehouse": output_option("folder that holds gameplay.parquet")},
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Idempotently load a delivery of raw gameplay into the fact table."""
    delivery_df = read_table(spark, args.delivery, schemas.INGESTED_GAMEPLAY)
    load.GameplayStore(spark, args.warehouse).load(delivery_df, args.name)


@COMMANDS.add(
    "refresh",
    _DELIVERY_OPTIONS,
    WAREHOUSE_OPTIONS,
    OUTPUT_OPTIONS,
    options.SCOPE_OPTIONS,
    CONTACT_RULE_OPTIONS,
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a stored weekly table from a gameplay delivery."""
    tables = options.warehouse(spark, args).tables([*ACCOUNT_TABLES, "game_rtp"])
    tables["gameplay"] = read_table(spark, args.delivery, schemas.GAMEPLAY)
    scope = options.scope(args)
    rules = options.rules(args)
    _, changes_df = upkeep.refresh_weekly_table(
        tables, args.name, scope, args.output, rules
    )
    changes_df.groupBy("change_type").count().show()


@COMMANDS.add(
    "merge",
    {
        "--history": required_option(
            "the kind of versions", choices=list(_HISTORIES_BY_NAME)
        ),
        "--batch": source("Parquet path of the new versions"),
    },
    OUTPUT_OPTIONS,
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of records into a table that holds the latest version per key."""
    batch_df = read_table(spark, args.batch, schemas.TABLES[args.history])
    upkeep.upsert_latest_versions(
        batch_df, _HISTORIES_BY_NAME[args.history], args.output
    )


@COMMANDS.add(
    "snapshot",
    {"--table": source("folder of a table that a job keeps current")},
    TABLE_OUTPUT_OPTIONS,
)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy the current rows of a refreshed, merged or streamed table to a plain table."""
    write_table(KeyedTable.open(spark, args.table).read(), args.output)


@COMMANDS.add(
    "query",
    {
        "name": {
            "choices": list(discover_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        }
    },
    {
        "--warehouse": required_option(
            "folder of <table>.parquet inputs, or table:<database>"
        )
    },
    TABLE_OUTPUT_OPTIONS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query with the standard campaign's settings."""
    require_inputs_not_overwritten(
        spark, Warehouse(spark, args.warehouse).all_locations(), [args.output]
    )
    write_table(
        discover_queries()[args.name](spark, args.warehouse), args.output
    ).show()
