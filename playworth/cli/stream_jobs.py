"""Subcommands for the streaming jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from playworth.cli import options
from playworth.cli.options import (
    CENTROID_OPTIONS,
    CONTACT_RULE_OPTIONS,
    WAREHOUSE_OPTIONS,
    Options,
    source,
    output_option,
)
from playworth.cli.registry import CommandRegistry
from playworth.config import Assumptions
from playworth.operators.versions import HISTORIES
from playworth.sources import schemas
from playworth.sources.warehouse import stream_table
from playworth.streaming import accounts, mailings, play, scores, site_totals
from playworth.streaming.job import StreamJob

_STREAM_OPTIONS: Options = {
    "--output": output_option(
        "folder of the job's tables and checkpoints, from which it resumes"
    ),
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', rather than once"
    },
}

COMMANDS = CommandRegistry()


@COMMANDS.add(
    "follow-weekly-theo", WAREHOUSE_OPTIONS, _STREAM_OPTIONS, options.RTP_OPTIONS
)
def _follow_weekly_theo(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each user's weekly metrics."""
    warehouse = options.warehouse(spark, args)
    gameplay_stream = warehouse.stream("gameplay")
    rtp_df = warehouse.table("game_rtp")
    _run_streaming_job(
        spark,
        play.build_weekly_theo_job(
            gameplay_stream, rtp_df, args.output, args.default_rtp
        ),
        args,
    )


@COMMANDS.add("follow-consent", WAREHOUSE_OPTIONS, _STREAM_OPTIONS)
def _follow_consent(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each player's consent status."""
    consent_stream = options.warehouse(spark, args).stream("consent")
    _run_streaming_job(
        spark, accounts.build_consent_job(consent_stream, args.output), args
    )


@COMMANDS.add(
    "follow-eligibility", WAREHOUSE_OPTIONS, _STREAM_OPTIONS, CONTACT_RULE_OPTIONS
)
def _follow_eligibility(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the contact list."""
    warehouse = options.warehouse(spark, args)
    history_streams = {
        history.name: warehouse.stream(history.name) for history in HISTORIES
    }
    players_df = warehouse.table("players")
    rules = options.rules(args)
    _run_streaming_job(
        spark,
        accounts.build_eligibility_job(players_df, history_streams, args.output, rules),
        args,
    )


@COMMANDS.add(
    "follow-nicknames",
    WAREHOUSE_OPTIONS,
    _STREAM_OPTIONS,
    options.HISTORY_START_OPTIONS,
)
def _follow_nicknames(spark: SparkSession, args: Namespace) -> None:
    """Flag nicknames as they become shared."""
    gameplay_stream = options.warehouse(spark, args).stream("gameplay")
    _run_streaming_job(
        spark,
        play.build_shared_nicknames_job(
            gameplay_stream, args.history_start, args.output
        ),
        args,
    )


@COMMANDS.add("follow-restricted-play", WAREHOUSE_OPTIONS, _STREAM_OPTIONS)
def _follow_restricted_play(spark: SparkSession, args: Namespace) -> None:
    """Alert on stakes placed while a game limit is active."""
    warehouse = options.warehouse(spark, args)
    gameplay_stream = warehouse.stream("gameplay")
    limits_df = warehouse.table("game_limits")
    _run_streaming_job(
        spark,
        play.build_restricted_play_job(gameplay_stream, limits_df, args.output),
        args,
    )


@COMMANDS.add("follow-site-totals", WAREHOUSE_OPTIONS, _STREAM_OPTIONS)
def _follow_site_totals(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily totals per site, deduplicating redelivered rows."""
    gameplay_stream = options.warehouse(spark, args).stream(
        "gameplay", schemas.INGESTED_GAMEPLAY
    )
    _run_streaming_job(
        spark, site_totals.follow_site_totals(gameplay_stream, args.output), args
    )


@COMMANDS.add(
    "follow-scores",
    {"--input": source("folder in which weekly CSV files arrive")},
    CENTROID_OPTIONS,
    _STREAM_OPTIONS,
    options.THRESHOLD_OPTIONS,
    options.SINGLE_LINE_OPTIONS,
)
def _follow_scores(spark: SparkSession, args: Namespace) -> None:
    """Reassign users to clusters using saved centroids as weekly files arrive."""
    centroids = options.centres(spark, args)
    min_weekly_theo = args.min_weekly_theo
    job = scores.build_segment_scores_job(
        spark, args.input, centroids, min_weekly_theo, args.output, args.single_line
    )
    _run_streaming_job(spark, job, args)


@COMMANDS.add(
    "follow-mailing-spend",
    {
        "--sends": source("Parquet folder or table:<name> in which sent offers arrive"),
        "--claims": source(
            "Parquet folder or table:<name> in which their claims arrive"
        ),
    },
    _STREAM_OPTIONS,
    options.PAYOUT_OPTIONS,
)
def _follow_mailing_spend(spark: SparkSession, args: Namespace) -> None:
    """Track each mailing's claims and cash payouts against its projected cost."""
    sends_stream = stream_table(spark, args.sends, schemas.SENDS)
    claims_stream = stream_table(spark, args.claims, schemas.CLAIMS)
    assumptions = Assumptions(args.redemption_rate, args.cash_conversion)
    _run_streaming_job(
        spark,
        mailings.build_mailing_spend_job(
            sends_stream, claims_stream, args.output, assumptions
        ),
        args,
    )


def _run_streaming_job(spark: SparkSession, job: StreamJob, args: Namespace) -> None:
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up().show()
