"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from playworth.cli import batch_jobs, model_jobs, options, stream_jobs
from playworth.plans.segment import MalformedExportError
from playworth.plans.upkeep import RefreshConflictError
from playworth.session import job_session
from playworth.sources.schemas import SchemaError
from playworth.sources.warehouse import require_inputs_not_overwritten

COMMANDS = batch_jobs.COMMANDS | stream_jobs.COMMANDS | model_jobs.COMMANDS

_USER_ERRORS = (
    SchemaError,
    MalformedExportError,
    RefreshConflictError,
    FileExistsError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the job."""
    parser = argparse.ArgumentParser(
        "playworth", description="Plan bonus campaigns on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (handler, command_options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, kwargs in command_options.items():
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playworth").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.job]
    spark = job_session(args.job)
    try:
        _validate_no_path_overlap(spark, args)
        handler(spark, args)
    except _USER_ERRORS as error:
        parser.exit(1, f"playworth {args.job}: {error}\n")


def _validate_no_path_overlap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise if an output path equals, contains or is nested under an input path."""
    arg_values = vars(args).values()
    input_paths = [
        value for value in arg_values if isinstance(value, options.InputPath)
    ]
    if "source" in args:
        input_paths += options.warehouse(spark, args).all_locations()
    output_paths = [
        value for value in arg_values if isinstance(value, options.OutputPath)
    ]
    require_inputs_not_overwritten(spark, input_paths, output_paths)
