"""Subcommand registration."""

from argparse import Namespace
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import SparkSession

from playworth.cli.options import Options

CommandHandler = Callable[[SparkSession, Namespace], None]


class CommandRegistry(dict[str, tuple[CommandHandler, Options]]):
    """Maps each subcommand name to its handler and options."""

    def add(
        self, name: str, *option_groups: Options
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a handler, whose docstring becomes the help text."""

        def register(handler: CommandHandler) -> CommandHandler:
            self[name] = (handler, reduce(or_, option_groups))
            return handler

        return register
