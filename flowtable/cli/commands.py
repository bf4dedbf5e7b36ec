"""Helpers for declaring a subcommand alongside its handler function."""

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flowtable.sources.files import FORMATS, write_table

Argument = tuple[str, dict[str, Any]]
Runner = Callable[[SparkSession, Namespace], None]
ArgumentValidator = Callable[[Namespace], str | None]


def argument(name: str, description: str, **kwargs: Any) -> Argument:
    """Define a positional argument or option. ``kwargs`` are forwarded to ``add_argument``."""
    return name, {"help": description, **kwargs}


OUTPUT_ARGS = (
    argument(
        "--output",
        "write the result to this new folder instead of printing its first rows",
    ),
    argument(
        "--format", "format of the output folder", choices=FORMATS, default="parquet"
    ),
)


def deliver(df: DataFrame, options: Namespace) -> None:
    """Save or print the result of a command that accepts ``OUTPUT_ARGS``."""
    if options.output:
        write_table(df, options.output, options.format)
    else:
        df.show(truncate=False)


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and description from its handler function.

    ``check`` returns an error message for invalid argument combinations. ``epilog`` is appended to the help text.
    """

    run: Runner
    arguments: tuple[Argument, ...]
    check: ArgumentValidator
    epilog: str | None

    def add_to(self, subparsers) -> None:
        """Register the subcommand and its arguments with ``argparse``."""
        name = self.run.__name__.replace("_", "-")
        summary = self.run.__doc__
        parser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for flag, kwargs in self.arguments:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(command=self, usage_error=parser.error)


class CommandRegistry(list[Command]):
    """Registry of the subcommands defined in a module."""

    def add(
        self,
        *arguments: Argument,
        check: ArgumentValidator = lambda _: None,
        epilog: str | None = None
    ) -> Callable[[Runner], Runner]:
        """Return a decorator that registers a function as a subcommand."""

        def register(handler: Runner) -> Runner:
            self.append(Command(handler, arguments, check, epilog))
            return handler

        return register
