"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from flowtable.cli import batch, streams
from flowtable.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="flowtable", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand. Invalid arguments exit with a usage message before Spark starts."""
    options = build_parser().parse_args(argv)
    if error := options.command.check(options):
        options.usage_error(error)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("flowtable").setLevel(logging.INFO)
    options.command.run(build_session(), options)
