"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tarnview.cli import batch, streams
from tarnview.cli.options import Command
from tarnview.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(
        prog="tarnview", description="Keep real-time views in a data lake."
    )
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="job")
    members = (
        member for module in (streams, batch) for member in vars(module).values()
    )
    for command in (member for member in members if isinstance(member, Command)):
        summary = command.run.__doc__
        subparser = subcommands.add_parser(
            command.name,
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for add_option in command.options:
            add_option(subparser)
        subparser.set_defaults(run=command.run)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tarnview").setLevel(logging.INFO)
    args.run(spark or build_session(f"tarnview {args.name}"), args)
