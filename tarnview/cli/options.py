"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnview.functions.times import instant
from tarnview.jobs.tables import CUSTOMER_KEY, CUSTOMERS_TABLE
from tarnview.lake import Changelog, Warehouse
from tarnview.lake.versioning import COMMIT_INTERVAL
from tarnview.sources.database import Database
from tarnview.sources.feeds import read_file_stream
from tarnview.streaming.job import StreamJob

Option = Callable[[ArgumentParser], object]
CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand, named after its handler function."""

    run: CommandHandler
    options: Sequence[Option]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that turns a function into a subcommand with the given options."""
    return lambda handler: Command(handler, options)


def option(flag: str, description: str, **kwargs: Any) -> Option:
    """Return a deferred ``add_argument`` call."""
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def mutually_exclusive(*options: Option) -> Option:
    """Combine options into a required, mutually exclusive group."""

    def add_group(parser: ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def moment(text: str) -> int:
    """Parse an ISO 8601 timestamp with a UTC offset into epoch microseconds."""
    return instant(datetime.fromisoformat(text))


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``column=SQL`` pair."""
    column, sql = text.split("=", 1)
    return column.strip(), sql


def trigger_options(interval: timedelta = COMMIT_INTERVAL) -> list[Option]:
    """Return the trigger options used by `run_stream_job`."""
    return [
        option(
            "--follow",
            "keep running, instead of stopping at the end of the input",
            action="store_true",
        ),
        option("--interval", "seconds between commits", type=seconds, default=interval),
    ]


WAREHOUSE_OPTIONS = [
    option("--warehouse", "path or URI of the warehouse", required=True),
    option("--database", "database within the warehouse", default="default"),
]
BATCH_SIZE_OPTION = option(
    "--max-bytes-per-batch",
    "read a backlog of input files in batches of this size",
    type=int,
)
JDBC_URL_OPTION = option("--jdbc-url", "URL of the relational database", required=True)
JDBC_OPTIONS = [
    option(
        "--jdbc-properties",
        "JSON file of connection properties, such as user and password",
        type=Path,
    ),
    option(
        "--connections",
        "parallel connections to the database",
        type=int,
        default=Database.connections,
    ),
]
SOURCE_TABLE_OPTIONS = [
    option("--table", "lake table to fill", default=CUSTOMERS_TABLE),
    option("--key", "primary key columns", nargs="+", default=CUSTOMER_KEY),
    option(
        "--changelog",
        "what followers receive",
        type=Changelog,
        choices=list(Changelog),
        default=Changelog.INPUT,
    ),
    mutually_exclusive(
        option("--snapshot", "Parquet copy of the source table"),
        option("--jdbc-url", "the source database"),
    ),
    option("--source-table", "name of the table in the source database, if it differs"),
    *JDBC_OPTIONS,
]


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def get_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, args.jdbc_url, properties, args.connections)


def read_source_table(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.snapshot:
        return spark.read.parquet(args.snapshot)
    return get_database(spark, args).read(args.source_table or args.table, *args.key)


def read_input_stream(
    spark: SparkSession, args: Namespace, path: str, schema: StructType | str
) -> DataFrame:
    read_options = (
        {"maxBytesPerTrigger": str(args.max_bytes_per_batch)}
        if args.max_bytes_per_batch
        else {}
    )
    return read_file_stream(spark, path, schema, **read_options)


def run_stream_job(job: StreamJob, args: Namespace) -> None:
    """Run a job on all available input or, with ``--follow``, continuously until it is stopped."""
    if args.follow:
        job.start(args.interval).awaitTermination()
    else:
        job.run()
