"""Subcommands for the streaming jobs. Each resumes where its last run stopped."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from tarnview.cli import options
from tarnview.cli.options import (
    BATCH_SIZE_OPTION,
    JDBC_OPTIONS,
    JDBC_URL_OPTION,
    WAREHOUSE_OPTIONS,
    command,
    mutually_exclusive,
    option,
    trigger_options,
    seconds,
)
from tarnview.jobs import customers, leaderboard, load, orders, sales, words
from tarnview.jobs.tables import (
    CUSTOMER_KEY,
    CUSTOMERS_TABLE,
    CUSTOMERS_SPEC,
    ONE_HOUR_RETENTION,
    PROC_TIME,
    SALES_VIEW,
)
from tarnview.lake import (
    ALL_HISTORY,
    Batch,
    ByArrival,
    Consumer,
    NextVersion,
    TableSpec,
)
from tarnview.operators.lookup import RetryPolicy
from tarnview.sources.binlog import event_schema
from tarnview.sources.database import DatabaseTable
from tarnview.sources.feeds import ARRIVED_AT, SCHEMAS
from tarnview.sources.generators import Field, generate_stream
from tarnview.streaming import database, evolving_sync, sync

_GENERATE_OPTION = option(
    "--generate",
    "generate this many random rows per second",
    type=float,
    metavar="RATE",
)
_SEED_OPTION = option("--seed", "seed of the generated rows", type=int, default=0)
_RECORDED_TIME_OPTION = option(
    "--recorded-time",
    "go by each row's arrived_at, not by the wall clock",
    action="store_true",
)
_CONSUMER_OPTION = option(
    "--consumer", "name under which the read position is saved", required=True
)
_TABLE_OPTION = option("--table", "table to follow", default=SALES_VIEW)


@command(
    *WAREHOUSE_OPTIONS,
    option("--input", "Parquet writes", required=True),
    JDBC_URL_OPTION,
    *JDBC_OPTIONS,
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def upsert_customers(spark: SparkSession, args: Namespace) -> None:
    """Validate customer writes and upsert them into the source database."""
    target = customers.source_table(options.get_database(spark, args))
    writes_df = options.read_input_stream(
        spark, args, args.input, SCHEMAS["customer_writes"]
    )
    options.run_stream_job(
        database.upsert_into_database(
            options.get_warehouse(spark, args), target, writes_df, "write_seq"
        ),
        args,
    )


@command(
    *WAREHOUSE_OPTIONS,
    *options.SOURCE_TABLE_OPTIONS,
    option("--events", "Parquet file or folder of decoded log events", required=True),
    option("--writers", "parallel writers per commit", type=int),
    _RECORDED_TIME_OPTION,
    option(
        "--lateness",
        "promise that recorded times are unordered by at most so many seconds",
        type=seconds,
    ),
    option(
        "--complete-until",
        "declare afterwards that all events before this ISO time are in",
        type=options.moment,
    ),
    option("--seal", "declare afterwards that the feed has ended", action="store_true"),
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def sync_table(spark: SparkSession, args: Namespace) -> None:
    """Load a snapshot of a database table into the lake, then apply its CDC events."""
    warehouse = options.get_warehouse(spark, args)
    snapshot_df = options.read_source_table(spark, args)
    events_df = options.read_input_stream(
        spark, args, args.events, event_schema(snapshot_df.schema, args.key)
    )
    job = sync.sync_table(
        warehouse,
        args.table,
        args.key,
        snapshot_df,
        events_df,
        ByArrival(lateness=args.lateness) if args.recorded_time else NextVersion(),
        writers=args.writers,
        changelog=args.changelog,
        # Point-in-time lookups by recorded arrival time may need any past version.
        retention=ALL_HISTORY if args.recorded_time else ONE_HOUR_RETENTION,
    )
    options.run_stream_job(job, args)
    if args.complete_until is not None:
        warehouse.table(args.table).complete(args.complete_until)
    if args.seal:
        warehouse.table(args.table).seal()


@command(
    *WAREHOUSE_OPTIONS,
    option("--table", "lake table to fill", default=CUSTOMERS_TABLE),
    option("--schema", "its columns", default=CUSTOMERS_SPEC.schema),
    option("--key", "its key columns", nargs="+", default=CUSTOMER_KEY),
    option("--input", "Parquet file or folder of messages", required=True),
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def sync_messages(spark: SparkSession, args: Namespace) -> None:
    """Sync a primary-key table from a topic of JSON CDC messages."""
    messages_df = options.read_input_stream(
        spark, args, args.input, SCHEMAS["customer_messages"]
    )
    spec = TableSpec(args.schema, args.key, retention=ONE_HOUR_RETENTION)
    options.run_stream_job(
        sync.sync_messages(
            options.get_warehouse(spark, args), args.table, spec, messages_df
        ),
        args,
    )


@command(
    *WAREHOUSE_OPTIONS,
    option("--table", "lake table to fill", default=CUSTOMERS_TABLE),
    option("--key", "its key columns with their types", default="id bigint"),
    option("--input", "Parquet file or folder of messages", required=True),
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def sync_evolving(spark: SparkSession, args: Namespace) -> None:
    """Sync a primary-key table from JSON CDC messages, with schema evolution."""
    messages_df = options.read_input_stream(
        spark, args, args.input, SCHEMAS["customer_messages"]
    )
    warehouse = options.get_warehouse(spark, args)
    key_schema = StructType.fromDDL(args.key)
    options.run_stream_job(
        evolving_sync.sync_evolving(warehouse, args.table, key_schema, messages_df),
        args,
    )


@command(
    *WAREHOUSE_OPTIONS,
    option("--input", "Parquet messages of all partitions", required=True),
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def ingest_topic(spark: SparkSession, args: Namespace) -> None:
    """Append orders from a multi-partition topic to the order table."""
    messages_df = options.read_input_stream(
        spark, args, args.input, orders.TOPIC_SCHEMA
    )
    warehouse = options.get_warehouse(spark, args)
    options.run_stream_job(
        orders.ingest_order_messages(warehouse, messages_df, orders.TOPIC_POSITION),
        args,
    )


@command(
    *WAREHOUSE_OPTIONS,
    mutually_exclusive(
        option("--input", "Parquet orders"),
        option("--messages", "Parquet JSON messages"),
        _GENERATE_OPTION,
    ),
    _SEED_OPTION,
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def ingest_orders(spark: SparkSession, args: Namespace) -> None:
    """Append a stream of orders to the order table."""
    warehouse = options.get_warehouse(spark, args)
    if args.messages:
        messages_df = options.read_input_stream(
            spark, args, args.messages, SCHEMAS["order_messages"]
        )
        job = orders.ingest_order_messages(warehouse, messages_df)
    elif args.input:
        job = orders.ingest_orders(
            warehouse,
            options.read_input_stream(spark, args, args.input, SCHEMAS["order_feed"]),
        )
    else:
        job = orders.ingest_orders(
            warehouse, _generate_stream(spark, args, load.order_fields())
        )
    options.run_stream_job(job, args)


@command(
    *WAREHOUSE_OPTIONS,
    option(
        "--attempts",
        "lookups per order before it is left out",
        type=int,
        default=RetryPolicy.attempts,
    ),
    option(
        "--delay",
        "seconds between two lookups",
        type=seconds,
        default=RetryPolicy.delay,
    ),
    _RECORDED_TIME_OPTION,
    *trigger_options(),
)
def aggregate(spark: SparkSession, args: Namespace) -> None:
    """Stream the order table, look up each order's customer and aggregate sales by country."""
    warehouse = options.get_warehouse(spark, args)
    time_col = ARRIVED_AT if args.recorded_time else PROC_TIME
    job = sales.aggregate_sales(
        warehouse,
        sales.get_orders_consumer(warehouse),
        RetryPolicy(args.attempts, args.delay),
        time_col,
    )
    options.run_stream_job(job, args)
    # The run may have ended with unpublished changes. Publish them so readers need not wait for the next run.
    warehouse.table(SALES_VIEW).publish()


@command(
    *WAREHOUSE_OPTIONS,
    _TABLE_OPTION,
    _CONSUMER_OPTION,
    *trigger_options(sales.REPORT_INTERVAL),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Consume a view's changes and print the sorted report after each read."""
    view_report = sales.open_report(
        options.get_warehouse(spark, args), args.consumer, args.table
    )

    def print_report() -> None:
        for line in view_report.lines():
            print(line)

    def update_and_print(changes_df: DataFrame, batch: Batch) -> None:
        view_report.update(changes_df, batch)
        print_report()

    options.run_stream_job(
        (
            replace(view_report.job(), sink=update_and_print)
            if args.follow
            else view_report.job()
        ),
        args,
    )
    print_report()


@command(
    *WAREHOUSE_OPTIONS,
    option("--places", "countries on the board", type=int, default=10),
    *trigger_options(),
)
def rank_countries(spark: SparkSession, args: Namespace) -> None:
    """Consume the sales view's changes and store the top N countries for each published version."""
    options.run_stream_job(
        leaderboard.rank_countries(options.get_warehouse(spark, args), args.places),
        args,
    )


@command(
    *WAREHOUSE_OPTIONS,
    _TABLE_OPTION,
    _CONSUMER_OPTION,
    JDBC_URL_OPTION,
    *JDBC_OPTIONS,
    *trigger_options(),
)
def mirror(spark: SparkSession, args: Namespace) -> None:
    """Replicate a view to a database table of the same name."""
    table = options.get_warehouse(spark, args).table(args.table)
    target = DatabaseTable(
        options.get_database(spark, args),
        args.table,
        table.spec.columns,
        table.spec.key,
    )
    options.run_stream_job(
        database.mirror(Consumer(table, args.consumer), target), args
    )


@command(
    *WAREHOUSE_OPTIONS,
    mutually_exclusive(option("--input", "Parquet words"), _GENERATE_OPTION),
    option("--length", "characters per generated word", type=int, default=1),
    _SEED_OPTION,
    BATCH_SIZE_OPTION,
    *trigger_options(),
)
def count_words(spark: SparkSession, args: Namespace) -> None:
    """Maintain a running count per word."""
    if args.input:
        words_df = options.read_input_stream(
            spark, args, args.input, SCHEMAS["word_feed"]
        )
    else:
        words_df = _generate_stream(spark, args, load.word_fields(args.length))
    options.run_stream_job(
        words.count_words(options.get_warehouse(spark, args), words_df), args
    )


def _generate_stream(
    spark: SparkSession, args: Namespace, fields: Mapping[str, Field]
) -> DataFrame:
    df = generate_stream(
        spark,
        fields,
        rows_per_second=args.generate,
        interval=args.interval,
        seed=args.seed,
    )
    return df.withColumn(ARRIVED_AT, current_timestamp())
