"""Subcommands for the batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tarnview.cli import options
from tarnview.cli.options import (
    JDBC_OPTIONS,
    JDBC_URL_OPTION,
    WAREHOUSE_OPTIONS,
    assignment,
    command,
    option,
    seconds,
)
from tarnview.folders import Folder
from tarnview.jobs import customers, load, sales
from tarnview.jobs.tables import ORDERS_TABLE
from tarnview.jobs.together import run_sequentially
from tarnview.lake import Retention, Table, TableSpec
from tarnview.lake.merging import MergeResult, sync_to_source, merge_into
from tarnview.operators.folding import latest_per_key
from tarnview.operators.merge import ACTION, Delete, Insert, Merge, Update
from tarnview.plans.catalog import all_plans
from tarnview.sources.feeds import Feeds
from tarnview.sources.generators import ROW_NO, generate_table

_FEEDS_OPTION = option("--feeds", "folder of recorded feeds", required=True)


@command(
    JDBC_URL_OPTION,
    *JDBC_OPTIONS,
    option("--rows", "rows to generate", type=int, default=100),
    option("--ids", "highest customer id", type=int, default=10),
    option("--seed", "seed of the generated rows", type=int, default=0),
)
def generate_customers(spark: SparkSession, args: Namespace) -> None:
    """Upsert random customers into the source database, keeping the latest row per id."""
    target = customers.source_table(options.get_database(spark, args)).create()
    customers_df = generate_table(
        spark, args.rows, load.customer_fields(args.ids), args.seed
    )
    target.upsert(latest_per_key(customers_df, target.key, ROW_NO))


@command(
    *WAREHOUSE_OPTIONS,
    option("--table", "keyed table to merge into", required=True),
    option("--source-sql", "query over the warehouse's tables", required=True),
    option(
        "--on",
        "the SQL that each key column equals",
        type=assignment,
        nargs="+",
        required=True,
        metavar="KEY=SQL",
    ),
    option(
        "--actions",
        "clauses to apply",
        nargs="+",
        choices=["insert", "update", "delete"],
        required=True,
    ),
    option(
        "--insert-values",
        "one expression per column; by default its namesake",
        nargs="+",
        metavar="SQL",
    ),
    option(
        "--update-set",
        "columns to set; by default all",
        type=assignment,
        nargs="+",
        metavar="COLUMN=SQL",
    ),
    *(
        option(f"--{clause}-if", f"condition to {clause}", default="true")
        for clause in ("insert", "update", "delete")
    ),
    option("--source-as", "alias of the source", default=Merge.source_alias),
    option("--target-as", "alias of the target", default=Merge.target_alias),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a query result into a primary-key table in a single commit."""
    warehouse = options.get_warehouse(spark, args)
    warehouse.register_views()
    clauses = {
        "insert": Insert(args.insert_values, args.insert_if),
        "update": Update(args.update_set and dict(args.update_set), args.update_if),
        "delete": Delete(args.delete_if),
    }
    selected_clauses = {action: clauses[action] for action in args.actions}
    statement = Merge(
        dict(args.on),
        source_alias=args.source_as,
        target_alias=args.target_as,
        **selected_clauses,
    )
    _print_merge_summary(
        merge_into(warehouse.table(args.table), spark.sql(args.source_sql), statement)
    )


@command(*WAREHOUSE_OPTIONS, *options.SOURCE_TABLE_OPTIONS)
def resync_table(spark: SparkSession, args: Namespace) -> None:
    """Resync a lake table by diffing it against its source. Use when the CDC log is missing or has a gap."""
    source_df = options.read_source_table(spark, args)
    spec = TableSpec(source_df.schema, args.key, changelog=args.changelog)
    _print_merge_summary(
        sync_to_source(
            options.get_warehouse(spark, args).create(args.table, spec), source_df
        )
    )


@command(*WAREHOUSE_OPTIONS)
def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the countries in the sales view with the current customer table."""
    _print_merge_summary(sales.reconcile(options.get_warehouse(spark, args)))


@command(*WAREHOUSE_OPTIONS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the sales view from all stored orders. Let the aggregation catch up and stop it first."""
    warehouse = options.get_warehouse(spark, args)
    _print_merge_summary(
        sales.backfill(warehouse, warehouse.table(ORDERS_TABLE).read())
    )


@command(*WAREHOUSE_OPTIONS)
def replay_left_out(spark: SparkSession, args: Namespace) -> None:
    """Retry the customer lookup for dead-lettered orders and add those that now match to the sales view."""
    print(
        f"recovered: {sales.replay_dead_letters(options.get_warehouse(spark, args)).count()}"
    )


@command(
    option("--path", "the table's folder", required=True),
    option(
        "--retain",
        "seconds for which versions stay",
        type=seconds,
        default=sales.COMPACTION_RETENTION.time,
    ),
    option(
        "--at-least",
        "versions to keep at any age",
        type=int,
        default=Retention.at_least,
    ),
    option("--at-most", "most versions to keep", type=int),
    option(
        "--limit",
        "most versions to expire in this run",
        type=int,
        default=sales.COMPACTION_RETENTION.limit,
    ),
    option(
        "--grace",
        "seconds that readers get to finish with replaced files",
        type=seconds,
        default=Retention.grace,
    ),
)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table, expire its old versions, and list the folders that are no longer referenced."""
    retention = Retention(
        args.retain, args.at_least, args.at_most, args.limit, args.grace
    )
    expiry = sales.compact_and_expire(Table.open(Folder(spark, args.path)), retention)
    print(f"expired: {len(expiry.expired)}")
    for path in expiry.unneeded:
        print(f"unneeded: {path}")


@command(
    *WAREHOUSE_OPTIONS,
    option("query", "Spark SQL"),
    option("--rows", "rows to show", type=int, default=20),
)
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against the warehouse tables and show the result."""
    options.get_warehouse(spark, args).register_views()
    spark.sql(args.query).show(args.rows, truncate=False)


@command(*WAREHOUSE_OPTIONS, _FEEDS_OPTION)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Sync, ingest, aggregate and reconcile recorded feeds, and print the report."""
    feeds = Feeds(spark, args.feeds)
    sources = (
        feeds.table("customer_snapshot"),
        feeds.stream("customer_binlog"),
        feeds.stream("order_feed"),
    )
    for line in run_sequentially(options.get_warehouse(spark, args), *sources).lines():
        print(line)


@command(
    option(
        "plan",
        "name of the plan; docs/plans.md lists them",
        choices=all_plans(),
        metavar="plan",
    ),
    _FEEDS_OPTION,
    option(
        "--output",
        "new folder for the result as Parquet; without it, the first rows are shown",
    ),
)
def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on recorded feeds."""
    result_df = all_plans()[args.plan](spark, args.feeds)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _print_merge_summary(result: MergeResult) -> None:
    for action, count in (
        result.changes().groupBy(ACTION).count().orderBy(ACTION).collect()
    ):
        print(f"{action}: {count}")
