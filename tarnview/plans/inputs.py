"""Load the recorded feeds into the change rows and tables that plans use as input."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarnview.changes import DELETE, INSERT, KIND, SEQ, VERSION
from tarnview.functions.times import MINUTE, instant, to_micros
from tarnview.jobs.tables import (
    CUSTOMER_KEY,
    CUSTOMERS_TABLE,
    CUSTOMERS_SPEC,
    SALES_VIEW,
    SALES_VIEW_SPEC,
)
from tarnview.lake import ByArrival, Changelog, Table, TableSpec, Warehouse
from tarnview.lake.importing import import_history, import_versions
from tarnview.lake.versioning import COMMIT_INTERVAL
from tarnview.operators.folding import LastWriteWins
from tarnview.sources.binlog import all_changes
from tarnview.sources.database import Database
from tarnview.sources.feeds import Delivery, Feeds
from tarnview.streaming.job import StreamJob
from tarnview.streaming.sync import sync_table

#: Start time of the recorded feeds. Plans define fixed timestamps as minute offsets from it.
FEED_START_TIME = datetime(2025, 3, 3, 9, tzinfo=timezone.utc)

#: Spark config key for the JDBC URL of a database in which plans may create tables.
DATABASE_SETTING = "spark.tarnview.jdbcUrl"

#: Spec of an append-only table for the output of `as_view_changelog`.
VIEW_CHANGELOG_SPEC = TableSpec(
    "commit_id bigint, country string, row_kind string, total bigint, orders_count bigint"
)


def open_lake(spark: SparkSession, data_dir: str) -> tuple[Feeds, Warehouse]:
    """Return the feeds in ``data_dir`` and an empty scratch warehouse."""
    return Feeds(spark, data_dir), Warehouse.in_scratch_space(spark)


def open_database(warehouse: Warehouse) -> Database:
    """Open the database configured by `DATABASE_SETTING`, falling back to one embedded in the warehouse."""
    url = warehouse.spark.conf.get(DATABASE_SETTING, None)
    return (
        Database(warehouse.spark, url)
        if url
        else Database.embedded(warehouse.root / "database")
    )


def unique_name(prefix: str) -> str:
    """Generate a unique table name to avoid collisions between runs that share a database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def time_at_minute(minutes: int) -> datetime:
    """Return the feed start time plus the given number of minutes."""
    return FEED_START_TIME + minutes * MINUTE


def version_before(timestamp: datetime) -> int:
    """Return the last version that ends at or before ``timestamp`` in a table versioned by arrival time."""
    return instant(timestamp) // to_micros(COMMIT_INTERVAL) - 1


def customer_changes(feeds: Feeds, *event_columns: str) -> DataFrame:
    """Return the customer snapshot and binlog as change rows."""
    snapshot = feeds.table("customer_snapshot")
    events = feeds.table("customer_binlog")
    return all_changes(snapshot, events, [*CUSTOMER_KEY, *event_columns])


def current_customers(feeds: Feeds) -> DataFrame:
    """Return the current customers after applying all CDC events."""
    return LastWriteWins(CUSTOMER_KEY).current(customer_changes(feeds))


def load_snapshot(feeds: Feeds, warehouse: Warehouse) -> Table:
    """Create the customer table from the initial snapshot."""
    table = warehouse.create(CUSTOMERS_TABLE, CUSTOMERS_SPEC)
    table.write(feeds.table("customer_snapshot"))
    return table


def load_customers(feeds: Feeds, warehouse: Warehouse) -> Table:
    """Create the customer table and load its full history in one batch."""
    table = warehouse.create(CUSTOMERS_TABLE, CUSTOMERS_SPEC)
    table.write(customer_changes(feeds), versioning=ByArrival())
    table.seal()
    return table


def fill_table(
    warehouse: Warehouse,
    table_name: str,
    job_factory: Callable[[DataFrame], StreamJob],
    deliveries: Iterable[Delivery],
    versioning: ByArrival = ByArrival(),
) -> Iterator[Table]:
    """For each delivery, run a job, advance the target table's completeness watermark and yield the table."""
    for delivery in deliveries:
        job_factory(delivery.stream).run()
        table = warehouse.table(table_name)
        table.complete(delivery.complete_until(), versioning)
        yield table


def sync_customers(
    feeds: Feeds,
    warehouse: Warehouse,
    changelog: Changelog = Changelog.NONE,
    versioning: ByArrival = ByArrival(),
    cuts: Sequence[Column] | None = None,
) -> Iterator[Table]:
    """Sync customers from the binlog in chunks, yielding the table after each chunk."""
    snapshot = feeds.table("customer_snapshot")
    job_factory = partial(
        sync_table,
        warehouse,
        CUSTOMERS_TABLE,
        CUSTOMER_KEY,
        snapshot,
        changelog=changelog,
        versioning=versioning,
    )
    return fill_table(
        warehouse,
        CUSTOMERS_TABLE,
        job_factory,
        feeds.deliveries("customer_binlog", cuts),
        versioning,
    )


def replay_with_customers(
    feeds: Feeds, warehouse: Warehouse, feed_name: str = "order_feed"
) -> Iterator[DataFrame]:
    """Replay a feed in chunks, syncing customers up to the same cutoff before each chunk."""
    cuts = feeds.even_cuts("customer_binlog", 2)
    sync_steps = sync_customers(feeds, warehouse, cuts=cuts)
    return (
        stream
        for _, stream in zip(sync_steps, feeds.replay_at(feed_name, cuts), strict=True)
    )


def view_changes(writes: DataFrame) -> DataFrame:
    """Convert recorded sales view writes to change rows."""
    kind = when(col("row_kind") == DELETE, DELETE).otherwise(INSERT)
    return writes.withColumn(KIND, kind).withColumnsRenamed(
        {"commit_id": VERSION, "write_seq": SEQ}
    )


def create_view(warehouse: Warehouse, changelog: Changelog = Changelog.LOOKUP) -> Table:
    """Create an empty sales view that retains all versions."""
    return warehouse.create(
        SALES_VIEW, replace(SALES_VIEW_SPEC, changelog=changelog, write_only=True)
    )


def load_view(feeds: Feeds, warehouse: Warehouse) -> Table:
    """Create the sales view and apply all recorded writes, producing their changelog."""
    view = create_view(warehouse)
    import_versions(view, view_changes(feeds.table("view_writes")))
    return view


def load_view_incrementally(feeds: Feeds, view: Table) -> Iterator[Table]:
    """Commit the recorded writes in two version ranges, yielding the view after each."""
    for writes in feeds.stretches("view_writes", by="commit_id"):
        import_versions(view, view_changes(writes))
        yield view


def load_view_history(feeds: Feeds, warehouse: Warehouse) -> Table:
    """Create the sales view and import every recorded version with its commit time."""
    view = create_view(warehouse, Changelog.INPUT)
    versions = feeds.table("view_commits").select("commit_id", "committed_at")
    import_history(view, view_changes(feeds.table("view_writes")), versions)
    return view


def as_view_changelog(changes: DataFrame) -> DataFrame:
    """Select the sales view's changelog columns and rename them to match the recorded writes."""
    return changes.select(VERSION, "country", KIND, "total", "orders_count").toDF(
        *VIEW_CHANGELOG_SPEC.columns.names
    )


def load_consumer_positions(feeds: Feeds) -> dict[str, int]:
    """Return the view's consumer positions by name. Each consumer is a job, so there are few enough to collect."""
    return dict(
        feeds.table("view_consumers").select("consumer_name", "next_commit").collect()
    )


def with_sequence(table: Table, column_name: str) -> DataFrame:
    """Return a keyed table's rows with the source position of each row's latest change in ``column_name``."""
    live_rows = table.snapshot().last_changes().filter(col(KIND) != DELETE)
    return live_rows.select(*table.spec.columns.names, col(SEQ).alias(column_name))
