"""Plans that compact tables and expire their old versions."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    unix_micros,
    when,
)

from tarnview.changes import AT, VERSION
from tarnview.jobs.orders import version_totals
from tarnview.jobs.sales import COMPACTION_RETENTION, compact_and_expire
from tarnview.jobs.tables import (
    CUSTOMER_KEY,
    CUSTOMERS_TABLE,
    ORDERS_TABLE,
    ORDERS_SPEC,
    RECENT_VERSIONS_RETENTION,
)
from tarnview.lake import ByArrival, Consumer, Retention, Table, TableSpec, Warehouse
from tarnview.lake.upkeep import RetentionStatus, compact, expire, evaluate_retention
from tarnview.plans import inputs
from tarnview.sources.binlog import event_changes
from tarnview.sources.feeds import ARRIVED_AT, Feeds
from tarnview.streaming.sync import load_source

_ORDER_COMMITS = 4


def compact_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view's oldest and newest versions after one run of the batch maintenance job."""
    view = _load_view_with_consumers(*inputs.open_lake(spark, data_dir))
    compact_and_expire(
        view, _without_grace_period(COMPACTION_RETENTION), _get_latest_commit_time(view)
    )
    snapshot = view.snapshot()
    versions_by_label = (
        {"oldest": min(snapshot.versions), "newest": max(snapshot.versions)}
        if snapshot.versions
        else {}
    )
    row_labels = array(
        *(
            when(col(VERSION) == version, label)
            for label, version in versions_by_label.items()
        )
    )
    return snapshot.read_versions(versions_by_label.values()).select(
        explode(array_compact(row_labels.cast("array<string>"))).alias("version_label"),
        "country",
        col(VERSION).alias("commit_id"),
        "total",
        "orders_count",
    )


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view version's retention status, with the country count and sales total of retained versions."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    view = _load_view_with_consumers(feeds, warehouse)
    retention = _without_grace_period(RECENT_VERSIONS_RETENTION)
    now = _get_latest_commit_time(view)
    versions = feeds.table("view_commits").select("commit_id", "committed_at")
    statuses = evaluate_retention(view, versions, retention, now).withColumnRenamed(
        VERSION, "commit_id"
    )
    expire(view, retention, now)
    snapshot = view.snapshot()
    sizes = (
        snapshot.read_versions(snapshot.versions)
        .groupBy(col(VERSION).alias("commit_id"))
        .agg(*_view_size_aggregates())
    )
    is_retained = col("verdict") != str(RetentionStatus.EXPIRED)
    return statuses.join(sizes, "commit_id", "left").withColumns(
        {
            name: when(is_retained, coalesce(name, lit(0)))
            for name in ("countries", "total")
        }
    )


def expire_in_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all eligible view versions, a limited number per run, and return one summary row per run."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    view = _load_view_with_consumers(feeds, warehouse)
    retention = _without_grace_period(COMPACTION_RETENTION)
    now = _get_latest_commit_time(view)
    runs = warehouse.create(
        "expiry_runs",
        TableSpec(
            "run_no int, expired bigint, oldest_commit bigint, countries bigint, total bigint"
        ),
    )
    for run_no in count(1):
        expired = expire(Table.open(view.folder), retention, now).expired
        if not expired:
            break
        oldest_version = min(view.snapshot().versions)
        run_stats = {
            "run_no": lit(run_no),
            "expired": lit(len(expired)),
            "oldest_commit": lit(oldest_version),
        }
        runs.write(
            view.read(oldest_version)
            .agg(*_view_size_aggregates())
            .withColumns(run_stats)
        )
    return runs.read()


def compact_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table after compacting it 30 minutes into its feed and again at the end."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    table = load_source(
        warehouse, CUSTOMERS_TABLE, CUSTOMER_KEY, feeds.table("customer_snapshot")
    )
    is_before_cutoff = col(ARRIVED_AT) < inputs.time_at_minute(30)
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        table.write(
            event_changes(
                feeds.table("customer_binlog").filter(predicate), CUSTOMER_KEY
            )
        )
        compact(table)
    return inputs.with_sequence(table, "log_pos")


def compact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each order table version retained after compaction and expiry."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    table = warehouse.create(ORDERS_TABLE, replace(ORDERS_SPEC, write_only=True))
    for orders in feeds.stretches("order_feed", _ORDER_COMMITS):
        table.write(
            orders.withColumn(AT, unix_micros(ARRIVED_AT)), versioning=ByArrival()
        )
    table.seal()
    expire(
        table,
        _without_grace_period(RECENT_VERSIONS_RETENTION),
        _get_latest_commit_time(table),
    )
    return version_totals(table.snapshot()).withColumnRenamed(VERSION, "commit_no")


def _load_view_with_consumers(feeds: Feeds, warehouse: Warehouse) -> Table:
    view = inputs.load_view_history(feeds, warehouse)
    for name, position in inputs.load_consumer_positions(feeds).items():
        Consumer(view, name, position)
    return view


def _without_grace_period(retention: Retention) -> Retention:
    """Disable the grace period for deleting replaced files, since a plan's warehouse has no concurrent readers."""
    return replace(retention, grace=timedelta(0))


def _get_latest_commit_time(table: Table) -> int:
    """Return the latest commit time, which serves as the current time for a recorded history."""
    return max(table.snapshot().versions.values(), default=0)


def _view_size_aggregates() -> list[Column]:
    return [
        F.count("*").alias("countries"),
        coalesce(F.sum("total"), lit(0)).alias("total"),
    ]
