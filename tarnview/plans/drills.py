"""Operational drills for crash recovery, concurrent writers, and running all jobs at once."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarnview.changes import KIND
from tarnview.jobs import sales
from tarnview.jobs.together import run_live
from tarnview.lake import Batch, Consumer, TableSpec
from tarnview.plans import inputs
from tarnview.sources.feeds import SCHEMAS
from tarnview.streaming.job import StreamJob, follow
from tarnview.streaming.report import LINE, LINE_NO
from tarnview.streaming.sinks import table_sink

_REPLAY_SEGMENTS = 3
_LIVE_INTERVAL = timedelta(milliseconds=250)


class InjectedFailure(RuntimeError):
    """The simulated crash triggered by `run_with_injected_failure`."""


def run_with_injected_failure(job: StreamJob) -> None:
    """Run ``job`` and inject a failure after a batch is written but before its progress is checkpointed."""
    crashed = Event()

    def write_then_crash(df: DataFrame, batch: Batch) -> None:
        job.sink(df, batch)
        crashed.set()
        raise InjectedFailure(f"planned crash after batch {batch.number}")

    try:
        replace(job, sink=write_then_crash).run()
    except StreamingQueryException:
        if not crashed.is_set():
            raise


def country_sales_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales into a prepopulated view, recovering from one crash, and return the view."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    view = inputs.load_view(feeds, warehouse)
    orders = inputs.replay_with_customers(feeds, warehouse)
    run_with_injected_failure(sales.aggregate_sales(warehouse, next(orders)))
    # The customer table changes while the job is down. This must not affect the replayed batch.
    sales.aggregate_sales(warehouse, next(orders)).run()
    return view.read()


def consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes each named consumer receives from its saved position, across one crash and restart."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    view = inputs.load_view(feeds, warehouse)
    received = warehouse.create(
        "received",
        TableSpec(f"consumer_name string, {inputs.VIEW_CHANGELOG_SPEC.schema}"),
    )

    def run_consumer(name: str, position: int) -> None:
        def add_consumer_name(changes: DataFrame) -> DataFrame:
            return inputs.as_view_changelog(changes).withColumn(
                "consumer_name", lit(name)
            )

        sink = table_sink(received, add_consumer_name)
        run_with_injected_failure(follow(Consumer(view, name, position), sink))
        follow(Consumer(view, name), sink).run()

    _run_concurrently(
        spark,
        *(
            partial(run_consumer, *consumer)
            for consumer in inputs.load_consumer_positions(feeds).items()
        ),
    )
    return received.read()


def concurrent_view_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after running the aggregation, merge and maintenance jobs on it concurrently.

    A country without priced orders ends up with 0 or null depending on whether the merge or the
    aggregation writes it first, so nulls are normalized to 0.
    """
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    view = inputs.load_view(feeds, warehouse)
    inputs.load_customers(feeds, warehouse)
    aggregation_done = Event()

    def aggregate() -> None:
        try:
            for orders in feeds.replay("order_feed", _REPLAY_SEGMENTS):
                sales.aggregate_sales(warehouse, orders).run()
        finally:
            aggregation_done.set()

    def run_periodically(job: Callable[[], object]) -> None:
        while not aggregation_done.wait(_LIVE_INTERVAL.total_seconds()):
            job()
        job()

    merge = partial(sales.reconcile, warehouse)
    maintenance = partial(sales.compact_and_expire, view)
    _run_concurrently(
        spark,
        aggregate,
        partial(run_periodically, merge),
        partial(run_periodically, maintenance),
    )
    return view.read().fillna(0)


def country_sales_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync, ingest, aggregation and report jobs concurrently in real time and return the report.

    The feeds are replayed into two staging tables while the jobs run. The country an order is
    attributed to depends on which customer changes were committed when the order was read.
    """
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    staging_tables = {
        name: warehouse.create(f"{name}_inbox", TableSpec(SCHEMAS[name]))
        for name in ("customer_binlog", "order_feed")
    }
    events, orders = (Consumer(table, "lake") for table in staging_tables.values())
    with run_live(
        warehouse, feeds.table("customer_snapshot"), events, orders, _LIVE_INTERVAL
    ) as pipeline:
        for segments in zip(
            *(feeds.stretches(name, _REPLAY_SEGMENTS) for name in staging_tables)
        ):
            for table, df in zip(staging_tables.values(), segments):
                table.write(df)
            time.sleep(_LIVE_INTERVAL.total_seconds())
        pipeline.finish()
    return pipeline.report.rows().select(
        "country", col(KIND).alias("row_kind"), "total", "orders_count", LINE_NO, LINE
    )


def _run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> None:
    """Run tasks in threads that inherit the caller's job group, and re-raise the first error in task order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    for future in futures:
        future.result()
