"""Run the main jobs on one warehouse, either sequentially or concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnview.jobs.orders import ingest_orders
from tarnview.jobs.sales import (
    aggregate_sales,
    open_report,
    reconcile,
    get_orders_consumer,
)
from tarnview.jobs.tables import (
    CUSTOMER_KEY,
    CUSTOMERS_TABLE,
    ONE_HOUR_RETENTION,
    ORDERS_TABLE,
    PROC_TIME,
    SALES_VIEW,
)
from tarnview.lake import NextVersion, Warehouse
from tarnview.lake.versioning import COMMIT_INTERVAL
from tarnview.operators.lookup import RetryPolicy
from tarnview.streaming.job import Source, StreamJob
from tarnview.streaming.report import Report
from tarnview.streaming.sync import sync_table

REPORT_CONSUMER = "report"

_POLL_SECONDS = 0.1


def run_sequentially(
    warehouse: Warehouse, snapshot: DataFrame, events: Source, orders: Source
) -> Report:
    """Run sync, ingestion, aggregation, reconciliation and reporting in order on bounded sources.

    Rerunning with the same warehouse and sources is idempotent.
    """
    sync_table(warehouse, CUSTOMERS_TABLE, CUSTOMER_KEY, snapshot, events).run()
    warehouse.table(CUSTOMERS_TABLE).seal()
    ingest_orders(warehouse, orders).run()
    aggregate_sales(warehouse, get_orders_consumer(warehouse)).run()
    reconcile(warehouse)
    report = open_report(warehouse, REPORT_CONSUMER)
    report.job().run()
    return report


@dataclass(frozen=True)
class LiveJobs:
    """The streaming queries started by `run_live`."""

    warehouse: Warehouse
    report: Report
    sync: StreamingQuery
    ingest: StreamingQuery
    aggregation: StreamingQuery
    reporting: StreamingQuery

    def finish(self) -> None:
        """Drain the pipeline until the report accounts for every order. Call after the sources have ended."""
        self.sync.processAllAvailable()
        self.warehouse.table(CUSTOMERS_TABLE).seal()
        self.ingest.processAllAvailable()
        orders = self.warehouse.table(ORDERS_TABLE).snapshot()
        consumer = get_orders_consumer(self.warehouse)
        self._aggregate_until(
            lambda: not orders.commits or consumer.position > orders.head.version
        )
        # The in-flight batch may have started before the table was sealed. The next one resolves all pending orders.
        target_batch_count = self._aggregated_batches() + 2
        self._aggregate_until(lambda: self._aggregated_batches() >= target_batch_count)
        self.warehouse.table(SALES_VIEW).publish()
        self.reporting.processAllAvailable()

    def _aggregated_batches(self) -> int:
        progress = self.aggregation.lastProgress
        return progress.batchId + 1 if progress else 0

    def _aggregate_until(self, is_done: Callable[[], bool]) -> None:
        while not is_done():
            if self.aggregation.awaitTermination(_POLL_SECONDS):
                raise RuntimeError("the aggregation was stopped")


@contextmanager
def run_live(
    warehouse: Warehouse,
    snapshot: DataFrame,
    events: Source,
    orders: Source,
    interval: timedelta = COMMIT_INTERVAL,
    retry: RetryPolicy = RetryPolicy(),
) -> Iterator[LiveJobs]:
    """Run sync, ingestion, aggregation and reporting concurrently until the context exits.

    All jobs use processing time: a customer change takes effect when it is committed, and an
    order's lookup starts when the aggregation reads it.
    """
    with ExitStack() as stack:

        def start_job(job: StreamJob) -> StreamingQuery:
            query = job.start(interval)
            stack.callback(query.stop)
            return query

        sync = start_job(
            sync_table(
                warehouse,
                CUSTOMERS_TABLE,
                CUSTOMER_KEY,
                snapshot,
                events,
                NextVersion(),
                retention=ONE_HOUR_RETENTION,
            )
        )
        ingest = start_job(ingest_orders(warehouse, orders))
        aggregation = start_job(
            aggregate_sales(
                warehouse, get_orders_consumer(warehouse), retry, at=PROC_TIME
            )
        )
        report = open_report(warehouse, REPORT_CONSUMER)
        yield LiveJobs(
            warehouse, report, sync, ingest, aggregation, start_job(report.job())
        )
