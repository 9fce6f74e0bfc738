"""Aggregation, reconciliation, repair and reporting jobs for the per-country sales view."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, stack, when

from tarnview.changes import DELETE, KIND, SEQ
from tarnview.jobs.tables import (
    CUSTOMERS_TABLE,
    ORDERS_TABLE,
    SALES_VIEW,
    SALES_VIEW_SPEC,
)
from tarnview.lake import (
    NO_HISTORY,
    Batch,
    Consumer,
    Retention,
    Table,
    TableSpec,
    Warehouse,
    upkeep,
)
from tarnview.lake.merging import MergeResult, sync_to_source, merge_into
from tarnview.operators.lookup import (
    EXHAUSTED,
    STATUS,
    Lookup,
    RetryPolicy,
    PreAggregation,
)
from tarnview.operators.merge import Delete, Insert, Merge
from tarnview.operators.skew import salted_join
from tarnview.operators.validation import REASON
from tarnview.sources.feeds import ARRIVED_AT
from tarnview.streaming.job import Sink, Source, StreamJob, follow
from tarnview.streaming.lookup import LookupSink, load_latest_result
from tarnview.streaming.report import Report
from tarnview.streaming.sinks import table_sink

AGGREGATION_JOB = "aggregate-sales"
REPORT_INTERVAL = timedelta(seconds=2)

#: Default retention policy for batch compaction.
COMPACTION_RETENTION = Retention(timedelta(minutes=10), limit=100)

#: Orders that could not be aggregated into the view. They have no natural key, so each row gets a surrogate key.
#: Exact duplicates are combined into one row with their count and the sum of their totals.
DEAD_LETTER_TABLE = f"{SALES_VIEW}_left_out"
DEAD_LETTER_SPEC = TableSpec(
    "letter_id string, order_id bigint, customer_id bigint, arrived_at timestamp, "
    f"total bigint, orders_count bigint, {REASON} string, country string",
    key=["letter_id"],
    retention=NO_HISTORY,
)
NULL_COUNTRY = "null_country"


def country_lookup(retry: RetryPolicy = RetryPolicy(), at: str = ARRIVED_AT) -> Lookup:
    """Build the lookup join that enriches an order with its customer's country."""
    return Lookup(on=["customer_id"], at=at, columns=["country"], retry=retry)


def counted(sales: DataFrame) -> DataFrame:
    """Return the rows with a non-null country, which can be aggregated into a per-country view."""
    return sales.filter(col("country").isNotNull())


def order_aggregates() -> list[Column]:
    """Return the expressions that aggregate orders into ``total`` and ``orders_count``."""
    return [F.sum("total").alias("total"), count("*").alias("orders_count")]


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up partial sums of ``total`` and ``orders_count``."""
    return [F.sum(name).alias(name) for name in SALES_VIEW_SPEC.aggregates]


def enrich_and_aggregate(
    warehouse: Warehouse,
    job_name: str,
    orders: Source,
    lookup: Lookup,
    sink: Sink,
    **group_by: Column,
) -> StreamJob:
    """Build a lookup job that emits pre-aggregated rows with a ``total`` and an ``orders_count``.

    Orders that resolve to a country are summed within the lookup task, grouped by country and the
    ``group_by`` expressions, which replace the columns of the same name. Their other columns become
    null. All other orders keep their columns, so the job stores little more than the unresolved orders.
    """
    folder = warehouse.job_folder(job_name)
    pre_aggregation = PreAggregation(list(SALES_VIEW_SPEC.aggregates), group_by)
    lookup_sink = LookupSink(
        lookup, warehouse.table(CUSTOMERS_TABLE), folder, sink, pre_aggregation
    )
    measures = {
        "total": col("total").cast("bigint"),
        "orders_count": lit(1).cast("bigint"),
    }
    return StreamJob(
        orders,
        lambda df, batch: lookup_sink(df.withColumns(measures), batch),
        folder,
        ticking=True,
    )


def get_orders_consumer(warehouse: Warehouse) -> Consumer:
    """Return the aggregation's consumer of the orders table, which reads existing rows and then each new commit."""
    return Consumer(warehouse.table(ORDERS_TABLE), AGGREGATION_JOB)


def aggregate_sales(
    warehouse: Warehouse,
    orders: Source,
    retry: RetryPolicy = RetryPolicy(),
    at: str = ARRIVED_AT,
) -> StreamJob:
    """Aggregate orders by the customer's country at the time the lookup matches.

    Later country changes do not restate past sales. Orders that exhaust their retries, or match a
    customer with a null country, are written to `DEAD_LETTER_TABLE`.

    Args:
        at: The order column that holds the time of the first lookup attempt.
    """
    view = warehouse.create(SALES_VIEW, SALES_VIEW_SPEC)
    dead_letter_table = warehouse.create(DEAD_LETTER_TABLE, DEAD_LETTER_SPEC)

    def write_batch(lookup_results: DataFrame, batch: Batch) -> None:
        reason = when(col(STATUS) == EXHAUSTED, EXHAUSTED).otherwise(NULL_COUNTRY)
        dead_letters = lookup_results.filter(col("country").isNull())
        dead_letter_table.write(
            dead_letters.withColumns({"letter_id": expr("uuid()"), REASON: reason}),
            batch,
        )
        view.write(counted(lookup_results), batch)

    return enrich_and_aggregate(
        warehouse, AGGREGATION_JOB, orders, country_lookup(retry, at), write_batch
    )


def reconcile(warehouse: Warehouse, customers: DataFrame | None = None) -> MergeResult:
    """Sync the view's countries with those in ``customers``, which defaults to the current customers table.

    Missing countries are inserted with zeros. Countries without a customer are deleted, and restart
    from zero if they reappear.
    """
    customers = (
        warehouse.table(CUSTOMERS_TABLE).read() if customers is None else customers
    )
    countries = customers.select("country").dropna().distinct()
    merge = Merge(
        {"country": "country"}, insert=Insert(["country", "0", "0"]), delete=Delete()
    )
    return merge_into(warehouse.table(SALES_VIEW), countries, merge)


def recompute_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute sales per country against a single customer snapshot.

    Orders are pre-aggregated per customer, so the join has one row per key on both sides.
    """
    per_customer = orders.groupBy(col("customer_id").alias("id")).agg(
        *order_aggregates()
    )
    enriched = per_customer.join(customers.select("id", "country").dropna(), "id")
    return enriched.groupBy("country").agg(*rollup_aggregates())


def backfill(warehouse: Warehouse, orders: DataFrame) -> MergeResult:
    """Overwrite the view in one commit with `recompute_sales` of ``orders`` and the current customers."""
    if warehouse.has_table(DEAD_LETTER_TABLE):
        # The recomputed sales include recoverable dead letters, so a later replay would double-count them.
        replay_dead_letters(warehouse)
    return sync_to_source(
        warehouse.table(SALES_VIEW),
        recompute_sales(orders, warehouse.table(CUSTOMERS_TABLE).read()),
    )


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Retry the lookup for dead-lettered orders, and add those that now have a country to the view.

    Recovered orders are deleted from `DEAD_LETTER_TABLE`, and a consumer adds the deleted rows to
    the view. Each order is therefore added exactly once, even if a run is interrupted.

    Returns:
        The orders recovered by this run, with their country and the reason they were dead-lettered.
    """
    dead_letter_table = warehouse.table(DEAD_LETTER_TABLE)
    consumer = Consumer(
        dead_letter_table, "replay", start=dead_letter_table.snapshot().head.version + 1
    )
    countries = (
        warehouse.table(CUSTOMERS_TABLE)
        .read()
        .select(col("id").alias("customer_id"), "country")
        .dropna()
    )
    recovery_commit = dead_letter_table.transact(
        lambda snapshot: salted_join(
            snapshot.read().drop("country"),
            countries,
            ["customer_id"],
            row_count=snapshot.stored_count(),
        ).withColumn(KIND, lit(DELETE))
    )
    recovery_sink = table_sink(
        warehouse.table(SALES_VIEW),
        lambda df: df.filter(col(KIND) == DELETE).drop(KIND, SEQ),
    )
    follow(consumer, recovery_sink).run()
    return (
        dead_letter_table.snapshot()
        .written([recovery_commit] if recovery_commit else [])
        .select(*DEAD_LETTER_SPEC.columns.names)
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the count and sales total of the stored orders in each category (``place``).

    The categories are ``counted``, ``waiting``, each dead-letter reason, and ``unaccounted`` for the
    remainder. The remainder is zero once the aggregation has caught up, unless a merge removed sales.
    """
    measures = ["total", "orders_count"]
    unaccounted = lit("unaccounted").alias("place")
    accounted = (
        warehouse.table(SALES_VIEW)
        .read()
        .select(lit("counted").alias("place"), *measures)
    )
    accounted = accounted.union(
        warehouse.table(DEAD_LETTER_TABLE).read().select(REASON, *measures)
    )
    if lookup_result := load_latest_result(warehouse.job_folder(AGGREGATION_JOB)):
        accounted = accounted.union(
            lookup_result.waiting_rows().select(STATUS, *measures)
        )
    # Pair each row with an offsetting entry that subtracts it from the unaccounted total.
    entries = accounted.select(
        stack(
            lit(2), *accounted.columns, unaccounted, *(-col(name) for name in measures)
        )
    )
    stored_orders = (
        warehouse.table(ORDERS_TABLE)
        .read()
        .select(unaccounted, "total", lit(1).alias("orders_count"))
    )
    return (
        stored_orders.union(entries)
        .fillna(0)
        .groupBy("place")
        .agg(*rollup_aggregates())
    )


def compact_and_expire(
    table: Table, retention: Retention = COMPACTION_RETENTION, now: int | None = None
) -> upkeep.ExpiryResult:
    """Compact the table and expire old versions. Safe to rerun, and the table stays readable if interrupted."""
    upkeep.compact(table)
    return upkeep.expire(table, retention, now)


def open_report(
    warehouse: Warehouse,
    consumer: str,
    table: str = SALES_VIEW,
    start: int | None = None,
) -> Report:
    """Open a report on a view's first three columns, using ``consumer`` as the consumer name."""
    source_table = warehouse.table(table)
    return Report(
        Consumer(
            source_table,
            consumer,
            start,
            positions=range(min(3, len(source_table.spec.columns))),
        )
    )
