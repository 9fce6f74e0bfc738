"""Plans that enrich orders with a customer lookup and aggregate sales by country."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from tarnview.changes import VERSION
from tarnview.functions.numbers import floor_double
from tarnview.functions.times import instant
from tarnview.jobs import sales, sales_variants
from tarnview.jobs.orders import ingest_order_messages, ingest_orders
from tarnview.jobs.tables import (
    CUSTOMERS_TABLE,
    ORDERS_SPEC,
    SALES_VIEW,
    SALES_VIEW_SPEC,
)
from tarnview.jobs.together import run_sequentially
from tarnview.lake import Batch, Changelog, TableSpec
from tarnview.operators.lookup import (
    ATTEMPTS,
    EXHAUSTED,
    MATCHED,
    NO_RETRY,
    STATUS,
    Lookup,
)
from tarnview.plans import inputs
from tarnview.sources.feeds import ARRIVED_AT
from tarnview.streaming.job import StreamJob
from tarnview.streaming.lookup import create_lookup_job
from tarnview.streaming.report import LINE, LINE_NO
from tarnview.streaming.sinks import table_sink


def country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales total and order count per country, using each order's first successful lookup."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for orders in inputs.replay_with_customers(feeds, warehouse):
        sales.aggregate_sales(warehouse, orders).run()
    return warehouse.table(SALES_VIEW).read()


def topic_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store raw order messages, then consume, enrich and aggregate them into sales per country."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for messages in inputs.replay_with_customers(feeds, warehouse, "order_messages"):
        ingest_order_messages(warehouse, messages).run()
        sales.aggregate_sales(warehouse, sales.get_orders_consumer(warehouse)).run()
    return warehouse.table(SALES_VIEW).read()


def sales_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync, ingestion, aggregation and reconciliation jobs on one warehouse and return the report."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    report = run_sequentially(
        warehouse,
        feeds.table("customer_snapshot"),
        feeds.stream("customer_binlog"),
        feeds.stream("order_feed"),
    )
    return report.rows().select("country", "total", "orders_count", LINE_NO, LINE)


def order_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals by outcome from the jobs' own tables. Every stored order must be accounted for."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    inputs.load_customers(feeds, warehouse)
    ingest_orders(warehouse, feeds.stream("order_feed")).run()
    sales.aggregate_sales(warehouse, sales.get_orders_consumer(warehouse)).run()
    return sales.compute_control_totals(warehouse)


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that matched a customer on arrival, as sales increments enriched with name and country."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    name = "enriched_orders"
    enriched = warehouse.create(
        name,
        TableSpec(
            f"{ORDERS_SPEC.schema}, name string, country string, orders_count int"
        ),
    )
    lookup = Lookup(on=["customer_id"], at=ARRIVED_AT, columns=["name", "country"])
    sink = table_sink(
        enriched,
        lambda df: df.filter(col(STATUS) == MATCHED).withColumn("orders_count", lit(1)),
    )
    for orders in inputs.replay_with_customers(feeds, warehouse):
        create_lookup_job(
            orders,
            lookup,
            warehouse.table(CUSTOMERS_TABLE),
            warehouse.job_folder(name),
            sink,
        ).run()
    return enriched.read()


def lookup_join_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its lookup status (matched or exhausted) and attempt count."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    spec = TableSpec(
        f"{ORDERS_SPEC.schema}, {STATUS} string, {ATTEMPTS} int, country string"
    )
    tables = {
        status: warehouse.create(f"{status}_orders", spec)
        for status in (MATCHED, EXHAUSTED)
    }

    def write_by_status(lookup_results: DataFrame, batch: Batch) -> None:
        for status, table in tables.items():
            table.write(lookup_results.filter(col(STATUS) == status), batch)

    lookup = sales.country_lookup()
    job_dir = warehouse.job_folder("retry")
    for orders in inputs.replay_with_customers(feeds, warehouse):
        create_lookup_job(
            orders, lookup, warehouse.table(CUSTOMERS_TABLE), job_dir, write_by_status
        ).run()
    return tables[MATCHED].read().union(tables[EXHAUSTED].read())


def nation_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per nation by joining an order stream to a static customer dimension."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    with_nation = feeds.table("customer").join(
        feeds.table("nation"), col("c_nationkey") == col("n_nationkey")
    )
    customers = with_nation.select(
        col("c_custkey").alias("id"), col("n_name").alias("country")
    )
    view = warehouse.create(SALES_VIEW, SALES_VIEW_SPEC)
    sink = table_sink(view, lambda orders: sales.recompute_sales(orders, customers))
    amount = floor_double(col("o_totalprice")).try_cast("int")
    for stream in feeds.replay("orders", 3, by="o_orderkey"):
        orders = stream.select(
            col("o_custkey").alias("customer_id"), amount.alias("total")
        )
        StreamJob(orders, sink, warehouse.job_folder("nation-sales")).run()
    return view.read()


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the lookup for dead-lettered orders and return the recovered sales by reason and country."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    inputs.load_customers(feeds, warehouse)
    sales.aggregate_sales(warehouse, feeds.stream("order_feed")).run()
    return (
        sales.replay_dead_letters(warehouse)
        .groupBy("reason", "country")
        .agg(*sales.rollup_aggregates())
    )


def scheduled_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view after each of six merges, scheduled ten minutes apart between aggregation batches."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    customers = inputs.load_customers(feeds, warehouse).snapshot()
    view = inputs.create_view(warehouse, Changelog.NONE)
    lookup = sales.country_lookup(NO_RETRY)
    sink = table_sink(view, sales.counted)
    schedule = [inputs.time_at_minute(minute) for minute in range(10, 61, 10)]
    cutoffs = [lit(merge_time + timedelta(microseconds=1)) for merge_time in schedule]

    versions_by_time = {}
    for merge_time, orders in zip(
        [*schedule, None], feeds.replay_at("order_feed", cutoffs), strict=True
    ):
        sales.enrich_and_aggregate(
            warehouse, sales.AGGREGATION_JOB, orders, lookup, sink
        ).run()
        if merge_time is not None:
            versions_by_time[merge_time] = sales.reconcile(
                warehouse, customers.read_at(instant(merge_time))
            ).version

    # A no-op merge creates no new version, so several merges can map to the same version.
    merge_times = array(
        *(
            when(col(VERSION) == version, lit(ts))
            for ts, version in versions_by_time.items()
        )
    )
    merged_rows = view.snapshot().read_versions(versions_by_time.values())
    return merged_rows.select(
        explode(array_compact(merge_times)).alias("merged_at"), *view.spec.columns.names
    )


def country_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per country in five-minute windows that slide every minute."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    inputs.load_customers(feeds, warehouse)
    for orders in feeds.replay("order_feed"):
        sales_variants.aggregate_windows(warehouse, orders).run()
    return warehouse.table(sales_variants.WINDOWS_TABLE).read()


def country_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact order count and approximate distinct buyer count per country."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    inputs.load_customers(feeds, warehouse)
    for orders in feeds.replay("order_feed"):
        sales_variants.count_buyers(warehouse, orders).run()
    return sales_variants.buyers(warehouse)


def country_sales_retracting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative sales at the end of each minute, attributed to each customer's country as of that time."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    sync_steps = inputs.sync_customers(
        feeds, warehouse, versioning=sales_variants.BY_MINUTE
    )
    job_factory = partial(sales_variants.track_purchases, warehouse)
    orders = feeds.deliveries("order_feed")
    purchase_steps = inputs.fill_table(
        warehouse,
        sales_variants.PURCHASES_TABLE,
        job_factory,
        orders,
        sales_variants.BY_MINUTE,
    )
    for _ in zip(sync_steps, purchase_steps, strict=True):
        sales_variants.restate_sales(warehouse)
    return sales_variants.restated_history(warehouse)
