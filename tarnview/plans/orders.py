"""Plans that ingest, consume and aggregate orders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros

from tarnview.changes import AT, VERSION
from tarnview.functions.numbers import floor_double
from tarnview.jobs import orders
from tarnview.jobs.tables import ORDERS_TABLE, ORDERS_SPEC, PROC_TIME
from tarnview.lake import AsRecorded, ByArrival, Consumer, TableSpec
from tarnview.operators.validation import REASON, cast_by_position
from tarnview.plans import inputs
from tarnview.sources.feeds import ARRIVED_AT
from tarnview.streaming.job import follow
from tarnview.streaming.sinks import table_sink, quarantine_name


def order_append_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only order table after ingesting the feed with a restart halfway through."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for stream in feeds.replay("order_feed"):
        orders.ingest_orders(warehouse, stream).run()
    return warehouse.table(ORDERS_TABLE).read().drop(PROC_TIME)


def order_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order message's ingestion status: stored with its values, or quarantined with a reason."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for messages in feeds.replay("order_messages"):
        orders.ingest_order_messages(warehouse, messages).run()
    stored = warehouse.table(ORDERS_TABLE).read()
    rejected = (
        warehouse.table(quarantine_name(ORDERS_TABLE))
        .read()
        .select("message_id", col(REASON).alias("status"))
    )
    accepted = stored.select(
        "message_id", lit("stored").alias("status"), "order_id", "total", "customer_id"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def append_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-commit totals for a consumer that starts reading the order table 30 minutes into the feed."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    feed = feeds.table("order_feed")
    is_before_cutoff = col(ARRIVED_AT) < inputs.time_at_minute(30)
    table = warehouse.create(ORDERS_TABLE, replace(ORDERS_SPEC, write_only=True))
    output_table = warehouse.create(
        "received",
        TableSpec(
            "commit_no bigint, customer_id bigint, row_count bigint, total bigint"
        ),
    )

    def aggregate_by_commit_and_customer(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(col(VERSION).alias("commit_no"), "customer_id")
        return grouped.agg(count("*").alias("row_count"), F.sum("total").alias("total"))

    table.write(
        feed.filter(is_before_cutoff).withColumn(VERSION, lit(0)),
        versioning=AsRecorded(through=0),
    )
    consumer_job = follow(
        Consumer(table, "scan"),
        table_sink(output_table, aggregate_by_commit_and_customer),
    )
    consumer_job.run()
    table.write(
        feed.filter(~is_before_cutoff).withColumn(AT, unix_micros(ARRIVED_AT)),
        versioning=ByArrival(),
    )
    consumer_job.run()
    return output_table.read().groupBy("commit_no").agg(*orders.totals_of_buyers())


def processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the wall-clock time at which a consumer read it from the order table."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    output_table = warehouse.create(
        "stamped_orders", TableSpec(f"{orders.ORDER_PAYLOAD}, {PROC_TIME} timestamp")
    )
    consumer_job = follow(
        Consumer(warehouse.create(ORDERS_TABLE, ORDERS_SPEC), "stamps"),
        table_sink(output_table),
    )
    for stream in feeds.replay("order_feed"):
        orders.ingest_orders(warehouse, stream).run()
        consumer_job.run()
    return output_table.read()


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows from another order table, by position, into a table with the order feed's first three columns."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    table = warehouse.create(
        ORDERS_TABLE, TableSpec(feeds.table("order_feed").schema[:3])
    )
    query = feeds.table("orders").select(
        "o_orderkey", floor_double(col("o_totalprice")), "o_custkey"
    )
    accepted, rejected = cast_by_position(query, table.spec.columns)
    warehouse.create(quarantine_name(ORDERS_TABLE), TableSpec(rejected.schema)).write(
        rejected
    )
    table.write(accepted)
    return table.read()


def customer_spend_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, largest and latest order totals, and first and last arrival times."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for stream in feeds.replay("order_feed"):
        orders.track_customer_spend(warehouse, stream).run()
    return orders.customer_spend(warehouse)


def hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter customers in the order stream using a fixed number of counters."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for stream in feeds.replay("order_feed"):
        orders.track_hot_customers(warehouse, stream).run()
    return orders.hot_customers(warehouse)
