"""Plans that check the health of the customer CDC feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnview.folders import get_scratch_folder
from tarnview.jobs.feed_health import (
    audit_change_events,
    ingest_with_schema_evolution,
    resolve_key_lineage,
    lag_by_minute,
    track_replication_lag,
)
from tarnview.plans import inputs
from tarnview.sources.feeds import Feeds
from tarnview.streaming.evolving import POSITION, EvolvingTable


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute replication lag and the number of CDC events whose lag exceeded the retry window."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    for events in feeds.replay("customer_binlog"):
        track_replication_lag(warehouse, events).run()
    return lag_by_minute(warehouse)


def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each CDC event for missing changes, overlap, redelivery and out-of-order arrival."""
    feeds = Feeds(spark, data_dir)
    return audit_change_events(
        feeds.table("customer_snapshot"), feeds.table("customer_binlog")
    )


def customer_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID change with the final ID it resolves to."""
    return resolve_key_lineage(
        Feeds(spark, data_dir).table("customer_messages"),
        get_scratch_folder(spark).fresh(),
    )


def cdc_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column addition or type widening in the CDC topic, with the message that triggered it."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    table_name = "customer_images"
    for messages in feeds.replay("customer_messages"):
        ingest_with_schema_evolution(warehouse, table_name, messages).run()
    return (
        EvolvingTable(warehouse, table_name)
        .schema_changes()
        .withColumnRenamed(POSITION, "message_id")
    )
