"""Plans that merge a source into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tarnview.changes import KIND
from tarnview.jobs.sales import backfill, reconcile
from tarnview.jobs.tables import CUSTOMER_FIELDS
from tarnview.lake.merging import sync_to_source, merge_into
from tarnview.operators.folding import latest_per_key
from tarnview.operators.merge import ACTION, DELETED, INSERTED, Delete, Insert, Merge
from tarnview.plans import inputs
from tarnview.sources.feeds import Feeds

_MATCH_ON_ID = {"id": "id"}


def merge_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer countries into the sales view and return the merge action for each country."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    inputs.load_view(feeds, warehouse)
    inputs.load_customers(feeds, warehouse)
    return (
        reconcile(warehouse).rows().select("country", ACTION, "total", "orders_count")
    )


def country_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the view from all orders and current customers and return the resulting changelog."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    view = inputs.load_view(feeds, warehouse)
    inputs.load_customers(feeds, warehouse)
    previous_version = backfill(
        warehouse, feeds.table("order_feed")
    ).before.head.version
    changes = view.snapshot().changelog(after=previous_version)
    return changes.select(
        "country", col(KIND).alias("row_kind"), "total", "orders_count"
    )


def merge_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot after inserting new customers whose latest write has a non-null country."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    merge = Merge(_MATCH_ON_ID, insert=Insert(when="source.country IS NOT NULL"))
    merged = merge_into(
        inputs.load_snapshot(feeds, warehouse), _get_latest_writes(feeds), merge
    ).rows()
    return merged.select(
        "id", *CUSTOMER_FIELDS, (col(ACTION) == INSERTED).alias("was_inserted")
    )


def merge_delete_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's customers, flagging those deleted for having no source match and an incomplete address."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    merge = Merge(
        _MATCH_ON_ID,
        delete=Delete(when="target.country IS NULL OR target.postal_code IS NULL"),
    )
    merged = merge_into(
        inputs.load_snapshot(feeds, warehouse), feeds.table("customer_writes"), merge
    ).rows()
    return merged.select(
        "id", *CUSTOMER_FIELDS, (col(ACTION) == DELETED).alias("was_deleted")
    )


def customer_resync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync the customer table to a fresh extract and return the merge action for each customer."""
    feeds, warehouse = inputs.open_lake(spark, data_dir)
    merged = sync_to_source(
        inputs.load_customers(feeds, warehouse), _get_latest_writes(feeds)
    ).rows()
    return merged.select("id", ACTION, *CUSTOMER_FIELDS)


def _get_latest_writes(feeds: Feeds) -> DataFrame:
    writes = feeds.table("customer_writes").select("id", *CUSTOMER_FIELDS, "write_seq")
    return latest_per_key(writes.dropna(subset="id"), ["id"], "write_seq")
