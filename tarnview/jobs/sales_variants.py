"""Additional streaming views of sales per country: sliding windows, distinct buyers and restated totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    sequence,
    when,
)

from tarnview.changes import VERSION
from tarnview.functions.times import MINUTE, time_bucket_index, time_bucket_start
from tarnview.jobs.sales import counted, country_lookup, enrich_and_aggregate
from tarnview.jobs.tables import CUSTOMERS_TABLE, RECENT_VERSIONS_RETENTION
from tarnview.lake import AsRecorded, ByArrival, Snapshot, TableSpec, Warehouse
from tarnview.operators.folding import POINT
from tarnview.operators.lookup import NO_RETRY
from tarnview.operators.narrowing import prefilter_by_keys
from tarnview.operators.restating import compute_restated_increments
from tarnview.sources.feeds import ARRIVED_AT
from tarnview.streaming.job import Source, StreamJob
from tarnview.streaming.sinks import table_sink

WINDOWS_TABLE = "country_sales_windows"
WINDOWS_SPEC = TableSpec(
    "window_start timestamp, country string, total bigint, orders_count bigint",
    key=["window_start", "country"],
    aggregates={"total": "sum", "orders_count": "sum"},
    retention=RECENT_VERSIONS_RETENTION,
)

BUYERS_TABLE = "country_buyers"
BUYERS_SPEC = TableSpec(
    "country string, orders_count bigint, buyers binary",
    key=["country"],
    aggregates={"orders_count": "sum", "buyers": "hll_union"},
    retention=RECENT_VERSIONS_RETENTION,
    compact_every=10,
)
# 2**14 registers: at most 16 KiB per country, and a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14

# ``priced`` counts the orders with a non-null total. It distinguishes an all-null sum from a zero
# sum after retractions.
_RESTATED_MEASURES = dict.fromkeys(["total", "priced", "orders_count"], "sum")
_RESTATED_COLUMNS = ", ".join(f"{name} bigint" for name in _RESTATED_MEASURES)

PURCHASES_TABLE = "customer_purchases"
PURCHASES_SPEC = TableSpec(
    f"id bigint, anonymous boolean, {_RESTATED_COLUMNS}",
    ["id", "anonymous"],
    _RESTATED_MEASURES,
)
RESTATED_TABLE = "country_sales_restated"
RESTATED_SPEC = TableSpec(
    f"country string, {_RESTATED_COLUMNS}",
    ["country"],
    _RESTATED_MEASURES,
    "orders_count",
)

#: The versioning required for both inputs of the restated view.
BY_MINUTE = ByArrival(MINUTE)


def aggregate_windows(
    warehouse: Warehouse,
    orders: Source,
    window_length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
) -> StreamJob:
    """Aggregate sales per country over sliding windows. Late orders always count toward their original windows."""
    if window_length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    bucket = time_bucket_index(ARRIVED_AT, slide)

    def compute_increments(per_slide: DataFrame) -> DataFrame:
        exploded = counted(per_slide).withColumn(
            "slot", explode(sequence(bucket - (window_length // slide - 1), bucket))
        )
        return exploded.withColumn(
            "window_start", time_bucket_start(col("slot"), slide)
        )

    # Pre-aggregate per slide so that partial sums, rather than orders, are replicated for each window.
    sink = table_sink(warehouse.create(WINDOWS_TABLE, WINDOWS_SPEC), compute_increments)
    return enrich_and_aggregate(
        warehouse,
        WINDOWS_TABLE,
        orders,
        country_lookup(NO_RETRY),
        sink,
        arrived_at=time_bucket_start(bucket, slide),
    )


def count_buyers(warehouse: Warehouse, orders: Source) -> StreamJob:
    """Maintain each country's order count and a HyperLogLog sketch of its distinct buyers."""

    def compute_increments(per_buyer: DataFrame) -> DataFrame:
        sketch = hll_sketch_agg("customer_id", _BUYER_SKETCH_BITS).alias("buyers")
        return (
            counted(per_buyer)
            .groupBy("country")
            .agg(F.sum("orders_count").alias("orders_count"), sketch)
        )

    sink = table_sink(warehouse.create(BUYERS_TABLE, BUYERS_SPEC), compute_increments)
    return enrich_and_aggregate(
        warehouse,
        BUYERS_TABLE,
        orders,
        country_lookup(NO_RETRY),
        sink,
        customer_id=col("customer_id"),
    )


def buyers(warehouse: Warehouse) -> DataFrame:
    """Read the view maintained by `count_buyers`, converting each sketch to an approximate distinct count."""
    return (
        warehouse.table(BUYERS_TABLE)
        .read()
        .withColumn("buyers", hll_sketch_estimate("buyers"))
    )


def track_purchases(warehouse: Warehouse, orders: Source) -> StreamJob:
    """Maintain per-customer totals, versioned by minute, as the input to `restate_sales`."""

    def compute_increments(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "id": coalesce("customer_id", lit(0)),
                "anonymous": col("customer_id").isNull(),
                "priced": col("total").isNotNull().cast("int"),
                "orders_count": lit(1),
            }
        )

    table = warehouse.create(PURCHASES_TABLE, PURCHASES_SPEC)
    return StreamJob(
        orders,
        table_sink(table, compute_increments, BY_MINUTE),
        warehouse.job_folder(PURCHASES_TABLE),
    )


def restate_sales(warehouse: Warehouse) -> None:
    """Incrementally update the restated view with the minutes that are complete in both customers and purchases.

    Past orders are reattributed when their customer changes country, and retracted when the customer is deleted.
    """
    view = warehouse.create(RESTATED_TABLE, RESTATED_SPEC)
    inputs = customers, purchases = (
        warehouse.table(CUSTOMERS_TABLE).snapshot(),
        warehouse.table(PURCHASES_TABLE).snapshot(),
    )
    last_version = view.snapshot().head.closed
    end_version = _last_complete_version(*inputs)
    if end_version <= last_version:
        return

    changed_keys = [
        snapshot.stored(last_version, end_version)
        .filter(col(VERSION) > last_version)
        .select("id")
        for snapshot in inputs
    ]
    change_count = sum(
        commit.row_count
        for snapshot in inputs
        for commit in snapshot.commits_after(last_version, end_version)
    )

    def read_affected_history(snapshot: Snapshot) -> DataFrame:
        """Read the history of customers with new changes, collapsing already processed versions into one point."""
        df = snapshot.stored(last_version, end_version)
        row_count = snapshot.stored_count(last_version)
        affected = prefilter_by_keys(
            df,
            ["id"],
            DataFrame.union(*changed_keys),
            row_count=row_count,
            wanted_count=change_count,
        )
        return affected.withColumn(POINT, greatest(VERSION, lit(last_version)))

    merge_rule = customers.rule()
    countries = merge_rule.states(read_affected_history(customers)).withColumn(
        "country", when(merge_rule.is_live(), col("country"))
    )
    amounts = read_affected_history(purchases).filter(~col("anonymous"))
    increments = compute_restated_increments(
        amounts, countries, ["id"], "country", list(_RESTATED_MEASURES)
    )
    version_times = {
        minute: end_time
        for snapshot in inputs
        for minute, end_time in snapshot.versions.items()
        if last_version < minute <= end_version
    }
    new_increments = increments.filter(col(POINT) > last_version).withColumnRenamed(
        POINT, VERSION
    )
    view.write(new_increments, versioning=AsRecorded(end_version, version_times))


def restated_history(warehouse: Warehouse) -> DataFrame:
    """Return the restated view as of the end of every minute in which data arrived."""
    view = warehouse.table(RESTATED_TABLE).snapshot()
    return view.read_versions(view.versions).select(
        time_bucket_start(col(VERSION) + 1, MINUTE).alias("as_of"),
        "country",
        when(col("priced") > 0, col("total")).alias("total"),
        "orders_count",
    )


def _last_complete_version(*snapshots: Snapshot) -> int:
    """Return the latest version that is closed in every unsealed table, or the highest version if all are sealed."""
    closed_versions = [
        snapshot.head.closed for snapshot in snapshots if not snapshot.head.is_sealed
    ]
    return min(
        closed_versions, default=max(snapshot.head.version for snapshot in snapshots)
    )
