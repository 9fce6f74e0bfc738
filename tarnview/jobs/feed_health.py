"""Health checks for the customer CDC feeds: replication lag, missing events, key changes and schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_micros,
    when,
)

from tarnview.changes import SEQ
from tarnview.folders import Folder
from tarnview.functions.numbers import floor_div
from tarnview.functions.times import MINUTE, time_bucket_index, time_bucket_start
from tarnview.jobs.tables import (
    CUSTOMER_FIELDS,
    CUSTOMER_KEY,
    CUSTOMERS_SPEC,
    RECENT_VERSIONS_RETENTION,
)
from tarnview.lake import TableSpec, Warehouse
from tarnview.operators.history import with_chain_context
from tarnview.operators.lineage import follow_key_changes
from tarnview.operators.lookup import RetryPolicy
from tarnview.operators.validation import REASON
from tarnview.sources.binlog import LOG_POS, all_changes
from tarnview.sources.feeds import ARRIVED_AT
from tarnview.sources.messages import (
    MESSAGE_ID,
    changes_key,
    decode_envelopes,
    open_envelopes,
)
from tarnview.streaming.evolving import POSITION, EvolvingTable, infer_field_types
from tarnview.streaming.job import Source, StreamJob
from tarnview.streaming.sinks import table_sink, deduplicating_sink

LAG_TABLE = "replication_lag"
LAG_SPEC = TableSpec(
    "minute_start timestamp, event_count bigint, over_budget bigint, max_ms bigint, lags binary",
    key=["minute_start"],
    aggregates={
        "event_count": "sum",
        "over_budget": "sum",
        "max_ms": "max",
        "lags": "kll_merge",
    },
    retention=RECENT_VERSIONS_RETENTION,
)
# A KLL sketch of this size has a rank error of about 0.1%.
_LAG_SKETCH_SIZE = 2048


def track_replication_lag(
    warehouse: Warehouse, events: Source, retry: RetryPolicy = RetryPolicy()
) -> StreamJob:
    """Build a job that maintains replication lag metrics per minute of source event time.

    An event is over budget if an order placed at the time of the change would have exhausted its
    lookup retries before the event arrived.
    """

    def aggregate_lag(batch_df: DataFrame) -> DataFrame:
        lag_ms = floor_div(unix_micros(ARRIVED_AT) - unix_micros("changed_at"), 1000)
        return batch_df.groupBy(
            time_bucket_start(time_bucket_index("changed_at", MINUTE), MINUTE).alias(
                "minute_start"
            )
        ).agg(
            count("*").alias("event_count"),
            count_if(lag_ms > retry.patience // 1000).alias("over_budget"),
            F.max(lag_ms).alias("max_ms"),
            kll_sketch_agg_bigint(lag_ms, _LAG_SKETCH_SIZE).alias("lags"),
        )

    folder = warehouse.job_folder(LAG_TABLE)
    return StreamJob(
        events,
        deduplicating_sink(
            LOG_POS,
            folder,
            table_sink(warehouse.create(LAG_TABLE, LAG_SPEC), aggregate_lag),
        ),
        folder,
    )


def lag_by_minute(warehouse: Warehouse) -> DataFrame:
    """Read the metrics maintained by `track_replication_lag`, with the p50 and p95 lag for each minute."""
    ranks = {"p50_ms": 0.5, "p95_ms": 0.95}
    quantiles = {
        name: kll_sketch_get_quantile_bigint("lags", lit(rank))
        for name, rank in ranks.items()
    }
    return warehouse.table(LAG_TABLE).read().withColumns(quantiles).drop("lags")


def audit_change_events(snapshot_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Check each distinct CDC event against the prior row state, from the snapshot or the preceding event."""
    changes_df = all_changes(
        snapshot_df, events_df, [*CUSTOMER_KEY, "op", "before_row"]
    )
    context_df = with_chain_context(changes_df, CUSTOMER_KEY, CUSTOMER_FIELDS).filter(
        col(SEQ).isNotNull()
    )
    prior_row = col("prior_row")
    before_image = col("before_row")
    finding = (
        when(
            col("op") == "c",
            when(prior_row.isNotNull(), "create_present").otherwise("ok"),
        )
        .when(prior_row.isNull(), "change_absent")
        .when(before_image.isNull(), "no_before")
        .when(before_image != prior_row, "before_differs")
        .otherwise("ok")
    )
    return context_df.select(
        col(SEQ).alias(LOG_POS),
        *CUSTOMER_KEY,
        finding.alias("finding"),
        "copies",
        "overtaken",
    )


def resolve_key_lineage(messages_df: DataFrame, scratch: Folder) -> DataFrame:
    """Return each message that changes a customer's primary key, with that customer's final id."""
    decoded_df = decode_envelopes(messages_df, CUSTOMERS_SPEC.columns, CUSTOMER_KEY)
    rekeyed_df = decoded_df.filter(col(REASON).isNull() & changes_key(CUSTOMER_KEY))
    key_changes_df = (
        rekeyed_df.select(MESSAGE_ID, "before.id", "after.id")
        .toDF("position", "old_key", "new_key")
        .distinct()
    )
    return follow_key_changes(key_changes_df, scratch).toDF(
        MESSAGE_ID, "old_id", "new_id", "final_id", "hops"
    )


def ingest_with_schema_evolution(
    warehouse: Warehouse, name: str, messages_df: DataFrame
) -> StreamJob:
    """Build a job that appends each after image from a CDC topic to an `EvolvingTable`, keeping all fields."""

    def extract_after_images(batch_df: DataFrame) -> DataFrame:
        valid_df = open_envelopes(batch_df, CUSTOMERS_SPEC.key_columns).filter(
            col(REASON).isNull() & (col("op") != "d")
        )
        return infer_field_types(
            valid_df.select(MESSAGE_ID, col(MESSAGE_ID).alias(POSITION), "after"),
            "after",
        )

    folder = warehouse.job_folder(f"evolve-{name}")
    return StreamJob(
        messages_df,
        deduplicating_sink(
            MESSAGE_ID,
            folder,
            EvolvingTable(warehouse, name).append,
            extract_after_images,
        ),
        folder,
    )
