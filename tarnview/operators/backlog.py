"""Backlog and lag metrics for the consumers of a table's change history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, unix_micros, when

from tarnview.changes import VERSION
from tarnview.folders import Folder
from tarnview.functions.numbers import floor_div
from tarnview.operators.ordered import RunningMax, RunningMin, Slices, Total


def compute_consumer_backlog(
    offsets_df: DataFrame,
    versions_df: DataFrame,
    writes_df: DataFrame,
    key: Sequence[str],
    scratch: Folder,
) -> DataFrame:
    """Compute each consumer's lag and unread version, write and key counts, and flag the slowest.

    Consumer offsets and per-version counts are unioned, ordered by version and summed in reverse,
    which avoids joining consumers to writes.

    Args:
        offsets_df: Two columns: consumer name and first unread version.
        versions_df: Two columns: version number and timestamp.
        writes_df: The table's change rows.
    """
    row_count = count("*")
    latest_versions_df = writes_df.groupBy(*key).agg(F.max(VERSION).alias(VERSION))
    union_inputs = [
        offsets_df.toDF("reader", VERSION),
        versions_df.toDF(VERSION, "time").select(
            VERSION, unix_micros("time").alias("time"), lit(1).alias("versions")
        ),
        writes_df.groupBy(VERSION).agg(row_count.alias("writes")),
        latest_versions_df.groupBy(VERSION).agg(row_count.alias("keys")),
    ]
    is_consumer = col("reader").isNotNull()
    timeline_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), union_inputs
    ).withColumn("is_count", ~is_consumer)
    timeline_df, metrics = scratch.keep(timeline_df, count=row_count)
    cumulative_df = Slices.of(
        timeline_df, [], [VERSION, "is_count"], metrics["count"]
    ).scan(
        timeline_df,
        **{
            f"unread_{name}": Total(col(name), backwards=True)
            for name in ("versions", "writes", "keys")
        },
        first_unread=RunningMin(col("time"), backwards=True),
        last_unread=RunningMax(col("time"), backwards=True),
        last_read=RunningMax(col("time")),
        slowest=RunningMin(when(is_consumer, col(VERSION))),
    )
    lag_ms = floor_div(greatest("last_read", "last_unread") - col("first_unread"), 1000)
    return cumulative_df.filter(is_consumer).select(
        col("reader").alias(offsets_df.columns[0]),
        col(VERSION).alias(offsets_df.columns[1]),
        "unread_versions",
        "unread_writes",
        "unread_keys",
        coalesce(lag_ms, lit(0)).alias("lag_ms"),
        (col(VERSION) == col("slowest")).alias("is_slowest"),
    )
