"""Convert a database table's snapshot and decoded binlog events to change rows.

An event contains the table's key columns, its ``log_pos``, an ``op`` (``c``, ``u`` or ``d``), the
non-key columns in the ``before_row`` and ``after_row`` structs, and an ``arrived_at`` timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when
from pyspark.sql.types import StructType

from tarnview.changes import AT, DELETE, INSERT, KIND, SEQ, UPDATE_AFTER, UPDATE_BEFORE
from tarnview.functions.times import MIN_TIME
from tarnview.sources.feeds import ARRIVED_AT

LOG_POS = "log_pos"


def event_schema(table_schema: StructType, key: Sequence[str]) -> StructType:
    """Build the binlog event schema for a table."""
    row_schema = StructType([field for field in table_schema if field.name not in key])
    envelope = (
        StructType([table_schema[name] for name in key])
        .add(LOG_POS, "long")
        .add("op", "string")
    )
    return (
        envelope.add("before_row", row_schema)
        .add("after_row", row_schema)
        .add(ARRIVED_AT, "timestamp")
    )


def snapshot_changes(snapshot_df: DataFrame) -> DataFrame:
    """Convert snapshot rows to inserts that are valid from `MIN_TIME` and superseded by any event.

    This lets the binlog overlap the snapshot, which is required to avoid missing changes.
    """
    return snapshot_df.withColumns(
        {KIND: lit(INSERT), SEQ: lit(None).cast("bigint"), AT: lit(MIN_TIME)}
    )


def event_changes(
    events_df: DataFrame, columns: Sequence[str], *, before_images: bool = False
) -> DataFrame:
    """Convert each event to a change row. Deletes carry the values of the deleted row.

    Args:
        columns: Top-level event columns to keep: the key and any passthrough columns.
        before_images: Whether to also emit a ``-U`` row for updates that have a before image.
    """
    op = col("op")
    before = col("before_row")
    after = col("after_row")
    kind = when(op == "d", DELETE).when(op == "u", UPDATE_AFTER).otherwise(INSERT)
    if before_images:
        update_kinds = lit([UPDATE_BEFORE, UPDATE_AFTER])
        kind = explode(
            when((op == "u") & before.isNotNull(), update_kinds).otherwise(array(kind))
        )
    # Select each field separately so that nested column pruning still applies.
    use_before = col(KIND).isin(UPDATE_BEFORE, DELETE)
    field_names = events_df.schema["after_row"].dataType.names
    fields = (
        when(use_before, before[name]).otherwise(after[name]).alias(name)
        for name in field_names
    )
    return events_df.withColumn(KIND, kind).select(
        *columns,
        *fields,
        KIND,
        col(LOG_POS).alias(SEQ),
        unix_micros(ARRIVED_AT).alias(AT),
    )


def all_changes(
    snapshot_df: DataFrame, events_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the change rows from the snapshot and the binlog events."""
    return snapshot_changes(snapshot_df).unionByName(
        event_changes(events_df, columns), allowMissingColumns=True
    )
