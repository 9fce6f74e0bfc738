"""Change data capture (CDC) jobs that keep a keyed lake table in sync with a source table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarnview.changes import AT, SEQ
from tarnview.lake import (
    Batch,
    ByArrival,
    Changelog,
    NextVersion,
    Table,
    TableSpec,
    Versioning,
    Warehouse,
)
from tarnview.operators.folding import latest_per_key
from tarnview.operators.validation import REASON, first_violation
from tarnview.sources.binlog import LOG_POS, event_changes, snapshot_changes
from tarnview.sources.messages import (
    MESSAGE_ID,
    OPS,
    decode_envelopes,
    envelope_changes,
)
from tarnview.streaming.job import Source, StreamJob
from tarnview.streaming.sinks import (
    create_quarantine,
    table_sink,
    deduplicating_sink,
    quarantine_sink,
)

SNAPSHOT_LOAD = Batch("snapshot", 0)


def sync_table(
    warehouse: Warehouse,
    name: str,
    key: Sequence[str],
    snapshot: DataFrame,
    events: Source,
    versioning: Versioning = ByArrival(),
    *,
    writers: int | None = None,
    **settings: Any,
) -> StreamJob:
    """Load a source table's snapshot into the lake and return a streaming job that applies its log ``events``.

    Args:
        versioning: With `ByArrival`, a change takes effect at its recorded arrival time. Otherwise it
            takes effect at commit time.
        settings: Additional `TableSpec` settings for a new table, such as ``changelog``.
    """
    load_source(warehouse, name, key, snapshot, versioning, writers=writers, **settings)
    return apply_events(warehouse, name, events, writers=writers, versioning=versioning)


def load_source(
    warehouse: Warehouse,
    name: str,
    key: Sequence[str],
    snapshot: DataFrame,
    versioning: Versioning = ByArrival(),
    **settings: Any,
) -> Table:
    """Create a keyed table with the schema of ``snapshot``, or evolve the existing table's schema to match.

    The snapshot is loaded as the table's first commit and is not read again. Later calls only apply
    added columns and widened types from the source; any other change is an error.
    """
    spec = TableSpec(snapshot.schema, key, **settings)
    if warehouse.has_table(name):
        existing = warehouse.table(name)
        if set(existing.spec.extended_by(spec.columns).columns) == set(spec.columns):
            spec = replace(spec, schema=existing.extend(spec.columns).spec.columns)
    table = warehouse.create(name, spec)
    table.write(snapshot_changes(snapshot), SNAPSHOT_LOAD, versioning)
    return table


def apply_events(
    warehouse: Warehouse,
    name: str,
    events: Source,
    *,
    writers: int | None = None,
    versioning: Versioning = ByArrival(),
) -> StreamJob:
    """Return a job that commits log ``events`` to an existing keyed table.

    Events need no ordering or deduplication, since the table keeps the highest log position per key.
    Redelivered events are dropped only for `Changelog.INPUT`, which forwards the input as is.
    """
    table = warehouse.table(name, writers=writers)
    folder = warehouse.job_folder(f"sync-{name}")
    has_input_changelog = table.spec.changelog == Changelog.INPUT

    def to_changes(df: DataFrame) -> DataFrame:
        changes_df = event_changes(
            df, table.spec.key, before_images=has_input_changelog
        )
        return changes_df if isinstance(versioning, ByArrival) else changes_df.drop(AT)

    sink = table_sink(table, to_changes, versioning)
    return StreamJob(
        events,
        deduplicating_sink(LOG_POS, folder, sink) if has_input_changelog else sink,
        folder,
    )


def sync_messages(
    warehouse: Warehouse,
    name: str,
    spec: TableSpec,
    messages: DataFrame,
    ops: Sequence[str] = OPS,
) -> StreamJob:
    """Return a job that applies raw JSON change messages with the given ``ops`` and quarantines invalid messages."""

    def to_changes(decoded_df: DataFrame) -> DataFrame:
        return envelope_changes(decoded_df.filter(col("op").isin(*ops)), spec.key)

    table = warehouse.create(name, spec)
    folder = warehouse.job_folder(f"sync-{name}")
    sink = quarantine_sink(
        create_quarantine(warehouse, name, messages.schema),
        table_sink(table, to_changes),
    )
    decode = partial(decode_envelopes, schema=spec.columns, key=spec.key)
    return StreamJob(
        messages, deduplicating_sink(MESSAGE_ID, folder, sink, decode), folder
    )


def copy_and_sync_messages(
    warehouse: Warehouse,
    name: str,
    key: Sequence[str],
    snapshot: DataFrame,
    messages: DataFrame,
) -> StreamJob:
    """Load ``snapshot`` once and return a job that applies ``messages``, skipping the redundant snapshot reads."""
    table = load_source(warehouse, name, key, snapshot, NextVersion())
    return sync_messages(
        warehouse, name, table.spec, messages, [op for op in OPS if op != "r"]
    )


def upsert_rows(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    sequence_col: str,
    *,
    writers: int | None = None,
) -> StreamJob:
    """Return a job that upserts full rows into an existing keyed table and quarantines rows with null keys.

    For each key, the row with the highest ``sequence_col`` is kept, regardless of arrival order.
    """
    table = warehouse.table(name, writers=writers)
    validated_df = df.withColumns(
        {REASON: first_violation(table.spec.key), SEQ: col(sequence_col)}
    )
    upsert_sink = table_sink(
        table, lambda valid_df: latest_per_key(valid_df, table.spec.key, SEQ)
    )
    sink = quarantine_sink(create_quarantine(warehouse, name, df.schema), upsert_sink)
    return StreamJob(validated_df, sink, warehouse.job_folder(f"upsert-{name}"))
