"""Sinks that write, quarantine and deduplicate micro-batches. The latter two wrap another sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StringType, StructType

from tarnview.changes import AT
from tarnview.folders import Folder, get_scratch_folder
from tarnview.lake import (
    NO_HISTORY,
    Batch,
    ByArrival,
    Changelog,
    Table,
    TableSpec,
    Versioning,
    Warehouse,
)
from tarnview.lake.versioning import NEXT_VERSION
from tarnview.operators.narrowing import build_range_predicate
from tarnview.operators.validation import REASON
from tarnview.sources.feeds import ARRIVED_AT
from tarnview.streaming.job import Sink

Transform = Callable[[DataFrame], DataFrame]

_SEEN = "seen"


def table_sink(
    table: Table,
    transform: Transform | None = None,
    versioning: Versioning = NEXT_VERSION,
) -> Sink:
    """Return a sink that commits each batch to ``table`` exactly once, after an optional ``transform``."""

    def sink(df: DataFrame, batch: Batch) -> None:
        df = df if transform is None else transform(df)
        if isinstance(versioning, ByArrival) and AT not in df.columns:
            df = df.withColumn(AT, unix_micros(ARRIVED_AT))
        if table.write(
            df, batch, versioning
        ) is None and table.snapshot().head.includes(batch):
            # A replayed batch writes nothing, but a stateful source must still be read to rebuild its state.
            df.write.format("noop").mode("append").save()

    return sink


def quarantine_name(table_name: str) -> str:
    """Return the name of the quarantine table for ``table_name``."""
    return f"{table_name}_quarantine"


def create_quarantine(
    warehouse: Warehouse, table_name: str, schema: StructType
) -> Table:
    """Create the append-only quarantine table for ``table_name``, with the input ``schema`` plus a reason column."""
    quarantine_schema = StructType(list(schema)).add(REASON, StringType())
    return warehouse.create(
        quarantine_name(table_name), TableSpec(quarantine_schema, retention=NO_HISTORY)
    )


def quarantine_sink(quarantine_table: Table, downstream: Sink) -> Sink:
    """Return a sink that routes rows with a `REASON` to ``quarantine_table`` and valid rows to ``downstream``."""

    def sink(df: DataFrame, batch: Batch) -> None:
        quarantine_table.write(df.filter(col(REASON).isNotNull()), batch)
        downstream(df.filter(col(REASON).isNull()), batch)

    return sink


def deduplicating_sink(
    position_cols: str | Sequence[str],
    folder: Folder,
    downstream: Sink,
    decode: Transform | None = None,
) -> Sink:
    """Return a sink that deduplicates rows on ``position_cols``, no matter how late a duplicate arrives.

    Processed positions are tracked in a table in ``folder``, because streaming state would either grow
    unbounded or evict old keys. Each batch reads only the ranges of that table near its own positions.

    Args:
        position_cols: Non-null integer columns, the last of which is monotonically increasing, such as
            a log position or a topic's partition and offset.
        decode: Applied once to the new rows, regardless of how many times ``downstream`` reads them.
    """
    # Put the increasing column first so that compaction keeps adjacent positions in the same file.
    key_cols = (
        [position_cols]
        if isinstance(position_cols, str)
        else list(reversed(position_cols))
    )
    schema = ", ".join(f"`{name}` bigint" for name in key_cols)
    seen_table = Table.create(
        folder / _SEEN,
        TableSpec(schema, key_cols, changelog=Changelog.NONE, retention=NO_HISTORY),
    )

    def sink(df: DataFrame, batch: Batch) -> None:
        snapshot = seen_table.snapshot()
        if snapshot.head.includes(batch):
            return
        new_df = df.dropDuplicates(key_cols)
        if snapshot.commits:
            seen_df = snapshot.stored().filter(
                build_range_predicate(col(key_cols[0]), df.select(key_cols[0]))
            )
            new_df = new_df.join(seen_df, key_cols, "left_anti")
        with get_scratch_folder(folder.spark).temporary() as scratch:
            new_df, _ = scratch.keep(new_df if decode is None else decode(new_df))
            downstream(new_df, batch)
            # Record the positions last, so that a replay after any earlier failure treats the same rows as new.
            seen_table.write(new_df.select(*key_cols), batch)

    return sink


def read_next_offsets(folder: Folder) -> DataFrame:
    """Return ``next_offset`` (max offset + 1) for each partition that `deduplicating_sink` recorded in ``folder``."""
    seen_table = Table.open(folder / _SEEN)
    offset_col, *partition_cols = seen_table.spec.key
    return (
        seen_table.snapshot()
        .stored()
        .groupBy(*partition_cols)
        .agg((F.max(offset_col) + 1).alias("next_offset"))
    )
