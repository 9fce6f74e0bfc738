"""Merge a source DataFrame into a primary-key table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, when

from tarnview.changes import AT, DELETE, INSERT, KIND, SEQ, UPDATE_AFTER
from tarnview.folders import get_scratch_folder
from tarnview.functions.times import now_micros
from tarnview.lake.commits import Commit
from tarnview.lake.snapshot import Snapshot
from tarnview.lake.table import Table
from tarnview.lake.versioning import NextVersion
from tarnview.operators.merge import (
    ACTION,
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    Delete,
    Insert,
    Merge,
    Update,
)

_ACTION_TO_KIND = {INSERTED: INSERT, UPDATED: UPDATE_AFTER, DELETED: DELETE}

# In an aggregation table, merged values must replace the stored values rather than accumulate.
# An update is therefore written as a delete followed by the new values, within the same version.
_DELETE_SEQ = 0
_VALUE_SEQ = 1


@dataclass(frozen=True)
class MergeResult:
    """The pre-merge snapshot and the resulting commit, if the merge changed anything."""

    before: Snapshot
    commit: Commit | None

    @property
    def version(self) -> int:
        """The table version immediately after the merge."""
        return (self.commit or self.before.head).version

    def changes(self) -> DataFrame:
        """Return the rows written by the merge, with their `ACTION`. Deleted rows carry their old values."""
        spec = self.before.spec
        written_df = self.before.written([self.commit] if self.commit else [])
        if spec.aggregates:
            written_df = written_df.filter(col(SEQ) == _VALUE_SEQ)
        kind_to_action = {kind: action for action, kind in _ACTION_TO_KIND.items()}
        return written_df.select(*spec.columns.names, col(KIND).alias(ACTION)).replace(
            kind_to_action, subset=ACTION
        )

    def rows(self) -> DataFrame:
        """Return the union of `changes` and the unchanged rows."""
        spec = self.before.spec
        changes_df = self.changes()
        unchanged_df = (
            self.before.read()
            .select(*spec.columns.names)
            .join(changes_df, list(spec.key), "left_anti")
        )
        return changes_df.unionByName(unchanged_df.withColumn(ACTION, lit(KEPT)))


def merge_into(table: Table, source_df: DataFrame, merge: Merge) -> MergeResult:
    """Apply a merge as a single commit and publish its changelog immediately.

    Only changed rows are written; a merge with no changes writes nothing. The source is materialized
    once. On a commit conflict, only the join is rerun, against the latest snapshot.
    """
    if not table.spec.key or set(merge.on) != set(table.spec.key):
        raise ValueError(
            f"a merge must match on the table's key {list(table.spec.key)}, not on {list(merge.on)}"
        )
    snapshots: list[Snapshot] = []

    def compute_changes(snapshot: Snapshot) -> DataFrame:
        snapshots.append(snapshot)
        df = merge.changes_by(
            snapshot.read().select(*table.spec.columns.names), reduced_source_df
        )
        df = df.replace(_ACTION_TO_KIND, subset=ACTION).withColumnRenamed(ACTION, KIND)
        return (
            _to_replacement_changes(df)
            if table.spec.aggregates
            else _to_superseding_changes(df, snapshot)
        )

    with get_scratch_folder(table.folder.spark).temporary() as scratch:
        reduced_source_df, _ = scratch.keep(
            merge.reduced(source_df, table.spec.columns)
        )
        commit = table.transact(
            compute_changes, versioning=NextVersion(publish_now=True)
        )
    return MergeResult(snapshots[-1], commit)


def sync_to_source(table: Table, source_df: DataFrame) -> MergeResult:
    """Insert, update and delete rows so the table matches ``source_df``, which must have the same columns."""
    return merge_into(
        table,
        source_df,
        Merge({name: name for name in table.spec.key}, Insert(), Update(), Delete()),
    )


def _to_replacement_changes(changes_df: DataFrame) -> DataFrame:
    kind = col(KIND)
    seq_numbers = when(kind == UPDATE_AFTER, lit([_DELETE_SEQ, _VALUE_SEQ])).otherwise(
        lit([_VALUE_SEQ])
    )
    sequenced_df = changes_df.withColumn(SEQ, explode(seq_numbers))
    return sequenced_df.withColumn(
        KIND, when(col(SEQ) == _DELETE_SEQ, DELETE).otherwise(kind)
    )


def _to_superseding_changes(changes_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Order each change just after its key's latest change, so only newer source changes override it."""
    key = list(snapshot.spec.key)
    sequenced_df = changes_df.join(
        snapshot.last_changes().select(*key, SEQ, AT), key, "left"
    )
    return sequenced_df.withColumn(AT, greatest(col(AT) + 1, lit(now_micros())))
