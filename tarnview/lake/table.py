"""Table writes: atomic, exactly-once commits from concurrent writers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit, sort_array
from pyspark.sql.types import StructType

from tarnview.changes import AT, INSERT, KIND, SEQ, VERSION
from tarnview.folders import Folder
from tarnview.functions.times import MAX_TIME, now_micros
from tarnview.lake import upkeep
from tarnview.lake.commits import (
    CHANGELOG,
    NO_VERSION,
    ROWS,
    CompactedBase,
    Batch,
    Commit,
    ExpiryState,
)
from tarnview.lake.journal import Journal
from tarnview.lake.publishing import compute_pending_changelog
from tarnview.lake.snapshot import BASES_DIR, COMMITS_DIR, Snapshot
from tarnview.lake.spec import Changelog, TableSpec
from tarnview.lake.versioning import (
    NEXT_VERSION,
    ByArrival,
    EndOfFeed,
    NextVersion,
    Versioning,
)
from tarnview.operators.folding import Aggregate
from tarnview.operators.validation import has_null_key

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _WriteSummary:
    """Metrics for the data staged in a draft's `ROWS` folder."""

    draft: Folder
    row_count: int = 0
    versions: Sequence[int] = ()
    delete_bytes: int = 0


class Table:
    """A handle to a table's folder. Multiple threads or processes may access the table concurrently."""

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.folder = folder
        self.spec = spec
        self.commits = Journal(folder / COMMITS_DIR)
        self.bases = Journal(folder / BASES_DIR)
        self.expiries = Journal(folder / "oldest")
        self.consumers = folder / "consumers"

    @staticmethod
    def exists(folder: Folder) -> bool:
        """Return whether a table has been created in ``folder``."""
        return (folder / "definition" / 0).exists()

    @classmethod
    def open(cls, folder: Folder) -> Table:
        """Open the existing table in ``folder`` with its stored settings."""
        definition = Journal(folder / "definition").latest()
        if definition is None:
            raise FileNotFoundError(f"there is no table at {folder.path}")
        return cls(folder, TableSpec.from_json(definition.record))

    @classmethod
    def create(cls, folder: Folder, spec: TableSpec) -> Table:
        """Create the table if it does not exist. An existing one must match ``spec.shape()`` and keeps its settings."""
        spec.validate()
        folder.require_atomic_rename()
        definition = Journal(folder / "definition")
        if not cls.exists(folder):
            with definition.draft() as draft:
                if definition.publish(draft, 0, spec.to_json()):
                    return cls(folder, spec)
        existing = cls.open(folder)
        if existing.spec.shape() != spec.shape():
            raise ValueError(
                f"{folder.path} is defined as {existing.spec.shape()}, not as {spec.shape()}"
            )
        return existing

    @property
    def followed_part(self) -> str:
        """The subfolder of each commit that consumers read."""
        return CHANGELOG if self.spec.changelog == Changelog.LOOKUP else ROWS

    def extend(self, columns: StructType) -> Table:
        """Evolve the schema by adding or widening ``columns`` and return a new handle. No files are rewritten.

        Added columns are null for existing rows. Running readers see the change when they restart.
        """
        definition = Journal(self.folder / "definition")
        while True:
            latest = definition.latest()
            current_spec = TableSpec.from_json(latest.record)
            evolved_spec = current_spec.extended_by(columns)
            if evolved_spec.columns == current_spec.columns:
                return Table(
                    self.folder, replace(self.spec, schema=current_spec.columns)
                )
            evolved_spec.validate()
            with definition.draft() as draft:
                definition.publish(draft, latest.number + 1, evolved_spec.to_json())

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current table state, skipping the metadata of obsolete commits."""
        expiry_state = ExpiryState.of(self.expiries.latest())
        while True:
            commits = [
                Commit.of(entry)
                for entry in self.commits.entries(expiry_state.first_commit)
            ]
            closed_version = commits[-1].closed if commits else NO_VERSION
            bases = [
                CompactedBase.of(entry)
                for entry in self.bases.entries()
                if entry.number <= closed_version
            ]
            # A concurrent expiry may have deleted some of the listed entries.
            previous_state, expiry_state = expiry_state, ExpiryState.of(
                self.expiries.latest()
            )
            if expiry_state == previous_state:
                return Snapshot(self.folder, self.spec, commits, bases, expiry_state)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table. See `snapshot` for more read options."""
        return self.snapshot().read(version)

    def consumer_positions(self) -> dict[str, int]:
        """Return the earliest version that each named consumer still needs."""
        positions = (
            Journal(self.consumers / name).latest() for name in self.consumers.names()
        )
        return {
            entry.record["name"]: entry.number
            for entry in positions
            if entry is not None
        }

    def write(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        versioning: Versioning = NEXT_VERSION,
    ) -> Commit | None:
        """Commit ``rows``, matching the table's columns by name.

        `KIND`, `SEQ` and `AT` are optional; by default rows are inserts stamped with the commit time. The
        input is evaluated only once, even if the commit is retried after a conflict.

        Returns:
            The commit, or ``None`` if ``batch`` was already committed or there was nothing to write.
        """
        return self._commit(lambda _: rows, batch, versioning, derived=False)

    def complete(
        self, watermark: int, versioning: ByArrival = ByArrival()
    ) -> Commit | None:
        """Mark ingestion as complete for rows that arrived before ``watermark``, closing their versions."""
        if watermark == MAX_TIME:
            return self.seal()
        return self.transact(
            lambda _: None, versioning=replace(versioning, complete_until=watermark)
        )

    def seal(self) -> Commit | None:
        """Mark the end of the feed, closing and publishing all open versions."""
        return self.transact(lambda _: None, versioning=EndOfFeed())

    def publish(self) -> Commit | None:
        """Publish the lookup changelog for all closed versions without waiting for the publish interval."""
        return self.transact(lambda _: None, versioning=NextVersion(publish_now=True))

    def transact(
        self,
        compute_rows: Callable[[Snapshot], DataFrame | None],
        batch: Batch | None = None,
        versioning: Versioning = NEXT_VERSION,
    ) -> Commit | None:
        """Like `write`, but derive the rows from the current snapshot and recompute them on a commit conflict."""
        return self._commit(compute_rows, batch, versioning, derived=True)

    def _commit(
        self,
        compute_rows: Callable[[Snapshot], DataFrame | None],
        batch: Batch | None,
        versioning: Versioning,
        derived: bool,
    ) -> Commit | None:
        """Commit optimistically, retrying on conflict. One writer always succeeds, which guarantees progress."""
        summary = None
        with ExitStack() as drafts:
            while True:
                snapshot = self.snapshot()
                if batch is not None and snapshot.head.includes(batch):
                    return None
                empty_commit, prev_attempt = (
                    snapshot.head.successor(now_micros()),
                    summary,
                )
                draft = drafts.enter_context(self.commits.draft())
                if prev_attempt is None or derived:
                    summary = self._store(
                        draft, compute_rows(snapshot), empty_commit, versioning
                    )
                else:
                    summary = self._store_again(
                        draft,
                        prev_attempt,
                        compute_rows(snapshot).columns,
                        empty_commit,
                        versioning,
                    )
                if prev_attempt is not None:
                    prev_attempt.draft.discard()
                commit = self._describe(summary, snapshot, empty_commit, versioning)
                if commit == empty_commit:
                    return None
                if batch is not None:
                    commit = replace(
                        commit, batches={**commit.batches, batch.writer: batch.number}
                    )
                if self.commits.append(draft, commit.number, commit.record()):
                    break
                log.info(
                    "%s: another writer took commit %d; trying again",
                    self.folder.path,
                    commit.number,
                )
        log.info(
            "%s: commit %d stored %d rows",
            self.folder.path,
            commit.number,
            commit.row_count,
        )
        upkeep.run_post_commit_maintenance(
            self, replace(snapshot, commits=[*snapshot.commits, commit])
        )
        return commit

    def _describe(
        self,
        summary: _WriteSummary,
        snapshot: Snapshot,
        empty_commit: Commit,
        versioning: Versioning,
    ) -> Commit:
        """Build the commit metadata for a draft and stage any changelog that is due."""
        version = max([empty_commit.version, *summary.versions])
        commit = replace(
            empty_commit,
            row_count=summary.row_count,
            delete_bytes=summary.delete_bytes,
            version=version,
        )
        commit = versioning.settle(commit, summary.versions)
        if self.spec.changelog == Changelog.LOOKUP:
            commit = self._with_changelog(
                summary.draft, snapshot, commit, versioning.publish_now
            )
        if commit == empty_commit:
            return empty_commit
        return replace(
            commit, followed_files=(summary.draft / self.followed_part).file_count()
        )

    def _with_changelog(
        self, draft: Folder, snapshot: Snapshot, commit: Commit, publish_now: bool
    ) -> Commit:
        publish_version = (
            commit.closed
            if publish_now
            else commit.closed - commit.closed % self.spec.publish_every
        )
        if publish_version <= commit.published:
            return commit
        commit = replace(commit, published=publish_version, has_changelog=True)
        reader = self.folder.spark.read.schema(self.spec.stored_columns)
        written_df = reader.parquet((draft / ROWS).path) if commit.row_count else None
        (draft / CHANGELOG).write_rows(
            compute_pending_changelog(snapshot, commit, written_df, publish_now)
        )
        return commit

    def _as_stored(
        self, rows: DataFrame, commit: Commit, versioning: Versioning
    ) -> DataFrame:
        spec, input_columns = self.spec, set(rows.columns)
        defaults = {KIND: INSERT, SEQ: None, AT: commit.committed_at}
        rows = rows.withColumns(
            {
                name: lit(value)
                for name, value in defaults.items()
                if name not in input_columns
            }
        )
        rows = rows.withColumn(VERSION, versioning.version(commit))
        if spec.aggregates and not input_columns & {KIND, SEQ}:
            rows = Aggregate(spec.key, spec.aggregates).combine(
                rows, KIND, VERSION, SEQ
            )
        rows = rows.select(
            *(col(column.name).cast(column.dataType) for column in spec.stored_columns)
        )
        return rows.repartition(spec.writers) if spec.writers else rows

    def _store(
        self,
        draft: Folder,
        rows: DataFrame | None,
        empty_commit: Commit,
        versioning: Versioning,
    ) -> _WriteSummary:
        if rows is None:
            return _WriteSummary(draft)
        key = self.spec.key
        rows = self._as_stored(rows, empty_commit, versioning)
        metric_exprs = {
            "row_count": count("*"),
            "versions": sort_array(collect_set(VERSION)),
        }
        if key:
            metric_exprs["null_keys"] = count_if(has_null_key(key))
        if self.spec.aggregates:
            metric_exprs["delete_bytes"] = Aggregate(
                key, self.spec.aggregates
            ).size_of_deletes(rows)
        metrics = (draft / ROWS).write_rows(rows, **metric_exprs)
        if null_key_count := metrics.pop("null_keys", 0):
            raise ValueError(
                f"{null_key_count} rows for {self.folder.path} have a null in the key {list(key)}"
            )
        return _WriteSummary(
            draft, **{**metrics, "versions": list(metrics["versions"])}
        )

    def _store_again(
        self,
        draft: Folder,
        prev_attempt: _WriteSummary,
        input_columns: Sequence[str],
        empty_commit: Commit,
        versioning: Versioning,
    ) -> _WriteSummary:
        """Reuse the staged files after a commit conflict, rewriting them only if their version changes."""
        if not versioning.follows_head:
            draft.take_from(prev_attempt.draft, ROWS)
            return replace(prev_attempt, draft=draft)
        staged_df = self.folder.spark.read.schema(self.spec.stored_columns).parquet(
            (prev_attempt.draft / ROWS).path
        )
        return self._store(
            draft,
            staged_df if AT in input_columns else staged_df.drop(AT),
            empty_commit,
            versioning,
        )
