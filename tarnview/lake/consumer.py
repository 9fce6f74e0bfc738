"""Named streaming consumers whose offsets are stored with the table."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    regexp_extract,
    timestamp_micros,
)

from tarnview.changes import INSERT, KIND, VERSION
from tarnview.folders import NO_FILE_AGE_LIMIT_OPTIONS
from tarnview.functions.times import now_micros
from tarnview.lake.commits import NO_VERSION, Batch, Commit
from tarnview.lake.journal import JournalEntry, Journal
from tarnview.lake.snapshot import Snapshot, VersionExpiredError, with_read_time
from tarnview.lake.spec import Changelog
from tarnview.lake.table import Table


class Hold:
    """A named retention hold that prevents table versions at or after an offset from expiring."""

    def __init__(self, table: Table, name: str) -> None:
        self.table = table
        self.name = name
        self.folder = table.consumers / _safe_folder_name(name)
        self._positions = Journal(self.folder)

    @property
    def position(self) -> int | None:
        """The first version that is still needed, or ``None`` if no offset has been saved."""
        checkpoint = self._positions.latest()
        return checkpoint and checkpoint.number

    def advance(self, offset: int, awaits_state: bool = False) -> None:
        """Release the versions before ``offset``. The saved offset never decreases."""
        self._positions.move_to(
            offset, {"name": self.name, "awaits_state": awaits_state}
        )


class Consumer(Hold):
    """A named reader of a table's changelog. Its unread versions are protected from expiry.

    Args:
        name: The consumer name. Any string is allowed, and names are compared exactly.
        start: The first version that a new consumer receives. If omitted, a new consumer first gets
            an initial snapshot of the table as inserts. An existing consumer resumes from its saved offset.
        positions: Indices of the table columns to read, by default all. Metadata columns are always included.
    """

    #: Pass as ``start`` to read everything that the table has ever published.
    FROM_THE_START = NO_VERSION

    def __init__(
        self,
        table: Table,
        name: str,
        start: int | None = None,
        positions: Sequence[int] | None = None,
    ) -> None:
        super().__init__(table, name)
        column_names = table.spec.columns.names
        self.columns = (
            column_names
            if positions is None
            else [column_names[index] for index in positions]
        )
        self._bookkeeping = table.spec.changelog_columns.names[len(column_names) :]
        if self.position is None:
            self._register(start)

    def stream(self) -> DataFrame:
        """Return a stream of changes starting at the saved offset. Pass its micro-batches to `deliver`."""
        checkpoint = self._positions.latest()
        table = self.table
        snapshot = self.table.snapshot()
        self._check_retained(snapshot, checkpoint.number)
        unread_commits = self._unread(snapshot, _first_change_version(checkpoint))
        reader = table.folder.spark.readStream.schema(
            table.spec.changelog_columns
        ).options(**NO_FILE_AGE_LIMIT_OPTIONS)
        changes = reader.parquet(
            (table.commits.folder / "*" / table.followed_part).path
        )
        # Earlier commits may be deleted at any time, so prune by file path to avoid opening their files.
        commit_number = regexp_extract(
            "_metadata.file_path", r"/(\d+)/[^/]+/[^/]+$", 1
        ).cast("bigint")
        changes = changes.filter(
            commit_number
            >= (
                unread_commits[0].number if unread_commits else snapshot.head.number + 1
            )
        )
        return self._project(
            changes.filter(col(VERSION) >= _first_change_version(checkpoint)),
            current_timestamp(),
        )

    def deliver(
        self,
        changes: DataFrame,
        batch: Batch,
        sink: Callable[[DataFrame, Batch], object],
    ) -> None:
        """Write a micro-batch from `stream` to ``sink``, advancing the offset only after the write succeeds.

        If an unread file is missing, this raises ``FileNotFoundError`` and delivers nothing.
        """
        checkpoint = self._positions.latest()
        snapshot = self.table.snapshot()
        offset = _first_change_version(checkpoint)
        unread_commits = self._unread(snapshot, offset)
        initial_state = (
            self._state(snapshot, checkpoint.number)
            if checkpoint.record["awaits_state"]
            else None
        )
        sink(
            changes if initial_state is None else initial_state.unionByName(changes),
            batch,
        )
        max_version = changes.agg(F.max(VERSION)).first()[0] if unread_commits else None
        if max_version is not None:
            offset = max(
                offset, self._delivered_through(unread_commits, max_version) + 1
            )
        if offset > checkpoint.number:
            self.advance(offset)

    def _register(self, start: int | None) -> None:
        snapshot = self.table.snapshot()
        if start is not None:
            self._check_retained(snapshot, start)
            self.advance(start)
            return
        version = (
            snapshot.head.published
            if self.table.spec.changelog == Changelog.LOOKUP
            else snapshot.head.closed
        )
        self.advance(version, awaits_state=version != NO_VERSION)

    def _check_retained(self, snapshot: Snapshot, version: int) -> None:
        if version < snapshot.oldest:
            raise VersionExpiredError(
                f"consumer {self.name!r} needs changes from before version {snapshot.oldest}"
            )

    def _unread(self, snapshot: Snapshot, offset: int) -> list[Commit]:
        """Return the commits that may contain changes at or after ``offset``.

        Also checks for missing commits and files, which Spark would skip silently.
        """
        unread_commits = []
        expected_number = snapshot.expired.first_commit
        for commit in snapshot.commits:
            if commit.version >= offset:
                file_count = (
                    snapshot.commit_folder(commit) / self.table.followed_part
                ).file_count()
                if (
                    commit.number != expected_number
                    or file_count < commit.followed_files
                ):
                    incomplete_folder = self.table.commits.folder / expected_number
                    raise FileNotFoundError(
                        f"{incomplete_folder.path} has lost files that consumer {self.name!r} has not read"
                    )
                unread_commits.append(commit)
            expected_number = commit.number + 1
        return unread_commits

    def _delivered_through(
        self, unread_commits: Sequence[Commit], max_version: int
    ) -> int:
        """Return the last fully delivered version, given that a row of ``max_version`` has been delivered."""
        if self.table.spec.changelog == Changelog.LOOKUP:
            return max_version
        originating_commit = next(
            commit for commit in unread_commits if commit.version >= max_version
        )
        return min(max_version, originating_commit.closed)

    def _state(self, snapshot: Snapshot, version: int) -> DataFrame:
        df = snapshot.stored(version, version)
        if self.table.spec.key:
            df = snapshot.rule(version).current(df).withColumn(KIND, lit(INSERT))
        # Use a literal so that, like a micro-batch timestamp, the value is stable when the DataFrame is re-evaluated.
        now = timestamp_micros(lit(now_micros()))
        return self._project(df.withColumn(VERSION, lit(version).cast("bigint")), now)

    def _project(self, df: DataFrame, now: Column) -> DataFrame:
        return with_read_time(
            df.select(*self.columns, *self._bookkeeping), self.table.spec, now
        )


def _first_change_version(checkpoint: JournalEntry) -> int:
    """Return the first changelog version to read, skipping the one covered by a pending initial snapshot."""
    return (
        checkpoint.number + 1
        if checkpoint.record["awaits_state"]
        else checkpoint.number
    )


def _safe_folder_name(name: str) -> str:
    """Convert any string to a readable folder name that is unique even on case-insensitive file systems."""
    slug = re.sub(r"[^a-z0-9]+", "-", name.lower()).strip("-")[:40]
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
