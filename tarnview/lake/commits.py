"""Metadata records for a table's commits, compacted bases and expiry state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from tarnview.functions.times import MIN_TIME, MAX_TIME
from tarnview.lake.journal import JournalEntry

#: Sentinel that is lower than every valid version.
NO_VERSION = -(2**61)

#: Names of the Parquet subfolders in a commit or base.
ROWS = "rows"
CHANGELOG = "changelog"


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """An atomic write. It may span many versions, so a backlog takes one job rather than one per version.

    The defaults represent a table with no commits.

    Attributes:
        new_versions: The versions written by this commit, as (version, timestamp) pairs.
        row_count: The number of rows written by this commit.
        delete_bytes: The size in bytes of this commit's delete keys.
        version: The table's highest version so far.
        closed: Versions up to this one will receive no more rows.
        published: The lookup changelog is complete up to this version.
        complete_until: The watermark of a table versioned by its source's timestamps: every row
            that arrived before this time is stored. ``None`` for a processing-time table.
        followed_files: The number of files in this commit that the table's consumers read.
        batches: The last committed batch number for each writer.
    """

    number: int = 0
    committed_at: int = MIN_TIME
    new_versions: Sequence[tuple[int, int]] = field(default_factory=list)
    row_count: int = 0
    delete_bytes: int = 0
    has_changelog: bool = False
    version: int = NO_VERSION
    closed: int = NO_VERSION
    published: int = NO_VERSION
    complete_until: int | None = None
    followed_files: int = 0
    batches: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def of(cls, entry: JournalEntry) -> Commit:
        return cls(**entry.record)

    @property
    def is_sealed(self) -> bool:
        """Whether the table's source has delivered all of its data."""
        return self.complete_until == MAX_TIME

    def record(self) -> dict[str, Any]:
        return asdict(self)

    def successor(self, now: int) -> Commit:
        """Return an empty next commit that carries over the table-level state."""
        return replace(
            self,
            number=self.number + 1,
            committed_at=max(now, self.committed_at + 1),
            new_versions=[],
            row_count=0,
            delete_bytes=0,
            has_changelog=False,
            followed_files=0,
        )

    def includes(self, batch: Batch) -> bool:
        """Return whether ``batch`` was written by this commit or an earlier one."""
        return (
            batch.writer in self.batches and self.batches[batch.writer] >= batch.number
        )


@dataclass(frozen=True)
class CompactedBase:
    """Metadata for the compacted rows of all versions up to ``version``.

    Attributes:
        extends: The version of an earlier base that this one builds on, so that an append-only
            table avoids rewriting large files. If set, this base holds only the rows after that version.
    """

    version: int
    written_at: int
    row_count: int
    extends: int | None = None

    @classmethod
    def of(cls, entry: JournalEntry) -> CompactedBase:
        return cls(**entry.record)


@dataclass(frozen=True)
class ExpiryState:
    """Tracks which versions and commits have expired.

    Attributes:
        oldest: The lowest version that can still be read.
        gaps: Versions after ``oldest`` that expired out of order and can no longer be read.
        first_commit: The earliest commit that a reader may still need.
    """

    oldest: int = NO_VERSION
    gaps: Sequence[int] = ()
    first_commit: int = 1

    @classmethod
    def of(cls, entry: JournalEntry | None) -> ExpiryState:
        return (
            cls() if entry is None else cls(**{"oldest": entry.number, **entry.record})
        )

    def covers(self, version: int) -> bool:
        return version < self.oldest or version in self.gaps
