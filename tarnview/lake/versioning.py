"""Strategies for assigning written rows to table versions and deciding when a version is complete."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from tarnview.changes import AT, VERSION
from tarnview.functions.numbers import floor_div
from tarnview.functions.times import MIN_TIME, MAX_TIME, to_micros
from tarnview.lake.commits import Commit

COMMIT_INTERVAL = timedelta(seconds=10)


class VersionClosedError(ValueError):
    """Raised when a write contains rows for a closed version. The entire write is rejected."""


class Versioning(ABC):
    """Base class for versioning strategies. The writer selects one per write."""

    #: Whether to publish the changelog for this write immediately instead of waiting for the next publication.
    publish_now: bool = False
    #: Whether `version` depends on the previous commit.
    follows_head: bool = False

    @abstractmethod
    def version(self, head: Commit) -> Column:
        """Return the version expression for rows written after the ``head`` commit."""

    @abstractmethod
    def settle(self, commit: Commit, written_versions: Sequence[int]) -> Commit:
        """Return ``commit`` with its new and closed versions set, given the versions of the written rows."""


@dataclass(frozen=True)
class NextVersion(Versioning):
    """Create one new version per write, timestamped with the wall-clock commit time."""

    publish_now: bool = False
    follows_head = True

    def version(self, head: Commit) -> Column:
        return lit(max(head.version, 0) + 1)

    def settle(self, commit: Commit, written_versions: Sequence[int]) -> Commit:
        if not written_versions:
            return commit
        return replace(
            commit,
            new_versions=[(commit.version, commit.committed_at)],
            closed=commit.version,
            complete_until=None if commit.is_sealed else commit.complete_until,
        )


@dataclass(frozen=True)
class ByArrival(Versioning):
    """Version rows by arrival time, using epoch-aligned tumbling windows of length ``interval``.

    Versions are independent of batch boundaries and batch order. Initial snapshot rows belong to
    version 0. A version stays open until the caller marks the feed as complete up to the end of its
    interval with `Table.complete` or `Table.seal`. Writing to it afterwards raises
    `VersionClosedError`.

    Attributes:
        lateness: The maximum time a row may lag behind the latest written row. Setting it lets
            versions close automatically.
        complete_until: A watermark. The caller guarantees that all rows that arrived before this
            timestamp are stored once this write commits.
    """

    interval: timedelta = COMMIT_INTERVAL
    lateness: timedelta | None = None
    complete_until: int = MIN_TIME

    def version(self, head: Commit) -> Column:
        return when(col(AT) == MIN_TIME, 0).otherwise(
            floor_div(col(AT), to_micros(self.interval))
        )

    def settle(self, commit: Commit, written_versions: Sequence[int]) -> Commit:
        interval_micros = to_micros(self.interval)
        watermark = MIN_TIME if commit.complete_until is None else commit.complete_until
        if commit.is_sealed and written_versions:
            # Writing to a sealed feed reopens it, but only for later versions.
            watermark = max((commit.closed + 1) * interval_micros, MIN_TIME)
        _check_versions_open(
            written_versions, max(commit.closed, watermark // interval_micros - 1)
        )

        new_watermark = self.complete_until
        if written_versions and self.lateness is not None:
            new_watermark = max(
                new_watermark,
                commit.version * interval_micros - to_micros(self.lateness),
            )
        if new_watermark > watermark:
            watermark = max(watermark, new_watermark - new_watermark % interval_micros)
            commit = replace(
                commit,
                closed=max(
                    commit.closed,
                    min(commit.version, new_watermark // interval_micros - 1),
                ),
            )
        version_times = [
            (version, (version + 1) * interval_micros) for version in written_versions
        ]
        return replace(commit, new_versions=version_times, complete_until=watermark)


@dataclass(frozen=True)
class AsRecorded(Versioning):
    """Read each row's version from its `VERSION` column, for example when importing a table's history.

    Attributes:
        through: Close all versions up to and including this one. If unset, versions stay open and
            rows can be written in any order.
        times: The versions to register, mapped to their timestamps. Defaults to the written
            versions at the commit time.
    """

    through: int | None = None
    times: Mapping[int, int] | None = None

    def version(self, head: Commit) -> Column:
        return col(VERSION)

    def settle(self, commit: Commit, written_versions: Sequence[int]) -> Commit:
        _check_versions_open(written_versions, commit.closed)
        times = (
            dict.fromkeys(written_versions, commit.committed_at)
            if self.times is None
            else self.times
        )
        closed = (
            commit.closed if self.through is None else max(commit.closed, self.through)
        )
        return replace(
            commit,
            new_versions=sorted(times.items()),
            closed=closed,
            version=max(commit.version, closed, *times),
        )


@dataclass(frozen=True)
class WholeVersions(AsRecorded):
    """Read versions from the `VERSION` column and close them on commit. Each write must contain complete versions."""

    def settle(self, commit: Commit, written_versions: Sequence[int]) -> Commit:
        return replace(super().settle(commit, written_versions), closed=commit.version)


@dataclass(frozen=True)
class EndOfFeed(AsRecorded):
    """Mark the feed as finished and close all versions."""

    def settle(self, commit: Commit, written_versions: Sequence[int]) -> Commit:
        return replace(commit, closed=commit.version, complete_until=MAX_TIME)


def _check_versions_open(
    written_versions: Sequence[int], last_closed_version: int
) -> None:
    if written_versions and min(written_versions) <= last_closed_version:
        raise VersionClosedError(
            f"version {min(written_versions)} is closed and takes no more rows"
        )


NEXT_VERSION = NextVersion()
