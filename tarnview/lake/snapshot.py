"""Table reads: current state, time travel and changelogs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, explode, lead, lit
from pyspark.sql.types import StructType

from tarnview.changes import AT, VERSION
from tarnview.folders import Folder
from tarnview.functions.arrays import count_below, long_array
from tarnview.lake.commits import (
    CHANGELOG,
    NO_VERSION,
    ROWS,
    CompactedBase,
    Commit,
    ExpiryState,
)
from tarnview.lake.spec import Changelog, TableSpec
from tarnview.operators.changelog import compute_net_changes
from tarnview.operators.folding import POINT, MergeRule

COMMITS_DIR = "commits"
BASES_DIR = "bases"


class VersionExpiredError(LookupError):
    """Raised when the requested version is no longer retained."""


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table's folders, isolated from later commits."""

    folder: Folder
    spec: TableSpec
    commits: Sequence[Commit]
    bases: Sequence[CompactedBase]
    expired: ExpiryState = ExpiryState()

    @property
    def oldest(self) -> int:
        """The earliest version that can still be read."""
        return self.expired.oldest

    @property
    def head(self) -> Commit:
        """The latest commit."""
        return self.commits[-1] if self.commits else Commit()

    @cached_property
    def versions(self) -> dict[int, int]:
        """The readable versions in ascending order, mapped to their timestamps in epoch microseconds."""
        version_timestamps = (
            pair for commit in self.commits for pair in commit.new_versions
        )
        return dict(
            sorted(
                (version, ts)
                for version, ts in version_timestamps
                if not self.expired.covers(version)
            )
        )

    def version_at(self, timestamp: int) -> int:
        """Return the version as of ``timestamp``, or raise `VersionExpiredError` if it has expired."""
        as_of_version = max(
            (version for version, ts in self.versions.items() if ts <= timestamp),
            default=NO_VERSION,
        )
        if as_of_version < self.oldest:
            raise VersionExpiredError(
                f"{self.folder.path} no longer keeps the version that held at {timestamp}"
            )
        return as_of_version

    def read(
        self,
        version: int | None = None,
        *,
        positions: Sequence[int] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``positions`` selects columns by index. ``where`` applies only to each key's current row; Spark
        still pushes predicates on the key down to the file scan.
        """
        self._check_readable(version)
        df = self.stored(version, version)
        if self.spec.key:
            df = self.rule(version).current(df)
        df = with_read_time(
            df.select(*self.spec.columns.names), self.spec, current_timestamp()
        )
        if where is not None:
            df = df.filter(where)
        return (
            df
            if positions is None
            else df.select(*(df.columns[position] for position in positions))
        )

    def read_at(self, timestamp: int) -> DataFrame:
        """Read a last-write-wins table using the changes that arrived by ``timestamp``, in epoch microseconds."""
        version = self.version_at(timestamp)
        changes_df = self.stored(version).filter(
            (col(VERSION) <= version) | (col(AT) <= timestamp)
        )
        return self.rule().current(changes_df).select(*self.spec.columns.names)

    def last_changes(self, version: int | None = None) -> DataFrame:
        """Return one merged change row per key, including tombstones for last-write-wins tables."""
        self._check_readable(version)
        return self.rule(version).fold(self.stored(version, version))

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        """Read all of ``versions`` in a single table scan, tagging each row with its `VERSION`."""
        requested = sorted(set(versions))
        self._check_readable(*requested)
        version_array = long_array(requested)
        df = (
            self.stored(requested[0], requested[-1])
            if requested
            else self.stored().limit(0)
        )
        df = df.withColumn(
            POINT, count_below(version_array, len(requested), col(VERSION))
        )
        if self.spec.key:
            rule = self.rule(min(requested, default=None))
            next_point = lead(POINT, default=len(requested)).over(
                Window.partitionBy(*rule.key).orderBy(POINT)
            )
            df = (
                rule.states(df)
                .withColumn("_next_point", next_point)
                .filter(rule.is_live())
            )
        else:
            df = df.withColumn("_next_point", lit(len(requested)))
        valid_versions = F.slice(
            version_array, col(POINT) + 1, col("_next_point") - col(POINT)
        )
        return df.select(
            *self.spec.columns.names, explode(valid_versions).alias(VERSION)
        )

    def diff(self, from_version: int, to_version: int) -> DataFrame:
        """Return the net changes to a primary-key table between ``from_version`` and ``to_version``."""
        if to_version < from_version:
            raise ValueError(
                f"version {to_version} comes before version {from_version}"
            )
        self._check_readable(from_version, to_version)
        is_new = (col(VERSION) > from_version).cast("int")
        changes_df = compute_net_changes(
            self.stored(from_version, to_version),
            self.rule(from_version),
            self.spec.values,
            is_new,
        )
        return changes_df.filter(col(VERSION) == 1).drop(VERSION)

    def changelog(self, after: int = NO_VERSION) -> DataFrame:
        """Return the published changes for the readable versions, optionally only those ``after`` a version."""
        start_version = max(after + 1, self.oldest)
        commits = [commit for commit in self.commits if commit.version >= start_version]
        if self.spec.changelog == Changelog.LOOKUP:
            folders = [
                self.commit_folder(commit) / CHANGELOG
                for commit in commits
                if commit.has_changelog
            ]
        else:
            folders = [
                self.commit_folder(commit) / ROWS
                for commit in commits
                if commit.row_count
            ]
        return self._scan(folders, self.spec.changelog_columns).filter(
            col(VERSION) >= start_version
        )

    def stored(self, since: int | None = None, until: int | None = None) -> DataFrame:
        """Read the stored rows up to version ``until``. Rows up to ``since`` may already be compacted.

        Folders with no matching rows are pruned. ``since`` defaults to ``until``, which defaults to
        the latest version.
        """
        return self.stored_from(
            self.bases_for(until if since is None else since), until
        )

    def stored_from(
        self,
        bases: Sequence[CompactedBase],
        until: int | None = None,
        after: int = NO_VERSION,
    ) -> DataFrame:
        """Union the rows in ``bases`` with later committed rows in the version range ``(after, until]``."""
        after = max([after, *(base.version for base in bases)])
        df = self.written(self.commits_after(after, until)).filter(col(VERSION) > after)
        if until is not None:
            df = df.filter(col(VERSION) <= until)
        if not bases:
            return df
        return df.union(
            self._scan(
                [self.base_folder(base) / ROWS for base in bases],
                self.spec.stored_columns,
            )
        )

    def written(self, commits: Iterable[Commit]) -> DataFrame:
        """Read the rows written by ``commits``."""
        folders = [
            self.commit_folder(commit) / ROWS for commit in commits if commit.row_count
        ]
        return self._scan(folders, self.spec.stored_columns)

    def stored_count(self, since: int | None = None) -> int:
        """Return an upper bound on the row count of ``stored(since)``, using only metadata."""
        return sum(
            entry.row_count
            for entry in (*self.bases_for(since), *self.uncompacted(since))
        )

    def rule(self, since: int | None = None, extra_delete_bytes: int = 0) -> MergeRule:
        """Return the table's merge rule, configured with the size of the deletes in ``stored(since)``."""
        return self.spec.rule(
            extra_delete_bytes
            + sum(commit.delete_bytes for commit in self.uncompacted(since))
        )

    def bases_for(self, version: int | None) -> list[CompactedBase]:
        """Return the base chain (see `foundation`) of the latest base at or before ``version``."""
        if version is not None and version < self.oldest:
            raise VersionExpiredError(
                f"version {version} of {self.folder.path} has expired; {self.oldest} is oldest"
            )
        candidates = [
            base for base in self.bases if version is None or base.version <= version
        ]
        return self.foundation(candidates[-1]) if candidates else []

    def foundation(self, base: CompactedBase) -> list[CompactedBase]:
        """Return ``base`` followed by the chain of bases it extends."""
        by_version = {b.version: b for b in self.bases}
        chain = [base]
        while chain[-1].extends is not None:
            chain.append(by_version[chain[-1].extends])
        return chain

    def uncompacted(self, since: int | None = None) -> list[Commit]:
        """Return the commits with rows not covered by the bases for version ``since``."""
        return self.commits_after(
            max((base.version for base in self.bases_for(since)), default=NO_VERSION)
        )

    def commits_after(self, version: int, until: int | None = None) -> list[Commit]:
        """Return the commits that may contain rows in the version range ``(version, until]``."""
        matching_commits = []
        for commit in self.commits:
            if commit.row_count and commit.version > version:
                matching_commits.append(commit)
            if until is not None and commit.closed >= until:
                break
        return matching_commits

    def commit_folder(self, commit: Commit) -> Folder:
        return self.folder / COMMITS_DIR / commit.number

    def base_folder(self, base: CompactedBase) -> Folder:
        return self.folder / BASES_DIR / base.version

    def _check_readable(self, *versions: int | None) -> None:
        for version in versions:
            if version is not None and self.expired.covers(version):
                raise VersionExpiredError(
                    f"version {version} of {self.folder.path} has expired"
                )

    def _scan(self, folders: Sequence[Folder], schema: StructType) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            *(folder.path for folder in folders)
        )


def with_read_time(df: DataFrame, spec: TableSpec, now: Column) -> DataFrame:
    """Add the table's read time column, if it has one."""
    return df if spec.read_time is None else df.withColumn(spec.read_time, now)
