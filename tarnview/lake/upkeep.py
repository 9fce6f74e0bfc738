"""Table maintenance: compaction and version expiry. Neither adds a commit, so neither conflicts with writers."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from itertools import takewhile
from math import ceil
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, unix_micros, when

from tarnview.changes import VERSION
from tarnview.folders import Folder
from tarnview.functions.times import to_micros, now_micros
from tarnview.lake.commits import (
    CHANGELOG,
    NO_VERSION,
    ROWS,
    CompactedBase,
    ExpiryState,
)
from tarnview.lake.snapshot import Snapshot
from tarnview.lake.spec import Changelog, Retention
from tarnview.operators.ordered import Slices, Total

if TYPE_CHECKING:
    from tarnview.lake.table import Table

TARGET_FILE_BYTES = 128 * 2**20
_MIN_FILE_BYTES = 4 * 2**20

# To bound write amplification, a writer compacts a primary-key table once the new rows reach this
# fraction of its base. It compacts sooner only if a large number of small commits accumulate.
_DELTA_RATIO_THRESHOLD = 0.2
_MAX_COMPACTION_DEFERRALS = 20

log = logging.getLogger(__name__)


class RetentionStatus(StrEnum):
    """The status of a version under a retention policy."""

    KEPT = "kept"
    #: Eligible for expiry, but still required by a consumer or the next changelog publication.
    HELD = "held"
    EXPIRED = "expired"


@dataclass(frozen=True)
class ExpiryResult:
    """The outcome of one expiry run.

    Attributes:
        expired: The versions that the run made unreadable.
        removed: Deleted folders that were referenced only by expired versions.
        unneeded: Unreferenced folders from earlier runs. They are never read again, but only their owner
            may delete them: the library deletes only what the current process wrote.
    """

    expired: list[int]
    removed: list[str]
    unneeded: list[str]


def compact(
    table: Table, version: int | None = None, *, file_bytes: int = TARGET_FILE_BYTES
) -> CompactedBase | None:
    """Compact the rows up to ``version`` (by default the latest closed version) into fewer, larger files.

    A primary-key table is merged to at most one row per key and range-partitioned by key.
    Readers switch to the new base atomically. Streams never see it, because they read only
    the commits.

    Returns:
        The new base, or ``None`` if there was nothing left to compact.
    """
    return _compact(table, table.snapshot(), version, file_bytes)


def _compact(
    table: Table,
    snapshot: Snapshot,
    version: int | None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> CompactedBase | None:
    version = snapshot.head.closed if version is None else version
    if version > snapshot.head.closed:
        raise ValueError(f"version {version} is still open")
    bases = snapshot.bases_for(version)
    base_version = bases[0].version if bases else NO_VERSION
    commits = snapshot.commits_after(base_version, version)
    if not commits or version == base_version:
        return None

    # Primary-key tables need a full compaction. Append-only tables skip bases that are already large enough.
    key = table.spec.key
    input_bases = list(
        takewhile(
            lambda base: key or snapshot.base_folder(base).size() < file_bytes, bases
        )
    )
    parent_version = (
        bases[len(input_bases)].version if len(input_bases) < len(bases) else None
    )
    inputs = [
        *map(snapshot.base_folder, input_bases),
        *(snapshot.commit_folder(commit) / ROWS for commit in commits),
    ]
    df = snapshot.stored_from(input_bases, version, after=base_version)
    num_files = _target_file_count(
        df, sum(folder.size() for folder in inputs), file_bytes
    )
    if key:
        df = (
            snapshot.rule(version)
            .fold(df)
            .repartitionByRange(num_files, *key)
            .sortWithinPartitions(*key)
        )
    else:
        df = df.coalesce(num_files)

    log.info(
        "%s: compacting %d commits into %d files",
        table.folder.path,
        len(commits),
        num_files,
    )
    with table.bases.draft() as draft:
        metrics = (draft / ROWS).write_rows(
            df.to(table.spec.stored_columns), row_count=count("*")
        )
        base = CompactedBase(
            version, now_micros(), metrics["row_count"], parent_version
        )
        return base if table.bases.publish(draft, version, asdict(base)) else None


def expire(table: Table, retention: Retention, now: int | None = None) -> ExpiryResult:
    """Expire the versions not required by ``retention`` or a reader, and delete their files.

    The table's current rows are unaffected.

    Args:
        now: Reference time for version ages, in epoch microseconds. Defaults to the wall clock.
    """
    snapshot = table.snapshot()
    expired, state = _plan_expiry(
        table, snapshot, retention, now_micros() if now is None else now
    )
    state = _advance_expiry_state(
        table, _compact_snapshot(table, snapshot, state.oldest), state, retention
    )
    updated_snapshot = table.snapshot()
    if not retention.grace:
        _trim_commits(
            updated_snapshot, _last_removable_version(updated_snapshot, retention)
        )
    removed, unneeded = [], []
    for folder in [
        *table.commits.folders_before(state.first_commit),
        *_find_superseded_bases(updated_snapshot, retention),
    ]:
        (removed if folder.discard() else unneeded).append(folder.path)
    return ExpiryResult(expired, removed, unneeded)


def evaluate_retention(
    table: Table, versions_df: DataFrame, retention: Retention, now: int
) -> DataFrame:
    """Return the `VERSION` and retention status (``verdict``) for each (version, timestamp) row in ``versions_df``."""
    history_df = versions_df.toDF(VERSION, "time")
    ranked_df = Slices.of(history_df, [], [VERSION]).scan(
        history_df, rank=Total(lit(1), backwards=True)
    )
    status = (
        when(
            retention.keeps(col("rank"), now - unix_micros("time")),
            RetentionStatus.KEPT.value,
        )
        .when(
            col(VERSION) >= _min_required_version(table, table.snapshot()),
            RetentionStatus.HELD.value,
        )
        .otherwise(RetentionStatus.EXPIRED.value)
    )
    return ranked_df.select(VERSION, status.alias("verdict"))


def run_post_commit_maintenance(table: Table, snapshot: Snapshot) -> None:
    """Run the table's configured compaction and expiry. Files are deleted once expiry passes a compacted base."""
    retention = table.spec.retention
    if table.spec.write_only or retention is None:
        return
    if _should_compact(snapshot):
        snapshot = _compact_snapshot(table, snapshot, None)
    state = _advance_expiry_state(
        table,
        snapshot,
        _plan_expiry(table, snapshot, retention, now_micros())[1],
        retention,
    )
    obsolete_folders = (
        snapshot.commit_folder(commit)
        for commit in snapshot.commits
        if commit.number < state.first_commit
    )
    for folder in [
        *obsolete_folders,
        *_find_superseded_bases(replace(snapshot, expired=state), retention),
    ]:
        folder.discard()


def _should_compact(snapshot: Snapshot) -> bool:
    spec = snapshot.spec
    closed_commits = [
        commit
        for commit in snapshot.uncompacted()
        if commit.version <= snapshot.head.closed
    ]
    base_row_count = (
        sum(base.row_count for base in snapshot.bases_for(None)) if spec.key else 0
    )
    is_small_delta = (
        sum(commit.row_count for commit in closed_commits)
        < _DELTA_RATIO_THRESHOLD * base_row_count
    )
    return len(closed_commits) >= spec.compact_every * (
        _MAX_COMPACTION_DEFERRALS if is_small_delta else 1
    )


def _compact_snapshot(
    table: Table, snapshot: Snapshot, version: int | None
) -> Snapshot:
    new_base = _compact(table, snapshot, version)
    bases = [*snapshot.bases, new_base] if new_base else snapshot.bases
    return replace(snapshot, bases=sorted(bases, key=lambda base: base.version))


def _target_file_count(df: DataFrame, total_bytes: int, file_bytes: int) -> int:
    """Return the file count for the target file size, raised to use idle cores up to half the input file count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        ceil(total_bytes / file_bytes),
        min(cores, len(df.inputFiles()) // 2, total_bytes // _MIN_FILE_BYTES),
    )


def _min_required_version(table: Table, snapshot: Snapshot) -> int:
    """Return the earliest version still required by a writer, a consumer or the next changelog publication."""
    head = snapshot.head
    writer_version = (
        head.published if table.spec.changelog == Changelog.LOOKUP else head.closed
    )
    return min(writer_version, head.closed, *table.consumer_positions().values())


def _plan_expiry(
    table: Table, snapshot: Snapshot, retention: Retention, now: int
) -> tuple[list[int], ExpiryState]:
    """Return the versions to expire and the resulting expiry state."""
    versions = snapshot.versions
    min_required = _min_required_version(table, snapshot)
    should_expire = {
        version: version < min_required
        and not retention.keeps(len(versions) - index, now - ts)
        for index, (version, ts) in enumerate(versions.items())
    }
    if retention.limit is None:
        expired = list(filter(should_expire.get, versions))
    else:
        expired = list(takewhile(should_expire.get, versions))[: retention.limit]
    all_expired = {*expired, *snapshot.expired.gaps}
    min_retained = min(versions.keys() - all_expired, default=NO_VERSION)
    oldest = (
        min(min_retained, min_required)
        if expired and expired[0] < min_retained
        else snapshot.oldest
    )
    return expired, replace(
        snapshot.expired,
        oldest=oldest,
        gaps=sorted(gap for gap in all_expired if gap > oldest),
    )


def _advance_expiry_state(
    table: Table, snapshot: Snapshot, state: ExpiryState, retention: Retention
) -> ExpiryState:
    """Advance ``state`` past obsolete commits, merge it with the state recorded by other runs and persist it."""
    last_removable = _last_removable_version(
        replace(snapshot, expired=state), retention
    )
    obsolete_commits = list(
        takewhile(lambda commit: commit.version <= last_removable, snapshot.commits)
    )
    first_commit = (
        obsolete_commits[-1].number + 1 if obsolete_commits else state.first_commit
    )
    while True:
        entry = table.expiries.latest()
        stored_state = ExpiryState.of(entry)
        oldest = max(stored_state.oldest, state.oldest)
        gaps = sorted(gap for gap in {*stored_state.gaps, *state.gaps} if gap >= oldest)
        merged_state = ExpiryState(
            oldest, gaps, max(stored_state.first_commit, first_commit)
        )
        if merged_state == replace(stored_state, gaps=list(stored_state.gaps)):
            return merged_state
        table.expiries.move_to(entry.number + 1 if entry else 0, asdict(merged_state))


def _safe_base_version(snapshot: Snapshot, retention: Retention) -> int:
    """Return the latest base version at or before the oldest readable version whose grace period has elapsed."""
    grace_cutoff = now_micros() - to_micros(retention.grace)
    candidates = (base for base in snapshot.bases if base.version <= snapshot.oldest)
    return max(
        (base.version for base in candidates if base.written_at <= grace_cutoff),
        default=NO_VERSION,
    )


def _last_removable_version(snapshot: Snapshot, retention: Retention) -> int:
    """Return the last version whose commit data can be deleted. Consumers may still need the oldest readable one."""
    return min(_safe_base_version(snapshot, retention), snapshot.oldest - 1)


def _find_superseded_bases(snapshot: Snapshot, retention: Retention) -> list[Folder]:
    safe_version = _safe_base_version(snapshot, retention)
    referenced_bases = {
        b
        for base in snapshot.bases
        if base.version >= safe_version
        for b in snapshot.foundation(base)
    }
    return [
        snapshot.base_folder(base)
        for base in snapshot.bases
        if base not in referenced_bases
    ]


def _trim_commits(snapshot: Snapshot, cutoff_version: int) -> None:
    """Remove rows at or before ``cutoff_version`` from partially expired commits written by this process.

    File names are preserved so that streams do not reprocess them as new files.
    """
    spec = snapshot.spec
    is_expired = col(VERSION) <= cutoff_version
    for commit in snapshot.commits_after(cutoff_version, cutoff_version):
        folder = snapshot.commit_folder(commit)
        if cutoff_version <= NO_VERSION or not folder.is_own():
            continue
        schemas = {ROWS: spec.stored_columns} | (
            {CHANGELOG: spec.changelog_columns} if commit.has_changelog else {}
        )
        for subdir, schema in schemas.items():
            reader = folder.spark.read.schema(schema)
            affected_files_df = (
                reader.parquet((folder / subdir).path)
                .filter(is_expired)
                .select("_metadata.file_name")
                .distinct()
            )
            for (name,) in affected_files_df.collect():
                folder.rewrite_file(
                    f"{subdir}/{name}",
                    reader.parquet((folder / subdir / name).path).filter(~is_expired),
                )
