"""Streaming lookup join that retries facts whose dimension row arrives late."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when
from pyspark.sql.types import StructType

from tarnview.changes import AT, KIND, SEQ, VERSION
from tarnview.folders import Folder, get_scratch_folder
from tarnview.functions.times import MIN_TIME, now_micros
from tarnview.lake import Batch, Hold, Snapshot, Table
from tarnview.lake.commits import NO_VERSION, ROWS
from tarnview.lake.journal import JournalEntry, Journal
from tarnview.operators.lookup import (
    STATUS,
    WAITING,
    Lookup,
    LookupResult,
    PreAggregation,
)
from tarnview.operators.narrowing import can_broadcast_keys, prefilter_by_keys
from tarnview.operators.timeline import Timeline
from tarnview.session import settings
from tarnview.streaming.job import Sink, Source, StreamJob

_RESULTS = "outcomes"
_TIMELINES = "timelines"

# A reusable timeline is worth building when a batch has at least one key per this many dimension rows.
_CACHE_ROWS_PER_KEY = 10
# A cached batch is scanned only a few times, so compressing it would cost more than the scans.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

log = logging.getLogger(__name__)


class LookupSink:
    """Joins each micro-batch to the current dimension snapshot and sends resolved facts downstream.

    A lookup attempt runs only once the dimension is complete up to the attempt's timestamp. Until then
    the fact stays pending, without blocking other facts. Each batch's result is persisted before it is
    sent downstream. This carries pending facts over to the next batch and ensures that a replay
    produces identical results even if the dimension has since changed.

    Processing cost scales with batch size. Pending facts are looked up again only if their key has
    changed, and a trigger with nothing new or due reads neither them nor the dimension. Batches that
    need a large share of a sealed dimension reuse one timeline, cached in the job's folder.

    The job places a retention hold on the dimension's versions, starting from its earliest recent fact.
    A fact whose version has expired despite the hold raises `VersionExpiredError`.

    Args:
        summing: Optional pre-aggregation, for use when the ``accept`` sink only aggregates.
    """

    def __init__(
        self,
        lookup: Lookup,
        dimension: Table,
        folder: Folder,
        accept: Sink,
        summing: PreAggregation | None = None,
    ) -> None:
        self.lookup = lookup
        self.dimension = dimension
        self.accept = accept
        self.summing = summing
        self._outcomes = Journal(folder / _RESULTS)
        self._timelines = Journal(folder / _TIMELINES)
        self._hold = Hold(dimension, f"lookup {folder.path.rpartition('/')[2]}")
        if self._hold.position is None:
            self._hold.advance(NO_VERSION)

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        entry = self._outcomes.latest()
        if entry is not None and entry.record["writer"] != batch.writer:
            raise ValueError(
                f"{self._outcomes.folder.path} belongs to another checkpoint"
            )
        if entry is None or entry.number < batch.number:
            with settings(rows.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS), _cached(
                rows
            ):
                entry = self._decide(rows, entry, batch)
        if entry is None:
            return
        result = _outcome(entry)
        log.info(
            "batch %d: %d rows decided, %d waiting",
            batch.number,
            result.decided,
            result.waiting,
        )
        if result.decided:
            self.accept(result.rows().filter(col(STATUS) != WAITING), batch)
        self._outcomes.discard_before(entry.number)

    def _decide(
        self, new_facts: DataFrame, last_entry: JournalEntry | None, batch: Batch
    ) -> JournalEntry | None:
        lookup = self.lookup
        now = now_micros()
        dimension = self.dimension.snapshot()
        watermark = (
            now
            if dimension.head.complete_until is None
            else dimension.head.complete_until
        )
        facts = new_facts
        join_keys = new_facts.select(*lookup.on)
        if last_entry is not None and _outcome(last_entry).waiting:
            if self._is_quiet(last_entry, dimension, watermark) and new_facts.isEmpty():
                return None
            pending = _outcome(last_entry).waiting_rows().select(*new_facts.columns)
            facts = new_facts.union(pending)
            join_keys = join_keys.union(
                self._worth_retrying(pending, last_entry, dimension)
            )

        key_count, fact_count, earliest, latest = self._extent(facts)
        if not fact_count:
            return None
        if earliest is None:
            earliest = latest = watermark

        # An open version may still receive rows, so only closed versions can form the initial state.
        since = min(dimension.version_at(earliest), dimension.head.closed)
        last_attempt_at = latest + lookup.retry.patience
        with get_scratch_folder(
            self.dimension.folder.spark
        ).temporary() as scratch, self._outcomes.draft() as draft:
            if dimension.head.is_sealed and _should_cache_timeline(
                dimension, since, key_count
            ):
                timeline = self._whole_timeline(dimension, since).between(
                    earliest, last_attempt_at
                )
            else:
                changes = dimension.stored(since).filter(
                    _visible_at(since) <= last_attempt_at
                )
                key = dimension.spec.key
                change_count = dimension.stored_count(since)
                changes = prefilter_by_keys(
                    changes,
                    key,
                    join_keys,
                    row_count=change_count,
                    wanted_count=key_count,
                )
                timeline = self._timeline(changes, dimension, since, scratch)
            result = lookup.join_into(
                draft / ROWS,
                facts,
                timeline,
                scratch,
                known_until=watermark,
                fact_count=fact_count,
                summing=self.summing,
            )
            stats = {
                "decided": result.decided,
                "waiting": result.waiting,
                "due": result.due,
            }
            context = {
                "writer": batch.writer,
                "horizon": watermark,
                "commit": dimension.head.number,
            }
            self._outcomes.publish(
                draft,
                batch.number,
                {"schema": result.schema.jsonValue(), **stats, **context},
            )
        if since > self._hold.position:
            self._hold.advance(since)
        return self._outcomes.get(batch.number)

    def _timeline(
        self, changes: DataFrame, dimension: Snapshot, since: int, folder: Folder
    ) -> Timeline:
        """Build a timeline in ``folder`` from the given dimension ``changes``, starting at version ``since``."""
        key = dimension.spec.key
        row_count = dimension.stored_count(since)
        value_columns = (name for name in self.lookup.columns if name not in key)
        with _cached(
            changes.select(*key, *value_columns, KIND, VERSION, SEQ, AT)
        ) as changes:
            return self.lookup.timeline(
                changes, key, folder, visible_at=_visible_at(since), row_count=row_count
            )

    def _whole_timeline(self, dimension: Snapshot, since: int) -> Timeline:
        """Return the timeline for all keys from version ``since`` onward, cached until the dimension's next commit."""
        cache_key = {
            "commit": [dimension.head.number, dimension.head.committed_at],
            "columns": [
                dimension.spec.columns[name].json()
                for name in (*dimension.spec.key, *self.lookup.columns)
            ],
            "retry": [self.lookup.retry.attempts, self.lookup.retry.step],
        }
        cached_entry = self._timelines.latest()
        if (
            cached_entry is None
            or cached_entry.record["source"] != cache_key
            or cached_entry.record["since"] > since
        ):
            entry_number = 0 if cached_entry is None else cached_entry.number + 1
            with self._timelines.draft() as draft:
                fields = dict(
                    vars(
                        self._timeline(
                            dimension.stored(since), dimension, since, draft / ROWS
                        )
                    )
                )
                metadata = {
                    "schema": fields.pop("periods").schema.jsonValue(),
                    "fields": fields,
                }
                self._timelines.publish(
                    draft,
                    entry_number,
                    {"source": cache_key, "since": since, **metadata},
                )
            self._timelines.discard_before(entry_number)
            cached_entry = self._timelines.get(entry_number)
        return _load_cached_timeline(cached_entry)

    def _extent(self, facts: DataFrame) -> Row:
        """Return the distinct key count, the fact count, and the earliest and latest first-attempt timestamps."""
        attempt_at = unix_micros(self.lookup.at)
        key_stats = facts.groupBy(*self.lookup.on).agg(
            count("*").alias("_facts"),
            F.min(attempt_at).alias("_earliest"),
            F.max(attempt_at).alias("_latest"),
        )
        return key_stats.select(
            count("*"), F.sum("_facts"), F.min("_earliest"), F.max("_latest")
        ).first()

    def _is_quiet(
        self, last_entry: JournalEntry, dimension: Snapshot, watermark: int
    ) -> bool:
        """Return whether all pending facts would remain pending if retried."""
        if (watermark, dimension.head.number) == (
            last_entry.record["horizon"],
            last_entry.record["commit"],
        ):
            return True
        return watermark <= last_entry.record["due"] and not self._untried_versions(
            last_entry, dimension
        )

    def _untried_versions(
        self, last_entry: JournalEntry, dimension: Snapshot
    ) -> list[int]:
        """Return the versions with changes that a pending fact's latest attempt may not have seen."""
        attempted_until = last_entry.record["horizon"] - self.lookup.retry.step
        return [
            version
            for commit in dimension.commits
            for version, timestamp in commit.new_versions
            if timestamp > attempted_until
            or commit.number > last_entry.record["commit"]
        ]

    def _worth_retrying(
        self, pending: DataFrame, last_entry: JournalEntry, dimension: Snapshot
    ) -> DataFrame:
        """Return the join keys of facts not yet attempted or whose key has changed. The rest are still unmatched."""
        on = list(self.lookup.on)
        keys = pending.filter(
            unix_micros(self.lookup.at) >= last_entry.record["horizon"]
        ).select(*on)
        if unseen_versions := self._untried_versions(last_entry, dimension):
            changed = (
                dimension.stored_from([], after=min(unseen_versions) - 1)
                .select(*dimension.spec.key)
                .toDF(*on)
            )
            # Force a sort-merge join: files that look small enough to broadcast can contain millions of keys.
            keys = keys.union(
                pending.select(*on)
                .distinct()
                .join(changed.distinct().hint("merge"), on, "left_semi")
            )
        return keys


def create_lookup_job(
    facts: Source, lookup: Lookup, dimension: Table, folder: Folder, accept: Sink
) -> StreamJob:
    """Create a streaming job for a `LookupSink`. It triggers even without new facts so that retries continue."""
    return StreamJob(
        facts, LookupSink(lookup, dimension, folder, accept), folder, ticking=True
    )


def load_latest_result(folder: Folder) -> LookupResult | None:
    """Load the latest result of the lookup job in ``folder``, which includes all pending facts."""
    entry = Journal(folder / _RESULTS).latest()
    return entry and _outcome(entry)


def _visible_at(since: int) -> Column:
    return when(col(VERSION) <= since, MIN_TIME).otherwise(col(AT))


def _should_cache_timeline(dimension: Snapshot, since: int, key_count: int) -> bool:
    """Return whether a few batches of ``key_count`` keys would process as many changes as the full dimension."""
    is_large_share = dimension.stored_count(since) <= _CACHE_ROWS_PER_KEY * key_count
    return is_large_share or not can_broadcast_keys(dimension.folder.spark, key_count)


def _load_cached_timeline(entry: JournalEntry) -> Timeline:
    reader = entry.folder.spark.read.schema(StructType.fromJson(entry.record["schema"]))
    fields = entry.record["fields"]
    periods = reader.parquet((entry.folder / ROWS).path, recursiveFileLookup=True)
    return Timeline(periods, **{**fields, "key": tuple(fields["key"])})


def _outcome(entry: JournalEntry) -> LookupResult:
    stats = (entry.record[name] for name in ("decided", "waiting", "due"))
    return LookupResult(
        entry.folder / ROWS, StructType.fromJson(entry.record["schema"]), *stats
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several passes. Their lineage stays, so a lost executor's part is read again."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
