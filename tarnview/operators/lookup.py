"""Point-in-time lookup join: each fact is joined to the dimension as of its arrival time.

A failed lookup is retried with a fixed delay. The attempts are not evaluated individually: the first
attempt that falls within a validity period is computed arithmetically from the period's start.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tarnview.folders import Folder
from tarnview.functions.times import MAX_TIME, to_micros
from tarnview.operators.narrowing import can_broadcast_keys, split_by_keys
from tarnview.operators.skew import shuffle_partitions, salted_join
from tarnview.operators.timeline import (
    NEXT_PERIODS,
    PERIOD,
    LOOKAHEAD_END,
    Timeline,
    value_at,
)
from tarnview.operators.validation import has_null_key

STATUS = "status"
ATTEMPTS = "attempts"

MATCHED = "matched"
EXHAUSTED = "exhausted"
WAITING = "waiting"
_UNRESOLVED = "unsure"

_FIRST_ATTEMPT = "_first_try"
_RETRIES = "_retries"
_VALUE = "_found"

_PROBE_GROWTH = 4
# A pass over this many attempts costs little more than an empty one, so small probe sets finish in one pass.
_CHEAP_PASS_ROWS = 1_000_000


@dataclass(frozen=True)
class RetryPolicy:
    """Retry with a fixed ``delay``, up to a total of ``attempts`` including the first."""

    attempts: int = 600
    delay: timedelta = timedelta(seconds=1)

    def __post_init__(self) -> None:
        if self.attempts < 1 or self.delay <= timedelta(0):
            raise ValueError("a lookup needs at least one attempt and a positive delay")

    @property
    def step(self) -> int:
        """Microseconds between consecutive attempts."""
        return to_micros(self.delay)

    @property
    def patience(self) -> int:
        """Microseconds from the first attempt to the last."""
        return (self.attempts - 1) * self.step


NO_RETRY = RetryPolicy(attempts=1)


@dataclass(frozen=True)
class PreAggregation:
    """Pre-aggregation settings for when matched facts are only needed as sums.

    Applies to facts whose looked-up columns are all non-null.

    Attributes:
        measures: The ``bigint`` fact columns to sum.
        by: Grouping columns in addition to the looked-up value, each mapped to an idempotent expression
            that reduces its granularity. All other columns of an aggregated row are null.
    """

    measures: Sequence[str]
    by: Mapping[str, Column] = field(default_factory=dict)

    def sums(self) -> list[Column]:
        return [F.sum(name).alias(name) for name in self.measures]


@dataclass(frozen=True)
class LookupResult:
    """The materialized result of a lookup, with its ``decided`` and ``waiting`` row counts.

    Attributes:
        due: Unless the dimension changes, no waiting fact can be resolved until the dimension is
            complete past this timestamp.
    """

    folder: Folder
    schema: StructType
    decided: int
    waiting: int
    due: int = MAX_TIME

    def rows(self) -> DataFrame:
        # Facts left unresolved by the first pass are written again, once resolved, in a second part.
        stored_df = self.folder.spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )
        return stored_df.filter(col(STATUS) != _UNRESOLVED)

    def waiting_rows(self) -> DataFrame:
        return self.rows().filter(col(STATUS) == WAITING)


@dataclass(frozen=True)
class Lookup:
    """A lookup join and its retry policy. A fact with a null join key or timestamp never matches.

    Attributes:
        on: The fact columns that form the join key.
        at: The fact timestamp column that gives the time of the first attempt.
        columns: The dimension columns to fetch.
    """

    on: Sequence[str]
    at: str
    columns: Sequence[str]
    retry: RetryPolicy = NO_RETRY

    def timeline(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        scratch: Folder,
        *,
        visible_at: Column | None = None,
        row_count: int | None = None,
    ) -> Timeline:
        """Build this lookup's timeline from a dimension's change rows; see `Timeline.of_changes`."""
        short_period_threshold = self.retry.step if self.retry.attempts > 1 else 0
        return Timeline.of_changes(
            changes_df,
            key,
            self.columns,
            scratch,
            visible_at=visible_at,
            brief=short_period_threshold,
            row_count=row_count,
        )

    def join(
        self, facts_df: DataFrame, timeline: Timeline, scratch: Folder
    ) -> DataFrame:
        """Return one row per fact with `STATUS`, `ATTEMPTS` and the dimension columns (null unless matched)."""
        joined_df = self._by_arithmetic(facts_df, timeline, MAX_TIME)
        is_unresolved = col(STATUS) == _UNRESOLVED
        if not timeline.blind_spots:
            return joined_df
        candidates_df = self._by_arithmetic(
            timeline.near_blind_spots(facts_df, self.on),
            timeline.around_blind_spots(),
            MAX_TIME,
        )
        unresolved_df, metrics = scratch.keep(
            candidates_df.filter(is_unresolved).select(*facts_df.columns),
            count=count("*"),
        )
        if not metrics["count"]:
            return joined_df
        return joined_df.filter(~is_unresolved).union(
            self._by_probing(
                unresolved_df, metrics["count"], timeline, scratch, MAX_TIME
            )
        )

    def join_into(
        self,
        folder: Folder,
        facts_df: DataFrame,
        timeline: Timeline,
        scratch: Folder,
        *,
        known_until: int = MAX_TIME,
        fact_count: int | None = None,
        summing: PreAggregation | None = None,
    ) -> LookupResult:
        """Like `join`, but write the result to ``folder``.

        The timeline is assumed complete before ``known_until``. A fact whose outcome depends on a
        later attempt is marked `WAITING`, and can be joined again once the timeline has advanced.
        """
        status = col(STATUS)
        first_attempt = unix_micros(self.at)
        due_time = when(first_attempt >= known_until, first_attempt).otherwise(
            first_attempt + self.retry.patience
        )
        counts, due_times = Counter(), [MAX_TIME]

        def write_results(df: DataFrame) -> DataFrame:
            status_counts = {
                name: count_if(status == name)
                for name in (MATCHED, EXHAUSTED, WAITING, _UNRESOLVED)
            }
            min_due_time = coalesce(
                F.min(when(status == WAITING, due_time)), lit(MAX_TIME)
            )
            df = self._condensed(df, summing) if summing else df
            stored_df, metrics = folder.keep(df, due=min_due_time, **status_counts)
            due_times.append(metrics.pop("due"))
            counts.update(metrics)
            return stored_df

        if summing is not None and not timeline.is_small:
            joined_df = write_results(
                self._summing_first(
                    facts_df, timeline, scratch, known_until, fact_count, summing
                )
            )
        else:
            joined_df = write_results(
                self._by_arithmetic(facts_df, timeline, known_until, fact_count)
            )
        if counts[_UNRESOLVED]:
            unresolved_df = joined_df.filter(status == _UNRESOLVED).select(
                *facts_df.columns
            )
            write_results(
                self._by_probing(
                    unresolved_df, counts[_UNRESOLVED], timeline, scratch, known_until
                )
            )
        return LookupResult(
            folder,
            joined_df.schema,
            counts[MATCHED] + counts[EXHAUSTED],
            counts[WAITING],
            min(due_times),
        )

    def _condensed(self, result_df: DataFrame, summing: PreAggregation) -> DataFrame:
        """Sum the facts that matched a non-null value. Other facts are only summed with their exact duplicates."""
        has_null_value = has_null_key(self.columns)
        detail_cols = [
            name
            for name in result_df.columns
            if name not in (STATUS, *self.columns, *summing.measures)
        ]
        group_keys = [
            when(has_null_value, col(name)).otherwise(summing.by.get(name)).alias(name)
            for name in detail_cols
        ]
        measure_keys = [
            when(has_null_value, col(name)).alias(f"_own_{name}")
            for name in summing.measures
        ]
        return (
            result_df.groupBy(STATUS, *self.columns, *group_keys, *measure_keys)
            .agg(*summing.sums())
            .select(*result_df.columns)
        )

    def _summing_first(
        self,
        facts_df: DataFrame,
        timeline: Timeline,
        scratch: Folder,
        known_until: int,
        fact_count: int | None,
        summing: PreAggregation,
    ) -> DataFrame:
        """Pre-aggregate facts by key before any shuffle, and equi-join the groups that fall within one period.

        Only facts whose key changed or was absent during that time range are sorted together with the periods.
        """
        first_attempt = coalesce(unix_micros(self.at), lit(MAX_TIME))
        period = col(PERIOD)
        group_keys = [
            *self.on,
            *(
                expr.alias(name)
                for name, expr in summing.by.items()
                if name not in self.on
            ),
        ]
        group_stats = (
            F.min(first_attempt).alias("_earliest"),
            F.max(first_attempt).alias("_latest"),
            count("*").alias("_facts"),
        )
        earliest, latest, needs_fallback = map(col, ("_earliest", "_latest", "_open"))
        joined_df = timeline.locate_uncrowded(
            facts_df.groupBy(*group_keys).agg(*summing.sums(), *group_stats),
            self.on,
            earliest,
        )
        joined_df = joined_df.withColumns(
            {name: period["value"][name] for name in self.columns}
        )
        within_period = (period["start"] <= earliest) & (
            latest < least(period["end"], lit(known_until))
        )
        flagged_df = joined_df.withColumn(
            "_open", has_null_key(self.columns) | ~within_period
        ).drop(PERIOD, NEXT_PERIODS, LOOKAHEAD_END)
        fallback_fact_count = coalesce(
            F.sum(when(needs_fallback, col("_facts"))), lit(0)
        )
        sums_df, metrics = scratch.keep(
            flagged_df, groups=count_if(needs_fallback), facts=fallback_fact_count
        )
        if not can_broadcast_keys(facts_df.sparkSession, metrics["groups"]):
            return self._by_arithmetic(facts_df, timeline, known_until, fact_count)

        fallback_keys_df = sums_df.filter("_open").select(*self.on)
        timeline = replace(
            timeline,
            periods=split_by_keys(timeline.periods, timeline.key, fallback_keys_df)[0],
        )
        fallback_facts_df = split_by_keys(facts_df, self.on, fallback_keys_df)[0]
        per_fact_df = self._by_arithmetic(
            fallback_facts_df, timeline, known_until, metrics["facts"]
        )
        matched_df = split_by_keys(sums_df, self.on, fallback_keys_df)[1].withColumn(
            STATUS, lit(MATCHED)
        )
        return per_fact_df.unionByName(matched_df, allowMissingColumns=True).select(
            *per_fact_df.columns
        )

    def _first_try(self) -> Column:
        return unix_micros(self.at).alias(_FIRST_ATTEMPT)

    def _by_arithmetic(
        self,
        facts_df: DataFrame,
        timeline: Timeline,
        known_until: int,
        fact_count: int | None = None,
    ) -> DataFrame:
        """Resolve each fact from its lookahead periods, or mark it `_UNRESOLVED` if its attempts extend past them."""
        first_attempt = col(_FIRST_ATTEMPT)
        step = self.retry.step
        period = col(PERIOD)

        def contains_attempt(candidate: Column) -> Column:
            start = greatest(candidate["start"], first_attempt)
            return start + pmod(first_attempt - start, step) < candidate["end"]

        joined_df = timeline.locate(
            facts_df.select("*", self._first_try()), self.on, first_attempt, fact_count
        )
        if self.retry.attempts > 1:
            if timeline.brief < step:
                raise ValueError(
                    "the timeline was not prepared for retries this far apart"
                )
            # Only a short period can fall entirely between two attempts.
            matching_period = get(F.filter(NEXT_PERIODS, contains_attempt), 0)
            joined_df = joined_df.withColumn(
                PERIOD,
                when(col(NEXT_PERIODS).isNull(), period).otherwise(matching_period),
            )
        wait = period["start"] - first_attempt
        retries = when(wait <= 0, 0).otherwise(
            call_function("div", wait + (step - 1), lit(step))
        )
        with_retries_df = joined_df.withColumns(
            {_RETRIES: retries, _VALUE: period["value"]}
        )
        is_unresolved = period.isNull() & (
            first_attempt + self.retry.patience >= col(LOOKAHEAD_END)
        )
        return with_retries_df.select(
            *facts_df.columns, *self._verdict(known_until, is_unresolved)
        )

    def _by_probing(
        self,
        facts_df: DataFrame,
        fact_count: int,
        timeline: Timeline,
        scratch: Folder,
        known_until: int,
    ) -> DataFrame:
        """Resolve ``fact_count`` unresolved facts by evaluating their attempts explicitly."""
        timestamped_df = facts_df.select("*", self._first_try())
        probe_key = [*self.on, _FIRST_ATTEMPT]
        matches_df = self._first_hits(
            timestamped_df.select(*probe_key).distinct(),
            fact_count,
            timeline.around_blind_spots(),
            scratch,
        )
        joined_df = salted_join(
            timestamped_df, matches_df, probe_key, "left", row_count=fact_count
        )
        return joined_df.select(*facts_df.columns, *self._verdict(known_until))

    def _verdict(
        self, known_until: int, is_unresolved: Column | None = None
    ) -> list[Column]:
        """Build the result columns from the number of `_RETRIES` a fact needs to match `_VALUE`."""
        first_attempt = col(_FIRST_ATTEMPT)
        retries = col(_RETRIES)
        is_matched = retries * self.retry.step < least(
            known_until - first_attempt, lit(self.retry.patience + 1)
        )
        is_exhausted = has_null_key([*self.on, self.at]) | (
            first_attempt + self.retry.patience < known_until
        )
        status = when(is_matched, MATCHED)
        if is_unresolved is not None:
            status = status.when(is_unresolved, _UNRESOLVED)
        return [
            status.when(is_exhausted, EXHAUSTED).otherwise(WAITING).alias(STATUS),
            when(is_matched, retries + 1)
            .when(is_exhausted, self.retry.attempts)
            .cast("int")
            .alias(ATTEMPTS),
            *(when(is_matched, col(_VALUE)[name]).alias(name) for name in self.columns),
        ]

    def _first_hits(
        self,
        probes_df: DataFrame,
        probe_count: int,
        timeline: Timeline,
        scratch: Folder,
    ) -> DataFrame:
        """Find the first match for each key and first attempt time, evaluating attempts in passes of increasing size."""
        retries = col(_RETRIES)
        attempt_time = col(_FIRST_ATTEMPT) + retries * self.retry.step
        retries_if_matched = when(value_at(attempt_time).isNotNull(), retries)
        first_match_aggs = F.min(retries_if_matched).alias(_RETRIES), min_by(
            value_at(attempt_time), retries_if_matched
        ).alias(_VALUE)
        match_dfs, start = [], 0
        while probe_count and start < self.retry.attempts:
            stop = min(
                max(_PROBE_GROWTH * (start + 1), _CHEAP_PASS_ROWS // probe_count),
                self.retry.attempts,
            )
            retry_numbers = explode(sequence(lit(start).cast("bigint"), lit(stop - 1)))
            # Repartition first: there are few probes, but each one explodes into many rows.
            repartitioned_df = probes_df.repartition(
                shuffle_partitions(probes_df.sparkSession)
            )
            attempts_df = timeline.locate(
                repartitioned_df.withColumn(_RETRIES, retry_numbers),
                self.on,
                attempt_time,
                probe_count * (stop - start),
            )
            result_df, metrics = scratch.keep(
                attempts_df.groupBy(*probes_df.columns).agg(*first_match_aggs),
                missed=count_if(retries.isNull()),
            )
            match_dfs.append(result_df.filter(retries.isNotNull()))
            probes_df = result_df.filter(retries.isNull()).select(*probes_df.columns)
            probe_count = metrics["missed"]
            start = stop
        return reduce(DataFrame.unionByName, match_dfs)
