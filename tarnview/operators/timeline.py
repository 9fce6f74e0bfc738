"""Validity periods of a slowly changing dimension, and as-of joins against them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    forall,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tarnview.changes import AT, DELETE, KIND, UPDATE_BEFORE
from tarnview.folders import Folder
from tarnview.functions.times import MIN_TIME, MAX_TIME
from tarnview.operators.folding import LastWriteWins
from tarnview.operators.narrowing import (
    can_broadcast_keys,
    prefilter_by_keys,
    split_by_keys,
)
from tarnview.operators.ordered import SLICE, RunningMax, LastNonNull, Slices, following
from tarnview.operators.skew import fits_broadcast, estimate_row_bytes

#: ``struct<start, end, value>``: the key has ``value`` from ``start`` (inclusive) to ``end`` (exclusive).
PERIOD = "_period"
#: Set for short periods only: the period and its successors, up to `LOOKAHEAD_PERIODS` in total.
NEXT_PERIODS = "_ahead"
#: End of the last of `NEXT_PERIODS`. Set only if the lookahead is truncated: all are short and more may follow.
LOOKAHEAD_END = "_sight"

LOOKAHEAD_PERIODS = 4

#: Input columns of `Timeline.of_states`.
START = "_start"
VALUE = "_value"

# A broadcast join compares each fact with every period of its key, so limit the periods per key.
_MAX_PERIODS_TO_COMPARE = 64


@dataclass(frozen=True)
class Timeline:
    """A dimension's materialized validity periods, with statistics for choosing a join strategy.

    Attributes:
        brief: Threshold in microseconds. Shorter periods carry `NEXT_PERIODS` and `LOOKAHEAD_END`.
        crowds: Number of periods that flag a hot key, one with too many periods to compare with each fact.
        blind_spots: Number of periods with a truncated lookahead (non-null `LOOKAHEAD_END`).
    """

    periods: DataFrame
    key: tuple[str, ...]
    brief: int
    period_count: int
    size: int
    crowds: int
    blind_spots: int

    @classmethod
    def of_changes(
        cls,
        changes: DataFrame,
        key: Sequence[str],
        columns: Sequence[str],
        scratch: Folder,
        *,
        visible_at: Column | None = None,
        brief: int = 0,
        row_count: int | None = None,
    ) -> Timeline:
        """Build a timeline of ``columns`` from the highest-ranked change visible at each point in time.

        Args:
            visible_at: Effective time of a change, in epoch microseconds. Defaults to its arrival time.
            row_count: An upper bound on the number of changes, if known.
        """
        rank = LastWriteWins.rank()
        start = col(AT) if visible_at is None else visible_at
        images = changes.filter(col(KIND) != UPDATE_BEFORE).withColumn(START, start)
        slices = Slices.of(images, key, [START], row_count)
        latest_per_timestamp = images.groupBy(*key, START).agg(
            F.max(rank).alias("_rank"),
            max_by(when(col(KIND) != DELETE, struct(*columns)), rank).alias(VALUE),
        )
        ranked = slices.scan(
            latest_per_timestamp, _best_so_far=RunningMax(col("_rank"))
        )
        return cls.of_states(
            ranked.filter(col("_rank") == col("_best_so_far")), slices, scratch, brief
        )

    @classmethod
    def of_states(
        cls, states: DataFrame, slices: Slices, scratch: Folder, brief: int = 0
    ) -> Timeline:
        """Build a timeline from rows with a key's `VALUE` effective from `START`; null means the key is absent."""
        value = col(VALUE)
        is_unchanged = lag(struct(value)).over(slices.window).eqNullSafe(struct(value))
        transitions = (
            slices.assign(states)
            .withColumn("_repeats", is_unchanged)
            .filter(~col("_repeats"))
        )
        period = struct(
            col(START).alias("start"),
            coalesce("_end", lit(MAX_TIME)).alias("end"),
            value.alias("value"),
        )
        non_null_states = slices.scan(transitions, _end=following(col(START))).filter(
            value.isNotNull()
        )
        key = tuple(f"_key{position}" for position in range(len(slices.key)))
        hot_key_threshold = when(
            col(SLICE).isNull(), _MAX_PERIODS_TO_COMPARE + 1
        ).otherwise(1)
        hot_key_flag = row_number().over(slices.window) == hot_key_threshold
        periods = _with_lookahead(
            non_null_states.withColumn(PERIOD, period), slices, brief
        ).select(
            *(col(name).alias(alias) for name, alias in zip(slices.key, key)),
            PERIOD,
            NEXT_PERIODS,
            LOOKAHEAD_END,
            lag("_end", default=MIN_TIME).over(slices.window).alias("_previous_end"),
            hot_key_flag.alias("_crowds"),
        )
        materialized, stats = scratch.keep(
            periods,
            period_count=count("*"),
            size=coalesce(F.sum(estimate_row_bytes(periods.schema)), lit(0)),
            crowds=count_if("_crowds"),
            blind_spots=count(LOOKAHEAD_END),
        )
        return cls(materialized, key, brief, **stats)

    @property
    def is_small(self) -> bool:
        """Whether the periods are small enough to broadcast."""
        return fits_broadcast(self.periods.sparkSession, self.size)

    def between(self, earliest: int, latest: int) -> Timeline:
        """Prune the timeline for lookups in this inclusive time range. Its statistics become upper bounds."""
        in_range = (col("_previous_end") <= latest) & (earliest < col(PERIOD)["end"])
        return replace(self, periods=self.periods.filter(in_range | col("_crowds")))

    def around_blind_spots(self) -> Timeline:
        """Prefilter the timeline to keys with a truncated lookahead. Other keys may remain."""
        return replace(self, periods=self.near_blind_spots(self.periods, self.key))

    def near_blind_spots(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Prefilter ``df`` to keys with a truncated lookahead. Other keys may remain."""
        truncated_keys = self.periods.filter(col(LOOKAHEAD_END).isNotNull()).select(
            *self.key
        )
        return prefilter_by_keys(
            df,
            on,
            truncated_keys,
            row_count=self.period_count,
            wanted_count=self.blind_spots,
        )

    def locate(
        self,
        facts: DataFrame,
        on: Sequence[str],
        as_of: Column,
        fact_count: int | None = None,
    ) -> DataFrame:
        """Left-join each fact to the first `PERIOD` of its key that ends after ``as_of``.

        The key exists at ``as_of`` if that period has started. Also adds `NEXT_PERIODS` and `LOOKAHEAD_END`.
        A small timeline is broadcast, in which case only facts with hot keys are sorted.
        """
        if not self.is_small or not can_broadcast_keys(facts.sparkSession, self.crowds):
            return self._locate_by_sorting(facts, on, as_of, fact_count)
        if not self.crowds:
            return self.locate_uncrowded(facts, on, as_of)
        hot_facts, other_facts = split_by_keys(facts, on, self._crowded_keys())
        hot_timeline = replace(
            self, periods=split_by_keys(self.periods, self.key, self._crowded_keys())[0]
        )
        return self.locate_uncrowded(other_facts, on, as_of).union(
            hot_timeline._locate_by_sorting(hot_facts, on, as_of, fact_count)
        )

    def locate_uncrowded(
        self, facts: DataFrame, on: Sequence[str], as_of: Column
    ) -> DataFrame:
        """Perform `locate` with an equi-join, leaving facts with hot keys unmatched."""
        periods = (
            self.periods.join(self._crowded_keys(), list(self.key), "left_anti")
            if self.crowds
            else self.periods
        )
        key_conditions = [
            col(fact_key) == col(dim_key)
            for fact_key, dim_key in zip(on, self.key, strict=True)
        ]
        join_conditions = [
            *key_conditions,
            col("_previous_end") <= as_of,
            as_of < col(PERIOD)["end"],
        ]
        # Without a hint, Spark picks the strategy from the file size, and a period takes only a few bytes on disk.
        joined = facts.join(
            periods.hint("broadcast" if self.is_small else "merge"),
            join_conditions,
            "left",
        )
        return joined.select(*facts.columns, PERIOD, NEXT_PERIODS, LOOKAHEAD_END)

    def _crowded_keys(self) -> DataFrame:
        return self.periods.filter("_crowds").select(*self.key)

    def _locate_by_sorting(
        self, facts: DataFrame, on: Sequence[str], as_of: Column, fact_count: int | None
    ) -> DataFrame:
        """Perform `locate` by sorting the union of facts and period ends, avoiding a per-key cross product."""
        period_ends = self.periods.select(
            *(
                col(dim_key).alias(fact_key)
                for fact_key, dim_key in zip(on, self.key, strict=True)
            ),
            col(PERIOD)["end"].alias("_instant"),
            lit(-1).alias("_origin"),
            struct(PERIOD, NEXT_PERIODS, LOOKAHEAD_END).alias("_ending"),
        )
        # Salt with the input partition ID so facts with the same key and timestamp can span several slices.
        probes = facts.withColumns({"_instant": as_of, "_origin": spark_partition_id()})
        combined = probes.unionByName(period_ends, allowMissingColumns=True)
        row_count = (
            facts.count() if fact_count is None else fact_count
        ) + self.period_count
        slices = Slices.of(combined, on, ["_instant", "_origin"], row_count)
        backfilled = slices.scan(
            combined, _next=LastNonNull(col("_ending"), backwards=True)
        )
        return backfilled.filter(col("_origin") >= 0).select(*facts.columns, "_next.*")


def value_at(as_of: Column) -> Column:
    """Return the dimension value at ``as_of`` from `Timeline.locate` output, or null if the key is absent then."""
    return when(col(PERIOD)["start"] <= as_of, col(PERIOD)["value"])


def _with_lookahead(periods: DataFrame, slices: Slices, brief: int) -> DataFrame:
    def is_short(period: Column) -> Column:
        return period["end"] - period["start"] < brief if brief else lit(False)

    current_period = col(PERIOD)
    next_periods = col(NEXT_PERIODS)
    lookahead = array(
        current_period,
        *(
            lead(current_period, offset).over(slices.window)
            for offset in range(1, LOOKAHEAD_PERIODS)
        ),
    )
    may_have_more = (F.size(next_periods) == LOOKAHEAD_PERIODS) | col(SLICE).isNotNull()
    last_end = element_at(next_periods, -1)["end"]
    return periods.withColumn(
        NEXT_PERIODS, when(is_short(current_period), array_compact(lookahead))
    ).withColumn(
        LOOKAHEAD_END, when(may_have_more & forall(next_periods, is_short), last_end)
    )
