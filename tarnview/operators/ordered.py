"""Skew-tolerant running aggregates over the ordered rows of each key.

A window partitioned by key sorts all rows of a key in one task. To avoid that, hot keys are split into
slices of consecutive rows. Each slice is windowed separately, then combined with the aggregate of the
preceding slices. Without hot keys the plan is a plain window.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from tarnview.functions.arrays import count_below, long_array
from tarnview.operators.skew import Sample, key_hash

#: A row's slice number if its key is hot; null for all other keys.
SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """An aggregate of the non-null values from a key's first row to the current one.

    ``backwards`` starts from the last row instead. If ``inclusive`` is false, the current row is excluded.
    """

    value: Column
    backwards: bool = False
    inclusive: bool = True

    @abstractmethod
    def aggregate(self, values: Column) -> Column:
        """Aggregate values that are in scan order."""

    @abstractmethod
    def combine(self, slice_agg: Column, prefix_agg: Column) -> Column:
        """Combine the result within a slice with the aggregate of the slices scanned before it."""

    def summary(self, sort_key: Column) -> Column:
        """Aggregate an entire slice, whose rows may be in any order."""
        return self.aggregate(self.value)

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the running aggregate within one window partition."""
        return self.aggregate(self.value).over(
            self.frame(partition_by, order_by, self.inclusive)
        )

    def frame(
        self, partition_by: Sequence[str], order_by: Sequence[str], inclusive: bool
    ) -> WindowSpec:
        """Return the window frame covering the rows scanned so far."""
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


class Total(RunningAggregate):
    """The running sum, or 0 if there are no non-null values."""

    def aggregate(self, values: Column) -> Column:
        return F.sum(values)

    def combine(self, slice_agg: Column, prefix_agg: Column) -> Column:
        return slice_agg + coalesce(prefix_agg, lit(0))

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        return coalesce(super().over(partition_by, order_by), lit(0))


class RunningMax(RunningAggregate):
    """The running maximum."""

    def aggregate(self, values: Column) -> Column:
        return F.max(values)

    def combine(self, slice_agg: Column, prefix_agg: Column) -> Column:
        return greatest(slice_agg, prefix_agg)


class RunningMin(RunningAggregate):
    """The running minimum."""

    def aggregate(self, values: Column) -> Column:
        return F.min(values)

    def combine(self, slice_agg: Column, prefix_agg: Column) -> Column:
        return least(slice_agg, prefix_agg)


class LastNonNull(RunningAggregate):
    """The last non-null value in scan order."""

    def aggregate(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def combine(self, slice_agg: Column, prefix_agg: Column) -> Column:
        return coalesce(slice_agg, prefix_agg)

    def summary(self, sort_key: Column) -> Column:
        last_by = min_by if self.backwards else max_by
        return last_by(self.value, when(self.value.isNotNull(), sort_key))


class _AdjacentValue(LastNonNull):
    """`LastNonNull` for a value that is never null. Uses lag/lead to avoid a second sort when looking ahead."""

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        offset_fn = lead if self.backwards else lag
        return offset_fn(self.value).over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )


def previous(value: Column) -> RunningAggregate:
    """The previous row's ``value``, which must never be null; wrap nullable values in a struct."""
    return _AdjacentValue(value, inclusive=False)


def following(value: Column) -> RunningAggregate:
    """The next row's ``value``, which must never be null; wrap nullable values in a struct."""
    return _AdjacentValue(value, backwards=True, inclusive=False)


@dataclass(frozen=True)
class Slices:
    """A range partitioning of the rows of each ``key`` into slices, ascending by ``order``.

    Attributes:
        number: A row's slice number; ``None`` if there are no hot keys.
        range_of_key: The first and last slice numbers of a hot key.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    number: Column | None = None
    range_of_key: tuple[Column, Column] | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        min_share: int | None = None,
    ) -> Slices:
        """Split each hot key in ``rows`` at its own quantiles of ``order_by``. ``key`` may be empty."""
        key, order_by = tuple(key), tuple(order_by)
        sort_key = struct(key_hash(key).alias("_hash"), *order_by)
        sample = Sample.of(
            rows.select(sort_key.alias("position")), row_count, min_share
        )
        if sample is None:
            return cls(key, order_by)

        # The sample size and the number of collected boundaries are bounded by the shuffle partition count.
        sorted_sample = sort_array(collect_list("position"))
        quantiles = F.filter(
            sorted_sample,
            lambda _, index: (index > 0) & (index % sample.per_share == 0),
        )
        quantiles_df = sample.rows.groupBy("position._hash").agg(
            quantiles.alias("cuts")
        )
        boundary_rows = (
            quantiles_df.select("_hash", explode("cuts").alias("cut"))
            .select("_hash", to_json("cut"))
            .collect()
        )
        if not boundary_rows:
            return cls(key, order_by)

        hashes, boundaries_json = zip(*boundary_rows)
        boundaries = sort_array(
            from_json(
                lit(f"[{','.join(boundaries_json)}]"),
                quantiles_df.schema["cuts"].dataType,
            )
        )
        hashed_key = key_hash(key)
        boundary_hashes = long_array(sorted(hashes))
        slice_range = count_below(
            boundary_hashes, len(boundary_rows), hashed_key
        ), count_below(boundary_hashes, len(boundary_rows), hashed_key + 1)
        is_hot_key = hashed_key.isin(sorted(set(hashes)))
        return cls(
            key,
            order_by,
            when(is_hot_key, count_below(boundaries, len(boundary_rows), sort_key)),
            slice_range,
        )

    @property
    def window(self) -> WindowSpec:
        """An ordered window over one slice, for computations that do not depend on other slices."""
        return Window.partitionBy(*self.key, SLICE).orderBy(*self.order)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column to ``rows`` if it is not already present."""
        if SLICE in rows.columns:
            return rows
        return rows.withColumn(
            SLICE, lit(None).cast("int") if self.number is None else self.number
        )

    def scan(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the running aggregate ``columns`` and `SLICE`. Chained scans share a shuffle."""
        rows = self.assign(rows)
        windowed_df = rows.withColumns(
            {
                name: agg.over([*self.key, SLICE], self.order)
                for name, agg in columns.items()
            }
        )
        if self.number is None:
            return windowed_df

        # Safe to broadcast: one row per hot key slice, so a few per shuffle partition regardless of data size.
        prefix_df = broadcast(self._carried(rows, columns))
        same_slice = struct(*self.key, SLICE).eqNullSafe(col("_carried_to"))
        combined_cols = {
            name: agg.combine(col(name), col("_carried")[name])
            for name, agg in columns.items()
        }
        return (
            windowed_df.join(prefix_df, same_slice, "left")
            .withColumns(combined_cols)
            .drop("_carried_to", "_carried")
        )

    def _carried(
        self, rows: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice of a hot key, aggregate the slices that precede it in scan order."""
        sort_key = struct(*self.order)
        has_value = reduce(
            operator.or_, (agg.value.isNotNull() for agg in columns.values())
        )
        summaries_df = (
            rows.filter(has_value & col(SLICE).isNotNull())
            .groupBy(*self.key, SLICE)
            .agg(*(agg.summary(sort_key).alias(name) for name, agg in columns.items()))
        )
        prefix_aggs = (
            agg.aggregate(col(name))
            .over(agg.frame(self.key, [SLICE], inclusive=False))
            .alias(name)
            for name, agg in columns.items()
        )
        return self._with_every_slice(summaries_df, list(columns)).select(
            struct(*self.key, SLICE).alias("_carried_to"),
            struct(*prefix_aggs).alias("_carried"),
        )

    def _with_every_slice(
        self, summaries_df: DataFrame, names: Sequence[str]
    ) -> DataFrame:
        """Add null summaries for slices with no values, since they still need the aggregate of preceding slices."""
        window, (first_slice, last_slice) = (
            Window.partitionBy(*self.key).orderBy(SLICE),
            self.range_of_key,
        )
        start = coalesce(lag(SLICE).over(window) + 1, first_slice)
        stop = when(lead(SLICE).over(window).isNull(), last_slice).otherwise(col(SLICE))
        exploded_df = summaries_df.withColumn(
            "_listed", sequence(start, stop)
        ).withColumn("_listed", explode("_listed"))
        summary_cols = (
            when(col("_listed") == col(SLICE), col(name)).alias(name) for name in names
        )
        return exploded_df.select(*self.key, col("_listed").alias(SLICE), *summary_cols)
