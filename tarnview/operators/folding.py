"""Merge rules that reduce each key's change rows to its current row.

Every merge first reduces each input partition to one row per key, so a hot key is never shuffled in full.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    hll_union_agg,
    kll_merge_agg_bigint,
    lit,
    max_by,
    struct,
    when,
)

from tarnview.changes import AT, DELETE, INSERT, KIND, SEQ, UPDATE_BEFORE, VERSION
from tarnview.operators.skew import fits_broadcast, estimate_row_bytes, salted_join

#: Column that numbers the snapshots at which a table's state is computed.
POINT = "_point"

#: Mergeable aggregates, which give the same result on raw values and on their own partial results.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "hll_union": lambda sketch: hll_union_agg(sketch, allowDifferentLgConfigK=True),
    "kll_merge": kll_merge_agg_bigint,
}


def latest_per_key(df: DataFrame, key: Sequence[str], *order_cols: str) -> DataFrame:
    """Return the row with the highest ``order_cols`` values for each key. Nulls rank lowest.

    Spark runs this as a group limit on both sides of the shuffle, so each input partition sends
    one row per key, even for hot keys. Unlike ``max_by`` on a struct, it allows column pruning.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(desc, order_cols))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


class MergeRule(ABC):
    """A strategy for merging change rows that share a ``key``."""

    key: Sequence[str]

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` into at most one change row per key. The result can replace ``df`` in any later merge."""

    @abstractmethod
    def states(self, df: DataFrame) -> DataFrame:
        """Return each key's merged state as of every `POINT` at which it has rows.

        The underlying window holds one row per snapshot, regardless of how many rows the key has.
        """

    def is_live(self) -> Column:
        """Return a predicate that is true when a merged row is visible in the table."""
        return col(KIND) != DELETE

    def current(self, df: DataFrame) -> DataFrame:
        """Return the merged row for each live key."""
        return self.fold(df).filter(self.is_live())

    def _up_to_point(self, *partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*self.key, *partition_cols).orderBy(POINT)
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class LastWriteWins(MergeRule):
    """Keeps the row with the highest `SEQ` regardless of arrival order, breaking ties by latest arrival.

    A winning delete is kept as a tombstone, so a late-arriving older change cannot restore its key.
    """

    key: Sequence[str]

    @staticmethod
    def rank() -> Column:
        """Return the sort expression that orders a key's changes."""
        return struct(SEQ, AT)

    def fold(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df.filter(col(KIND) != UPDATE_BEFORE), self.key, SEQ, AT)

    def states(self, df: DataFrame) -> DataFrame:
        group_cols = [*self.key, POINT]
        row_struct = struct(*(name for name in df.columns if name not in group_cols))
        latest_row = max_by(row_struct, self.rank()).over(self._up_to_point())
        return (
            LastWriteWins(group_cols)
            .fold(df)
            .withColumn("_row", latest_row)
            .select(*group_cols, "_row.*")
        )


@dataclass(frozen=True)
class Aggregate(MergeRule):
    """Merges each field with its own aggregate function. A delete resets the key's accumulated state.

    Rows are ordered by (`VERSION`, `SEQ`). On a tie, deletes are applied before additions.

    Attributes:
        fields: Maps each value column to the name of a function in `AGGREGATES`.
        count_field: A summed field that counts group members; a key is absent while it is zero.
        delete_bytes: The precomputed result of `size_of_deletes`; computed on demand if omitted. It
            determines the join strategy for applying deletes, and 0 skips the join.
    """

    key: Sequence[str]
    fields: Mapping[str, str]
    count_field: str | None = None
    delete_bytes: int | None = None

    def is_live(self) -> Column:
        if self.count_field is None:
            return super().is_live()
        return super().is_live() & (col(self.count_field) != 0)

    def combine(self, additions_df: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate rows by key and ``group_cols``. The input must not contain deletes."""
        aggregates = [
            AGGREGATES[name](col(field)).alias(field)
            for field, name in self.fields.items()
        ]
        return additions_df.groupBy(*self.key, *group_cols).agg(*aggregates)

    def per_version(self, df: DataFrame) -> DataFrame:
        """Compact complete versions to at most one delete and one addition per key and version."""
        deltas_df = self._since_last_delete(
            df.withColumn(POINT, col(VERSION)), [*self.key, POINT]
        )
        kinds = array(
            when(col("_was_reset"), DELETE), when(col(KIND) != DELETE, INSERT)
        )
        changes_df = (
            deltas_df.withColumn(KIND, explode(kinds))
            .dropna(subset=KIND)
            .drop(POINT, "_was_reset")
        )
        return changes_df.withColumns(
            {field: when(col(KIND) == INSERT, col(field)) for field in self.fields}
        )

    def size_of_deletes(self, df: DataFrame) -> Column:
        """Return an aggregate expression estimating the total key size, in bytes, of the deletes in ``df``."""
        key_bytes = estimate_row_bytes(df.schema[name] for name in self.key)
        return coalesce(F.sum(when(col(KIND) == DELETE, key_bytes)), lit(0))

    def fold(self, df: DataFrame) -> DataFrame:
        return (
            self._since_last_delete(df, self.key)
            .filter(col(KIND) != DELETE)
            .drop("_was_reset")
        )

    def states(self, df: DataFrame) -> DataFrame:
        deltas_df = self._since_last_delete(df, [*self.key, POINT])
        generations_df = deltas_df.withColumn(
            "_life", count_if("_was_reset").over(self._up_to_point())
        )
        window = self._up_to_point("_life")
        running_aggs = {
            field: AGGREGATES[name](col(field)).over(window)
            for field, name in self.fields.items()
        }
        return generations_df.withColumns(running_aggs).drop("_life", "_was_reset")

    def _since_last_delete(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        is_addition = col(KIND) != DELETE
        delete_bytes = self.delete_bytes
        if delete_bytes is None:
            (delete_bytes,) = (
                df.filter(~is_addition).select(self.size_of_deletes(df)).first()
            )
        if delete_bytes:
            position = struct(VERSION, SEQ)
            last_deletes_df = (
                df.filter(~is_addition)
                .groupBy(*group_cols)
                .agg(F.max(position).alias("_reset_at"))
            )
            if fits_broadcast(df.sparkSession, delete_bytes):
                df = df.join(broadcast(last_deletes_df), list(group_cols), "left")
            else:
                df = salted_join(df, last_deletes_df, group_cols, "left")
            df = df.filter(col("_reset_at").isNull() | (position >= col("_reset_at")))
        return df.groupBy(*group_cols).agg(
            *(
                AGGREGATES[name](when(is_addition, col(field))).alias(field)
                for field, name in self.fields.items()
            ),
            when(bool_or(is_addition), INSERT).otherwise(DELETE).alias(KIND),
            F.max(VERSION).alias(VERSION),
            F.max(SEQ).alias(SEQ),
            bool_or(~is_addition).alias("_was_reset"),
        )
