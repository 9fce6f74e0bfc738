"""Order each key's changes by sequence number to build SCD Type 2 history and validate the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, struct, when

from tarnview.changes import AT, DELETE, KIND, SEQ
from tarnview.operators.ordered import RunningMin, Slices, Total, following, previous


def build_validity_periods(
    changes_df: DataFrame, key: Sequence[str], value_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per contiguous period in which a key exists with unchanged ``value_cols``.

    Each period has a 1-based ``version_no``, and takes ``valid_from`` and ``valid_to`` from ``time_col``
    of the changes that opened and closed it. Changes are deduplicated by key and `SEQ`.
    """
    slices = Slices.of(changes_df, key, [SEQ])
    state = col("_state")
    states_df = changes_df.dropDuplicates([*key, SEQ]).withColumn(
        "_state", _state_after(value_cols)
    )
    lagged_df = slices.scan(states_df, _before=previous(struct(state)))
    transitions_df = lagged_df.filter(~state.eqNullSafe(col("_before._state")))
    periods_df = slices.scan(
        transitions_df,
        version_no=Total(state.isNotNull().cast("int")),
        _end=following(struct(time_col)),
    )
    return periods_df.filter(state.isNotNull()).select(
        *key,
        "version_no",
        "_state.*",
        col(time_col).alias("valid_from"),
        col("_end")[time_col].alias("valid_to"),
    )


def with_chain_context(
    changes_df: DataFrame, key: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate changes and add the columns needed to validate them.

    Adds ``copies`` (occurrence count), ``prior_row`` (state after the previous change, or null if the
    key was absent) and ``overtaken`` (true if a later change to the same key arrived first).
    """
    deduplicated_df = changes_df.groupBy(*changes_df.columns).agg(
        count("*").alias("copies")
    )
    context_df = Slices.of(changes_df, key, [SEQ]).scan(
        deduplicated_df,
        _before=previous(struct(_state_after(value_cols).alias("row"))),
        _first_arrival=RunningMin(col(AT), backwards=True),
    )
    return context_df.select(
        *deduplicated_df.columns,
        col("_before.row").alias("prior_row"),
        (col("_first_arrival") < col(AT)).alias("overtaken"),
    )


def _state_after(value_cols: Sequence[str]) -> Column:
    return when(col(KIND) != DELETE, struct(*value_cols))
