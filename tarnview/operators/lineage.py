"""Resolve chains of key changes to their final keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, stack, struct, when

from tarnview.folders import Folder
from tarnview.operators.narrowing import prefilter_by_keys
from tarnview.operators.ordered import RunningMin, Slices
from tarnview.operators.skew import salted_join


def follow_key_changes(changes_df: DataFrame, scratch: Folder) -> DataFrame:
    """Add ``final_key`` and ``hops`` to each change from ``old_key`` to ``new_key``. ``position`` must be unique.

    A change's successor is the next change whose ``old_key`` matches its ``new_key``. Pointer jumping
    doubles the distance covered on each pass, so a chain of ``n`` changes takes ``log2(n)`` passes.
    Positions increase along a chain, which guarantees termination even when keys are reused.
    """
    changes_df, metrics = scratch.keep(
        changes_df.select("position", "old_key", "new_key"), count=count("*")
    )
    row_count = metrics["count"]
    is_unresolved = col("_next").isNotNull()
    initial_df = _with_successor(changes_df, row_count).withColumns(
        {"final_key": col("new_key"), "hops": lit(1).cast("bigint")}
    )
    active_df, metrics = scratch.keep(initial_df, open=count_if(is_unresolved))
    resolved_df = active_df.limit(0)
    while metrics["open"]:
        advanced_df = _jump_pointers(
            active_df.filter(is_unresolved),
            metrics["open"],
            active_df.unionByName(resolved_df),
            row_count,
        )
        resolved_df = resolved_df.unionByName(active_df.filter(~is_unresolved))
        active_df, metrics = scratch.keep(advanced_df, open=count_if(is_unresolved))
    return resolved_df.unionByName(active_df).drop("_next")


def _jump_pointers(
    unresolved_df: DataFrame,
    unresolved_count: int,
    changes_df: DataFrame,
    row_count: int,
) -> DataFrame:
    """Run one pointer-jumping pass, extending each unresolved change by the path of its ``_next`` change."""
    path_state = struct("final_key", "hops", "_next").alias("_further")
    targets_df = changes_df.select(col("position").alias("_next"), path_state)
    keys_df = unresolved_df.select("_next")
    targets_df = prefilter_by_keys(
        targets_df,
        ["_next"],
        keys_df,
        row_count=row_count,
        wanted_count=unresolved_count,
    )
    target = col("_further")
    updates = {
        "final_key": target["final_key"],
        "hops": col("hops") + target["hops"],
        "_next": target["_next"],
    }
    joined_df = salted_join(
        unresolved_df, targets_df, ["_next"], row_count=unresolved_count
    )
    return joined_df.withColumns(updates).drop("_further")


def _with_successor(changes_df: DataFrame, row_count: int) -> DataFrame:
    """Unpivot on old and new key to link each change to the next one whose ``old_key`` matches its ``new_key``."""
    stacked_keys = stack(lit(2), "old_key", lit(False), "new_key", lit(True)).alias(
        "_key", "_enters"
    )
    unpivoted_df = changes_df.select("*", stacked_keys)
    outgoing_position = when(~col("_enters"), col("position"))
    slices = Slices.of(unpivoted_df, ["_key"], ["position", "_enters"], 2 * row_count)
    linked_df = slices.scan(
        unpivoted_df, _next=RunningMin(outgoing_position, backwards=True)
    )
    return linked_df.filter("_enters").select(*changes_df.columns, "_next")
