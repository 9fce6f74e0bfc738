"""Derive changelogs from a table's history and compact them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lit, stack, struct, when

from tarnview.changes import DELETE, INSERT, KIND, UPDATE_AFTER, UPDATE_BEFORE, VERSION
from tarnview.operators.folding import POINT, MergeRule, latest_per_key


def compute_net_changes(
    df: DataFrame, rule: MergeRule, value_cols: Sequence[str], snapshot_id: Column
) -> DataFrame:
    """Compute the net change for each key between consecutive snapshots.

    Emits ``+I`` for an insert, ``-D`` with the old values for a delete, and ``-U`` and ``+U`` for an
    update. ``snapshot_id`` assigns each stored row to the first snapshot that includes it, and
    becomes the output `VERSION`. Any number of snapshots is handled in a single pass.
    """
    states_df = rule.states(df.withColumn(POINT, snapshot_id))
    before, after = col("_before"), col("_after")
    changed_df = (
        states_df.withColumn("_after", when(rule.is_live(), struct(*value_cols)))
        .withColumn(
            "_before", lag(after).over(Window.partitionBy(*rule.key).orderBy(POINT))
        )
        .filter(~before.eqNullSafe(after))
    )
    before_kind = when(after.isNull(), DELETE).otherwise(UPDATE_BEFORE)
    after_kind = when(before.isNull(), INSERT).otherwise(UPDATE_AFTER)
    images_df = changed_df.select(
        *rule.key,
        POINT,
        stack(lit(2), before_kind, before, after_kind, after).alias(KIND, "_image"),
    )
    return images_df.filter(col("_image").isNotNull()).select(
        *rule.key, "_image.*", KIND, col(POINT).alias(VERSION)
    )


def change_sign() -> Column:
    """Return +1 for inserts and update after-images, and -1 for deletes and update before-images."""
    return when(col(KIND).isin(INSERT, UPDATE_AFTER), 1).otherwise(-1)


def last_changes(changelog: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key in a net changelog, including deletes."""
    return latest_per_key(changelog.filter(col(KIND) != UPDATE_BEFORE), key, VERSION)
