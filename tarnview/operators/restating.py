"""Restated group sums: when a member changes group, its historical amounts are reassigned to the new group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, last, lit, struct

from tarnview.operators.folding import POINT


def compute_restated_increments(
    amounts_df: DataFrame,
    memberships_df: DataFrame,
    member_key: Sequence[str],
    group_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Compute the increments to each group's ``measures`` at each `POINT`.

    At every point where a member has an amount or a membership change, its previous totals are retracted
    from its previous group and its new totals are added to its current group. Both inputs are first
    aggregated to one row per member and point, so the window size is bounded by the number of points,
    regardless of how many rows a member has.

    Args:
        amounts_df: The amounts added for each member at each point.
        memberships_df: Each member's ``group_col``, effective from a given point; null means no group.
    """
    group_changes_df = memberships_df.select(
        *member_key, POINT, struct(group_col).alias("_joined")
    )
    per_point_df = (
        amounts_df.select(*member_key, POINT, *measures)
        .unionByName(group_changes_df, allowMissingColumns=True)
        .groupBy(*member_key, POINT)
        .agg(
            F.max("_joined").alias("_joined"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in measures),
        )
    )
    window = Window.partitionBy(*member_key).orderBy(POINT)
    previous_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    current_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    retraction, addition = (
        struct(
            last("_joined", ignorenulls=True).over(frame)[group_col].alias(group_col),
            *((sign * F.sum(name).over(frame)).alias(name) for name in measures),
        )
        for frame, sign in ((previous_frame, -1), (current_frame, 1))
    )
    increments_df = per_point_df.select(
        POINT, array(retraction, addition).alias("_increments")
    )
    return increments_df.select(POINT, inline("_increments")).filter(
        col(group_col).isNotNull()
    )
