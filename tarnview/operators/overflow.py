"""Detect running sums that overflow a narrow column type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tarnview.changes import DELETE, KIND, SEQ, VERSION
from tarnview.operators.ordered import LastNonNull, Slices, Total

INT_RANGE = (-(2**31), 2**31 - 1)


def find_first_overflows(
    writes_df: DataFrame,
    key: Sequence[str],
    field: str,
    bounds: tuple[int, int] = INT_RANGE,
) -> DataFrame:
    """Find the first write per key of a sum-aggregated table that puts the sum of ``field`` outside ``bounds``.

    Returns one row per overflowing key with that write's `VERSION` and `SEQ`, the ``running_total``
    after it, and ``writes_over``, the number of additions after which the sum is out of range.
    """
    is_addition = col(KIND) != DELETE
    slices = Slices.of(writes_df, key, [VERSION, SEQ])
    # The sum since the last delete is the cumulative sum minus its value at that delete.
    cumulative_df = slices.scan(writes_df, _ever=Total(when(is_addition, col(field))))
    with_offset_df = slices.scan(
        cumulative_df, _at_delete=LastNonNull(when(~is_addition, col("_ever")))
    )
    totals_df = with_offset_df.withColumn(
        "running_total", col("_ever") - coalesce("_at_delete", lit(0))
    )
    overflows_df = totals_df.filter(
        is_addition & ~col("running_total").between(*bounds)
    )
    first_overflow = F.min(struct(VERSION, SEQ, "running_total")).alias("first")
    return (
        overflows_df.groupBy(*key)
        .agg(first_overflow, count("*").alias("writes_over"))
        .select(*key, "first.*", "writes_over")
    )
