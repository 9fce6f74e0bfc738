import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tarnview.operators.ordered import (
    SLICE,
    RunningMax,
    RunningMin,
    LastNonNull,
    Slices,
    Total,
    following,
    previous,
)
from tarnview.operators.skew import MIN_SHARE_SETTING, salted_join
from tarnview.session import settings
from tests.support import to_multiset, frame

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key -1, half of them in a narrow position range."""
    row_id = col("id")
    df = spark.range(ROW_COUNT, numPartitions=16).select(
        when(row_id % 3 == 0, -1).otherwise(row_id).alias("key"),
        when(row_id % 2 == 0, row_id).otherwise(row_id * 10**9).alias("position"),
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", MIN_SHARE_SETTING: "1000"}
    ):
        yield df


def reference_running_aggregates(rows):
    """Yield the expected running aggregates and lag/lead positions for the sorted rows of one key."""
    for index, row in enumerate(rows):
        before_current, through_current, from_current = (
            [value for *_, value in window if value is not None]
            for window in (rows[:index], rows[: index + 1], rows[index:])
        )
        lag_lead = (
            rows[neighbour][1] if 0 <= neighbour < len(rows) else None
            for neighbour in (index - 1, index + 1)
        )
        fill_values = through_current[-1] if through_current else None, (
            from_current[0] if from_current else None
        )
        yield *row, sum(through_current), max(before_current, default=None), min(
            from_current, default=None
        ), *fill_values, *lag_lead


@pytest.mark.parametrize("key", [["key"], []])
def test_scans_match_reference_implementation(spark, any_size, key):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", None, None, "a", "b", "c"] if key else ["all"]
    data = [
        (rng.choice(keys), position, rng.randint(-9, 9) if rng.random() < 0.1 else None)
        for position in range(300)
    ]
    df = frame(spark, data, "key string, position int, value int")
    value = col("value")
    slices = Slices.of(df, key, ["position"])
    aggregates_df = slices.scan(
        df,
        total=Total(value),
        greatest=RunningMax(value, inclusive=False),
        least=RunningMin(value, backwards=True),
        last=LastNonNull(value),
        upcoming=LastNonNull(value, backwards=True),
    )
    result_df = slices.scan(
        aggregates_df,
        before=previous(col("position")),
        after=following(col("position")),
    )
    groups = groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    )
    assert to_multiset(result_df.drop(SLICE)) == to_multiset(
        row for _, group in groups for row in reference_running_aggregates(list(group))
    )


def test_only_hot_key_is_split_into_balanced_slices(skewed):
    sliced_df = (
        Slices.of(skewed, ["key"], ["position"])
        .assign(skewed)
        .filter(col(SLICE).isNotNull())
    )
    slice_sizes = sliced_df.groupBy("key", SLICE).count().collect()
    assert {row["key"] for row in slice_sizes} == {-1}
    assert max(row["count"] for row in slice_sizes) < ROW_COUNT / 20


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, any_size, how):
    fact_df = frame(
        spark,
        [(key, "copy") for key in [1] * 40 + [None] * 20 + [9] * 20 + [2]],
        "key bigint, fact string",
    )
    dim_df = frame(
        spark,
        [(1, "one"), (2, "two"), (3, "unused"), (None, "null")],
        "key int, name string",
    )
    assert to_multiset(salted_join(fact_df, dim_df, ["key"], how)) == to_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, spark.range(-1, ROW_COUNT).toDF("key"), ["key"])
        partition_sizes = to_multiset(joined_df.select(spark_partition_id())).values()
    assert sum(partition_sizes) == ROW_COUNT and max(partition_sizes) < ROW_COUNT / 4
