import pytest
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tarnview.llm import staging
from tarnview.llm.staging import distinct_sample, filter_by_keys
from tarnview.session import settings
from tests.support import to_multiset, frame


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one value."""
    row_id = col("id")
    return spark.range(30_000, numPartitions=40).select(
        when(row_id % 3 == 0, -1).otherwise(row_id).alias("value")
    )


@pytest.mark.parametrize("size", [0, 1, 500, 50_000])
def test_distinct_sample_matches_full_sort_by_hash(skewed, size):
    sorted_df = skewed.distinct().orderBy(
        shiftrightunsigned(xxhash64(lit(7), "value"), 1)
    )
    assert to_multiset(distinct_sample(skewed, size, seed=7)) == to_multiset(
        sorted_df.collect()[:size]
    )


def test_distinct_sample_of_empty_table_is_empty(skewed):
    assert distinct_sample(skewed.limit(0), 10, seed=0).isEmpty()


@pytest.mark.parametrize("most_broadcast_keys", [0, 10])
def test_filter_by_keys_returns_matching_rows_unchanged(
    spark, as_if_large, monkeypatch, most_broadcast_keys
):
    monkeypatch.setattr(staging, "MOST_BROADCAST_KEYS", most_broadcast_keys)
    expected = [(1, "copy", None)] * 40 + [(2, None, 5)]
    df = frame(
        spark,
        [*expected, (3, "other", 0), *[(None, "no key", 0)] * 20],
        "id bigint, row string, _salt int",
    )
    filtered_df = filter_by_keys(
        df, col("id"), frame(spark, zip([1, 1, 2, 4, None]), "id int")
    )
    assert filtered_df.dtypes == df.dtypes and to_multiset(filtered_df) == to_multiset(
        expected
    )


def test_hot_key_is_split_across_partitions_when_keys_exceed_broadcast_limit(
    spark, skewed, as_if_large, monkeypatch
):
    monkeypatch.setattr(staging, "MOST_BROADCAST_KEYS", 0)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = to_multiset(
            filter_by_keys(skewed, col("value"), skewed).select(spark_partition_id())
        ).values()
    assert (
        sum(partition_sizes) == skewed.count()
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
