"""Prefilter a large table by a small batch of keys using predicate pushdown and broadcast joins."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col, lit, xxhash64
from pyspark.sql.types import IntegralType, StringType

from tarnview.operators.skew import key_hash

#: Session setting: the maximum number of keys to broadcast, as 64-bit hashes, to filter a table.
MAX_BROADCAST_KEYS_SETTING = "spark.tarnview.maxBroadcastKeys"

_DEFAULT_MAX_BROADCAST_KEYS = 1_000_000
_PREFILTER_RATIO = 5
_MAX_RANGES = 32
# Smaller tables have too few pages to skip to justify computing the ranges.
_MIN_ROWS_FOR_RANGES = 20_000


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Return whether a measured key count is within `MAX_BROADCAST_KEYS_SETTING`."""
    return key_count <= int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(_DEFAULT_MAX_BROADCAST_KEYS))
    )


def split_by_keys(
    df: DataFrame, key: Sequence[str], keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key hash matches one in ``keys_df`` and the rest.

    The columns of ``keys_df`` map to ``key`` by position, and its size must have passed `can_broadcast_keys`.
    """
    # Equal values of different types hash differently, so cast to the same types before hashing.
    cast_keys = (
        keys_df[index].try_cast(df.schema[name].dataType)
        for index, name in enumerate(key)
    )
    hashes_df = broadcast(
        keys_df.select(xxhash64(*cast_keys).alias("_wanted")).distinct()
    )
    join_condition = key_hash(key) == col("_wanted")
    return df.join(hashes_df, join_condition, "left_semi"), df.join(
        hashes_df, join_condition, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame,
    key: Sequence[str],
    keys_df: DataFrame,
    *,
    row_count: int,
    wanted_count: int,
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df``, without shuffling ``df``.

    ``wanted_count`` is an upper bound on the number of distinct keys in ``keys_df``.

    This is a best-effort optimization: all rows are retained if there are too many keys. Range predicates
    on the first key column are pushed down so the scan can skip files and row groups.
    """
    if row_count <= _PREFILTER_RATIO * wanted_count:
        return df
    if row_count >= _MIN_ROWS_FOR_RANGES:
        df = df.filter(
            build_range_predicate(
                col(key[0]),
                keys_df.select(keys_df[0].try_cast(df.schema[key[0]].dataType)),
            )
        )
    return (
        split_by_keys(df, key, keys_df)[0]
        if can_broadcast_keys(df.sparkSession, wanted_count)
        else df
    )


def build_range_predicate(column: Column, keys_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that covers every value in the single column of ``keys_df``.

    Small sets of values are listed individually. Large sets of integers are covered by tight ranges,
    so that one outlier does not force a scan of everything between it and the other values.
    """
    value_type = keys_df.schema[0].dataType
    if not isinstance(value_type, IntegralType | StringType):
        return lit(True)
    values_df = keys_df.toDF("value").dropna()
    min_max_aggs = [F.min("value"), F.max("value")]
    low, high, count = values_df.select(*min_max_aggs, F.count("*")).first()
    if count <= _MAX_RANGES:
        ranges = (
            [(value, value) for (value,) in set(values_df.collect())] if count else []
        )
    elif isinstance(value_type, IntegralType):
        bucket_width = (high - low) // _MAX_RANGES + 1
        ranges = [
            row[1:]
            for row in values_df.groupBy(
                call_function("div", "value", lit(bucket_width))
            )
            .agg(*min_max_aggs)
            .collect()
        ]
    else:
        ranges = [(low, high)]
    return reduce(
        operator.or_, (column.between(*bounds) for bounds in ranges), lit(False)
    )
