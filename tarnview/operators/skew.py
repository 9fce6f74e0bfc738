"""Salted joins for skewed keys, and size checks for broadcast joins.

Hot keys are detected from a sample of bounded size. The sample only determines partitioning:
an unrepresentative one affects performance, never correctness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StructField, StructType

#: Session setting: the minimum number of rows per share (unit of work) when splitting a hot key.
MIN_SHARE_SETTING = "spark.tarnview.minShareRows"

_DEFAULT_MIN_SHARE = 10_000
_SHARES_PER_PARTITION = 4
_SAMPLES_PER_SHARE = 40
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Sample:
    """A sample in which every ``per_share`` rows represent one share (unit of work)."""

    rows: DataFrame
    per_share: int

    @classmethod
    def of(
        cls, df: DataFrame, row_count: int | None = None, min_share: int | None = None
    ) -> Sample | None:
        """Sample ``df``, or return ``None`` if it is too small to be worth splitting.

        The sample size scales with the number of shuffle partitions, not the number of rows.
        ``row_count`` may be an upper bound; if omitted, the rows are counted. ``min_share``
        overrides `MIN_SHARE_SETTING`.
        """
        spark = df.sparkSession
        total_rows = df.count() if row_count is None else row_count
        share_count = _SHARES_PER_PARTITION * shuffle_partitions(spark)
        rows_per_share = max(
            min_share
            or int(spark.conf.get(MIN_SHARE_SETTING, str(_DEFAULT_MIN_SHARE))),
            total_rows // share_count,
        )
        if total_rows <= rows_per_share:
            return None
        samples_per_share = min(_SAMPLES_PER_SHARE, rows_per_share)
        return cls(
            df.sample(samples_per_share / rows_per_share, seed=0), samples_per_share
        )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_hash(key: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Supports null values and an empty key."""
    return xxhash64(*key) if key else lit(0).cast("bigint")


def estimate_row_bytes(fields: Iterable[StructField]) -> Column:
    """Estimate the size in bytes of these fields in a broadcast row."""
    leaves = [
        leaf for field in fields for leaf in _leaves(col(field.name), field.dataType)
    ]
    lengths = (
        coalesce(octet_length(value.cast("string")), lit(0))
        for value, data_type in leaves
        if not isinstance(data_type, NumericType)
    )
    return sum(lengths, lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(leaves)))


def _leaves(value: Column, data_type: DataType) -> Iterator[tuple[Column, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaves(value[field.name], field.dataType)
    else:
        yield value, data_type


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Whether a measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return size_bytes <= _get_broadcast_threshold(spark)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys. ``right_df`` must have at most one row per key."""
    sample = Sample.of(left_df, row_count)
    shares_by_hot_key = {}
    if sample is not None:
        counts_df = (
            sample.rows.groupBy(key_hash(key))
            .count()
            .filter(col("count") > sample.per_share)
        )
        shares_by_hot_key = {
            hashed_key: count // sample.per_share + 1
            for hashed_key, count in counts_df.collect()
        }
    if not shares_by_hot_key:
        return left_df.join(right_df, list(key), how)

    # Equal values of different types hash differently, so cast to the same types before hashing.
    hashed_key = xxhash64(
        *(col(name).try_cast(left_df.schema[name].dataType) for name in key)
    )
    salt_count = when(
        hashed_key.isin(list(shares_by_hot_key)), max(shares_by_hot_key.values())
    ).otherwise(1)
    # Salt by input partition ID: it is stable across task retries and also spreads out exact duplicates.
    salted_df = left_df.withColumn("_salt", spark_partition_id() % salt_count)
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")
