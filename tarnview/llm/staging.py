"""Staging tables in the shared scratch folder, and the joins and scans built on them."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tarnview.folders import Folder, get_scratch_folder
from tarnview.operators.ordered import SLICE, RunningAggregate, Slices, Total
from tarnview.operators.skew import salted_join
from tarnview.session import settings

#: The column added by `stage_with_row_ids`. The random suffix avoids collisions with input columns.
ROW_ID = f"_row_{uuid.uuid4().hex}"

#: Maximum number of 64-bit keys that `filter_by_keys` broadcasts: a hash table of about 128 MB.
MOST_BROADCAST_KEYS = 2_000_000

_MIN_SLICE_ROWS = 100
_OVERSAMPLE_MARGIN = 100

_DISK_SAVING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "parquet.block.size": str(16 << 20),
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class StagedData:
    """A materialized DataFrame, with the row count and other metrics collected while writing it."""

    rows: DataFrame
    count: int
    measured: Mapping[str, Any]
    folder: Folder


@contextmanager
def saving_space(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure writes to use zstd compression, small buffers and shuffle file cleanup."""
    with ExitStack() as stack:
        # Leave settings that are already in effect to be restored by whoever set them, possibly another thread.
        with _settings_lock:
            overrides = {
                name: value
                for name, value in _DISK_SAVING_SETTINGS.items()
                if spark.conf.get(name, None) != value
            }
            stack.enter_context(settings(spark, overrides))
        yield


def stage(rows: DataFrame, **measures: Column) -> StagedData:
    """Materialize ``rows`` and truncate their lineage."""
    spark = rows.sparkSession
    folder = get_scratch_folder(spark).fresh()
    column_names = rows.columns
    if len({name.lower() for name in column_names}) < len(column_names):
        rows = rows.toDF(*(f"c{position}" for position in range(len(column_names))))
    with saving_space(spark):
        materialized, metrics = folder.keep(rows, row_count=F.count("*"), **measures)
    return StagedData(
        materialized.toDF(*column_names), metrics["row_count"], metrics, folder
    )


def discard(*tables: StagedData) -> None:
    """Delete the files of staged tables that are no longer needed."""
    for table in tables:
        table.folder.discard()


def stage_with_row_ids(rows: DataFrame) -> StagedData:
    """Stage ``rows`` with a unique `ROW_ID` that distinguishes even duplicate rows."""
    return stage(rows.withColumn(ROW_ID, monotonically_increasing_id()))


def join_by_row_id(table: StagedData, results: DataFrame) -> DataFrame:
    """Join ``results`` computed from a subset of columns back to a `stage_with_row_ids` table on `ROW_ID`."""
    result_columns = [name for name in results.columns if name != ROW_ID]
    return table.rows.drop(*result_columns).join(results, ROW_ID).drop(ROW_ID)


def filter_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose integer ``key`` appears in the single-column DataFrame ``keys``.

    The keys are counted, and broadcast if there are at most `MOST_BROADCAST_KEYS`. Larger sets use a
    salted shuffle join, which spreads the rows of a hot key across tasks.
    """
    key_column = f"{ROW_ID}_key"
    distinct_keys = stage(keys.toDF(key_column).distinct())
    if distinct_keys.count <= MOST_BROADCAST_KEYS:
        return rows.join(
            broadcast(distinct_keys.rows), key == col(key_column), "left_semi"
        )
    keyed = rows.select(key.alias(key_column), struct("*").alias("row"))
    return salted_join(keyed, distinct_keys.rows, [key_column]).select("row.*")


def distinct_sample(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` distinct rows by taking those with the lowest seeded hashes.

    A plain top-k sends ``size`` rows from every partition to a single task. To avoid that, an approximate
    distinct count first sets a hash threshold that only about twice ``size`` rows pass in total.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *rows.columns), 1)
    (approx_count,) = rows.select(approx_count_distinct(row_hash)).first()
    fraction = (2 * size + _OVERSAMPLE_MARGIN) / max(approx_count, 1)
    return (
        rows.filter(row_hash <= fraction * 2.0**63)
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def scan(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns`` over each key's ordered rows. Skewed keys are split across tasks."""
    return (
        Slices.of(rows, key, order_by, row_count, _MIN_SLICE_ROWS)
        .scan(rows, **columns)
        .drop(SLICE)
    )


def running_row_index() -> RunningAggregate:
    """Return a `scan` aggregate that computes the zero-based row number."""
    return Total(lit(1), inclusive=False)
