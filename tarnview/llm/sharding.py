"""Stratified sharding: interleave sources proportionally so each shard matches the corpus's source distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, struct, xxhash64

from tarnview.llm.staging import (
    ROW_ID,
    join_by_row_id,
    stage_with_row_ids,
    running_row_index,
    scan,
    stage,
)
from tarnview.operators.skew import salted_join


def assign_stratified_shards(
    docs: DataFrame, shards: int, *, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    The ``n`` rows of each stratum are ordered by a seeded hash and given the fractional ranks
    ``(i + 1/2) / n``. All rows are sorted by that rank and split into shards whose sizes differ by at most
    one. Every shard, and every contiguous range within it, therefore represents each stratum proportionally.

    Null is treated as its own stratum. Rank ties are broken by hash, and duplicate rows get separate
    slots. Rows have equal weight whether their text is null, empty or long. Existing columns with
    the output names are overwritten, and empty input gives empty output.

    The result is independent of input partitioning. Texts are shuffled once, and
    neither a large stratum nor the global order is sorted in a single task.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hash_column = f"{ROW_ID}_drawn"
    table = stage_with_row_ids(
        docs.withColumn(hash_column, xxhash64(lit(seed), "doc_id", "text"))
    )
    # Wrap the stratum in a struct to make comparisons null-safe.
    rows = table.rows.select(
        ROW_ID,
        struct(col(stratum).alias("name")).alias("stratum"),
        col(hash_column).alias("drawn"),
    )
    ranked = stage(
        scan(
            rows, ["stratum"], ["drawn", ROW_ID], table.count, rank=running_row_index()
        )
    )
    with_counts = salted_join(
        ranked.rows, rows.groupBy("stratum").count(), ["stratum"], row_count=table.count
    )
    fractional_rank = (col("rank") + 0.5) / col("count")
    sort_keys = stage(
        with_counts.select(
            ROW_ID,
            fractional_rank.alias("fraction"),
            xxhash64("drawn", "stratum").alias("drawn"),
        )
    )
    ordered = scan(
        sort_keys.rows,
        [],
        ["fraction", "drawn", ROW_ID],
        table.count,
        place=running_row_index(),
    )

    shard = call_function("div", col("place") * shards, lit(max(table.count, 1)))
    shard_start = call_function("div", shard * table.count + shards - 1, lit(shards))
    assignments = ordered.select(
        ROW_ID,
        shard.cast("int").alias("shard"),
        (col("place") - shard_start).alias("slot"),
    )
    return join_by_row_id(table, assignments).drop(hash_column)


def write_shards(sharded: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write `assign_stratified_shards` output as Parquet partitions ``shard=i/part=j``, each one file sorted by slot."""
    parts = sharded.withColumn(
        "part", call_function("div", col("slot"), lit(rows_per_part))
    )
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(path)
