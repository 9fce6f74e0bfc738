import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tarnview.lake import TableSpec
from tarnview.lake.upkeep import compact
from tarnview.operators.narrowing import (
    MAX_BROADCAST_KEYS_SETTING,
    build_range_predicate,
    prefilter_by_keys,
    split_by_keys,
)
from tarnview.session import settings
from tests.support import (
    to_multiset,
    frame,
    list_parquet_files,
    get_physical_plan,
    count_scanned_rows,
)


def test_prefilter_respects_broadcast_key_limit(spark):
    input_df = spark.range(1000)
    keys_df = spark.range(0, 200, 2).select(col("id").cast("int"))
    assert to_multiset(
        prefilter_by_keys(input_df, ["id"], keys_df, row_count=1000, wanted_count=100)
    ) == to_multiset(keys_df)
    with settings(spark, {MAX_BROADCAST_KEYS_SETTING: "99"}):
        filtered_df = prefilter_by_keys(
            input_df, ["id"], keys_df, row_count=1000, wanted_count=100
        )
    assert "Broadcast" not in get_physical_plan(filtered_df) and to_multiset(
        filtered_df
    ) >= to_multiset(keys_df)


def test_split_by_keys_assigns_each_row_to_exactly_one_output(spark):
    input_df = frame(
        spark, [("a", 1), ("a", None), (None, None), ("b", 1)], "k string, n bigint"
    )
    keys_df = frame(spark, [("a", 1), ("a", 1), (None, None)], "x string, y int")
    matched_df, unmatched_df = split_by_keys(input_df, ["k", "n"], keys_df)
    assert (to_multiset(matched_df), to_multiset(unmatched_df)) == (
        to_multiset([("a", 1), (None, None)]),
        to_multiset([("a", None), ("b", 1)]),
    )


def test_outlier_key_does_not_widen_range_predicate(spark):
    keys_df = spark.range(9_000, 9_500).union(spark.range(-7, -6))
    assert to_multiset(
        spark.range(-100, 10_000).filter(build_range_predicate(col("id"), keys_df))
    ) == to_multiset(keys_df)


def test_prefilter_skips_most_base_files_for_small_batch(spark, warehouse):
    table = warehouse.create("t", TableSpec("id bigint", ["id"]))
    table.write(spark.range(20_000))
    compact(table, file_bytes=10_000)
    ids_per_file = [
        pq.read_table(file)["id"].to_pylist()
        for file in list_parquet_files(table.bases.folder)
    ]
    key_ranges = sorted((ids[0], ids[-1]) for ids in ids_per_file)
    assert len(key_ranges) > 5 and all(
        prev_max < next_min
        for (_, prev_max), (next_min, _) in zip(key_ranges, key_ranges[1:])
    )
    keys_df = frame(spark, [(5,), (19_000,)], "id bigint")
    filtered_df = prefilter_by_keys(
        table.snapshot().stored(), ["id"], keys_df, row_count=20_000, wanted_count=2
    )
    assert to_multiset(filtered_df.select("id")) == to_multiset(
        keys_df
    ) and count_scanned_rows(filtered_df) < 3 * 20_000 / len(key_ranges)
