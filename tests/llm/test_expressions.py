import re
from itertools import accumulate

from pyspark.sql.functions import col, crc32, lit, struct

from tarnview.llm.expressions import (
    find_matches,
    replace_spans,
    prefix_scan,
    with_struct_fields,
)
from tarnview.llm.staging import (
    ROW_ID,
    join_by_row_id,
    filter_by_keys,
    stage_with_row_ids,
)
from tests.support import to_multiset, frame, get_physical_plan


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(size, 0, -1)) for size in (0, 1, 2, 3, 8, 9, 1000)]
    actual = (
        frame(spark, zip(arrays), "a array<int>")
        .select("a", prefix_scan(col("a")))
        .collect()
    )
    assert all(sums == list(accumulate(values)) for values, sums in actual)


def test_find_matches_returns_code_point_offsets(spark):
    texts = ["", "none", "1", "\U0001f30d12 é3\n456", "7 " * 5000]
    matches_df = frame(spark, zip(texts), "text string").select(
        "text", find_matches(col("text"), "[0-9]+")
    )
    for text, matches in matches_df.collect():
        assert list(map(tuple, matches)) == [
            (*match.span(), match[0]) for match in re.finditer("[0-9]+", text)
        ]


def test_replace_spans_merges_overlapping_spans(spark):
    spans = [
        {"start": start, "end": end}
        for start, end in [(8, 9), (1, 5), (2, 3), (4, 6), (9, 10)]
    ]
    schema = "text string, s array<struct<start int, end int>>"
    df = frame(spark, [("\ufeff12345\U0001f30d789.", spans), (None, [])], schema)
    result_df = df.select(replace_spans(col("text"), col("s"), lambda _: lit("_")))
    assert to_multiset(result_df) == to_multiset([("\ufeff_\U0001f30d7__.",), (None,)])


def test_struct_fields_replace_same_named_columns_and_are_evaluated_once(spark):
    df = frame(spark, [(1, "old")], "n int, Kept string")
    result_df = with_struct_fields(
        df, struct((crc32(col("Kept").cast("binary")) > 0).alias("kept"))
    ).filter("kept")
    assert result_df.columns == ["n", "kept"] and to_multiset(result_df) == to_multiset(
        [(1, True)]
    )
    assert get_physical_plan(result_df).count("crc32") == 1


def test_row_id_staging_preserves_arbitrary_column_names(spark):
    staged = stage_with_row_ids(
        spark.range(2).select(lit(7).alias("a.b c"), "id", (-col("id")).alias("ID"))
    )
    result_df = join_by_row_id(
        staged, staged.rows.select(ROW_ID, lit(True).alias("new"))
    )
    assert result_df.columns == ["a.b c", "id", "ID", "new"]
    assert sorted(map(tuple, result_df.collect())) == [
        (7, 0, 0, True),
        (7, 1, -1, True),
    ]


def test_filter_by_keys_broadcasts_only_up_to_key_count_threshold(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("tarnview.llm.staging.MOST_BROADCAST_KEYS", 2)
    for num_keys in (2, 3):
        result_df = filter_by_keys(spark.range(9), col("id"), spark.range(num_keys))
        assert to_multiset(result_df) == to_multiset(zip(range(num_keys))) and (
            "Broadcast" in get_physical_plan(result_df)
        ) == (num_keys == 2)
