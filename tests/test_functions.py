import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col
from tarnview.functions.arrays import count_below, long_array
from tarnview.functions.numbers import ceil_div, floor_div, floor_double
from tarnview.functions.text import format_fixed_width
from tarnview.functions.times import time_bucket_index, time_bucket_start
from tests.support import at, to_multiset, frame


def test_integer_division_is_exact_for_negative_and_large_values(spark):
    values = [-21, -20, -1, 0, 1, 19, 20, 2**62 + 1]
    quotients_df = frame(spark, zip(values), "n bigint").select(
        "n", floor_div(col("n"), 10), ceil_div(col("n"), 10)
    )
    assert to_multiset(quotients_df) == to_multiset(
        (n, n // 10, -(-n // 10)) for n in values
    )


def test_floor_double_lets_try_cast_reject_non_finite_and_out_of_range_values(spark):
    prices_df = frame(
        spark, zip([-0.5, 2.99, math.nan, math.inf, -1e300, None]), "price double"
    )
    floored_df = prices_df.select(floor_double(col("price")).try_cast("bigint"))
    assert to_multiset(floored_df) == to_multiset(zip([-1, 2, None, None, None, None]))


def test_time_bucket_includes_start_and_excludes_end(spark):
    hour = timedelta(hours=1)
    timestamps_df = frame(
        spark, zip([at(-1e-6), at(0), at(3599.999999)]), "moment timestamp"
    )
    assert to_multiset(
        timestamps_df.select(time_bucket_start(time_bucket_index("moment", hour), hour))
    ) == to_multiset(zip([at(-3600), at(0), at(0)]))


@pytest.mark.parametrize(
    "ascending", [[], [3], [1, 3, 3, 3, 8], [0, 1, 2, 3, 4, 5, 6, 7]]
)
def test_binary_search_counts_smaller_elements(spark, ascending):
    counts_df = spark.range(-1, 10).select(
        "id", count_below(long_array(ascending), len(ascending), col("id"))
    )
    assert to_multiset(counts_df) == to_multiset(
        (value, sum(element < value for element in ascending))
        for value in range(-1, 10)
    )


def test_fixed_width_cells_are_padded_or_truncated_by_code_points(spark):
    cells_df = frame(spark, [("\U0001f30d" * 6, None, -7)], "a string, b string, c int")
    assert to_multiset(
        cells_df.select(format_fixed_width(map(col, "abc"), 5))
    ) == to_multiset([("\U0001f30d" * 5 + "null " + "-7   ",)])
