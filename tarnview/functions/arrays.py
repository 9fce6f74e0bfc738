"""Array literals and binary search over sorted arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, get, lit, when


def long_array(values: Iterable[int]) -> Column:
    """Build an ``array<bigint>`` literal from one SQL expression, avoiding a JVM call per element."""
    return expr(f"array({', '.join(f'{value:d}L' for value in values)})").cast(
        "array<bigint>"
    )


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array of size ``length``, using binary search."""
    steps = [2**power for power in reversed(range(length.bit_length()))]
    return aggregate(
        lit(steps).cast("array<int>"),
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
