"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, floor, lit, pmod, when

# From this magnitude on, every double is a whole number.
_MIN_INTEGRAL_DOUBLE = float(2**52)


def floor_div(value: Column, divisor: int) -> Column:
    """``value / divisor`` rounded down, also for negative values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """``value / divisor`` rounded up."""
    return floor_div(value + (divisor - 1), divisor)


def floor_double(value: Column) -> Column:
    """A double rounded down, still as a double.

    ``floor`` returns a long, so it turns NaN into 0 and clips infinities. Here they pass through,
    and a later ``try_cast`` can reject them.
    """
    return when(
        F.abs(value) < _MIN_INTEGRAL_DOUBLE, floor(value).cast("double")
    ).otherwise(value)
