"""Time helpers that use epoch microseconds, so results do not depend on the session time zone."""

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_micros, unix_micros

from tarnview.functions.numbers import floor_div

#: Sentinel bounds for all real timestamps, chosen so that their difference fits in 64 bits.
MIN_TIME = -(2**61)
MAX_TIME = 2**61

MINUTE = timedelta(minutes=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return to_micros(dt - _EPOCH)


def now_micros() -> int:
    """Return the current time in epoch microseconds."""
    return time.time_ns() // 1000


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the bucket containing ``timestamp``, counting buckets of ``width`` from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given index."""
    return timestamp_micros(bucket_index * to_micros(width))
