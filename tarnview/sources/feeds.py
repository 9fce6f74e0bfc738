"""Feeds stored as Parquet, read in place as tables or as streams."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from tarnview.folders import NO_FILE_AGE_LIMIT_OPTIONS
from tarnview.functions.times import MAX_TIME

ARRIVED_AT = "arrived_at"

_CUSTOMER = "name string, country string, postal_code string"
_MESSAGE = "message_id bigint, payload string, arrived_at timestamp"

#: The declared schema of each feed that is read as a stream.
SCHEMAS = {
    "customer_binlog": (
        f"log_pos bigint, id bigint, op string, before_row struct<{_CUSTOMER}>, after_row struct<{_CUSTOMER}>, "
        "changed_at timestamp, arrived_at timestamp"
    ),
    "customer_messages": _MESSAGE,
    "customer_writes": f"write_seq bigint, id bigint, {_CUSTOMER}, arrived_at timestamp",
    "order_feed": "order_id bigint, total int, customer_id bigint, arrived_at timestamp",
    "order_messages": _MESSAGE,
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "view_writes": "write_seq bigint, commit_id bigint, row_kind string, country string, total int, orders_count int",
    "word_feed": "word string, arrived_at timestamp",
}

_NO_MATCH_GLOB = "*.withheld"


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # The file source only accepts a single file if its path is a glob pattern.
    return (
        spark.readStream.schema(schema)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS | options)
        .parquet(f"{parent}{slash}{{{name}}}")
    )


@dataclass(frozen=True)
class Delivery:
    """One step of a feed replay: the current ``stream`` and any undelivered rows (``to_come``)."""

    stream: DataFrame
    to_come: DataFrame | None

    def complete_until(self) -> int:
        """Return the watermark before which all arrivals have been delivered, however the feed was split."""
        earliest = (
            None
            if self.to_come is None
            else self.to_come.select(F.min(unix_micros(ARRIVED_AT))).first()[0]
        )
        return MAX_TIME if earliest is None else earliest


class Feeds:
    """A directory of recorded feeds, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._path(name))

    def stream(self, name: str, **options: str) -> DataFrame:
        return read_file_stream(self.spark, self._path(name), SCHEMAS[name], **options)

    def stretches(
        self, name: str, count: int = 2, by: str = ARRIVED_AT
    ) -> list[DataFrame]:
        """Split the feed into consecutive, equal-width ranges of the column ``by``."""
        return [
            self.table(name).filter(predicate)
            for predicate in _between_cuts(by, self.even_cuts(name, count, by))
        ]

    def replay(
        self, name: str, num_ranges: int = 2, by: str = ARRIVED_AT
    ) -> Iterator[DataFrame]:
        """Replay a feed in equal-width ranges of the column ``by``."""
        return self.replay_at(name, self.even_cuts(name, num_ranges, by), by)

    def replay_at(
        self, name: str, cuts: Sequence[Column], by: str = ARRIVED_AT
    ) -> Iterator[DataFrame]:
        """Yield the stream of each of the feed's `deliveries`."""
        return (delivery.stream for delivery in self.deliveries(name, cuts, by))

    def deliveries(
        self, name: str, cuts: Sequence[Column] | None = None, by: str = ARRIVED_AT
    ) -> Iterator[Delivery]:
        """Yield the feed up to each split point (the midpoint by default), then the complete feed.

        A job run on each stream in order with the same checkpoint stops and resumes at every split
        point and receives each row exactly once. No data is copied: each range is a separate
        filtered source that matches no files until its replay step.
        """
        predicates = _between_cuts(
            by, self.even_cuts(name, 2, by) if cuts is None else cuts
        )
        range_streams = [
            self.stream(name).filter(predicate) for predicate in predicates
        ]
        empty_streams = [
            self.stream(name, pathGlobFilter=_NO_MATCH_GLOB) for _ in predicates[1:]
        ]
        for step in range(len(range_streams)):
            remaining = predicates[step + 1 :]
            pending_df = (
                self.table(name).filter(reduce(operator.or_, remaining))
                if remaining
                else None
            )
            yield Delivery(
                reduce(
                    DataFrame.union, range_streams[: step + 1] + empty_streams[step:]
                ),
                pending_df,
            )

    def even_cuts(
        self, name: str, num_ranges: int, by: str = ARRIVED_AT
    ) -> list[Column]:
        """Return the split points that divide a timestamp or integer column into equal-width ranges."""
        feed_df = self.table(name)
        low, high = feed_df.select(
            F.min(by).cast("bigint"), F.max(by).cast("bigint")
        ).first()
        low, high = low or 0, high or 0
        split_points = (
            low + (high + 1 - low) * index // num_ranges
            for index in range(1, num_ranges)
        )
        return [lit(point).cast(feed_df.schema[by].dataType) for point in split_points]

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _between_cuts(column: str, cuts: Sequence[Column]) -> list[Column]:
    """Build range predicates such that each row matches exactly one. Nulls fall in the first range."""
    position = col(column)
    lower_bounds = [lit(True), *(position >= point for point in cuts)]
    upper_bounds = [
        *(position.isNull() | (position < point) for point in cuts),
        lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
