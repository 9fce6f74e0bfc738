"""A sorted, fixed-width report of the latest change for each key."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tarnview.changes import KIND, SEQ, VERSION
from tarnview.functions.text import format_fixed_width
from tarnview.lake import NO_HISTORY, Batch, Changelog, Consumer, Table, TableSpec
from tarnview.lake.commits import ROWS
from tarnview.lake.journal import Journal
from tarnview.operators.changelog import last_changes
from tarnview.operators.ordered import Slices, Total
from tarnview.streaming.job import StreamJob, follow

CELL_WIDTH = 25

LINE_NO = "line_no"
LINE = "report_line"


class Report:
    """Consumes a keyed table's changes and publishes a new report version after each batch.

    Deleted keys stay in the report, marked as deleted. Line 0 is the header, which shows the row
    count and time of the latest batch.
    """

    def __init__(self, consumer: Consumer, width: int = CELL_WIDTH) -> None:
        source_spec = consumer.table.spec
        schema = StructType([source_spec.columns[name] for name in consumer.columns])
        self.consumer = consumer
        self.width = width
        spec = TableSpec(schema, source_spec.key, retention=NO_HISTORY)
        self._changes = Table.create(consumer.folder / "last_changes", spec)
        self._editions = Journal(consumer.folder / "report")

    def job(self) -> StreamJob:
        return follow(self.consumer, self.update)

    def update(self, changes_df: DataFrame, batch: Batch) -> None:
        """Apply a batch of changes and publish the updated report."""
        row_count = changes_df.count()
        if self.consumer.table.spec.changelog == Changelog.LOOKUP:
            changes_df = last_changes(changes_df, self._changes.spec.key).withColumn(
                SEQ, col(VERSION)
            )
        self._changes.write(changes_df, batch)
        title = f"{row_count} rows in the last read, at {datetime.now(timezone.utc).isoformat(timespec='seconds')}"
        header_df = (
            changes_df.sparkSession.range(1, numPartitions=1)
            .toDF(LINE_NO)
            .withColumn(LINE, lit(title))
        )
        report_df = self._numbered_lines().unionByName(
            header_df, allowMissingColumns=True
        )
        with self._editions.draft() as staging:
            (staging / ROWS).write_rows(report_df.orderBy(LINE_NO))
            self._editions.publish(staging, batch.number, {"read_size": row_count})
        # Retain the previous version for concurrent readers.
        self._editions.discard_before(batch.number - 1)

    def rows(self) -> DataFrame:
        """Return the latest report without its header: the table's columns, `KIND`, `LINE_NO` and `LINE`."""
        return self._edition().filter(col(LINE_NO) > 0)

    def lines(self) -> Iterator[str]:
        """Yield the lines of the latest report, header first, fetching one partition at a time."""
        return (
            row[LINE]
            for row in self._edition().orderBy(LINE_NO).select(LINE).toLocalIterator()
        )

    def _edition(self) -> DataFrame:
        latest_entry = self._editions.latest()
        if latest_entry is None:
            return self._numbered_lines()
        return latest_entry.folder.spark.read.parquet((latest_entry.folder / ROWS).path)

    def _numbered_lines(self) -> DataFrame:
        snapshot = self._changes.snapshot()
        columns = self.consumer.columns
        latest_df = snapshot.last_changes()
        key_ranges = Slices.of(
            latest_df, [], snapshot.spec.key, snapshot.stored_count()
        )
        numbered_df = key_ranges.scan(latest_df, **{LINE_NO: Total(lit(1))})
        line = format_fixed_width(map(col, [KIND, *columns]), self.width)
        return numbered_df.select(*columns, KIND, LINE_NO, line.alias(LINE))
