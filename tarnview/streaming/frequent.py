"""Find a stream's most frequent keys (heavy hitters) with a fixed-size summary.

Uses the Misra-Gries (1982) summary, merged as in Agarwal et al., "Mergeable Summaries"
(PODS 2012). With ``k`` counters and ``N`` rows, a key is undercounted by at most ``N / (k + 1)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import LongType, StructType

from tarnview.folders import Folder
from tarnview.lake import Batch
from tarnview.lake.commits import ROWS
from tarnview.lake.journal import JournalEntry, Journal
from tarnview.operators.validation import has_null_key

ESTIMATE = "estimate"
STREAM_ROWS = "stream_rows"


class FrequentKeys:
    """A sink that estimates the frequency of non-null ``key`` values using at most ``counters`` counters."""

    def __init__(self, folder: Folder, key: StructType, counters: int) -> None:
        self.key = key
        self.counters = counters
        self._summaries = Journal(folder / "summaries")

    def __call__(self, rows: DataFrame, batch: Batch) -> None:
        summary = self._summaries.latest()
        if summary is not None and summary.number >= batch.number:
            return
        key_cols = self.key.names
        new_df = rows.filter(~has_null_key(key_cols)).select(
            *key_cols, lit(1).cast("bigint").alias(ESTIMATE)
        )
        merged_df = (
            new_df.union(self._counters(summary))
            .groupBy(*key_cols)
            .agg(F.sum(ESTIMATE).alias(ESTIMATE))
        )
        top_keys_df = merged_df.orderBy(desc(ESTIMATE), *key_cols).limit(
            self.counters + 1
        )
        with self._summaries.draft() as staging:
            metrics = (staging / ROWS).write_rows(
                top_keys_df, count=count("*"), least=F.min(ESTIMATE)
            )
            record = {
                STREAM_ROWS: new_df.count()
                + (summary.record[STREAM_ROWS] if summary else 0),
                # When over capacity, subtracting the smallest count from all counters evicts the extra one.
                "deduction": (
                    metrics["least"] if metrics["count"] > self.counters else 0
                ),
            }
            self._summaries.publish(staging, batch.number, record)
        if summary is not None:
            self._summaries.discard_before(summary.number)

    def above(self, min_fraction: float) -> DataFrame:
        """Return the keys whose `ESTIMATE` (a lower bound) is at least ``min_fraction`` of `STREAM_ROWS`."""
        summary = self._summaries.latest()
        total = lit(summary.record[STREAM_ROWS] if summary else 0).cast("bigint")
        return (
            self._counters(summary)
            .filter(col(ESTIMATE) >= total * min_fraction)
            .withColumn(STREAM_ROWS, total)
        )

    def _counters(self, summary: JournalEntry | None) -> DataFrame:
        reader = self._summaries.folder.spark.read.schema(
            StructType(list(self.key)).add(ESTIMATE, LongType())
        )
        if summary is None:
            return reader.parquet()
        decremented = col(ESTIMATE) - summary.record["deduction"]
        return (
            reader.parquet((summary.folder / ROWS).path)
            .filter(decremented > 0)
            .withColumn(ESTIMATE, decremented)
        )
