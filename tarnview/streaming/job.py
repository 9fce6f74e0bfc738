"""Run a sink on a stream, either continuously or until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tarnview.folders import Folder
from tarnview.lake import Batch, Consumer
from tarnview.lake.versioning import COMMIT_INTERVAL

Sink = Callable[[DataFrame, Batch], object]
Source = DataFrame | Consumer


@dataclass(frozen=True)
class StreamJob:
    """A Structured Streaming query that resumes from its checkpoint in ``folder``.

    Attributes:
        ticking: Whether to call the sink with an empty batch when no new rows have arrived.
    """

    source: Source
    sink: Sink
    folder: Folder
    output_mode: str = "append"
    ticking: bool = False

    def run(self) -> None:
        """Process all available input, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()

    def start(self, interval: timedelta = COMMIT_INTERVAL) -> StreamingQuery:
        """Start the query in the background, with one micro-batch and commit per ``interval``."""
        return (
            self._writer()
            .trigger(processingTime=f"{interval.total_seconds()} seconds")
            .start()
        )

    def _writer(self) -> DataStreamWriter:
        stream = (
            self.source.stream() if isinstance(self.source, Consumer) else self.source
        )
        if self.ticking:
            heartbeat = stream.sparkSession.readStream.format(
                "rate-micro-batch"
            ).options(rowsPerBatch=1, numPartitions=1)
            stream = stream.unionByName(
                heartbeat.load().filter(lit(False)).select(), allowMissingColumns=True
            )
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        return writer.option("checkpointLocation", (self.folder / "checkpoint").path)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it has the same lifetime as the batch IDs.
        batch = Batch(
            self.folder.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        )
        if isinstance(self.source, Consumer):
            self.source.deliver(batch_df, batch, self.sink)
        else:
            self.sink(batch_df, batch)


def follow(consumer: Consumer, sink: Sink) -> StreamJob:
    """Create a job that streams a consumer's changes to ``sink``, checkpointing next to its offset."""
    return StreamJob(consumer, sink, consumer.folder)
