"""Checkpoint, trigger and sink configuration for starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.append_table import AppendTable
from tillhouse.sources.exports import Delivery
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.versioned_table import Batch


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query from a checkpoint.

    Without ``interval``, the query processes all available input and stops. With one, such as ``"1 minute"``,
    it keeps running. The two trigger modes can alternate on the same checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def step(self, name: str) -> "StreamRunner":
        """Return a runner with its own checkpoint subfolder, for one of several chained queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def into_folder(self, stream_df: DataFrame, path: str) -> StreamingQuery:
        """Append the stream to a Parquet folder with exactly-once semantics."""
        return self._writer(stream_df, "append").format("parquet").start(path)

    def each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` per micro-batch. After a failure, the last one is replayed with the same ``Batch``."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so batch 0 of a new checkpoint is not mistaken for a replay.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            process_batch(batch_df, Batch(query_id or self.checkpoint, batch_id))

        return self._writer(stream_df, output_mode).foreachBatch(on_batch).start()

    def _writer(self, stream_df: DataFrame, output_mode: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)


def replay(
    start_query: Callable[..., StreamingQuery],
    exports: Sequence[DataFrame],
    schedule: Sequence[Delivery],
) -> None:
    """Replay exports through a streaming job one delivery at a time, restarting the query between deliveries.

    ``start_query`` receives one streaming DataFrame per export, followed by the runner.
    """
    spark = exports[0].sparkSession
    scratch_folder = create_scratch_folder(spark)
    feeds = [
        AppendTable(spark, f"{scratch_folder}/feed-{index}")
        for index in range(len(exports))
    ]
    runner = StreamRunner(f"{scratch_folder}/checkpoint")
    for delivery in schedule:
        for feed, export_df in zip(feeds, exports, strict=True):
            feed.append(delivery.new_rows(export_df))
        start_query(*[feed.read_stream() for feed in feeds], runner).awaitTermination()
