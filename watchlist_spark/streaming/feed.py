"""Read a folder as a stream and process each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchlist_spark.sinks.warehouse import Warehouse
from watchlist_spark.sources.tables import SCHEMAS

BatchHandler = Callable[[DataFrame, dict[str, object]], object]
"""Callback that takes a micro-batch and its receipts (idempotency markers). It must write both in the same commit."""


@dataclass(frozen=True)
class Feed:
    """A streaming file source: an input folder and the checkpoint that tracks the job's progress."""

    folder: str
    checkpoint: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None
    """Trigger interval, such as ``1 minute``. By default the job processes all available files and stops."""

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the folder as a streaming DataFrame, using the table's schema from ``SCHEMAS``."""
        reader = spark.readStream.format(self.file_format).schema(SCHEMAS[table_name])
        return reader.load(
            self.folder,
            maxFilesPerTrigger=self.files_per_batch,
            recursiveFileLookup=True,
        )

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        batch_handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that writes to the warehouse.

        Spark may replay the last micro-batch after a restart. The batch ID is committed together
        with its rows, so a batch that is already committed is detected and skipped.
        """

        def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
            stream_key = f"stream {warehouse.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
            last_committed_id = warehouse.receipt(stream_key)
            if last_committed_id is None or batch_id > last_committed_id:
                batch_handler(batch_df, {stream_key: batch_id})
            else:
                # Force evaluation: a stateful query saves its state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch_once)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)
