"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayline.sinks.batches import BatchTable


def deduplicate_within_batches(stream_df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, before any shuffle.

    Unlike a batch ``distinct``, streaming deduplication has no map-side partial aggregation, so a producer
    that keeps resending one row would overload a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate, stream_df.schema)


class StreamJob(ABC):
    """Base class for jobs that transform a stream and write its micro-batches to tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with the trigger interval ``every``, e.g. "5 minutes".

        Without an interval, the query processes the data that has arrived since the last run and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Start the query and block until it terminates, raising an exception if it fails."""
        self.start(stream_df, every).awaitTermination()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, which may be stateful."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the transformed stream. Implementations must be idempotent."""

    def _table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)
