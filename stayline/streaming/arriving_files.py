"""File-based streaming jobs that read from an append-only Parquet table or directly from an object store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stayline.operators.skew import filter_files_by_key
from stayline.session import materialize, new_scratch_folder
from stayline.sinks.batches import UpsertTable
from stayline.sources.tables import has_table, read_files, stream_table
from stayline.streaming.base import StreamJob

_FILE_VERSION_SCHEMA = "object_key string, modified_at timestamp_ntz, n_bytes bigint"


class FileStreamJob(StreamJob):
    """Base class for streaming jobs that process the files of the ``source`` table.

    Spark's file source tracks only paths, so it misses overwritten files, and it also skips empty ones.
    Object store changes are therefore detected by comparing each file's key, modification time and size
    against the files already processed.
    """

    source: str

    def follow(
        self,
        data_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process files added or modified since the last run, either once or at the trigger interval ``every``."""
        if has_table(self.spark, data_dir, self.source):
            self.run(
                stream_table(self.spark, data_dir, self.source, files_per_batch), every
            )
        elif every:
            self.watch(data_dir, every, files_per_batch).awaitTermination()
        else:
            self._catch_up(data_dir, files_per_batch)

    def watch(
        self, store_dir: str, every: str, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start a streaming query that polls an object store and processes pending files on each trigger."""

        def on_trigger(tick_df: DataFrame, tick_no: int) -> None:
            self._catch_up(store_dir, files_per_batch)

        rate_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = rate_df.writeStream.foreachBatch(on_trigger).trigger(
            processingTime=every
        )
        return writer.option(
            "checkpointLocation", new_scratch_folder(self.spark, "ticks")
        ).start()

    def _catch_up(self, store_dir: str, files_per_batch: int | None) -> None:
        """Process all pending files in batches.

        Files are marked as processed only after their results are written, so an interrupted batch is replayed.
        """
        processed_files = UpsertTable(
            self._table("handled_files", _FILE_VERSION_SCHEMA), ["object_key"]
        )
        files_df = read_files(self.spark, store_dir, self.source)
        versions_df = files_df.select("object_key", "modified_at", "location.n_bytes")
        while True:
            pending_df = versions_df.join(
                processed_files.read(), versions_df.columns, "left_anti"
            )
            if files_per_batch:
                pending_df = pending_df.orderBy("modified_at", "object_key").limit(
                    files_per_batch
                )
            if (pending_df := materialize(pending_df)).isEmpty():
                return
            batch_no = processed_files.table.next_batch()
            self.write_batch(
                self.transform(filter_files_by_key(files_df, pending_df)), batch_no
            )
            processed_files.upsert(pending_df, batch_no)
