"""The persistent upload log and the jobs that append to and update it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.operators import uploads
from stayline.operators.skew import prefilter_by_keys
from stayline.schemas import TABLE_SCHEMAS
from stayline.session import materialize
from stayline.sinks.batches import BatchTable, KeyHistory, UpsertTable
from stayline.sinks.copies import land_uploads
from stayline.sinks.tables import write_table
from stayline.sources.paths import exists, literal

_LOG_SCHEMA = f"{TABLE_SCHEMAS['uploads']}, updates bigint, changed_at timestamp_ntz, change_id bigint, deleted boolean"
_CHANGE_TRACKING_DEFAULTS = (
    "0L AS updates",
    "CAST(NULL AS timestamp_ntz) AS changed_at",
    "CAST(NULL AS bigint) AS change_id",
    "false AS deleted",
)


class UploadLog:
    """An upload log stored as batches of new and changed rows, alongside the request ids applied in each batch.

    Changes are atomic and write only the affected rows. Deleted rows remain as tombstones,
    so their ids are never reused and their files are not logged again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ) -> None:
        """Open the log under ``folder``, seeding it with ``initial`` if it does not exist yet."""
        self._batches = BatchTable(spark, f"{folder}/upload_log", _LOG_SCHEMA)
        self._table = UpsertTable(self._batches, ["upload_id"])
        self._applied = BatchTable(
            spark, f"{folder}/applied_requests", "request_id bigint"
        )
        if initial is not None and not self._batches.batches():
            self._append(initial)

    def rows(self) -> DataFrame:
        """Return the latest row for each upload, including deleted uploads."""
        return self._table.read()

    def current(self) -> DataFrame:
        """Return the uploads that have not been deleted."""
        return self.rows().filter("NOT deleted").drop("change_id", "deleted")

    def take_in(self, raw_files: DataFrame, store_dir: str) -> DataFrame:
        """Ingest new and changed files byte for byte, log new ones as pending, and return the log with ``is_new``.

        Files are stored first, so an interrupted run never leaves a log row without its file.
        """
        land_uploads(raw_files, store_dir)
        existing_rows = self.rows()
        (last_id,) = existing_rows.selectExpr("coalesce(max(upload_id), 0)").first()
        self._append(uploads.build_new_log_rows(raw_files, existing_rows, last_id))
        return self.current().withColumn("is_new", col("upload_id") > last_id)

    def apply(self, changes: DataFrame) -> None:
        """Merge changes from ``filter_authorised_changes`` into the log, skipping requests already applied.

        The log batch is written last and acts as the commit for the requests. Stored files are never affected.
        """
        batch_no = self._batches.next_batch()
        new_changes = materialize(changes.distinct())
        if exists(new_changes.sparkSession, literal(self._applied.path)):
            in_range = col("request_id").between(
                *new_changes.selectExpr("min(request_id)", "max(request_id)").first()
            )
            applied_requests = (
                KeyHistory(self._applied, ["request_id"])
                .read(before=batch_no)
                .filter(in_range)
            )
            new_changes = materialize(
                new_changes.join(
                    prefilter_by_keys(applied_requests, new_changes, ["request_id"]),
                    "request_id",
                    "left_anti",
                )
            )
        if new_changes.isEmpty():
            return
        write_table(new_changes.select("request_id"), self._applied.folder(batch_no))
        self._table.upsert(
            uploads.apply_changes(self._table.read(among=new_changes), new_changes),
            batch_no,
        )

    def _append(self, new_rows: DataFrame) -> None:
        batch_no = self._batches.next_batch()
        if batch_no in self._applied.batches():
            # A merge was interrupted before committing this log batch, so its requests must not count as applied.
            write_table(
                self._applied.read_batches([]).drop("batch_no"),
                self._applied.folder(batch_no),
            )
        self._table.upsert(
            new_rows.selectExpr("*", *_CHANGE_TRACKING_DEFAULTS), batch_no
        )
