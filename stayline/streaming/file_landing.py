"""Ingest member files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from stayline.jobs.member_store import MemberStore
from stayline.operators.uploads import with_upload_metadata
from stayline.streaming.arriving_files import FileStreamJob


class FileLanding(FileStreamJob):
    """Screen, validate and load every file of a ``raw_files`` stream into ``store``."""

    source = "raw_files"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = MemberStore(spark, folder)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.store.load(batch_df, screen=True, batch_no=batch_no)

    def log(self) -> DataFrame:
        """Return one row per file: ``PENDING`` review with its record counts, or ``REJECTED`` with the reason."""
        return with_upload_metadata(self.store.files()).selectExpr(
            "object_key",
            "client_name",
            "filename",
            "uploaded_at",
            "if(reason IS NULL, 'PENDING', 'REJECTED') AS status",
            "reason",
            "good_rows",
            "bad_rows",
        )
