"""Apply administrators' changes to the upload log as they happen."""

from pyspark.sql import DataFrame

from stayline.jobs.upload_log import UploadLog
from stayline.operators import uploads
from stayline.streaming.base import StreamJob


class UploadStatus(StreamJob):
    """Apply authorised changes from a ``portal_requests`` stream to ``log``.

    Requests can arrive days late, beyond any practical watermark, and must still be applied. The stream is
    therefore stateless: the log tracks which requests it has already applied.
    """

    def __init__(self, log: UploadLog, users: DataFrame, folder: str) -> None:
        super().__init__(users.sparkSession, folder)
        self.log, self._users = log, users

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.log.apply(uploads.filter_authorised_changes(batch_df, self._users))

    def backlog(self) -> DataFrame:
        """Return the number of active, pending and deleted uploads per client."""
        return uploads.review_backlog(self.log.rows())
