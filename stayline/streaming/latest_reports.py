"""Maintain a catalogue of report cards as report documents are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayline.operators.access import report_cards
from stayline.operators.skew import get_latest_per_key
from stayline.sinks.tables import write_table
from stayline.sources.reports import parse_reports
from stayline.streaming.arriving_files import FileStreamJob

_CARD_SCHEMA = (
    "object_key string, client_id string, filename string, modified_at timestamp_ntz, report_name string, "
    "snapshot_date string, total_members bigint, report_date date, load_status string"
)


class LatestReports(FileStreamJob):
    """Upsert one report card per document in a ``report_files`` stream, skipping unreadable documents."""

    source = "report_files"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._cards = self._table("report_cards", _CARD_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return report_cards(parse_reports(stream_df), "load_status")

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        write_table(batch_df, self._cards.folder(batch_no))

    def catalogue(self) -> DataFrame:
        """Return one card per report, using only the most recently modified version of each document."""
        cards_df = get_latest_per_key(
            self._cards.read(), ["object_key"], ["modified_at", "batch_no"]
        )
        return cards_df.filter("coalesce(load_status = 'loaded', true)").drop(
            "batch_no", "load_status"
        )

    def newest(self) -> DataFrame:
        """Return each client's report count and latest report by report date, regardless of arrival order."""
        order_by = ["report_date", "modified_at", "object_key"]
        return get_latest_per_key(
            self.catalogue(), ["client_id"], order_by, expr("count(*) AS reports")
        ).select(
            "client_id",
            "reports",
            "object_key",
            "report_date",
            "report_name",
            "total_members",
        )
