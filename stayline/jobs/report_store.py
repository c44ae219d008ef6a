"""Load stored report documents into typed tables so that downstream queries don't have to parse JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from stayline.schemas import (
    REPORT_HEADER_SECTIONS,
    REPORT_SECTIONS,
    WATCHLIST_ENTRY_FIELDS,
    to_ddl,
)
from stayline.session import materialize
from stayline.sinks.batches import BatchTable, FileLedger
from stayline.sinks.tables import save_by_client, write_table
from stayline.sources.reports import parse_reports, watchlist_entries

_DOCUMENTS_SCHEMA = (
    "object_key string, client_id string, filename string, modified_at timestamp_ntz, load_status string, "
    f"report_date date, {to_ddl({name: REPORT_SECTIONS[name] for name in REPORT_HEADER_SECTIONS})}, watchlist_entries int"
)
_ENTRIES_SCHEMA = f"object_key string, client_id string, entry_no int, {to_ddl(WATCHLIST_ENTRY_FIELDS)}"


class ReportStore:
    """Two tables under one directory: ``reports``, with one row per document, and ``report_entries``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._documents = FileLedger(spark, f"{base_dir}/reports", _DOCUMENTS_SCHEMA)
        self._entries = BatchTable(spark, f"{base_dir}/report_entries", _ENTRIES_SCHEMA)

    def load(self, report_files: DataFrame) -> None:
        """Load documents of any schema version, replacing the rows of any that were already loaded."""
        batch_no = self._documents.next_batch()
        parsed = materialize(parse_reports(report_files, *REPORT_SECTIONS))
        entries = save_by_client(
            watchlist_entries(parsed, "client_id"), self._entries.folder(batch_no)
        )
        headers = (
            parsed.withColumn("has_watchlist", isnotnull("watchlist"))
            .join(entries.groupBy("object_key").count(), "object_key", "left")
            .withColumn(
                "watchlist_entries",
                expr("if(has_watchlist, int(coalesce(count, 0)), NULL)"),
            )
            .drop("watchlist", "location", "cuts", "has_watchlist", "count")
        )
        write_table(headers, self._documents.folder(batch_no))

    def documents(self) -> DataFrame:
        """Return every document with its ``load_status`` and, if loaded, its five header sections."""
        return self._documents.files().drop("batch_no")

    def unreadable(self) -> DataFrame:
        """Return the documents that were skipped, empty or malformed."""
        return (
            self.documents()
            .filter("load_status <> 'loaded'")
            .select("object_key", "client_id", "load_status")
        )

    def entries(self) -> DataFrame:
        """Return the watchlist entries of all loaded reports."""
        return self._documents.current_rows(self._entries, "entry_no")
