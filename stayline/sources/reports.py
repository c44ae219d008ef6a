"""Parse stored report documents into typed rows.

Legacy documents are multiline JSON and lack some fields, which are read as null. Empty, truncated and
non-report files are classified by load status and never fail a job.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, isnull, lit, posexplode, when

from stayline.functions.dates import parse_report_date
from stayline.functions.evaluation import evaluate_once
from stayline.functions.json_text import (
    is_empty_document,
    parse_document,
    valid_document_or_null,
)
from stayline.functions.keys import key_basename, client_from_key
from stayline.operators.skew import Lookup
from stayline.schemas import REPORT_SECTIONS, to_ddl
from stayline.session import materialize
from stayline.sources.long_files import is_large_file
from stayline.sources.objects import read_file_pieces, is_from_object_store
from stayline.sources.tables import read_files


def parse_reports(report_files: DataFrame, *sections: str) -> DataFrame:
    """Return one row per file with its ``load_status``, ``report_date``, ``meta`` and the requested sections.

    The status is ``skipped`` (not a ``.json`` key), ``empty``, ``malformed`` or ``loaded``, and the
    sections are null unless loaded. Other sections are checked for syntax but not deserialized,
    which saves most of the work on large watchlists. Use ``watchlist_entries`` to read a watchlist,
    since a large file's entries are not stored in its row.
    """
    schema = to_ddl({name: REPORT_SECTIONS[name] for name in ("meta", *sections)})
    skip_reason = when(~col("object_key").endswith(".json"), "skipped").when(
        is_empty_document("json_text"), "empty"
    )
    parsed = evaluate_once(when(isnull("unread"), parse_document("json_text", schema)))
    storage_columns = store_columns(report_files)
    return (
        (
            _validate_large_watchlists(report_files, schema)
            if storage_columns
            else report_files
        )
        .withColumn("unread", skip_reason)
        .select(
            "object_key",
            "modified_at",
            *storage_columns,
            "unread",
            parsed.alias("parsed"),
        )
        .withColumn("report", valid_document_or_null("parsed"))
        .select(
            "object_key",
            client_from_key().alias("client_id"),
            key_basename().alias("filename"),
            "modified_at",
            expr(
                "coalesce(unread, if(report IS NULL, 'malformed', 'loaded')) AS load_status"
            ),
            parse_report_date("report.meta.snapshot_date").alias("report_date"),
            "report.*",
            *storage_columns,
        )
    )


def readable_reports(report_files: DataFrame, *sections: str) -> DataFrame:
    """Return the rows of ``parse_reports`` that loaded successfully."""
    return (
        parse_reports(report_files, *sections)
        .filter("load_status = 'loaded'")
        .drop("load_status")
    )


def read_reports(spark: SparkSession, data_dir: str, *sections: str) -> DataFrame:
    """Read the reports in a data directory, keeping those that load successfully."""
    return readable_reports(read_files(spark, data_dir, "report_files"), *sections)


def store_columns(reports: DataFrame) -> list[str]:
    """Return the object store columns a projection must keep for ``watchlist_entries``; empty for table rows."""
    return ["location", "cuts"] if is_from_object_store(reports) else []


def watchlist_entries(reports: DataFrame, *report_columns: str) -> DataFrame:
    """Return one row per stored watchlist entry, with its 1-based position as ``entry_no``."""
    passthrough_columns = ("object_key", *report_columns)
    entries = reports.select(
        *passthrough_columns, posexplode("watchlist").alias("place", "entry")
    )
    if (
        is_from_object_store(reports)
        and not (
            large_files := reports.filter(is_large_file()).select(
                *passthrough_columns, "location", "cuts"
            )
        ).isEmpty()
    ):
        pieces = _parse_pieces(large_files, f"watchlist {REPORT_SECTIONS['watchlist']}")
        pieces = materialize(
            pieces.select(*passthrough_columns, "piece_no", "piece.watchlist")
        )
        cumulative_entries = F.sum("n_entries").over(
            Window.partitionBy("object_key").orderBy("piece_no")
        )
        entry_counts = pieces.selectExpr(
            "object_key", "piece_no", "size(watchlist) n_entries"
        ).withColumn("through", cumulative_entries)
        large_file_entries = (
            pieces.join(Lookup.of(entry_counts).hinted(), ["object_key", "piece_no"])
            .selectExpr(
                *passthrough_columns,
                "through - n_entries AS earlier",
                "posexplode(watchlist) AS (place, entry)",
            )
            .withColumn("place", expr("int(earlier + place)"))
        )
        # Align the schemas, since the caller may have pruned watchlist fields it does not need.
        entries = entries.unionByName(
            large_file_entries.to(entries.schema.toNullable())
        )
    return entries.selectExpr(*passthrough_columns, "place + 1 AS entry_no", "entry.*")


def _validate_large_watchlists(report_files: DataFrame, schema: str) -> DataFrame:
    """Replace a large report's header with invalid JSON if any part of its watchlist is malformed."""
    large_files = materialize(report_files.filter(is_large_file()))
    if large_files.isEmpty():
        return report_files
    pieces = _parse_pieces(
        large_files.selectExpr(
            "object_key", "location", "cuts", "size(cuts) > 2 AS has_commas"
        ),
        schema,
    )
    malformed_keys = (
        pieces.filter(r"piece IS NULL OR has_commas AND text NOT RLIKE r'\S'")
        .select("object_key")
        .distinct()
    )
    flagged_files = large_files.join(
        materialize(malformed_keys).withColumn("is_broken", lit(True)),
        "object_key",
        "left",
    )
    headers = flagged_files.withColumn(
        "json_text", expr("if(is_broken, '{', json_text)")
    ).drop("is_broken")
    return report_files.filter(~is_large_file()).unionByName(headers)


def _parse_pieces(large_files: DataFrame, schema: str) -> DataFrame:
    """Parse the entries between consecutive ``cuts`` offsets into a ``piece`` struct, which is null if malformed."""
    document = concat(lit('{"watchlist":['), "text", lit("]}"))
    parsed = read_file_pieces(large_files, gap=1).withColumn(
        "parsed", evaluate_once(parse_document(document, schema))
    )
    return parsed.withColumn("piece", valid_document_or_null("parsed"))
