"""Write report documents to the object store and read them back.

A document has one line per watchlist entry (see ``stayline.functions.report_lines``), so even a large chain's
report can be rendered and read back in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    to_json,
    when,
)

from stayline.functions.keys import payload_key
from stayline.functions.report_lines import CLOSE_LIST, OPEN_LIST, parse_entry
from stayline.schemas import (
    REPORT_HEADER_SECTIONS,
    REPORT_SECTIONS,
    to_ddl,
    watchlist_entry_fields,
)
from stayline.sinks.objects import read_written_lines, write_objects

ENTRIES_PER_PIECE = 2_000

_LAST_PIECE_NO = 2**63 - 1


def _section_struct_sql(fields: Mapping[str, str]) -> str:
    """Build SQL for a struct of the columns in ``fields``. NaN and infinity are not valid JSON and become null."""
    field_exprs = (
        (
            f"if(abs(`{name}`) < double('inf'), `{name}`, NULL) AS `{name}`"
            if data_type == "double"
            else f"`{name}`"
        )
        for name, data_type in fields.items()
    )
    return f"struct({', '.join(field_exprs)})"


def _to_json(struct_sql: str) -> Column:
    return to_json(expr(struct_sql), {"ignoreNullFields": "false"})


def write_reports(
    headers: DataFrame,
    watchlist: DataFrame,
    store_dir: str,
    filename: str,
    n_drivers: int,
) -> DataFrame:
    """Write ``{client}/payloads/{filename}`` for each ``build_report_headers`` row, entries in ``list_rank`` order.

    Returns one row per document as read back from the store: ``client_id``, ``report_key``, the five header
    sections, the ``watchlist_entries`` count and the ``first_entry``.
    """
    sections_sql = ", ".join(
        f"{_section_struct_sql(fields)} AS {name}"
        for name, fields in REPORT_HEADER_SECTIONS.items()
    )
    header_line = regexp_replace(
        _to_json(f"struct({sections_sql})"), r"\}\z", f"{OPEN_LIST}\n"
    )
    header_footer_pieces = headers.withColumn("opening", header_line).selectExpr(
        "client_id",
        rf"stack(2, -1L, opening, {_LAST_PIECE_NO}L, '{CLOSE_LIST}\n') AS (piece_no, text)",
    )
    entry_json = _to_json(_section_struct_sql(watchlist_entry_fields(n_drivers)))
    entry_line = concat(expr("if(list_rank > 1, ',', '')"), entry_json, lit("\n"))
    entry_pieces = (
        watchlist.withColumn("line", entry_line)
        .groupBy(
            "client_id", expr(f"list_rank DIV {ENTRIES_PER_PIECE}").alias("piece_no")
        )
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(list_rank, line))).line, '') AS text"
            )
        )
    )
    pieces = header_footer_pieces.unionByName(entry_pieces).withColumn(
        "object_key", payload_key("client_id", lit(filename))
    )
    return _parse_lines(read_written_lines(write_objects(pieces, store_dir)))


def _parse_lines(lines: DataFrame) -> DataFrame:
    json_options = {"mode": "FAILFAST"}
    line = col("line")
    is_header = line.endswith(OPEN_LIST)
    header_schema = to_ddl(
        {name: REPORT_SECTIONS[name] for name in REPORT_HEADER_SECTIONS}
    )
    return (
        lines.withColumn(
            "entry", when(~is_header & (line != CLOSE_LIST), parse_entry(line))
        )
        .groupBy("object_key")
        .agg(
            from_json(
                concat(F.max(when(is_header, line)), lit(CLOSE_LIST)),
                header_schema,
                json_options,
            ).alias("head"),
            expr("count(entry) AS watchlist_entries"),
            expr("max(entry) FILTER (WHERE NOT startswith(line, ',')) AS first_entry"),
        )
        .select(
            expr("head.meta.client_name AS client_id"),
            expr("object_key AS report_key"),
            "head.*",
            "watchlist_entries",
            "first_entry",
        )
    )
