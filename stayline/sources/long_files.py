"""Read uploads and reports that are too large to hold in a single column value.

A large file is still one row in its table, but the row's text holds only the *header*: an upload through its
header line, or a report without its watchlist entries. The rest is parsed in parallel under the same rules as a
small file, so file size affects the query plan but never the result.
"""

import codecs
import io
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, sha2

from stayline.operators.skew import join_lookup
from stayline.session import materialize, new_scratch_folder
from stayline.sinks.objects import copy_objects
from stayline.sources.objects import read_file_column, read_text
from stayline.sources.paths import to_arrow_uri, literal

LONG_FILE_BYTES = 64 * 2**20
RANGE_BYTES = 4 * 2**20

# Keys that Spark's text reader does not treat as a hidden file, a URI or a compressed file.
_PLAIN_KEY_PATTERN = r"\A(?:[^_./:][^/:]*/)*[^_./:][^/:]*\.csv\z"
_WATCHLIST_KEY_PATTERN = re.compile(rb'(?<!\\)"watchlist"\s*:\s*\Z')
_LOOKBEHIND_BYTES = 4096
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_BYTE = np.array([byte in b'[]{},"' for byte in range(256)])


def is_large_file() -> Column:
    """Return whether a stored file exceeds ``LONG_FILE_BYTES``, in which case its row holds only the header."""
    return col("location.n_bytes") > LONG_FILE_BYTES


def with_upload_text(listing: DataFrame) -> DataFrame:
    """Add ``csv_text`` to a file listing."""
    return listing.withColumn(
        "csv_text", read_file_column(_read_upload, "string", is_large_file())
    )


def with_report_text(listing: DataFrame) -> DataFrame:
    """Add ``json_text`` and ``cuts``, the byte offsets of a large watchlist's brackets and the commas to split at."""
    content = read_file_column(
        _read_report, "json_text string, cuts array<bigint>", is_large_file()
    )
    return listing.withColumn("content", content).select(*listing.columns, "content.*")


def read_upload_lines(files: DataFrame, kept: Sequence[str]) -> DataFrame | None:
    """Return the ``kept`` columns, ``record_no`` and ``line`` for each record in the large uploads.

    Returns None if there are no large uploads. Spark's text reader splits the files and reads them once. A line's
    number is its index within its split plus the line count of earlier splits. Only paths are collected to the
    driver, at most one per ``LONG_FILE_BYTES`` of input.
    """
    large_files = materialize(
        files.filter(is_large_file()).select(
            *dict.fromkeys([*kept, "modified_at", "location"])
        )
    )
    if large_files.isEmpty():
        return None
    readable_files = _with_readable_paths(large_files)
    paths = [
        f"{unquote(root_uri)}/{key}"
        for root_uri, key in readable_files.select("root_uri", "plain_key").collect()
    ]
    lines = materialize(
        files.sparkSession.read.text(list(map(literal, paths)), lineSep="\n")
        .filter(r"value NOT IN ('', '\r')")
        .selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value",
            "monotonically_increasing_id() place",
        )
    )
    split_key = ["file_path", "file_block_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    splits = (
        lines.groupBy(*split_key)
        .agg(expr("count(*) AS n_lines"), expr("min(place) AS first_place"))
        .withColumn("shift", cumulative_lines - col("n_lines") - col("first_place"))
        .join(
            readable_files,
            _decode_uri_path("file_path")
            == concat_ws("/", _decode_uri_path("root_uri"), "plain_key"),
        )
        .select(*split_key, "shift", *kept)
    )
    line_expr = r"make_valid_utf8(regexp_replace(value, r'\r\z', '')) AS line"
    numbered_lines = join_lookup(
        lines, splits, split_key, spread_by=["place"]
    ).selectExpr(*kept, "place + shift AS record_no", line_expr)
    return numbered_lines.filter("record_no > 0")


def _with_readable_paths(large_files: DataFrame) -> DataFrame:
    """Add a ``root_uri`` and ``plain_key`` from which Spark's text reader can read each file correctly.

    Files with unsupported names are first copied to the shared scratch directory. So are files that end in a bare
    carriage return, which would be mistaken for part of a line ending.
    """
    last_byte = read_file_column(
        read_text, "string", "location.n_bytes - 1", "location.n_bytes"
    )
    large_files = materialize(
        large_files.withColumn(
            "is_plain",
            col("object_key").rlike(_PLAIN_KEY_PATTERN) & (last_byte != "\r"),
        )
    )
    staging_dir = new_scratch_folder(large_files.sparkSession, "uploads")
    staged_files = large_files.filter("NOT is_plain").withColumn(
        "plain_key", sha2("object_key", 256)
    )
    copy_objects(staged_files, staging_dir, to_key="plain_key", suffix=b"\r\n")
    return (
        large_files.filter("is_plain")
        .selectExpr("*", "object_key AS plain_key", "location.root_uri")
        .unionByName(
            staged_files.withColumn(
                "root_uri", lit(to_arrow_uri(large_files.sparkSession, staging_dir))
            )
        )
    )


def _decode_uri_path(uri_column: str) -> Column:
    return expr(
        f"url_decode(replace(regexp_replace({uri_column}, '^[^/]*/+|/$', ''), '+', '%2B'))"
    )


def _read_upload(file: pa.NativeFile, head_only: bool) -> str:
    """Read an upload. With ``head_only``, stop after the header line, keeping any leading BOM and blank lines."""
    if not head_only:
        return read_text(file, 0, file.size())
    reader = io.BufferedReader(file)
    line = reader.readline().removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = reader.readline()
    return read_text(file, 0, reader.tell())


def _read_report(file: pa.NativeFile, head_only: bool) -> tuple[str, list[int]]:
    """Read a full report, or only its header and watchlist split offsets if ``head_only``.

    JSON cannot be split at arbitrary offsets, so a single pass tracks the nesting depth.
    """
    split_offsets: list[int] = []
    for offsets, delimiters, depths in (
        _scan_outer_delimiters(file) if head_only else ()
    ):
        if not split_offsets:
            array_starts = offsets[(delimiters == ord("[")) & (depths == 2)].tolist()
            split_offsets = [
                offset
                for offset in array_starts
                if _WATCHLIST_KEY_PATTERN.search(_read_preceding_bytes(file, offset))
            ][:1]
        if split_offsets:
            is_after_start = offsets > split_offsets[0]
            if end_offsets := offsets[is_after_start & (depths < 2)].tolist():
                return read_text(file, 0, split_offsets[0] + 1) + read_text(
                    file, end_offsets[0], file.size()
                ), [*split_offsets, end_offsets[0]]
            split_offsets += offsets[is_after_start & (delimiters == ord(","))][
                -1:
            ].tolist()
    if split_offsets:
        return read_text(file, 0, split_offsets[0] + 1), []
    # A file that does not start with a JSON object is malformed, and its prefix is enough to detect that.
    prefix = read_text(file, 0, min(file.size(), _LOOKBEHIND_BYTES))
    return (
        prefix
        if head_only and prefix.lstrip()[:1] not in "{"
        else read_text(file, 0, file.size())
    ), []


def _read_preceding_bytes(file: pa.NativeFile, offset: int) -> bytes:
    return file.read_at(
        min(offset, _LOOKBEHIND_BYTES), max(offset - _LOOKBEHIND_BYTES, 0)
    )


def _scan_outer_delimiters(
    file: pa.NativeFile,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per block, the offsets, byte values and resulting depths of unquoted brackets and commas up to depth 2."""
    start = n_quotes = depth = 0
    while start < file.size():
        block = (
            file.read_at(RANGE_BYTES, start)
            .replace(b"\\\\", b"  ")
            .replace(b'\\"', b"  ")
        )
        data = np.frombuffer(block, np.uint8)
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE.take(data))
        is_quote = data[offsets] == ord('"')
        offsets = offsets[~is_quote & ((n_quotes + is_quote.cumsum()) % 2 == 0)]
        depth_deltas = _DEPTH_DELTA[data[offsets]]
        depths = depth + depth_deltas.cumsum()
        yield start + offsets[depths <= 2], data[offsets[depths <= 2]], depths[
            depths <= 2
        ]
        # A trailing backslash escapes the first byte of the next block, so skip that byte.
        start = start + len(block) + block.endswith(b"\\")
        n_quotes = n_quotes + is_quote.sum()
        depth = depth + depth_deltas.sum()
