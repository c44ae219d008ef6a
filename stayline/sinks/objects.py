"""Write and copy files to exact object keys, which Spark's writers do not support. All file I/O runs on executors.

Writes are atomic, overwrite any existing file with the same key, and are idempotent across task
retries.
"""

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from stayline.session import materialize, task_count
from stayline.sources.objects import (
    read_file_pieces,
    is_from_object_store,
    location,
    open_with_size_check,
)
from stayline.sources.paths import to_arrow_uri

COPY_BYTES = 8 * 2**20


def write_objects(pieces: DataFrame, root: str) -> DataFrame:
    """Write one file per ``object_key`` under ``root``, concatenating its ``text`` pieces in ``piece_no`` order.

    Pieces are rendered across the cluster and streamed into the file, so no task holds a whole object in memory.
    Returns the written keys with their ``location`` and ``cuts``, the byte offsets between batches of pieces.
    """
    root_uri = to_arrow_uri(pieces.sparkSession, root)
    written_files = materialize(
        pieces.repartition(task_count(pieces.sparkSession), "object_key")
        .sortWithinPartitions("object_key", "piece_no", "text")
        .selectExpr("object_key", "binary(text) AS content")
        .mapInArrow(
            partial(_write_partition, root_uri),
            "object_key string, n_bytes bigint, cuts array<bigint>",
        )
    )
    return written_files.select("object_key", location(root_uri), "cuts")


def read_written_lines(written_files: DataFrame) -> DataFrame:
    """Read ``write_objects`` output as one row per ``object_key`` and ``line``. Pieces must hold whole lines."""
    return read_file_pieces(written_files).selectExpr(
        "object_key", r"explode(array_remove(split(text, '\n'), '')) AS line"
    )


def copy_objects(
    files: DataFrame, root: str, to_key: str = "object_key", suffix: bytes = b""
) -> None:
    """Copy stored files, or the ``csv_text`` of table rows, to ``root`` byte for byte and without a shuffle.

    Stored files are streamed, so they can be any size. ``modified_at`` is preserved where the file system
    supports it (local or mounted).
    """
    source_expr = (
        "location" if is_from_object_store(files) else "binary(csv_text) AS content"
    )
    mtime_expr = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', modified_at) AS micros"
    )
    copies = files.selectExpr(
        "object_key", f"{to_key} AS to_key", mtime_expr, source_expr
    )
    copies.mapInArrow(
        partial(_copy_partition, to_arrow_uri(files.sparkSession, root), suffix),
        "to_key string",
    ).count()


def put_object(
    filesystem: fs.FileSystem,
    path: str,
    chunks: Iterable[bytes],
    mtime_micros: int | None = None,
) -> list[int]:
    """Write one file atomically from within a task. Returns 0 followed by the end offset of each chunk."""
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    offsets = [0]
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for chunk in chunks:
            offsets.append(offsets[-1] + stream.write(chunk))
    if mtime_micros is not None and isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, ns=(1000 * mtime_micros, 1000 * mtime_micros))
    filesystem.move(temp_path, path)
    return offsets


def _path(root: str, key: str) -> str:
    # Allow an empty first segment: it comes from a blank client id and cannot resolve to another client's directory.
    if {"", ".", ".."} & set(key.removeprefix("/").split("/")):
        raise ValueError(
            f"object key {key!r} does not name a file inside its client's folder"
        )
    return f"{root}/{key}"


def _write_partition(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for key, group in groupby(
        chain.from_iterable(map(_concat_pieces_by_key, batches)), itemgetter(0)
    ):
        offsets = put_object(
            filesystem, _path(root, key), (chunk for _, chunk in group)
        )
        yield pa.record_batch(
            {"object_key": [key], "n_bytes": offsets[-1:], "cuts": [offsets]}
        )


def _concat_pieces_by_key(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Return each key in a sorted batch with its concatenated pieces."""
    key_runs = pc.run_end_encode(batch["object_key"])
    contents = batch["content"]
    contents_by_key = pa.ListArray.from_arrays(
        [0, *key_runs.run_ends.to_pylist()], contents
    )
    return zip(
        key_runs.values.to_pylist(),
        pc.binary_join(contents_by_key, pa.scalar(b"", contents.type)).to_pylist(),
    )


def _copy_partition(
    root_uri: str, suffix: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_filesystem = cache(fs.FileSystem.from_uri)

    def read_chunks(key: str, root_uri: str, n_bytes: int) -> Iterator[bytes]:
        source_fs, source_root = get_filesystem(root_uri)
        with open_with_size_check(source_fs, f"{source_root}/{key}", n_bytes) as file:
            yield from iter(partial(file.read, COPY_BYTES), b"")

    target_fs, target_root = get_filesystem(root_uri)
    for batch in batches:
        for row in batch.to_pylist():
            chunks = (
                [row["content"]]
                if "content" in row
                else read_chunks(row["object_key"], **row["location"])
            )
            put_object(
                target_fs,
                _path(target_root, row["to_key"]),
                chain(chunks, [suffix]),
                row["micros"],
            )
        yield batch.select(["to_key"])
