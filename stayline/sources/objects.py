"""List and read object store files on the executors.

Uploads can have any name and size. Spark's file sources skip empty files and names that start with a
dot or an underscore, so this listing is the source of truth for which files exist.
"""

from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayline.functions import Expression, as_column
from stayline.session import materialize, task_count
from stayline.sources.paths import to_arrow_uri

# Non-data files created by writers: success markers, checksums and temporary files.
_MARKER_PATTERN = r"(?s)(\A|/)(_SUCCESS|\.[^/]*\.(crc|part)|_temporary/[0-9]+/.*)\z"


def list_files(
    spark: SparkSession, root: str, folder: str = "", client: str | None = None
) -> DataFrame:
    """Recursively list the files in ``{client}/{folder}`` as ``object_key``, ``modified_at`` and ``location``.

    Without a ``folder``, list every file under ``root``. Client directories are listed once, in parallel,
    and the result is repartitioned across the cluster. ``location`` is a struct of ``root_uri`` and ``n_bytes``.
    """
    root_uri = to_arrow_uri(spark, root)
    seed_df = spark.range(1, numPartitions=1)
    if client is None:
        clients = seed_df.mapInArrow(
            partial(_list_clients, root_uri, not folder), "client string"
        )
        clients = clients.repartition(task_count(spark), "client")
    else:
        clients = seed_df.select(lit(client).alias("client"))
    listing = clients.mapInArrow(
        partial(_list_client_files, root_uri, folder),
        "object_key string, modified_at timestamp_ntz, n_bytes bigint",
    )
    repartitioned = materialize(listing.repartition(task_count(spark), "object_key"))
    return repartitioned.select("object_key", "modified_at", location(root_uri))


def list_objects(
    spark: SparkSession, root: str, folder: str, client: str | None = None
) -> DataFrame:
    """Like ``list_files``, but exclude marker files."""
    return list_files(spark, root, folder, client).where(~is_marker())


def is_marker() -> Column:
    """Return whether ``object_key`` is a success marker, checksum or temporary file."""
    return col("object_key").rlike(_MARKER_PATTERN)


def location(root_uri: str) -> Column:
    """Build the ``location`` struct from ``root_uri`` and the ``n_bytes`` column."""
    return struct(lit(root_uri).alias("root_uri"), "n_bytes").alias("location")


def is_from_object_store(files: DataFrame) -> bool:
    """Return whether the rows come from an object store listing rather than a table."""
    return "location" in files.columns


def upload_size_bytes(raw_files: DataFrame) -> Column:
    """Return each upload's size as ``n_bytes``, without opening stored files."""
    return expr(
        "location.n_bytes"
        if is_from_object_store(raw_files)
        else "bigint(octet_length(csv_text))"
    ).alias("n_bytes")


def open_with_size_check(
    filesystem: fs.FileSystem, path: str, expected_size: int
) -> pa.NativeFile:
    """Open a file, raising ``OSError`` if its size has changed since it was listed."""
    file = filesystem.open_input_file(path)
    if file.size() != expected_size:
        file.close()
        raise OSError(f"{path} was replaced while it was being read")
    return file


def read_file_column(
    read_fn: Callable[..., object], return_type: str, *args: Expression
) -> Column:
    """Build a column that calls ``read_fn(file, *args)`` on the file at each row's ``object_key`` and ``location``.

    Evaluation is lazy: a file is opened only if the column is used and its row passes all filters.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def read_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        get_filesystem = cache(fs.FileSystem.from_uri)
        for columns in batches:
            for key, file_location, *values in zip(
                *(column.to_pylist() for column in columns)
            ):
                filesystem, root = get_filesystem(file_location["root_uri"])
                with open_with_size_check(
                    filesystem, f"{root}/{key}", file_location["n_bytes"]
                ) as file:
                    yield pa.array([read_fn(file, *values)], arrow_type)

    return arrow_udf(read_batches, return_type)(
        "object_key", "location", *map(as_column, args)
    )


def read_text(file: pa.NativeFile, start: int, end: int) -> str:
    """Read a byte range as UTF-8. Invalid bytes become replacement characters, so they cannot fail a load."""
    return file.read_at(end - start, start).decode(errors="replace")


def read_file_pieces(files: DataFrame, gap: int = 0) -> DataFrame:
    """Return one row per file and ``piece_no``, with the ``text`` between consecutive byte offsets in ``cuts``.

    Each piece starts ``gap`` bytes after its offset. Pieces are repartitioned across the cluster before being read.
    """
    ranges_expr = "transform(slice(cuts, 2, size(cuts)), (end, place) -> struct(cuts[place] AS start, end))"
    return (
        files.selectExpr(
            "* EXCEPT (cuts)", f"posexplode({ranges_expr}) AS (piece_no, piece)"
        )
        .repartition(task_count(files.sparkSession), "object_key", "piece_no")
        .withColumn(
            "text",
            read_file_column(read_text, "string", f"piece.start + {gap}", "piece.end"),
        )
        .drop("piece")
    )


def _list_clients(
    root_uri: str, files_too: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for _ in batches:
        entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
        names = [entry.base_name for entry in entries if files_too or not entry.is_file]
        yield pa.record_batch({"client": pa.array(names, pa.string())})


def _list_client_files(
    root_uri: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(root_uri)
    for client in (
        client for batch in batches for client in batch["client"].to_pylist()
    ):
        path_info = filesystem.get_file_info(f"{root}/{client}/{folder}".rstrip("/"))
        if path_info.type == fs.FileType.Directory:
            entries = filesystem.get_file_info(
                fs.FileSelector(path_info.path, recursive=True)
            )
        else:
            entries = [] if folder else [path_info]
        if files := [entry for entry in entries if entry.is_file]:
            yield pa.record_batch(
                {
                    "object_key": [
                        file.path.removeprefix(f"{root}/") for file in files
                    ],
                    "modified_at": pa.array(
                        [file.mtime_ns // 1000 for file in files], pa.timestamp("us")
                    ),
                    "n_bytes": [file.size for file in files],
                }
            )
