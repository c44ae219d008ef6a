"""Read the input tables in a data directory, in batch or streaming mode.

A table is the Parquet file or directory ``{name}.parquet``. If it is missing, the data directory is treated as
the object store root: uploads are read from ``{client}/raw/``, reports from ``{client}/payloads/``
and portal users from ``config/users.json``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayline.functions.keys import PAYLOAD_FOLDER, RAW_FOLDER
from stayline.schemas import TABLE_SCHEMAS, require_member_columns
from stayline.session import create_empty_df
from stayline.sources.access_config import ACCESS_CONFIG_KEY, read_access_config
from stayline.sources.long_files import with_report_text, with_upload_text
from stayline.sources.objects import list_objects
from stayline.sources.paths import exists, literal

# Table name -> (subdirectory under each client, function that adds the file text to a listing).
_OBJECT_TABLES = {
    "raw_files": (RAW_FOLDER, with_upload_text),
    "report_files": (PAYLOAD_FOLDER, with_report_text),
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as Parquet in the data directory."""
    return exists(spark, f"{data_dir}/{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing table raises an error, or is empty if ``missing_ok``."""
    if not has_table(spark, data_dir, name):
        if name in _OBJECT_TABLES:
            return read_files(spark, data_dir, name)
        if name == "portal_users":
            return read_access_config(spark, f"{data_dir}/{ACCESS_CONFIG_KEY}")
        if missing_ok:
            return create_empty_df(spark, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``member_snapshots``, failing on missing columns, which the declared schema would fill with nulls."""
    require_member_columns(spark.read.parquet(f"{data_dir}/member_snapshots.parquet"))
    return read_table(spark, data_dir, "member_snapshots")


def read_files(
    spark: SparkSession, data_dir: str, name: str, client: str | None = None
) -> DataFrame:
    """Read ``raw_files`` or ``report_files``. With ``client``, only that client's directory is listed and read.

    Object store files also have a ``location`` and can be any size; see ``stayline.sources.long_files``.
    """
    if has_table(spark, data_dir, name):
        files = read_table(spark, data_dir, name)
        return (
            files
            if client is None
            else files.filter(col("object_key").startswith(f"{client}/"))
        )
    if not exists(spark, literal(data_dir)):
        raise FileNotFoundError(f"there is no data folder {data_dir}")
    folder, with_text = _OBJECT_TABLES[name]
    return with_text(list_objects(spark, data_dir, folder, client))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they arrive.

    Each micro-batch processes all available files, or the oldest ``files_per_batch`` of them. The limit allows a
    large backlog to be processed incrementally, provided its files were written in arrival order.
    """
    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
    )
    # The braces make the path a glob, which lets the streaming source accept a single file as well as a directory.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")
