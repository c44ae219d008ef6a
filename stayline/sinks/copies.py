"""Copy input tables to another data folder in their source format: Parquet, or files by object key."""

from pyspark.sql import DataFrame

from stayline.functions.keys import RAW_FOLDER
from stayline.operators.skew import filter_files_by_key
from stayline.sinks.objects import copy_objects
from stayline.sinks.tables import save
from stayline.sources.objects import (
    is_from_object_store,
    list_objects,
    upload_size_bytes,
)
from stayline.sources.paths import make_folder
from stayline.sources.tables import read_files


def save_input(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Write an input table to ``data_dir`` and return the resulting table.

    A Parquet table is overwritten. Files are copied byte for byte, and existing files are never deleted.
    """
    if not is_from_object_store(df):
        return save(df, f"{data_dir}/{table_name}.parquet")
    make_folder(df.sparkSession, data_dir)
    copy_objects(df, data_dir)
    return read_files(df.sparkSession, data_dir, table_name)


def land_uploads(raw_files: DataFrame, store_dir: str) -> None:
    """Copy only uploads that are missing or outdated in the store, so a file never overwrites itself."""
    existing_files = list_objects(raw_files.sparkSession, store_dir, RAW_FOLDER)
    files_to_copy = (
        raw_files.select("object_key", "modified_at", upload_size_bytes(raw_files))
        .join(
            existing_files.selectExpr(
                "object_key", "modified_at AS landed_at", "location"
            ),
            "object_key",
            "left",
        )
        .filter(
            "if(landed_at = modified_at, n_bytes <> location.n_bytes, landed_at IS NULL OR landed_at < modified_at)"
        )
    )
    copy_objects(filter_files_by_key(raw_files, files_to_copy), store_dir)
