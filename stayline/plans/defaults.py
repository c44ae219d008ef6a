"""Default dates and output locations for the named queries."""

from datetime import date, datetime, time

from pyspark.sql import SparkSession

from stayline.session import new_scratch_folder
from stayline.sources.paths import qualify_path

# Fixed dates keep results deterministic. The CLI passes the actual date; these defaults are for direct callers.
TODAY = date(2026, 6, 1)
# First and last monthly snapshots whose 30-day outcome is known as of ``TODAY``.
FIRST_SNAPSHOT = date(2025, 7, 1)
LAST_SNAPSHOT = date(2026, 5, 1)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch folder on the cluster's shared storage."""
    return output_dir.rstrip("/") if output_dir else new_scratch_folder(spark, "output")


def resolve_separate_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, subfolder: str
) -> str:
    """Resolve the output folder for a job that writes new versions of its input tables to ``subfolder``.

    Raises ``ValueError`` if that subfolder is ``data_dir``, as the job would overwrite its input.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if qualify_path(spark, f"{output_path}/{subfolder}") == qualify_path(
        spark, data_dir
    ):
        raise ValueError(
            f"the job would write over its own input in {data_dir}; choose another output folder"
        )
    return output_path


def resolve_store_folder(output_path: str, store_dir: str | None) -> str:
    """Return the object store root: ``store_dir`` if set, otherwise ``store`` under ``output_path``."""
    return store_dir.rstrip("/") if store_dir else f"{output_path}/store"


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``, used as the run timestamp for that day's jobs."""
    return datetime.combine(day, time.min)
