"""Apply the retention policy by writing every table without its expired rows."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayline.jobs.erasure import count_versions
from stayline.operators.history import model_benchmarks
from stayline.operators.rights import retention_terms, with_expiry
from stayline.operators.skew import Lookup
from stayline.session import run_concurrently
from stayline.sinks.copies import save_input
from stayline.sinks.tables import date_partition_path, save, write_table
from stayline.sources.objects import is_from_object_store
from stayline.sources.reports import readable_reports

RETAINED_FOLDER = "retained"


def purge_expired(
    engagements: DataFrame,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    run_date: date,
) -> DataFrame:
    """Write unexpired data to ``retained/`` and return expired and retained row counts per client and table.

    Expiry is evaluated as of ``run_date``. ``expired_model_benchmarks`` stores anonymous statistics of the expired
    reports and ``purge_records`` stores the returned counts, both partitioned by run date. The job is idempotent
    and does not modify its inputs.
    """
    spark = engagements.sparkSession
    terms = Lookup.of(retention_terms(engagements, tables["report_files"], run_date))

    def filter_by_expiry(name: str, table: DataFrame, expired: bool) -> DataFrame:
        return (
            with_expiry(table, name, terms)
            .filter(col("expired") == expired)
            .select(*table.columns)
        )

    def write_retained_rows(name: str) -> tuple[str, DataFrame, DataFrame]:
        written = save_input(
            filter_by_expiry(name, tables[name], expired=False),
            f"{output_dir}/{RETAINED_FOLDER}",
            name,
        )
        if is_from_object_store(written) and (
            stale := filter_by_expiry(
                name, written.select("object_key", "modified_at"), True
            ).first()
        ):
            raise FileExistsError(
                f"{RETAINED_FOLDER}/ still holds the expired {stale.object_key}; use a new output folder"
            )
        return name, tables[name], written

    def write_expired_benchmarks() -> None:
        reports = readable_reports(
            filter_by_expiry("report_files", tables["report_files"], expired=True),
            "model",
        )
        write_table(
            model_benchmarks(reports),
            date_partition_path(f"{output_dir}/expired_model_benchmarks", run_date),
        )

    _, *versions = run_concurrently(
        spark,
        write_expired_benchmarks,
        *(partial(write_retained_rows, name) for name in tables),
    )
    purge_counts = count_versions(versions).selectExpr(
        "owner AS client_id",
        "table_name",
        "rows_before - rows_after AS rows_expired",
        "rows_after AS rows_kept",
    )
    return save(
        purge_counts, date_partition_path(f"{output_dir}/purge_records", run_date)
    )
