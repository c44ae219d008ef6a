"""Upload log operations: new entries, admin changes, the review queue and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from stayline.functions.keys import client_from_key, raw_filename, raw_key
from stayline.functions.text import normalize_text
from stayline.operators.access import IS_ADMIN
from stayline.operators.skew import join_lookup, number_rows
from stayline.sources.objects import upload_size_bytes

IS_LIVE = "upper(status) <=> 'LIVE'"
IS_PENDING = "upper(status) <=> 'PENDING'"


def upload_key() -> Column:
    """Build the ``object_key`` of the file referenced by a log row."""
    return raw_key("client_name", "filename").alias("object_key")


def with_upload_metadata(raw_files: DataFrame) -> DataFrame:
    """Add the ``client_name``, ``filename`` and ``uploaded_at`` columns used by the upload log."""
    return raw_files.withColumns(
        {
            "client_name": client_from_key(),
            "filename": raw_filename(),
            "uploaded_at": col("modified_at"),
        }
    )


def build_new_log_rows(
    raw_files: DataFrame, upload_log: DataFrame, last_id: int
) -> DataFrame:
    """Build a pending row for each unlogged file, assigning sequential IDs after ``last_id`` in upload order."""
    unlogged_files = (
        with_upload_metadata(raw_files)
        .select("object_key", "client_name", "filename", "uploaded_at")
        .join(
            upload_log.select("client_name", "filename").distinct(),
            ["client_name", "filename"],
            "left_anti",
        )
    )
    return number_rows(
        unlogged_files, [], ["uploaded_at", "object_key"], "place"
    ).selectExpr(
        f"place + ({last_id}) AS upload_id",
        "filename",
        "client_name",
        "'PENDING' AS status",
        "uploaded_at",
    )


def filter_authorised_changes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return admin requests that delete an upload or update it with a non-null status."""
    changes = requests.filter(
        "upload_id IS NOT NULL AND (route = 'delete' OR (route = 'update' AND new_status IS NOT NULL))"
    ).withColumn("username", normalize_text("username"))
    admins = users.filter(IS_ADMIN).select("username")
    return join_lookup(
        changes, admins, on=["username"], how="left_semi", spread_by=["request_id"]
    ).select("request_id", "requested_at", "route", "upload_id", "new_status")


def apply_changes(upload_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the stored log and return only the affected rows.

    ``changes`` must not contain duplicate or previously applied requests. Soft deletes are never reverted
    and status updates are last-write-wins by request time, so batches can be applied in any order.
    """
    update_struct = (
        "if(route = 'update', struct(requested_at, request_id, new_status), NULL)"
    )
    changes_by_upload = changes.groupBy("upload_id").agg(
        expr("bool_or(route = 'delete') AS deletes"),
        expr("count_if(route = 'update') AS new_updates"),
        expr(f"max({update_struct}) AS last_update"),
    )
    current_struct = "struct(changed_at AS requested_at, change_id AS request_id, status AS new_status)"
    return (
        upload_log.join(changes_by_upload, "upload_id")
        .withColumn("in_force", expr(f"greatest({current_struct}, last_update)"))
        .selectExpr(
            "upload_id",
            "filename",
            "client_name",
            "in_force.new_status AS status",
            "uploaded_at",
            "updates + new_updates AS updates",
            "in_force.requested_at AS changed_at",
            "in_force.request_id AS change_id",
            "deleted OR deletes AS deleted",
        )
    )


def review_backlog(upload_log: DataFrame) -> DataFrame:
    """Count live, waiting and deleted uploads per client, from a log that includes soft-deleted rows."""
    is_waiting = f"NOT deleted AND NOT ({IS_LIVE})"
    return upload_log.groupBy("client_name").agg(
        expr(f"count_if(NOT deleted AND {IS_LIVE}) AS live_uploads"),
        expr(f"count_if({is_waiting}) AS waiting_uploads"),
        expr("count_if(deleted) AS deleted_uploads"),
        expr(f"min(uploaded_at) FILTER (WHERE {is_waiting}) AS oldest_waiting_at"),
    )


def review_queue(upload_log: DataFrame) -> DataFrame:
    """Rank all uploads newest first, adding each one's object key and available admin action."""
    return number_rows(
        upload_log, [], [desc_nulls_last("uploaded_at"), desc("upload_id")], "queue_no"
    ).select(
        "upload_id",
        "queue_no",
        "client_name",
        upload_key(),
        "uploaded_at",
        "status",
        expr("lower(status) AS badge"),
        expr(f"if({IS_LIVE}, 'PENDING', 'LIVE') AS next_status"),
        expr(f"if({IS_LIVE}, 'Undo Live', 'Mark Live') AS action_label"),
    )


def reconcile(upload_log: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Reconcile the upload log with the object store.

    Each key is classified as ``ok``, ``unlogged``, ``file_missing`` or ``overwritten``.
    """
    logged_files = upload_log.groupBy(upload_key()).agg(
        expr("count(*) AS log_rows"),
        expr("max(upload_id) AS last_upload_id"),
        expr("max_by(status, upload_id) AS last_status"),
    )
    stored_files = raw_files.select(
        "object_key", upload_size_bytes(raw_files).alias("file_bytes")
    )
    finding = (
        "CASE WHEN log_rows IS NULL THEN 'unlogged' WHEN file_bytes IS NULL THEN 'file_missing' "
        "WHEN log_rows > 1 THEN 'overwritten' ELSE 'ok' END"
    )
    return logged_files.join(stored_files, "object_key", "full").selectExpr(
        "object_key",
        f"{finding} AS finding",
        "coalesce(log_rows, 0) AS log_rows",
        "last_upload_id",
        "last_status",
        "file_bytes",
    )
