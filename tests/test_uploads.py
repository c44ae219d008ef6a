"""Test the stored output and rerun behaviour of the file upload and report document jobs."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from stayline.jobs.audit import get_latest_upload_files
from stayline.jobs.report_store import ReportStore
from stayline.jobs.upload_log import UploadLog
from stayline.plans.catalogue import discover_queries
from stayline.plans.portal.queries import access_grants, report_catalogue
from stayline.plans.uploads import queries
from stayline.sinks import batches
from stayline.sources.tables import read_table
from tests.building import (
    CSV_HEADER,
    to_csv,
    at,
    make_df,
    make_linear_model,
    make_member,
    collect_sorted_rows,
    read_stored_rows,
    write_files,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_query
from tests.odd_rows import report
from tests.stopping import stop_before_writing

NOON = at("2026-05-01 12:00")


@pytest.mark.parametrize(("table", "name"), [("report_files", "report_documents_load")])
def test_empty_files_on_disk_are_not_skipped(spark, odd_data, tmp_path, table, name):
    files = {
        key: text
        for key, _, text in map(dict.values, read_stored_rows(odd_data, table))
    }
    assert "" in files.values()
    store_dir = write_files(
        tmp_path / "the store",
        files | {"ash/raw/_SUCCESS": "", "ash/payloads/.x.part": "", "x": ""},
    )
    assert_same_rows(
        discover_queries()[name](spark, store_dir).toArrow(),
        run_reference_query(name, odd_data),
    )


def test_pii_gate_copies_clean_files_without_leaking_pii(spark, odd_data, output):
    findings_df = queries.pii_file_gate(spark, odd_data, output)
    screened_df = read_table(spark, f"{output}/screened", "raw_files")
    rejected_df = spark.read.parquet(f"{output}/rejected_files")
    assert collect_sorted_rows(screened_df, "object_key") == collect_sorted_rows(
        findings_df.filter("NOT rejected"), "object_key"
    )
    assert collect_sorted_rows(rejected_df, "object_key") == [
        ("birch/raw/renamed.csv",),
        ("cedar/raw/digits.csv",),
        ("cedar/raw/mail.csv",),
    ]
    assert "example.invalid" not in str(
        collect_sorted_rows(screened_df) + collect_sorted_rows(rejected_df)
    )


def test_pii_gate_truncates_screened_copy_of_newly_rejected_file(
    spark, tmp_path, output
):
    for text in (CSV_HEADER, f"{CSV_HEADER},email"):
        queries.pii_file_gate(
            spark,
            write_files(
                tmp_path / "store", {"ash/raw/a": CSV_HEADER, "ash/raw/b": text}
            ),
            output,
        )
    screened_df = read_table(spark, f"{output}/screened", "raw_files")
    assert collect_sorted_rows(screened_df, "object_key", "csv_text") == [
        ("ash/raw/a", CSV_HEADER),
        ("ash/raw/b", ""),
    ]
    assert collect_sorted_rows(get_latest_upload_files(screened_df), "object_key") == [
        ("ash/raw/a",)
    ]


@pytest.mark.parametrize(("name", "folder"), [("pii_file_gate", "screened")])
def test_job_refuses_to_overwrite_its_input(spark, odd_data, output, name, folder):
    job = discover_queries()[name]
    target_dir = f"{output}/{folder}"
    job(spark, odd_data, output)
    original_rows = read_stored_rows(target_dir, "raw_files")
    with pytest.raises(ValueError, match="own input"):
        job(spark, f"{target_dir}/", output)
    assert read_stored_rows(target_dir, "raw_files") == original_rows


def test_intake_stores_files_unchanged_and_logs_each_once(
    spark, odd_data, tmp_path, output
):
    files = read_stored_rows(odd_data, "raw_files")
    dir_without_log = write_tables(tmp_path / "data", raw_files=files)
    first_run_rows = queries.upload_intake(spark, dir_without_log, output).collect()
    assert sorted((row.upload_id, row.is_new) for row in first_run_rows) == [
        (upload_id, True) for upload_id in range(1, len(files) + 1)
    ]
    assert all(
        Path(output, "store", row["object_key"]).read_bytes()
        == row["csv_text"].encode()
        for row in files
    )
    expected = sorted((*row[:-1], False) for row in first_run_rows)
    assert (
        sorted(queries.upload_intake(spark, dir_without_log, output).collect())
        == expected
    )


def test_intake_preserves_upload_times_and_skips_rewrites_on_rerun_or_in_place(
    spark, sample_data, output
):
    def get_file_stats() -> dict:
        return {
            path: (path.stat().st_ino, path.stat().st_ctime_ns)
            for path in Path(output).glob("store/*/raw/*")
        }

    store_dir = f"{output}/store"
    version_columns = ("object_key", "modified_at")
    queries.upload_intake(spark, sample_data, output)
    original_stats = get_file_stats()
    queries.upload_intake(spark, sample_data, output)
    queries.upload_intake(spark, store_dir, output, store_dir)
    assert get_file_stats() == original_stats
    stored_df, source_df = (
        get_latest_upload_files(read_table(spark, folder, "raw_files"))
        for folder in (store_dir, sample_data)
    )
    assert collect_sorted_rows(stored_df, *version_columns) == collect_sorted_rows(
        source_df, *version_columns
    )


def test_only_newer_upload_overwrites_stored_file(spark, output):
    for day, text, expected in (
        (2, "first", "first"),
        (1, "older", "first"),
        (3, "newer", "newer"),
    ):
        files_df = make_df(
            spark, "raw_files", [("ash/raw/a", NOON.replace(day=day), text)]
        )
        UploadLog(spark, output).take_in(files_df, output)
        assert Path(output, "ash/raw/a").read_text() == expected


def test_uploads_with_same_filename_share_outcome_of_latest_version(
    spark, tmp_path, output
):
    uploads = []
    static_tables = {"linear_models": [make_linear_model("ash")], "rights_requests": []}
    versions = [
        (CSV_HEADER[:20], "missing_columns", None),
        (to_csv([make_member(1)] * 2), "scored", 2),
    ]
    for upload_id, (text, outcome, good_rows) in enumerate(
        [*versions, (to_csv([make_member(1)] * 5), "scored", 5)], 1
    ):
        uploads.append((upload_id, "a.csv", "ash", "PENDING", NOON))
        files = [("ash/raw/a.csv", NOON.replace(day=upload_id), text)]
        data_dir = write_tables(
            tmp_path / f"run{upload_id}",
            uploads=uploads,
            raw_files=files,
            **static_tables,
        )
        outcomes_df = queries.pending_upload_scoring(spark, data_dir, output)
        assert (
            collect_sorted_rows(outcomes_df, "outcome", "good_rows")
            == [(outcome, good_rows)] * upload_id
        )


def test_malformed_json_cannot_escape_wrapper_array(spark, tmp_path):
    # The non-empty suffixes intentionally corrupt the JSON.
    suffixes = [
        '],"x":[1',
        '],"ended":true}',
        "]}",
        ",{}",
        ',{"ended":true}]}',
        '],"documents":[{}',
        ",",
        "",
    ]
    files = [
        (f"ash/payloads/{n}.json", NOON, '{"meta":{"total_members":3}}' + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    loaded_df = discover_queries()["report_documents_load"](
        spark, write_tables(tmp_path, report_files=files)
    )
    assert [
        status
        for _, status in collect_sorted_rows(loaded_df, "filename", "load_status")
    ] == ["malformed"] * 7 + ["loaded"]


def test_file_with_gzip_extension_is_stored_unchanged(spark, output):
    UploadLog(spark, output).take_in(
        make_df(spark, "raw_files", [("ash/raw/members.csv.gz", NOON, CSV_HEADER)]),
        output,
    )
    assert Path(output, "ash/raw/members.csv.gz").read_bytes() == CSV_HEADER.encode()


def test_intake_rejects_path_traversal_into_another_client_folder(spark, output):
    with pytest.raises(PythonException, match="inside its client's folder"):
        UploadLog(spark, output).take_in(
            make_df(spark, "raw_files", [("ash/raw/../../birch/raw/x.csv", NOON, "")]),
            output,
        )


def test_merge_is_idempotent_and_deleted_uploads_are_not_restored(
    spark, odd_data, output
):
    for _ in range(2):
        assert_same_rows(
            queries.upload_review_merge(spark, odd_data, output).toArrow(),
            run_reference_query("upload_review_merge", odd_data),
        )
    assert (
        queries.upload_intake(spark, odd_data, output)
        .filter("filename = 'empty.csv'")
        .count()
        == 0
    )
    assert Path(output, "store/ash/raw/empty.csv").exists()


def test_merge_result_is_independent_of_request_batching(
    spark, odd_data, tmp_path, output
):
    static_tables = {
        table: read_stored_rows(odd_data, table)
        for table in ("uploads", "portal_users")
    }
    requests = read_stored_rows(odd_data, "portal_requests")
    # Requests 22 and 23 update the same upload in the same second and arrive out of order.
    for run, parity in enumerate((1, 0, 0)):
        batch = [request for request in requests if request["request_id"] % 2 == parity]
        data_dir = write_tables(
            tmp_path / f"run{run}", portal_requests=batch, **static_tables
        )
        merged_df = queries.upload_review_merge(spark, data_dir, output)
    assert_same_rows(
        merged_df.toArrow(), run_reference_query("upload_review_merge", odd_data)
    )


def test_interrupted_merge_recovers_after_intervening_intake(spark, odd_data, output):
    with stop_before_writing(batches, "upload_log/batch_no=1"):
        queries.upload_review_merge(spark, odd_data, output)
    new_uploads_df = queries.upload_intake(spark, odd_data, output).filter("is_new")
    merged_df = queries.upload_review_merge(spark, odd_data, output).join(
        new_uploads_df, "upload_id", "left_anti"
    )
    assert_same_rows(
        merged_df.toArrow(), run_reference_query("upload_review_merge", odd_data)
    )


def test_uncommitted_write_leaves_previous_log_intact(spark, odd_data, output):
    queries.upload_review_merge(spark, odd_data, output)
    Path(output, "upload_log/batch_no=1/_SUCCESS").unlink()
    original_df = read_table(spark, odd_data, "uploads")
    assert collect_sorted_rows(
        UploadLog(spark, output).current(), *original_df.columns
    ) == collect_sorted_rows(original_df)


def test_pending_uploads_are_scored_once_across_restart(spark, odd_data, output):
    with stop_before_writing(batches, "upload_outcomes"):
        queries.pending_upload_scoring(spark, odd_data, output)
    for _ in range(2):
        assert_same_rows(
            queries.pending_upload_scoring(spark, odd_data, output).toArrow(),
            run_reference_query("pending_upload_scoring", odd_data),
        )
    scores_df = spark.read.parquet(f"{output}/upload_scores")
    assert collect_sorted_rows(scores_df, "object_key", "record_no") == [
        ("ash/raw/plain.csv", 1),
        ("ash/raw/plain.csv", 2),
    ]
    retried_df = spark.read.parquet(f"{output}/upload_outcomes/batch_no=1")
    assert collect_sorted_rows(retried_df, "outcome") == [
        ("no_file",),
        ("no_model",),
        ("paused",),
    ]


def test_reloading_document_replaces_its_rows(spark, output):
    def make_document(name, *member_ids):
        return (
            f"ash/payloads/{name}.json",
            NOON,
            json.dumps(
                report(
                    "01/05/2026",
                    *({"member_id": member_id} for member_id in member_ids),
                )
            ),
        )

    store = ReportStore(spark, output)
    store.load(
        make_df(
            spark,
            "report_files",
            [make_document("a", 1, 2), make_document("b", 3), make_document("c", 4)],
        )
    )
    store.load(
        make_df(
            spark,
            "report_files",
            [make_document("a", 5), ("ash/payloads/b.json", NOON, "{")],
        )
    )
    assert collect_sorted_rows(store.entries(), "member_id", "entry_no") == [
        ("4", 1),
        ("5", 1),
    ]
    assert collect_sorted_rows(store.unreadable()) == [
        ("ash/payloads/b.json", "ash", "malformed")
    ]
    assert store.documents().count() == 3


def test_portal_reads_from_object_store_with_json_config(spark, tmp_path):
    # The account and its password hash are synthetic test data.
    config = {
        "users": {
            "bo": {"password_hash": "not-a-real-hash", "role": "admin"},
            "cy": {},
        },
        "client_access": {"bo": ["ash"], "no_account": ["ash"]},
    }
    document = json.dumps(report("01/05/2026"), indent=2)
    store_dir = write_files(
        tmp_path,
        {
            "config/users.json": json.dumps(config),
            "ash/payloads/old/a.json": document,
            "birch/payloads/b.json": document,
        },
    )
    assert collect_sorted_rows(read_table(spark, store_dir, "portal_users")) == [
        ("bo", "admin", None, ["ash"]),
        ("cy", None, None, None),
    ]
    assert collect_sorted_rows(
        report_catalogue(spark, store_dir), "username", "object_key"
    ) == [("bo", "ash/payloads/old/a.json")]


@pytest.mark.parametrize(
    "config",
    [None, "", "[]", '{"users": {"bo": {}}, "client_access": {"bo": ["ash"]}, '],
)
def test_missing_or_malformed_config_grants_no_access(spark, tmp_path, config):
    assert (
        access_grants(
            spark,
            write_files(
                tmp_path, {} if config is None else {"config/users.json": config}
            ),
        ).count()
        == 0
    )
