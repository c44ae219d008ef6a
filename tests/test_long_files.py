"""Tests that parsing large files in chunks gives the same results as parsing them whole."""

import json
import random
from pathlib import Path

import pytest

from stayline.plans.catalogue import discover_queries
from stayline.sources import long_files
from stayline.sources.tables import read_files
from tests.building import (
    at,
    collect_sorted_rows,
    read_stored_rows,
    write_files,
    write_object_store,
    write_tables,
)
from tests.comparing import assert_same_rows, run_reference_query
from tests.odd_rows import report

QUERIES = discover_queries()
NOON = at("2026-05-01 12:00")


@pytest.fixture
def cut_small(monkeypatch, session_conf):
    """Return a function that forces all but tiny files to be read in chunks of the given size."""

    def configure_chunking(range_bytes: int, split_bytes: int = 100_000) -> None:
        monkeypatch.setattr(long_files, "LONG_FILE_BYTES", 100)
        monkeypatch.setattr(long_files, "RANGE_BYTES", range_bytes)
        session_conf("spark.sql.files.maxPartitionBytes", str(split_bytes))
        session_conf("spark.sql.files.openCostInBytes", "1")

    return configure_chunking


@pytest.mark.parametrize("name", ["pending_upload_scoring", "upload_reconciliation"])
@pytest.mark.parametrize(
    ("data", "split_bytes"), [("odd_data", 2_000), ("small_data", 20_000)]
)
def test_chunked_uploads_match_reference(
    spark, request, tmp_path, cut_small, name, data, split_bytes
):
    cut_small(1_000, split_bytes)
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        QUERIES[name](spark, write_object_store(tmp_path, data_dir)).toArrow(),
        run_reference_query(name, data_dir),
    )


@pytest.mark.parametrize(
    "name", ["stream_file_landing", "pii_file_gate", "upload_intake"]
)
def test_chunked_file_ingestion_matches_reference(
    spark, odd_data, tmp_path, cut_small, name
):
    cut_small(50)
    assert_same_rows(
        QUERIES[name](spark, write_object_store(tmp_path, odd_data)).toArrow(),
        run_reference_query(name, odd_data),
    )


@pytest.mark.parametrize(
    ("name", "folder"), [("upload_intake", "store"), ("pii_file_gate", "screened")]
)
def test_copy_preserves_bytes_and_modification_time(
    spark, odd_data, tmp_path, output, cut_small, name, folder
):
    cut_small(50)
    store = write_object_store(tmp_path / "store", odd_data)
    for filename, num_rows in (("short.csv", 1), ("long.csv", 99)):
        Path(store, "ash/raw", filename).write_bytes(
            ("member_id,fee\r\n" + "René,£45\r\n" * num_rows).encode("cp1252")
        )
    QUERIES[name](spark, store, output)
    for filename in ("short.csv", "long.csv"):
        original = Path(store, "ash/raw", filename)
        copy = Path(output, folder, "ash/raw", filename)
        assert copy.read_bytes() == original.read_bytes()
        assert copy.stat().st_mtime_ns // 1000 == original.stat().st_mtime_ns // 1000


@pytest.fixture(scope="module")
def published(spark, odd_data, tmp_path_factory) -> tuple[str, str]:
    """Write two runs' reports, an intentionally truncated report and edge-case documents to both a store and a table."""
    store = tmp_path_factory.mktemp("store")
    for day in ("2026-03-01", "2026-04-01"):
        QUERIES["report_publish"](spark, odd_data, str(store), at(day).date())
    truncated_json = (store / "ash/payloads/results_01_03_2026.json").read_text(
        encoding="utf-8"
    )[:-3]
    edge_case_files = {
        row["object_key"]: row["json_text"]
        for row in read_stored_rows(odd_data, "report_files")
    }
    write_files(store, edge_case_files | {"ash/payloads/cut.json": truncated_json})
    report_rows = [
        (str(path.relative_to(store)), NOON, path.read_text(encoding="utf-8"))
        for path in store.rglob("*.*")
    ]
    return str(store), write_tables(
        tmp_path_factory.mktemp("table"), report_files=report_rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "dashboard_watchlist_table",
        "watchlist_changes",
        "report_documents_load",
    ],
)
def test_chunked_reports_match_reference(spark, published, cut_small, name):
    cut_small(700)
    store, data_dir = published
    assert (
        read_files(spark, store, "report_files").filter("size(cuts) > 3").count() >= 2
    )
    assert_same_rows(
        QUERIES[name](spark, store).toArrow(), run_reference_query(name, data_dir)
    )


@pytest.mark.parametrize("range_bytes", [1, 37])
def test_malformed_reports_are_detected_regardless_of_chunking(
    spark, tmp_path, cut_small, range_bytes
):
    # Intentionally corrupt the documents by one character each.
    entries = (
        {"member_id": text, "membership_fee": 1.5}
        for text in ("a", '"],[', "\\", '\\"}', "é", '"watchlist":[')
    )
    valid_report = {
        "nested": {"watchlist": [1, 2]},
        "watchlist": list(entries),
        "meta": report("01/05/2026")["meta"],
    }
    rng, documents = random.Random(range_bytes), [
        json.dumps(valid_report),
        json.dumps(valid_report, indent=1, ensure_ascii=False),
    ]
    documents += [
        documents[0].replace("}, {", separator, 1) for separator in ("},, {", "} {")
    ] + [documents[0].replace("}]", "},]")]
    for text in documents[:2] * 60:
        position = rng.randrange(len(text))
        documents.append(
            text[:position] + rng.choice(["", *'",[]{}\\x']) + text[position + 1 :]
        )
    files = {f"ash/payloads/{index}.json": text for index, text in enumerate(documents)}
    table_dir = write_tables(
        tmp_path / "table",
        report_files=[(key, NOON, text) for key, text in files.items()],
    )
    store = write_files(tmp_path / "store", files)
    cut_small(range_bytes)

    loaded_rows = collect_sorted_rows(QUERIES["report_documents_load"](spark, store))
    assert loaded_rows == collect_sorted_rows(
        QUERIES["report_documents_load"](spark, table_dir)
    )
    status_by_file = {
        filename: load_status for _, _, filename, load_status, *_ in loaded_rows
    }
    assert [status_by_file[f"{index}.json"] for index in range(5)] == ["loaded"] * 2 + [
        "malformed"
    ] * 3
    for name in ("dashboard_kpis", "dashboard_watchlist_table"):
        assert collect_sorted_rows(QUERIES[name](spark, store)) == collect_sorted_rows(
            QUERIES[name](spark, table_dir)
        )
