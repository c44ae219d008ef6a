"""Tests for tables written incrementally in numbered batches."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayline.sinks import batches
from stayline.sinks.batches import BatchTable, KeyHistory, UpsertTable
from stayline.sinks.tables import read_client, save_by_client
from tests.building import collect_sorted_rows


def test_upsert_keeps_latest_value_per_key_and_reads_from_last_snapshot(
    spark, output, monkeypatch
):
    monkeypatch.setattr(batches, "WHOLE_TABLE_EVERY", 3)
    schema = "note string, key int"
    table = UpsertTable(BatchTable(spark, output, schema), ["key"])
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    update_batches = [
        {1: "a", 2: "b"},
        {2: None},
        {3: "c"},
        {3: "d", 4: "e"},
        {},
        {4: "f"},
        {},
        {5: "g"},
    ]
    for batch_no, updates in enumerate(update_batches):
        updates_df = spark.createDataFrame(
            [(note, key) for key, note in updates.items()], schema
        )
        table.upsert(updates_df)
        if batch_no == 3:
            table.upsert(updates_df, batch_no)
        expected |= updates
        assert collect_sorted_rows(table.read(), "key", "note") == sorted(
            expected.items()
        )
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch_no=6",
        "batch_no=7",
    }
    assert collect_sorted_rows(
        table.read(among=spark.createDataFrame([(4,), (4,), (9,)], "key int"))
    ) == [("f", 4)]


def test_key_history_file_count_stays_bounded_over_100_batches(spark, output):
    history = KeyHistory(BatchTable(spark, output, "key bigint"), ["key"])
    committed_batches = set(range(100)) - {3, 70}
    input_file_counts = []
    for batch_no in range(100):
        input_file_counts.append(len(history.read(before=batch_no).inputFiles()))
        batch_dir = Path(history.table.folder(batch_no))
        batch_dir.mkdir(parents=True)
        pq.write_table(pa.table({"key": [batch_no]}), batch_dir / "part.parquet")
        if batch_no in committed_batches:
            (batch_dir / "_SUCCESS").touch()
    assert max(input_file_counts[50:]) <= 14
    assert sorted(key for (key,) in history.read(before=100).collect()) == sorted(
        committed_batches
    )


def test_read_client_handles_partitions_with_different_bucket_counts(
    spark, output, session_conf
):
    df = spark.range(200).selectExpr("string(id % 40) AS client_id", "id")
    for day, num_buckets in ((1, "3"), (2, "16")):
        session_conf("spark.stayline.clientBuckets", num_buckets)
        save_by_client(df, output, date(2026, 5, day))
    assert len(list(Path(output).glob("run_date=2026-05-01/client_bucket=*"))) == 3
    assert sorted(collect_sorted_rows(read_client(spark, output, "7"), "id")) == sorted(
        [(7,), (47,), (87,), (127,), (167,)] * 2
    )
