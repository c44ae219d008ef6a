"""Tests that the CLI runs a query on a data directory and saves the result."""

from pathlib import Path

from stayline.llm.__main__ import main
from tests.building import collect_sorted_rows, read_stored_rows


def test_rescan_with_same_ledger_is_idempotent(spark, small_data, tmp_path, output):
    ledger_listings, results = [], []
    for run in ("first", "second"):
        main(
            [
                "secret_findings",
                "--data",
                small_data,
                "--ledger",
                output,
                "--save",
                f"{tmp_path}/{run}",
            ]
        )
        ledger_listings.append(sorted(Path(output).iterdir()))
        results.append(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{run}")))
    assert ledger_listings[0] == ledger_listings[1]
    assert results[0] == results[1] != []


def test_chat_segments_outputs_three_segments_per_turn(spark, small_data, output):
    main(["chat_segments", "--data", small_data, "--save", output])
    (n_segments,) = spark.read.parquet(output).selectExpr("sum(size(segments))").first()
    assert n_segments == 3 * len(read_stored_rows(small_data, "conversations"))
