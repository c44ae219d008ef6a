"""Tests for writing files by object key and reading them back."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from stayline.sinks import objects
from tests.building import collect_sorted_rows


@pytest.mark.parametrize("pieces_per_batch", [1, 3, 1000])
def test_lines_round_trip_regardless_of_batch_size(
    spark, output, session_conf, pieces_per_batch
):
    session_conf("spark.sql.execution.arrow.maxRecordsPerBatch", str(pieces_per_batch))
    lines = ["first", "é — £", "x", "a line that is longer than several ranges", "last"]
    keys = ["Zoë's gym & spa/payloads/a.json", "_x:y%20/payloads/[b].json"]
    chunks = [
        (key, -index, f"{line}\n")
        for key in keys
        for index, line in enumerate(reversed(lines))
    ]
    written_objects = objects.write_objects(
        spark.createDataFrame(chunks, "object_key string, piece_no int, text string"),
        output,
    )
    assert all(
        Path(output, key).read_text(encoding="utf-8").splitlines() == lines
        for key in keys
    )
    expected = sorted((key, line) for key in keys for line in lines)
    assert (
        sorted(collect_sorted_rows(objects.read_written_lines(written_objects)))
        == expected
    )


def test_read_fails_when_file_size_changes(spark, output):
    chunks_df = spark.createDataFrame(
        [("ash/raw/a", 0, "old\n")], "object_key string, piece_no int, text string"
    )
    written_objects = objects.write_objects(chunks_df, output)
    Path(output, "ash/raw/a").write_text("a newer version\n")
    with pytest.raises(PythonException, match="was replaced"):
        objects.read_written_lines(written_objects).collect()
