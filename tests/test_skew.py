"""Tests that skew-safe operators match standard joins, windows and aggregations while balancing partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, row_number, spark_partition_id

from stayline.operators import skew
from stayline.operators.attendance import deduplicate_visits
from stayline.operators.skew import (
    join_lookup,
    get_latest_per_key,
    number_rows,
    with_running_total,
)
from tests.building import collect_sorted_rows


@pytest.fixture
def skewed(spark, session_conf, monkeypatch):
    """Return a DataFrame where half the rows share one client and value, with broadcasts and coalescing disabled."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    session_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session_conf("spark.sql.shuffle.partitions", "11")
    return spark.range(3000, numPartitions=5).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'chain', string(id % 37)) AS client_id",
        "if(id % 2 = 0, 1, hash(id) % 9) AS value",
    )


@pytest.mark.parametrize("within", [["client_id"], []])
def test_row_numbers_and_running_totals_match_window_functions(skewed, within):
    order_by = [desc("value"), "row_id"]
    numbered_df = with_running_total(
        number_rows(skewed, within, order_by, "place", size="size"),
        within,
        "place",
        "value",
        "total",
        64,
    )
    window = Window.partitionBy(*within)
    expected_df = skewed.select(
        "*",
        row_number().over(window.orderBy(*order_by)),
        count("*").over(window),
        F.sum("value").over(window.orderBy(*order_by)),
    )
    assert collect_sorted_rows(
        numbered_df, *skewed.columns, "place", "size", "total"
    ) == collect_sorted_rows(expected_df)


def test_number_rows_handles_empty_input(skewed):
    assert (
        number_rows(
            skewed.where("row_id < 0"), ["client_id"], ["row_id"], "place"
        ).count()
        == 0
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("chain", 1), ("chain", 2), ("5", 3), ("absent", 4)],
        "client_id string, tag int",
    )
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, how=how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "client_id", how))


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, capsys, monkeypatch, width, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 5000)
    df = spark.range(10).selectExpr("id AS row_id", "string(id) AS client_id")
    join_lookup(
        df, df.selectExpr("client_id", f"repeat(client_id, {width}) AS filler")
    ).explain()
    assert join in capsys.readouterr().out


def test_null_join_keys_are_distributed_across_partitions(skewed):
    null_keys_df = skewed.withColumn("client_id", expr("nullif(client_id, 'chain')"))
    joined_df = join_lookup(
        null_keys_df, skewed.groupBy("client_id").count(), how="left"
    )
    row_partitions = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(row_partitions) == 3000
    assert (
        row_partitions[row_partitions.client_id.isna()]
        .task.value_counts(normalize=True)
        .max()
        < 0.3
    )


def test_hot_client_key_is_distributed_across_partitions(skewed):
    joined_df = join_lookup(skewed, skewed.groupBy("client_id").count())
    numbered_df = number_rows(skewed, ["client_id"], ["value", "row_id"], "place")
    for result_df in (joined_df, numbered_df):
        row_partitions = result_df.withColumn("task", spark_partition_id()).toPandas()
        assert (
            row_partitions[row_partitions.client_id == "chain"]
            .task.value_counts(normalize=True)
            .max()
            < 0.6
        )


@pytest.mark.parametrize(("words", "most_rows"), [(1, 3000), (2**21, 310)])
def test_prefilter_keeps_all_matches_with_bounded_false_positives(
    spark, skewed, monkeypatch, words, most_rows
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    keys_df = spark.range(-50, 3000, 10).selectExpr("int(id) AS row_id")
    filtered_rows = collect_sorted_rows(
        skew.prefilter_by_keys(skewed, keys_df.union(keys_df), ["row_id"])
    )
    assert set(collect_sorted_rows(skewed.where("row_id % 10 = 0"))) <= set(
        filtered_rows
    )
    assert len(filtered_rows) == len(set(filtered_rows)) <= most_rows


def test_deduplicate_visits_balances_hot_member_across_partitions(skewed):
    checkins_df = skewed.selectExpr(
        "client_id", "'guest' AS member_id", "timestamp_seconds(row_id) AS checkin_at"
    )
    partition_sizes = (
        deduplicate_visits(checkins_df)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert (
        len(partition_sizes) == 11
        and partition_sizes.max() < 1.3 * partition_sizes.mean()
    )


def test_get_latest_per_key_returns_entire_latest_row(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 1, None), ("b", None, "y")],
        "key string, version int, note string",
    )
    assert collect_sorted_rows(
        get_latest_per_key(df, ["key"], ["version"], expr("count(*) AS n"))
    ) == [
        ("a", 1, None, 2),
        ("b", None, "y", 1),
    ]


@pytest.mark.parametrize("n_bytes", [1_000, skew.BROADCAST_BYTES + 1])
def test_lookup_of_known_size_preserves_rows_below_and_above_broadcast_threshold(
    spark, n_bytes
):
    source_df = spark.range(5).selectExpr(
        "id", "array(id / 3, NULL) AS thirds", "nullif(string(id), '2') AS name"
    )
    for df in (source_df, source_df.where("id < 0")):
        lookup_df = skew.Lookup.within(df, n_bytes).table
        assert lookup_df.dtypes == df.dtypes and collect_sorted_rows(
            lookup_df
        ) == collect_sorted_rows(df)
