"""Skew-resistant joins, row numbering and latest-record deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from stayline.session import materialize, task_count

BROADCAST_BYTES = 32 * 2**20
SLICES_PER_TASK = 8
ROWS_PER_BLOCK = 10_000
# Maximum number of 64-bit words in the Bloom filter (134 million bits). Each is a row of two longs, 32 MB in total.
SIEVE_WORDS = 2**21


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of known size, with few rows per key, for joining to a table with many.

    Per-client and per-file tables grow over time, and Spark's size estimates for derived tables can be
    far too high or too low. The broadcast decision is therefore based only on the measured size.
    """

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize a table and measure its JSON-serialized size in the same job."""
        observation = Observation()
        row = struct(*(f"`{name}`" for name in table.columns))
        table = materialize(
            table.observe(
                observation, F.sum(octet_length(to_json(row))).alias("n_bytes")
            )
        )
        return cls(table, observation.get["n_bytes"] or 0)

    @classmethod
    def within(cls, table: DataFrame, n_bytes: int) -> "Lookup":
        """Materialize a table known not to exceed ``n_bytes``, such as the state of an iterative algorithm.

        A small table is collected to the driver instead of checkpointed, as broadcasting would collect it anyway.
        """
        if n_bytes > BROADCAST_BYTES:
            return cls(
                materialize(table.coalesce(task_count(table.sparkSession))), n_bytes
            )
        return cls(
            table.sparkSession.createDataFrame(table.toArrow(), table.schema), n_bytes
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the table with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return self.table.hint("broadcast" if self.is_small else "merge")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | Lookup,
    on: Sequence[str] = ("client_id",),
    how: str = "inner",
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Join ``lookup`` to ``df``, using a broadcast join if the lookup is small and a salted sort-merge join otherwise.

    Only hot keys are salted, in proportion to their row counts, so few lookup rows are replicated. The salt
    is a hash of ``spread_by``, which keeps it deterministic across task retries.
    """
    lookup = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if lookup.is_small:
        return df.join(lookup.hinted(), list(on), how)
    hot_keys = broadcast(_find_hot_keys(df, on))

    def add_salt(join_side: DataFrame, salt_expr: str) -> DataFrame:
        with_counts = (
            join_side.withColumn("_key", xxhash64(*on))
            .join(hot_keys, "_key", "left")
            .fillna(1, ["_salts"])
        )
        return with_counts.withColumn("_salt", expr(salt_expr)).drop("_key", "_salts")

    salted_df = add_salt(df, f"pmod(xxhash64({', '.join(spread_by)}), _salts)")
    replicated_lookup = add_salt(lookup.table, "explode(sequence(0L, _salts - 1))")
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def filter_files_by_key(
    files: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the files whose ``object_key`` is in ``keys`` (one row per key), or exclude them with ``left_anti``.

    ``keys`` is measured first, so file contents are shuffled only if the keys are too large to broadcast.
    """
    return files.join(Lookup.of(keys.select("object_key")).hinted(), "object_key", how)


def prefilter_by_keys(
    history: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``history`` with a Bloom filter of the keys in ``batch``, without shuffling ``history``.

    Each batch key sets one bit in a broadcast bitmap of bounded size. False positives increase with the
    batch size, so an exact join must follow. There are no false negatives.
    """

    def with_hash_bit(df: DataFrame) -> DataFrame:
        bit_index = f"pmod(xxhash64({', '.join(on)}), {64 * SIEVE_WORDS})"
        return df.selectExpr(
            "*",
            f"{bit_index} DIV 64 AS _word",
            f"shiftleft(1L, int({bit_index} % 64)) AS _bit",
        )

    # Cast the keys to the history schema, because equal numbers hash the same only if their types match.
    keys = batch.select(*on).to(history.select(*on).schema.toNullable())
    bitmap = with_hash_bit(keys).groupBy("_word").agg(bit_or("_bit").alias("_bits"))
    return (
        with_hash_bit(history)
        .join(broadcast(bitmap), "_word")
        .filter("(_bits & _bit) <> 0")
        .select(*history.columns)
    )


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with over ``1 / n_slices`` of all rows, using one salt per slice.

    There are always fewer hot keys than slices, so the result size is bounded regardless of the data.
    """
    n_slices = SLICES_PER_TASK * task_count(df.sparkSession)
    counts = materialize(df.groupBy(xxhash64(*on).alias("_key")).count())
    (total_rows,) = counts.selectExpr("coalesce(sum(count), 1)").first()
    return counts.selectExpr(
        "_key", f"ceil(count / {total_rows} * {n_slices}) AS _salts"
    ).filter("_salts > 1")


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[Column | str],
    output_column: str,
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without sorting a whole group in one task.

    Rows are range-partitioned and sorted, so a large group spans many tasks. A row's number is its position
    within its group and partition plus the group's row count in earlier partitions; the window runs only over
    those counts. Range boundaries are sampled, so the partitioned data is checkpointed before it is read twice.

    Args:
        group_by: non-null grouping columns; empty to number all rows globally.
        order: sort keys that uniquely order the rows within a group.
        output_column: name of the new bigint row number column.
        size: if given, the name of an additional column holding the group's row count.
    """
    df, group_keys = df.withColumn("_all", lit(0)), list(group_by) or ["_all"]
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order)
        .sortWithinPartitions(*group_by, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_keys)
    partition_offsets = (
        partitioned.groupBy(*group_keys, "_range")
        .agg(expr("count(*) AS _rows"), expr("min(_place) AS _first"))
        .withColumns(
            {
                "_through": F.sum("_rows").over(group_window.orderBy("_range")),
                "_size": F.sum("_rows").over(group_window),
            }
        )
    )
    return partitioned.join(
        Lookup.of(partition_offsets).hinted(), [*group_keys, "_range"]
    ).selectExpr(
        *(f"`{column}`" for column in df.columns if column != "_all"),
        f"_through - _rows + (_place - _first) + 1 AS {output_column}",
        *([f"_size AS {size}"] if size else []),
    )


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    row_number_column: str,
    value: str,
    output_column: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add an inclusive running total of ``value`` per group, ordered by ``row_number_column`` from ``number_rows``.

    Running totals are computed within blocks of consecutive rows, then offset by the total of all preceding blocks.
    """
    with_blocks = df.withColumn(
        "_block", expr(f"({row_number_column} - 1) DIV {rows_per_block}")
    )
    preceding_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        with_blocks.groupBy(*group_by, "_block")
        .agg(F.sum(value).alias("_total"))
        .select(
            *group_by,
            "_block",
            coalesce(F.sum("_total").over(preceding_blocks), lit(0)).alias("_carried"),
        )
    )
    block_window = Window.partitionBy(*group_by, "_block").orderBy(row_number_column)
    return (
        with_blocks.join(block_offsets, [*group_by, "_block"])
        .withColumn(output_column, col("_carried") + F.sum(value).over(block_window))
        .drop("_block", "_carried")
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls sort lowest), along with any ``aggregates``.

    Using an aggregation instead of a window shuffles only one row per key and task. Spark runs it as a
    sort aggregate, so grouping by a hash first avoids comparing IDs that share a prefix.
    """
    non_key_columns = ", ".join(
        f"`{column}`" for column in df.columns if column not in key
    )
    grouped = (
        df.withColumn("_hash", xxhash64(*key))
        .groupBy("_hash", *key)
        .agg(
            expr(
                f"max_by(struct({non_key_columns}), struct({', '.join(order)})) AS _latest"
            ),
            *aggregates,
        )
        .drop("_hash")
    )
    return grouped.select(
        *("_latest.*" if column == "_latest" else column for column in grouped.columns)
    )
