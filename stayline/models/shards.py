"""Co-locate a bounded shard of one client's rows with that client's models in a task.

Spark computes each client's shard count, hash-partitions its rows into shards and replicates the models to each.
The numpy code in the task therefore never sees more than one shard, however large the client is.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.operators.skew import Lookup, join_lookup
from stayline.schemas import FEATURES
from stayline.session import task_count

Record = dict[str, object]
ShardFunction = Callable[[pa.Table, pa.Table], pa.Table | list[Record]]

FAN_IN = 256
SHARD_ID_EXPR = "int(pmod(hash(row_id), shards))"


def to_feature_matrix(rows: pa.Table) -> np.ndarray:
    """Return the eight features as columns of a float64 matrix, with nulls as NaN."""
    return np.column_stack(
        [rows[name].cast(pa.float64()).to_numpy() for name in FEATURES]
    )


def compute_confusion_counts(predicted: np.ndarray, churned: np.ndarray) -> np.ndarray:
    """Return the confusion counts ``tp``, ``fp``, ``fn`` and ``tn`` for one vector of predictions."""
    return np.bincount(3 - 2 * predicted - churned, minlength=4)


def cogroup(
    rows: DataFrame,
    models: DataFrame,
    key: str,
    function: ShardFunction,
    schema: str,
    waves: int = 1,
    per_client: bool = True,
) -> DataFrame:
    """Cogroup rows and models by client and the int column ``key``, and apply ``function`` to each group.

    More ``waves`` of smaller tasks balance the load when the per-row cost is high. If ``per_client`` is false, all
    clients with the same ``key`` are passed in one call, and keys from 0 up are assigned to tasks round-robin.
    """
    group_columns = ["client_id", key] if per_client else [key]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group_rows: pa.Table, group_models: pa.Table) -> pa.Table:
        result = (
            function(group_rows, group_models)
            if group_rows.num_rows and group_models.num_rows
            else []
        )
        return (
            result
            if isinstance(result, pa.Table)
            else pa.Table.from_pylist(result, arrow_schema)
        )

    def repartition_and_group(df: DataFrame):
        # toDF assigns new column IDs to avoid an ambiguous self-join, as both sides often derive from the same table.
        df, n_partitions = df.toDF(*df.columns), waves * task_count(df.sparkSession)
        partitioned = (
            df.repartition(n_partitions, *group_columns)
            if per_client
            else df.repartitionById(n_partitions, col(key))
        )
        return partitioned.groupBy(*group_columns)

    return (
        repartition_and_group(rows)
        .cogroup(repartition_and_group(models))
        .applyInArrow(process_group, schema)
    )


def map_shards(
    rows: DataFrame,
    models: DataFrame,
    shard_counts: DataFrame,
    function: ShardFunction,
    schema: str,
) -> DataFrame:
    """Call ``function`` for every shard of the clients in ``shard_counts`` (``client_id``, ``shards``)."""
    shard_lookup = Lookup.of(shard_counts)
    sharded_rows = join_lookup(rows, shard_lookup).withColumn(
        "shard", expr(SHARD_ID_EXPR)
    )
    replicated_models = join_lookup(
        models, shard_lookup, spread_by=models.columns[:2]
    ).withColumn("shard", expr("explode(sequence(0, int(shards) - 1))"))
    return cogroup(
        sharded_rows.drop("shards"), replicated_models, "shard", function, schema
    )


def map_records(
    records: DataFrame, function: Callable[[Record], Record], schema: str
) -> DataFrame:
    """Apply ``function`` to each row. Use only for whole models or packed shards, never for per-member rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [function(record) for record in batch.to_pylist()], arrow_schema
            )

    return records.mapInArrow(map_batches, schema)


def compute_partial_sums(
    blocks: DataFrame,
    function: Callable[[Record], list[Record]],
    by: Sequence[str],
    schema: str,
) -> DataFrame:
    """Map packed shards to records with an array of ``sums``, ready for ``sum_shards``.

    Records with the same ``by`` key are pre-aggregated within each Arrow batch to reduce the shuffle size.
    """
    schema = f"{schema}, shard int, sums binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = {}
            for record in chain.from_iterable(map(function, batch.to_pylist())):
                total = totals.setdefault(
                    tuple(record[name] for name in by), record | {"sums": 0}
                )
                total["sums"] += record["sums"]
            packed = [
                total | {"sums": total["sums"].tobytes()} for total in totals.values()
            ]
            yield pa.RecordBatch.from_pylist(packed, arrow_schema)

    return blocks.mapInArrow(aggregate_batches, schema)


def sum_shards(
    partials: DataFrame,
    by: Sequence[str],
    max_shards: int,
    finalize: Callable[[Record], Record],
    schema: str,
) -> DataFrame:
    """Sum the packed doubles from ``compute_partial_sums`` and apply ``finalize`` to each total.

    Rows in a group must match in all columns except ``shard`` and ``sums``. They are tree-aggregated in as many
    stages as needed so that no task receives more than ``FAN_IN`` of them.
    """

    def sum_by_key(
        rows: DataFrame,
        key: Sequence[str],
        function: Callable[[Record], Record],
        output_schema: StructType,
    ):
        arrow_schema = to_arrow_schema(output_schema)

        def sum_group(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(sums.as_buffer()) for sums in group["sums"])
            return pa.Table.from_pylist(
                [function(group[:1].to_pylist()[0] | {"sums": total.tobytes()})],
                arrow_schema,
            )

        return rows.groupBy(*key).applyInArrow(sum_group, output_schema)

    while max_shards > FAN_IN:
        bucketed = partials.withColumn("shard", expr(f"int(shard DIV {FAN_IN})"))
        partials = sum_by_key(bucketed, [*by, "shard"], dict, bucketed.schema)
        max_shards = ceil(max_shards / FAN_IN)
    return sum_by_key(partials, by, finalize, StructType.fromDDL(schema))
