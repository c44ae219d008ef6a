"""Helpers for building small input tables. All clients, members and values are synthetic test data."""

import os
import uuid
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayline.schemas import FEATURES, MEMBER_COLUMNS, TABLE_SCHEMAS

CSV_HEADER = ",".join(MEMBER_COLUMNS)
at = datetime.fromisoformat


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow input table from dicts or from tuples in column order. Omitted fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: list | pa.Table) -> str:
    """Append one Parquet file to each of the named tables in ``data_dir``."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        # Write to a hidden file and rename it so that a running stream never reads a partial file.
        temp_path = data_dir / f"{name}.parquet" / ".unfinished"
        pq.write_table(table, temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(data_dir)


def write_files(root: Path, files: dict[str, str]) -> str:
    for key, text in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(text.encode())
    return str(root)


def write_object_store(root: Path, data_dir: str) -> str:
    """Copy a dataset to ``root``, writing uploads and reports as individual object store files."""
    for name in TABLE_SCHEMAS:
        if name in ("raw_files", "report_files"):
            for key, modified_at, text in map(
                dict.values, read_stored_rows(data_dir, name)
            ):
                write_files(root, {key: text})
                os.utime(
                    root / key,
                    (0, modified_at.replace(tzinfo=timezone.utc).timestamp()),
                )
        else:
            write_tables(root, **{name: pq.read_table(f"{data_dir}/{name}.parquet")})
    return str(root)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(
        (tuple(row) for row in df.select(*columns or df.columns).collect()), key=repr
    )


def make_member(row_id: int, client_id: str = "ash", **overrides) -> dict:
    features = dict(zip(FEATURES, (12, 6.0, 5, 6, 1, 35, 30.0, -0.1)))
    return {
        "row_id": row_id,
        "client_id": client_id,
        "member_id": f"m{row_id}",
        **features,
        "churned": 0,
    } | overrides


def make_synthetic_members(
    client_id: str, count: int, first_row_id: int = 1, crossed: bool = False
) -> list[dict]:
    """Generate members who tend to churn at low velocity.

    With ``crossed``, churn follows an XOR of velocity and contract type, which is not linearly separable.
    """
    rng = np.random.default_rng(first_row_id)
    rows = []
    for row_id in range(first_row_id, first_row_id + count):
        velocity = round(rng.uniform(-1, 1), 4)
        is_monthly = int(rng.integers(2))
        churns = (
            (velocity < 0) == bool(is_monthly)
            if crossed
            else velocity + rng.normal(0, 0.2) < -0.3
        )
        rows.append(
            make_member(
                row_id,
                client_id,
                tenure_months=int(rng.integers(60)),
                avg_monthly_visits=round(rng.uniform(0, 20), 2),
                visits_last_30_days=int(rng.integers(20)),
                contract_type=is_monthly,
                age=int(rng.integers(18, 70)),
                membership_fee=float(rng.choice([19.99, 29.99, 45.0])),
                velocity=velocity,
                churned=int(churns != (rng.random() < 0.03)),
            )
        )
    return rows


def to_csv(members: list[dict]) -> str:
    lines = (
        ",".join("" if row[name] is None else str(row[name]) for name in MEMBER_COLUMNS)
        for row in members
    )
    return "\n".join([CSV_HEADER, *lines]) + "\n"


def make_linear_model(
    client_id: str, intercept: float = 0.0, **weights: float
) -> tuple:
    """Build a linear model on unscaled features. Unspecified weights default to zero."""
    return (
        client_id,
        intercept,
        [0.0] * 8,
        [1.0] * 8,
        [weights.get(name, 0.0) for name in FEATURES],
    )


def split(
    feature: str,
    threshold: float,
    low: int,
    high: int,
    cover: float,
    missing_low: bool = True,
) -> dict:
    return dict(
        feature=feature,
        threshold=threshold,
        low_child=low,
        high_child=high,
        missing_low=missing_low,
        cover=cover,
    )


def make_leaf(value: float, cover: float) -> dict:
    return {"cover": cover, "leaf_value": value}
