"""Compare Spark results against the equivalent reference queries run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stayline.plans.statements import load_sql_statement
from stayline.schemas import TABLE_SCHEMAS

# A mean on a half-penny boundary may round either way, depending on floating-point summation order.
ROUNDING_TOLERANCES = {
    "avg_risk_score": 0.01,
    "avg_monthly_fee": 0.01,
    "avg_ltv": 0.01,
    "monthly_recovery": 0.01,
    "annual_recovery": 0.12,
}


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query in DuckDB over the input tables in ``data_dir``, stored as Parquet files or directories."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            for pattern in (
                f"{data_dir}/{table}.parquet",
                f"{data_dir}/{table}.parquet/*.parquet",
            ):
                if conn.sql(f"SELECT file FROM glob('{pattern}')").fetchall():
                    conn.sql(
                        f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
                    )
        return conn.sql(load_sql_statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            tolerance = ROUNDING_TOLERANCES.get(name, 0) + 1e-9
            is_equal = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-10,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        (mismatch_indices,) = np.nonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        sample_indices = mismatch_indices[:2]
        assert not len(mismatch_indices), (
            name,
            len(mismatch_indices),
            actual.take(sample_indices).to_pylist(),
            expected.take(sample_indices).to_pylist(),
        )
