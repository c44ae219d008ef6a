"""Optimizer barriers that make Spark evaluate an expression once per row.

Predicate pushdown duplicates the expression that a filter tests, and whole-stage codegen fuses long
chains of projections into one generated method, which the JVM won't JIT-compile beyond 8,000 bytes.
Neither happens across a generator, so these helpers add one that yields exactly one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from stayline.functions import Expression, as_column


def evaluate_once(value: Expression) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it."""
    return explode(array(as_column(value)))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Start a new generated method for downstream operators, leaving rows unchanged. Blocks column pruning."""
    return df.selectExpr("inline(array(struct(*)))")
