"""Rounding and safe division helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when

from stayline.functions import Expression, as_column


def round_half_even(value: Expression, decimals: int) -> Column:
    """Scale the double, round half to even and scale back.

    ``round`` and ``bround`` use the decimal representation instead and differ from numpy on values such as
    2.675. Adding zero normalizes negative zero.
    """
    scale = 10.0**decimals
    if isinstance(value, str):
        return expr(f"rint(({value}) * {scale}D) / {scale}D + 0D")
    return rint(value * scale) / scale + 0.0


def is_finite(value: Expression) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity. Propagates nulls."""
    return F.abs(as_column(value)) < float("inf")


def finite_or_null(value: Expression) -> Column:
    """Replace NaN and infinities with null so that aggregates and JSON output skip them."""
    return when(is_finite(value), as_column(value))


def ratio_or_zero(numerator: Expression, denominator: Expression) -> Column:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(as_column(numerator), as_column(denominator)), lit(0.0))
