"""Normalization of user-entered text and display formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_number,
    lit,
    lower,
    nullif,
    replace,
    substr,
    substring,
    upper,
    when,
)

from stayline.functions import Expression, as_column
from stayline.functions.numbers import round_half_even

ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
MISSING_PLACEHOLDER = "—"


def trim_whitespace(text: Expression) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` strips only spaces."""
    return btrim(as_column(text), lit(ASCII_WHITE_SPACE))


def normalize_text(text: Expression) -> Column:
    """Trim and lowercase text for username and membership type lookups."""
    return lower(trim_whitespace(text))


def capitalize(text: Expression) -> Column:
    """Uppercase the first character and lowercase the rest."""
    text = as_column(text)
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def text_or_default(text: Expression, default: str) -> Column:
    """Replace null or empty text with ``default``."""
    return coalesce(nullif(as_column(text), lit("")), lit(default))


def format_fixed_point(value: Expression, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` places and no thousands separator. Propagates nulls."""
    return replace(format_number(round_half_even(value, decimals), decimals), lit(","))


def format_pounds(amount: Expression) -> Column:
    """Format an amount in pounds, such as ``£1,234.50`` or ``£-5.00``."""
    return concat(lit("£"), format_number(round_half_even(amount, 2), 2))


def format_percent(value: Expression) -> Column:
    """Format a percentage with one decimal, such as ``84.0%``."""
    return concat(format_fixed_point(value, 1), lit("%"))


def format_signed(value: Expression, decimals: int) -> Column:
    """Format a number with the sign of its unrounded value, such as ``+0.000``; zero has no sign."""
    value = as_column(value)
    sign = when(value > 0, "+").when(value < 0, "-").otherwise("")
    return concat(sign, format_fixed_point(F.abs(value), decimals))
