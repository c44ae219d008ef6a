"""Column expressions composed of Spark's built-in functions, so they run inside generated JVM code."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

Expression = Column | str


def as_column(value: Expression) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value
