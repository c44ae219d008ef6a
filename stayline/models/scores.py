"""Convert a model's log-odds to client-facing scores."""

from pyspark.sql import DataFrame

from stayline.functions.members import churn_probability, risk_level

SCORE_COLUMNS = ("row_id", "client_id", "member_id", "churn_probability", "risk_level")


def with_scores(df: DataFrame) -> DataFrame:
    """Add ``churn_probability`` and ``risk_level`` to rows with a ``margin``."""
    return df.withColumn("churn_probability", churn_probability()).withColumn(
        "risk_level", risk_level()
    )
