"""Descriptive statistics and data quality metrics for each client's member table, before any model is applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr, lit

from stayline.functions.members import is_complete, is_trainable
from stayline.functions.numbers import finite_or_null, round_half_even
from stayline.schemas import require_member_columns


def _churn_aggregates() -> list[Column]:
    labelled_count = "count_if(churned IN (0, 1))"
    churned_count = "count_if(churned = 1)"
    return [
        expr("count(*) AS total_members"),
        expr(f"{labelled_count} AS known_outcomes"),
        expr(f"{churned_count} AS churners"),
        round_half_even(
            f"try_divide({churned_count}, {labelled_count}) * 100", 2
        ).alias("churn_rate"),
        coalesce(F.sum(finite_or_null("membership_fee")), lit(0.0)).alias(
            "total_monthly_revenue"
        ),
    ]


def _lifetime_value_aggregates() -> list[Column]:
    avg_fee = avg(finite_or_null("membership_fee"))
    avg_tenure = avg("tenure_months")
    return [
        round_half_even(avg_fee, 2).alias("avg_monthly_fee"),
        round_half_even(avg_tenure, 1).alias("avg_tenure_months"),
        round_half_even(avg_fee * avg_tenure, 2).alias("avg_ltv"),
    ]


def churn_profile(members: DataFrame) -> DataFrame:
    """Compute member count, observed churn rate and monthly revenue per client, over all rows."""
    return members.groupBy("client_id").agg(*_churn_aggregates())


def lifetime_value(members: DataFrame) -> DataFrame:
    """Compute mean fee, mean tenure and lifetime value (the product of the unrounded means) per client."""
    return members.groupBy("client_id").agg(*_lifetime_value_aggregates())


def client_profile(members: DataFrame) -> DataFrame:
    """Compute the ``churn_profile`` and ``lifetime_value`` metrics in one pass."""
    return members.groupBy("client_id").agg(
        *_churn_aggregates(), *_lifetime_value_aggregates()
    )


def data_quality(members: DataFrame) -> DataFrame:
    """Count each client's rows with a null or duplicate member ID, incomplete features or no valid label."""
    require_member_columns(members)
    return (
        members.withColumn("complete", is_complete())
        .groupBy("client_id")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(member_id IS NULL) AS null_member_ids"),
            expr(
                "count(member_id) - count(DISTINCT member_id) AS repeated_member_rows"
            ),
            expr("count_if(age IS NULL) AS null_ages"),
            expr("count_if(NOT complete) AS incomplete_rows"),
            expr(
                "count_if(complete AND (churned IS NULL OR churned NOT IN (0, 1))) AS unlabelled_rows"
            ),
            expr("count_if(complete AND churned = 1) AS churners"),
            expr("count_if(complete AND churned = 0) AS stayers"),
        )
        .withColumn("trainable", is_trainable())
    )
