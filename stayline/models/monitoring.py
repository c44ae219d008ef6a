"""Monitor stored client models for calibration and feature drift. Each check is one aggregation over the members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
)

from stayline.functions.members import is_complete, monthly_value_at_risk
from stayline.models.scaling import compute_feature_stats
from stayline.schemas import FEATURES

CALIBRATION_BIN_WIDTH = 10
# A feature has drifted when its mean shifts by at least this many of the model's standard deviations
# and this many standard errors. The latter stops sampling noise in small clubs from triggering alerts.
DRIFT_DEVIATIONS = 0.25
DRIFT_STANDARD_ERRORS = 3.0


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed churn and lost fees per client, ``model_name`` and churn probability bin.

    Revenue at risk is probability times fee, so it relies on calibrated probabilities. Models that upweight
    churners rank members well but overestimate churn, which shows as a positive ``overstatement``.

    Args:
        scored: labelled rows with ``model_name`` and ``churn_probability``. A score of 100 falls in the top bin.
    """
    bin_start = least(
        floor(col("churn_probability") / CALIBRATION_BIN_WIDTH) * CALIBRATION_BIN_WIDTH,
        lit(100 - CALIBRATION_BIN_WIDTH),
    )
    return (
        scored.groupBy(
            "client_id", "model_name", bin_start.cast("int").alias("band_from")
        )
        .agg(
            count("*").alias("members"),
            F.sum("churned").alias("churners"),
            avg("churn_probability").alias("predicted_pct"),
            (avg("churned") * 100).alias("observed_pct"),
            F.sum(monthly_value_at_risk()).alias("predicted_monthly_loss"),
            F.sum(col("churned") * col("membership_fee")).alias(
                "observed_monthly_loss"
            ),
        )
        .withColumn("overstatement", col("predicted_pct") - col("observed_pct"))
    )


def compute_feature_drift(members: DataFrame, models: DataFrame) -> DataFrame:
    """Compare the means of current complete rows with the logistic model's training means, per client and feature.

    ``shift`` is in the model's standard deviations, and ``margin_shift`` is the resulting change in the average
    member's log-odds. No labels are needed, so drift can be detected before outcomes are known.
    """
    current_stats = compute_feature_stats(members.filter(is_complete())).select(
        "client_id",
        "n_rows",
        col("means").alias("current_mean"),
        col("deviations").alias("current_deviation"),
    )
    model_stats = models.select(
        "client_id",
        lit(list(FEATURES)).alias("feature"),
        col("means").alias("model_mean"),
        col("scales").alias("model_scale"),
        col("weights").alias("weight"),
    )
    feature_structs = arrays_zip(
        "feature",
        "model_mean",
        "model_scale",
        "current_mean",
        "current_deviation",
        "weight",
    )
    threshold = greatest(lit(DRIFT_DEVIATIONS), DRIFT_STANDARD_ERRORS / sqrt("n_rows"))
    return (
        current_stats.join(model_stats, "client_id")
        .select("client_id", "n_rows", inline(feature_structs))
        .withColumn(
            "shift", (col("current_mean") - col("model_mean")) / col("model_scale")
        )
        .withColumns(
            {
                "margin_shift": col("weight") * col("shift"),
                "has_drifted": F.abs("shift") >= threshold,
            }
        )
        .drop("weight")
    )
