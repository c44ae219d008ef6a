"""Calibration and drift checks that indicate when a client's stored model needs retraining."""

from pyspark.sql import DataFrame, SparkSession

from stayline.models import monitoring, tuning
from stayline.models.candidates import MODEL_KINDS
from stayline.sources.tables import read_table, read_tables


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored model's probabilities and revenue at risk with actuals, in 10-percentage-point bins."""
    models = {
        name: read_table(spark, data_dir, kind.table)
        for name, kind in MODEL_KINDS.items()
    }
    return monitoring.compute_calibration(
        tuning.score_labelled(read_table(spark, data_dir, "member_snapshots"), models)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that have drifted from the training data of each client's logistic model."""
    return monitoring.compute_feature_drift(
        *read_tables(spark, data_dir, "member_snapshots", "linear_models")
    )
