"""Classification metrics derived from the four confusion matrix counts. Undefined metrics evaluate to 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stayline.functions import Expression, as_column
from stayline.functions.numbers import ratio_or_zero

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_counts(
    df: DataFrame, margin: Expression = "margin", by: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Count true and false positives and negatives, predicting churn where the margin is above 0."""
    return (
        df.withColumn("predicted", as_column(margin) > 0)
        .groupBy(*by)
        .agg(
            expr("count_if(predicted AND churned = 1) AS tp"),
            expr("count_if(predicted AND churned = 0) AS fp"),
            expr("count_if(NOT predicted AND churned = 1) AS fn"),
            expr("count_if(NOT predicted AND churned = 0) AS tn"),
        )
    )


def precision() -> Column:
    """Return the fraction of predicted churners who actually churned."""
    return ratio_or_zero("tp", "tp + fp")


def recall() -> Column:
    """Return the fraction of actual churners who were predicted to churn."""
    return ratio_or_zero("tp", "tp + fn")


def f_score(beta: float = 1.0) -> Column:
    """Return the F-beta score: the harmonic mean of precision and recall, with recall ``beta`` times as important."""
    weighted_tp = f"{1 + beta**2}D * tp"
    return ratio_or_zero(weighted_tp, f"{weighted_tp} + {beta**2}D * fn + fp")


METRICS = {
    "precision": precision,
    "recall": recall,
    "f1": f_score,
    "f2": lambda: f_score(2.0),
}


def classification_report(counts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return five rows per client: metrics for each class, accuracy, and the macro and weighted averages."""
    metric_names = ("precision", "recall", "f1")
    class_metrics = {
        "precision_0": ratio_or_zero("tn", "tn + fn"),
        "recall_0": ratio_or_zero("tn", "tn + fp"),
        "f1_0": ratio_or_zero("2 * tn", "2 * tn + fp + fn"),
        **{f"{metric}_1": METRICS[metric]() for metric in metric_names},
        "total": expr("tp + fp + fn + tn"),
    }
    entries = (
        ("0", "{0}_0", "tn + fp"),
        ("1", "{0}_1", "tp + fn"),
        ("accuracy", "(tp + tn) / total", "total"),
        ("macro avg", "({0}_0 + {0}_1) / 2", "total"),
        ("weighted avg", "({0}_0 * (tn + fp) + {0}_1 * (tp + fn)) / total", "total"),
    )
    stack_args = ", ".join(
        f"'{entry}', {', '.join(map(formula.format, metric_names))}, {support}"
        for entry, formula, support in entries
    )
    return counts.withColumns(class_metrics).selectExpr(
        "client_id",
        *extra_columns,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision_score, recall_score, f1_score, support)",
    )
