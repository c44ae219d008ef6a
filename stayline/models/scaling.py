"""Per-client feature statistics used to standardise features for the logistic model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stayline.functions.members import is_labelled
from stayline.functions.numbers import round_half_even
from stayline.operators.skew import join_lookup
from stayline.schemas import FEATURES


def compute_feature_stats(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Aggregate complete rows into ``n_rows`` and arrays of ``means``, population ``deviations`` and ``scales``.

    Constant features are detected by comparing min and max, because floating-point error can make their standard
    deviation nonzero. They get their exact value as the mean, a standard deviation of 0 and a scale of 1.
    """

    def build_stat_array(constant_expr: str, default_expr: str) -> Column:
        template = f"if(min({{0}}) = max({{0}}), {constant_expr}, {default_expr})"
        return expr(f"array({', '.join(map(template.format, FEATURES))})")

    return df.groupBy(*by).agg(
        expr("count(*) AS n_rows"),
        build_stat_array("min({0})", "avg({0})").alias("means"),
        build_stat_array("0D", "stddev_pop({0})").alias("deviations"),
        build_stat_array("1D", "stddev_pop({0})").alias("scales"),
        *aggregates,
    )


def unpack_feature_arrays(df: DataFrame, *array_columns: str) -> DataFrame:
    """Replace each feature-ordered array column with one column per feature, such as ``means_age``.

    Unpacking per-client data before a join keeps bounds and null checks out of the code that Spark generates
    per member row, which would otherwise exceed the JVM's size limit for compilation.
    """
    element_exprs = (
        f"coalesce({column}[{i}], 0D) AS {column}_{name}"
        for column in array_columns
        for i, name in enumerate(FEATURES)
    )
    return df.selectExpr(f"* EXCEPT ({', '.join(array_columns)})", *element_exprs)


def scaler_stats(members: DataFrame) -> DataFrame:
    """Return scaling statistics over the labelled rows, with one row per client and feature."""
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, {i + 1} AS feature_no, n_rows, means[{i}] AS mean_value, "
        f"deviations[{i}] AS std_value, scales[{i}] AS scale_value)"
        for i, name in enumerate(FEATURES)
    )
    return compute_feature_stats(members.filter(is_labelled())).selectExpr(
        "client_id", f"inline(array({feature_structs}))"
    )


def weighted_feature_matrix(members: DataFrame) -> DataFrame:
    """Return labelled rows with standardised features and per-client balanced class weights."""
    labelled = members.filter(is_labelled())
    stats = compute_feature_stats(labelled, expr("count_if(churned = 1) AS churners"))
    return join_lookup(
        labelled, unpack_feature_arrays(stats.drop("deviations"), "means", "scales")
    ).select(
        "row_id",
        "client_id",
        "churned",
        expr(
            "n_rows / (2 * if(churned = 1, churners, n_rows - churners)) AS class_weight"
        ),
        *(
            round_half_even(f"({name} - means_{name}) / scales_{name}", 4).alias(
                f"{name}_z"
            )
            for name in FEATURES
        ),
    )
