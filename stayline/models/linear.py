"""Score members and explain their scores using logistic models in the ``linear_models`` schema.

All per-member work is a join and column arithmetic. Per-client statistics are joined to the models
first, so the member rows go through only one join.
"""

from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit

from stayline.functions.evaluation import add_codegen_barrier
from stayline.functions.members import is_complete, unusable_features
from stayline.models.scaling import compute_feature_stats, unpack_feature_arrays
from stayline.models.scores import with_scores
from stayline.models.shards import Record, map_records
from stayline.operators.skew import Lookup, join_lookup
from stayline.schemas import FEATURES, to_ddl
from stayline.session import task_count

# Correlation matrix eigenvalues below this fraction of the largest are rounding noise from collinear features.
_COLLINEARITY_TOLERANCE = 1e-12


def _margin(**overrides: str) -> Column:
    """Build the log-odds expression for an unpacked model. ``overrides`` maps features to replacement columns."""
    terms = (
        f"weights_{name} * ({overrides.get(name, name)} - means_{name}) / scales_{name}"
        for name in FEATURES
    )
    return expr(" + ".join(["intercept", *terms]))


def _unpack_models(models: DataFrame, *extra_array_columns: str) -> DataFrame:
    return unpack_feature_arrays(
        models, "means", "scales", "weights", *extra_array_columns
    )


def prepare_models(models: DataFrame | Lookup) -> Lookup:
    """Materialise and size the model lookup once, for reuse across ``score`` and ``find_unscorable_rows`` calls."""
    return (
        models
        if isinstance(models, Lookup)
        else Lookup.of(_unpack_models(models).withColumn("has_model", lit(True)))
    )


def score(members: DataFrame, models: DataFrame | Lookup) -> DataFrame:
    """Score complete rows of clients with a model, adding ``margin``, ``churn_probability`` and ``risk_level``."""
    joined = join_lookup(members.filter(is_complete()), prepare_models(models))
    return with_scores(joined.select(*members.columns, _margin().alias("margin")))


def find_unscorable_rows(members: DataFrame, models: DataFrame | Lookup) -> DataFrame:
    """Return the rows that ``score`` excludes, with the ``reason`` and the names of any unusable features."""
    return (
        join_lookup(members, prepare_models(models), how="left")
        .filter(isnull("has_model") | ~is_complete())
        .select(
            "row_id",
            "client_id",
            "member_id",
            expr("if(has_model, 'incomplete_features', 'no_model') AS reason"),
            unusable_features().alias("unusable_features"),
        )
    )


def score_without_age(
    members: DataFrame, models: DataFrame, use_client_mean: bool = True
) -> DataFrame:
    """Score members like ``score``, imputing missing ages and adding ``age_used`` and ``age_source``.

    The imputed value is the mean age of the client's members. It falls back to the model's stored mean if the
    client provides no ages or ``use_client_mean`` is false.
    """
    if use_client_mean:
        mean_ages = members.groupBy("client_id").agg(expr("avg(age) AS client_age"))
        models = models.join(mean_ages, "client_id", "left")
    else:
        models = models.withColumn("client_age", expr("double(NULL)"))
    required_features = [name for name in FEATURES if name != "age"]
    return with_scores(
        join_lookup(
            members.filter(is_complete(required_features)), _unpack_models(models)
        )
        .withColumn("age_used", expr("coalesce(age, client_age, means_age)"))
        .select(
            *members.columns,
            "age_used",
            expr(
                "nvl2(age, 'given', nvl2(client_age, 'client_mean', 'model_mean')) AS age_source"
            ),
            _margin(age="age_used").alias("margin"),
        )
    )


def explain(members: DataFrame, models: DataFrame) -> DataFrame:
    """Score members and add per-feature ``contributions`` to the log-odds, relative to ``base_margin``.

    The baseline is the client's average scored member, not the mean that is stored with the model.
    """
    complete_rows = members.filter(is_complete())
    client_means = compute_feature_stats(complete_rows).selectExpr(
        "client_id", "means AS centres"
    )
    models_with_baseline = _unpack_models(
        models.join(client_means, "client_id"), "centres"
    ).withColumn(
        "base_margin", _margin(**{name: f"centres_{name}" for name in FEATURES})
    )
    contribution_exprs = (
        f"weights_{name} * ({name} - centres_{name}) / scales_{name}"
        for name in FEATURES
    )
    return with_scores(
        join_lookup(complete_rows, models_with_baseline).select(
            *members.columns,
            _margin().alias("margin"),
            "base_margin",
            expr(f"array({', '.join(contribution_exprs)}) AS contributions"),
        )
    )


def explain_correlated(members: DataFrame, models: DataFrame) -> DataFrame:
    """Return Shapley ``contributions`` that account for feature correlation, for every scored ``row_id``.

    A feature coalition's value is the margin that a least-squares fit predicts from those features alone. That is
    linear in the row, and so are the Shapley values: one 8 x 8 attribution matrix per client, derived from
    covariances aggregated in Spark, maps any member's centred features to their contributions.
    """
    complete_rows = members.filter(is_complete())
    covariances = ", ".join(
        f"covar_pop({first}, {second})" for first, second in combinations(FEATURES, 2)
    )
    stats = compute_feature_stats(
        complete_rows, expr(f"array({covariances}) AS covariances")
    ).selectExpr("client_id", "means AS centres", "deviations", "covariances")
    array_columns = ["centres", *(f"to_{name}" for name in FEATURES)]
    attribution_matrices = map_records(
        models.join(stats, "client_id").repartition(task_count(members.sparkSession)),
        _compute_attribution_matrix,
        to_ddl({"client_id": "string"} | dict.fromkeys(array_columns, "array<double>")),
    )
    centred_columns = {
        f"centred_{name}": expr(f"coalesce({name} - centres_{name}, 0D)")
        for name in FEATURES
    }
    contribution_exprs = (
        " + ".join(f"to_{target}_{name} * centred_{name}" for name in FEATURES)
        for target in FEATURES
    )
    return add_codegen_barrier(
        join_lookup(
            complete_rows, unpack_feature_arrays(attribution_matrices, *array_columns)
        )
        .withColumns(centred_columns)
        .selectExpr(
            "row_id",
            "client_id",
            f"array({', '.join(contribution_exprs)}) AS contributions",
        )
    )


def _compute_attribution_matrix(client: Record) -> Record:
    n_features = len(FEATURES)
    stddevs = np.array(client["deviations"])
    inv_stddevs = np.divide(1.0, stddevs, out=np.zeros(n_features), where=stddevs > 0)
    upper_cov = np.zeros((n_features, n_features))
    upper_cov[np.triu_indices(n_features, 1)] = client["covariances"]
    correlation = (upper_cov + upper_cov.T + np.diag(stddevs**2)) * np.outer(
        inv_stddevs, inv_stddevs
    )
    margin_cov = correlation @ (
        np.divide(client["weights"], client["scales"]) * stddevs
    )

    coalitions = (np.arange(2**n_features)[:, None] >> np.arange(n_features)) & 1
    pair_masks = coalitions[:, :, None] * coalitions[:, None, :]
    slopes = (
        np.linalg.pinv(
            correlation * pair_masks, _COLLINEARITY_TOLERANCE, hermitian=True
        )
        * pair_masks
    ) @ margin_cov

    # A coalition's Shapley weight is positive for features in it and negative for the rest. Its magnitude
    # depends on how many other features the coalition contains.
    weights = np.array(
        [
            1 / (n_features * comb(n_features - 1, n_others))
            for n_others in range(n_features)
        ]
    )
    signed_weights = (2 * coalitions - 1) * weights[
        coalitions.sum(axis=1, keepdims=True) - coalitions
    ]
    return client | {
        f"to_{name}": row
        for name, row in zip(FEATURES, signed_weights.T @ slopes * inv_stddevs)
    }
