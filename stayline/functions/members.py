"""Column expressions for member validation, churn probabilities and risk tiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, exp, expr, least

from stayline.functions import Expression, as_column
from stayline.functions.numbers import round_half_even
from stayline.schemas import FEATURES

MIN_ROWS_PER_CLASS = 10

# Risk tiers, most urgent first, each with its exclusive lower bound on churn probability.
TIER_FLOORS = {"CRITICAL": 90, "HIGH": 80, "ELEVATED": 70}
LOWEST_TIER = "MONITOR"
TIERS = (*TIER_FLOORS, LOWEST_TIER)


def _is_finite_sql(feature: str) -> str:
    return f"({feature} IS NOT NULL AND abs(double({feature})) < double('inf'))"


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    """Check that all features are non-null and finite. Never returns null, so it is safe to negate."""
    return expr(" AND ".join(_is_finite_sql(name) for name in features))


def is_labelled() -> Column:
    """Check that a row has complete features and a valid churn label."""
    return is_complete() & expr("churned IS NOT NULL AND churned IN (0, 1)")


def is_trainable() -> Column:
    """Check that a client has enough ``churners`` and ``stayers`` to fit and evaluate a model."""
    return least("churners", "stayers") >= MIN_ROWS_PER_CLASS


def unusable_features() -> Column:
    """Return the comma-separated names of a row's null or non-finite features."""
    return concat_ws(
        ",", *(expr(f"if({_is_finite_sql(name)}, NULL, '{name}')") for name in FEATURES)
    )


def probability(margin: Expression = "margin") -> Column:
    """Convert log-odds to a churn probability between 0 and 1."""
    return 1.0 / (1.0 + exp(-as_column(margin)))


def churn_probability(margin: Expression = "margin") -> Column:
    """Convert log-odds to a churn percentage with two decimals. Thresholds and tiers apply to this rounded value."""
    return round_half_even(100.0 / (1.0 + exp(-as_column(margin))), 2)


def risk_level(score: str = "churn_probability") -> Column:
    """Map a churn probability to its risk tier; a score exactly on a boundary belongs to the lower tier."""
    cases = " ".join(
        f"WHEN {score} > {lower_bound} THEN '{tier}'"
        for tier, lower_bound in TIER_FLOORS.items()
    )
    return expr(f"CASE {cases} ELSE '{LOWEST_TIER}' END")


def tier_no(level: str = "risk_level") -> Column:
    """Return a tier's 1-based rank, most urgent first, or null for an unknown tier."""
    cases = " ".join(f"WHEN '{tier}' THEN {rank}" for rank, tier in enumerate(TIERS, 1))
    return expr(f"CASE {level} {cases} END")


def monthly_value_at_risk() -> Column:
    """Compute next month's expected revenue loss for a member."""
    return round_half_even("churn_probability / 100 * membership_fee", 2)
