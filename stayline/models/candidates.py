"""Candidate model types for per-client model selection, and their hyperparameter grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from stayline.models import boosting, linear, logistic, trees
from stayline.schemas import BOOSTED_TREES, LOGISTIC_REGRESSION

Step = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ModelKind:
    """A model type's storage table and its evaluation, training, scoring and explanation functions."""

    table: str
    evaluate: Step
    train: Step
    score: Step
    explain: Step


# In order of preference: ties go to the simpler model.
MODEL_KINDS = {
    LOGISTIC_REGRESSION: ModelKind(
        "linear_models", logistic.evaluate, logistic.train, linear.score, linear.explain
    ),
    BOOSTED_TREES: ModelKind(
        "boosted_trees", boosting.evaluate, boosting.train, trees.score, trees.explain
    ),
}


def get_model_kind(model_name: str) -> ModelKind:
    """Look up a model type by name. Unknown types raise ``ValueError``, as client-facing scores must be explainable."""
    if model_name not in MODEL_KINDS:
        raise ValueError(
            f"no explanation exists for {model_name!r}; known kinds: {', '.join(MODEL_KINDS)}"
        )
    return MODEL_KINDS[model_name]


def model_tiebreak_key() -> Column:
    """Return a sort key that breaks ties by the position of ``model_name`` in ``MODEL_KINDS``."""
    return array_position(lit(list(MODEL_KINDS)), col("model_name"))


@dataclass(frozen=True)
class Candidate:
    """A model type and the hyperparameter grid to search."""

    model_name: str
    grid: Mapping[str, Sequence[float | int | str]]

    @property
    def kind(self) -> ModelKind:
        """The ``ModelKind`` used to fit and apply this candidate."""
        return get_model_kind(self.model_name)

    def settings(self) -> Column:
        """Explode the grid into one row per combination, ``setting_no`` from 1. The last parameter varies fastest."""

        def to_struct(setting_no: int, values: tuple) -> str:
            literals = (
                f"{value!r}D" if isinstance(value, float) else repr(value)
                for value in values
            )
            return f"struct({setting_no} AS setting_no, {', '.join(map('{} AS {}'.format, literals, self.grid))})"

        combinations = enumerate(product(*self.grid.values()), 1)
        return expr(
            f"inline(array({', '.join(to_struct(*combination) for combination in combinations)}))"
        )


def logistic_candidate(
    c: Sequence[float] = (1.0,), class_weight: Sequence[str] = ("none",)
) -> Candidate:
    """Build a logistic regression candidate. A larger ``c`` regularises less; ``class_weight`` is balanced or none."""
    if min(c) <= 0 or not set(class_weight) <= {"balanced", "none"}:
        raise ValueError("c must be above 0, and class_weight 'balanced' or 'none'")
    return Candidate(
        LOGISTIC_REGRESSION, {"c": tuple(map(float, c)), "class_weight": class_weight}
    )


def boosted_candidate(
    max_depth: Sequence[int] = (3,),
    n_trees: Sequence[int] = (100,),
    churner_weight: Sequence[float] = (1,),
    learning_rate: Sequence[float] = (0.1,),
) -> Candidate:
    """Build a gradient-boosted trees candidate. ``churner_weight`` multiplies each churner's loss."""
    grid = {
        "max_depth": max_depth,
        "n_trees": n_trees,
        "churner_weight": churner_weight,
        "learning_rate": tuple(map(float, learning_rate)),
    }
    if any(min(values) <= 0 for values in grid.values()):
        raise ValueError("all parameters of boosted trees must be above 0")
    return Candidate(BOOSTED_TREES, grid)


LOGISTIC_GRID = logistic_candidate(
    c=(0.01, 0.1, 1, 10), class_weight=("balanced", "none")
)
RECALL_LOGISTIC_GRID = logistic_candidate(
    c=(0.1, 1, 10), class_weight=("balanced", "none")
)
BOOSTED_GRID = boosted_candidate(
    max_depth=(3, 5), n_trees=(50, 100), churner_weight=(3, 5)
)
FULL_BOOSTED_GRID = boosted_candidate(
    max_depth=(3, 5, 7),
    n_trees=(100, 300, 500),
    churner_weight=(1, 3, 5),
    learning_rate=(0.01, 0.05, 0.1),
)
