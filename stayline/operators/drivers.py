"""Derive each member's top churn drivers and each client's macro drivers from the eight feature ``contributions``.

Drivers are selected by sorting a small array within each row. They stay on the member's row, so ranking
them and adding them to the watchlist requires no window or join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    sort_array,
)

from stayline.functions.evaluation import add_codegen_barrier
from stayline.functions.numbers import round_half_even
from stayline.functions.wording import driver_label
from stayline.operators.watchlists import WATCHLIST_COLUMNS, build_ranked_watchlist
from stayline.schemas import FEATURES
from stayline.settings import DEFAULT_SETTINGS, DRIVERS_PER_MEMBER, AuditSettings

NOISE_DECIMALS = 9
IMPACT_DECIMALS = 4

_ID_COLUMNS = ("row_id", "client_id", "member_id")


def _denoise_contribution(contribution: str, denoise: bool = True) -> Column:
    return (
        round_half_even(contribution, NOISE_DECIMALS) if denoise else expr(contribution)
    )


def _driver_at(index_column: str) -> tuple[Column, Column, Column]:
    """Return the feature, its impact and whether it raises risk, based on the sign before the impact is rounded."""
    contribution = _denoise_contribution(f"get(contributions, {index_column})")
    feature = expr(f"get(array({', '.join(map(repr, FEATURES))}), {index_column})")
    return feature, round_half_even(contribution, IMPACT_DECIMALS), contribution > 0


def impact_columns(denoise: bool = True) -> list[Column]:
    """Return one ``{feature}_impact`` column per contribution, rounded to four decimals."""
    return [
        round_half_even(
            _denoise_contribution(f"get(contributions, {index})", denoise),
            IMPACT_DECIMALS,
        ).alias(f"{name}_impact")
        for index, name in enumerate(FEATURES)
    ]


def with_drivers(
    explained: DataFrame, top_n: int = DRIVERS_PER_MEMBER, denoise: bool = True
) -> DataFrame:
    """Add ``place_1``, ``place_2``, ...: the indices of the ``top_n`` contributions by absolute value.

    Ties go to the higher index. With ``denoise``, magnitudes are compared at nine decimals, so that
    floating-point noise is treated as a tie or as 0.
    """
    n_features = len(FEATURES)
    reversed_magnitudes = (
        F.abs(_denoise_contribution(f"get(contributions, {i})", denoise))
        for i in reversed(range(n_features))
    )
    ranked = explained.withColumns(
        {"_sizes": array(*reversed_magnitudes), "_found": lit(0)}
    )
    ranked = ranked.withColumn("_sorted", sort_array("_sizes"))
    for rank in range(1, top_n + 1):
        # Sorting doubles is several times faster than sorting structs, so sort the magnitudes and then look up
        # their positions. On a tie with the previous rank, resume the search after the previous match.
        magnitude = f"get(_sorted, {n_features - rank})"
        next_pos = f"_found + array_position(slice(_sizes, _found + 1, {n_features}), {magnitude})"
        pos = f"int(if({magnitude} = get(_sorted, {n_features - rank + 1}), {next_pos}, array_position(_sizes, {magnitude})))"
        ranked = ranked.withColumn("_found", expr(pos)).withColumn(
            f"place_{rank}", expr(f"{n_features} - _found")
        )
    return add_codegen_barrier(ranked.drop("_sizes", "_sorted", "_found"))


def driver_columns(top_n: int = DRIVERS_PER_MEMBER) -> list[Column]:
    """Return ``driver_k``, ``driver_k_impact`` and ``driver_k_label`` columns for the output of ``with_drivers``."""
    columns = []
    for rank in range(1, top_n + 1):
        feature, impact, raises_risk = _driver_at(f"place_{rank}")
        columns += [
            feature.alias(f"driver_{rank}"),
            impact.alias(f"driver_{rank}_impact"),
            driver_label(feature, raises_risk).alias(f"driver_{rank}_label"),
        ]
    return columns


def top_drivers(explained: DataFrame, top_n: int = DRIVERS_PER_MEMBER) -> DataFrame:
    """Return the top drivers in long format, one row per input row and ``driver_rank``."""
    exploded_indices = posexplode(
        array(*(f"place_{rank}" for rank in range(1, top_n + 1)))
    )
    feature, impact, raises_risk = _driver_at("place")
    return (
        with_drivers(explained.select(*_ID_COLUMNS, "contributions"), top_n)
        .select("*", exploded_indices.alias("above", "place"))
        .select(
            "row_id",
            expr("above + 1 AS driver_rank"),
            "client_id",
            "member_id",
            feature.alias("feature"),
            impact.alias("impact"),
            raises_risk.alias("raises_risk"),
        )
    )


def labelled_drivers(
    explained: DataFrame, top_n: int = DRIVERS_PER_MEMBER
) -> DataFrame:
    """Return the top drivers and their labels in wide format, one row per input row."""
    return with_drivers(explained.select(*_ID_COLUMNS, "contributions"), top_n).select(
        *_ID_COLUMNS, *driver_columns(top_n)
    )


def watchlist_with_drivers(
    explained: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the ranked watchlist with each member's drivers. Labels are added after the ranking shuffle."""
    projected = explained.select(
        *_ID_COLUMNS,
        "churn_probability",
        "risk_level",
        "membership_fee",
        "contributions",
    )
    top_n = settings.drivers_per_member
    return with_drivers(build_ranked_watchlist(projected, settings), top_n).select(
        *WATCHLIST_COLUMNS, *driver_columns(top_n)
    )


def macro_drivers(
    explained: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most frequent risk-increasing drivers among each client's members.

    Prevalence is relative to the input rows, which can be all members or only the watchlist. Each member
    has exactly one rank-1 driver, so counting those gives the denominator without a second pass. Window
    partitions hold at most eight rows per client.
    """
    client_window = Window.partitionBy("client_id")
    return (
        top_drivers(explained, settings.drivers_per_member)
        .groupBy("client_id", "feature")
        .agg(
            expr("count_if(impact > 0) AS members"),
            expr("avg(impact) FILTER (WHERE impact > 0) AS avg_impact"),
            expr("count_if(driver_rank = 1) AS first_for"),
        )
        .select(
            "client_id",
            "feature",
            row_number()
            .over(client_window.orderBy(desc("members"), "feature"))
            .alias("macro_rank"),
            "members",
            "avg_impact",
            driver_label("feature", "true").alias("label"),
            round_half_even(
                col("members") / F.sum("first_for").over(client_window) * 100, 1
            ).alias("prevalence_pct"),
        )
        .filter(f"members > 0 AND macro_rank <= {settings.macro_drivers}")
    )
