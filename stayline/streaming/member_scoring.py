"""Score member rows as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from stayline.functions.members import monthly_value_at_risk
from stayline.functions.numbers import round_half_even
from stayline.models import linear
from stayline.models.scores import SCORE_COLUMNS
from stayline.operators.watchlists import filter_at_risk
from stayline.session import run_concurrently
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.tables import write_table
from stayline.streaming.base import StreamJob

_ID_SCHEMA = "row_id bigint, client_id string, member_id string"
_WATCHLIST_SCHEMA = "churn_probability double, risk_level string, membership_fee double, short_term_var double, long_term_var double"
_TOTALS_SCHEMA = "client_id string, risk_level string, members bigint, watchlist_count bigint, total_short_term_var double"


class MemberScoring(StreamJob):
    """Score a ``member_snapshots`` stream with pretrained logistic regression models.

    Each micro-batch appends its at-risk members, unscorable rows and partial totals per risk tier. The
    totals are additive, so no streaming state is needed.
    """

    def __init__(
        self,
        models_df: DataFrame,
        folder: str,
        settings: AuditSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(models_df.sparkSession, folder)
        self._models = linear.prepare_models(models_df)
        self._settings = settings
        self._watchlist = self._table("watchlist", f"{_ID_SCHEMA}, {_WATCHLIST_SCHEMA}")
        self._unscored = self._table(
            "unscored", f"{_ID_SCHEMA}, reason string, unusable_features string"
        )
        self._totals = self._table("tier_totals", _TOTALS_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        scored_df = linear.score(batch_df, self._models).select(
            *SCORE_COLUMNS, "membership_fee"
        )
        is_at_risk = col("churn_probability") >= self._settings.threshold
        totals_df = scored_df.groupBy("client_id", "risk_level").agg(
            expr("count(*) AS members"),
            count_if(is_at_risk).alias("watchlist_count"),
            F.sum(when(is_at_risk, monthly_value_at_risk()).otherwise(0.0)).alias(
                "total_short_term_var"
            ),
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_table(
                filter_at_risk(scored_df, self._settings),
                self._watchlist.folder(batch_no),
            ),
            lambda: write_table(
                linear.find_unscorable_rows(batch_df, self._models),
                self._unscored.folder(batch_no),
            ),
            lambda: write_table(totals_df, self._totals.folder(batch_no)),
        )

    def watchlist(self) -> DataFrame:
        """Return all at-risk members identified so far."""
        return self._watchlist.read().drop("batch_no")

    def unscored(self) -> DataFrame:
        """Return the rows that could not be scored, with the reason."""
        return self._unscored.read().drop("batch_no")

    def tier_totals(self) -> DataFrame:
        """Return the member count, at-risk count and monthly value at risk per client and risk tier."""
        return (
            self._totals.read()
            .groupBy("client_id", "risk_level")
            .agg(
                expr("sum(members) AS members"),
                expr("sum(watchlist_count) AS watchlist_count"),
                round_half_even("sum(total_short_term_var)", 2).alias(
                    "total_short_term_var"
                ),
            )
        )
