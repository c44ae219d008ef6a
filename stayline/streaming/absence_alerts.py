"""Raise an alert whenever a member has been absent for 30 days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from stayline.functions.dates import timestamp_literal
from stayline.operators.attendance import (
    IS_ON_TIME,
    MEMBER_KEY,
    ON_TIME_HOURS,
    WINDOW_DAYS,
)
from stayline.session import materialize, run_concurrently
from stayline.sinks.tables import write_table
from stayline.streaming.base import StreamJob

_ALERT_KEY = [*MEMBER_KEY, "last_visit_at"]
_ALERT_AT_EXPR = f"last_visit_at + INTERVAL {WINDOW_DAYS} DAYS AS alert_at"
_KEY_SCHEMA = "client_id string, member_id string, last_visit_at timestamp_ntz"


class AbsenceAlerts(StreamJob):
    """Detect gaps of more than 30 days between on-time visits in a ``checkins`` stream ordered by arrival.

    Such a gap cannot fit inside a 30-day tumbling window, so a member's visits are aggregated into *intervals*:
    the first and last visit of each window. Only intervals whose successor may still change are kept as state
    between micro-batches (in ``open_stretches``), which is one or two per member.

    The watermark trails the latest arrival by the 24 hours of allowed lateness, so an alert is never
    retracted. State is kept in a table rather than a session window because ``close`` must advance the
    watermark while no check-ins arrive, and a member's return must be recorded before the next session ends.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._alerts = self._table("alerts", f"{_KEY_SCHEMA}, alert_at timestamp_ntz")
        self._returns = self._table(
            "returns", f"{_KEY_SCHEMA}, returned_at timestamp_ntz"
        )
        self._open = self._table(
            "open_stretches",
            f"{_KEY_SCHEMA}, first_visit_at timestamp_ntz, returned_at timestamp_ntz, alerted boolean",
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        (max_received_at,) = batch.select(F.max("received_at")).first()
        if max_received_at is None:
            return
        visits = batch.filter(f"member_id IS NOT NULL AND {IS_ON_TIME}").selectExpr(
            *MEMBER_KEY,
            "checkin_at AS first_visit_at",
            "checkin_at AS last_visit_at",
            "false AS alerted",
        )
        # Micro-batches use even step numbers; odd ones are reserved for ``close``.
        step = 2 * batch_no
        previous_state = self._open.read_last(before=step).drop("returned_at")
        self._advance(
            visits.unionByName(previous_state),
            step,
            max_received_at - timedelta(hours=ON_TIME_HOURS),
        )

    def close(self, until: datetime) -> None:
        """Advance the watermark to ``until``, assuming all earlier visits have arrived, and raise the alerts due."""
        if steps := self._open.batches():
            step = steps[-1] | 1
            self._advance(self._open.read_last(before=step), step, until)

    def _advance(self, visits: DataFrame, step: int, watermark: datetime) -> None:
        member_window = Window.partitionBy(*MEMBER_KEY).orderBy("period")
        intervals = materialize(
            visits.groupBy(
                *MEMBER_KEY,
                expr(f"floor(unix_date(date(first_visit_at)) / {WINDOW_DAYS})").alias(
                    "period"
                ),
            )
            .agg(
                expr("min(first_visit_at) AS first_visit_at"),
                expr("max(last_visit_at) AS last_visit_at"),
                expr("bool_or(alerted) AS alerted_before"),
            )
            .withColumn("returned_at", lead("first_visit_at").over(member_window))
            .selectExpr(
                "*",
                _ALERT_AT_EXPR,
                f"alerted_before OR alert_at < least(returned_at, {timestamp_literal(watermark)}) AS alerted",
                f"coalesce(returned_at <= {timestamp_literal(watermark)}, false) AS settled",
            )
        )
        new_alerts = intervals.filter("alerted AND NOT alerted_before").select(
            *_ALERT_KEY, "alert_at"
        )
        finalized_returns = intervals.filter("alerted AND settled").select(
            *_ALERT_KEY, "returned_at"
        )
        run_concurrently(
            intervals.sparkSession,
            lambda: write_table(new_alerts, self._alerts.folder(step)),
            lambda: write_table(finalized_returns, self._returns.folder(step)),
        )
        open_intervals = intervals.filter("NOT settled").select(
            *_ALERT_KEY, "first_visit_at", "returned_at", "alerted"
        )
        write_table(open_intervals, self._open.folder(step))

    def alerts(self) -> DataFrame:
        """Return all alerts raised so far, with the member's next visit, if any, as ``returned_at``."""
        # The state table is written last, so it determines which steps are committed.
        steps = self._open.batches()
        pending_returns = (
            self._open.read_batches(steps[-1:])
            .filter("alerted")
            .select(*_ALERT_KEY, "returned_at")
        )
        returns = (
            self._returns.read_batches(steps)
            .drop("batch_no")
            .unionByName(pending_returns)
        )
        return (
            self._alerts.read_batches(steps)
            .drop("batch_no")
            .join(returns, _ALERT_KEY, "left")
        )

    def alerts_due(self, until: datetime) -> DataFrame:
        """Return the alerts before ``until`` as if ``close`` had been called, without persisting anything."""
        candidates = (
            self._open.read_last()
            .filter("NOT alerted")
            .selectExpr(*_ALERT_KEY, _ALERT_AT_EXPR, "returned_at")
        )
        due_alerts = candidates.filter("returned_at IS NULL OR alert_at < returned_at")
        return (
            self.alerts()
            .unionByName(due_alerts)
            .filter(f"alert_at < {timestamp_literal(until)}")
        )
