"""Ingest gate check-ins into a deduplicated visits table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, to_date

from stayline.functions.dates import month_start
from stayline.operators.attendance import IS_ON_TIME, VISIT_KEY
from stayline.operators.skew import prefilter_by_keys
from stayline.operators.visit_lists import fold_visits, unfold_visits
from stayline.schemas import TABLE_SCHEMAS
from stayline.session import materialize, run_concurrently
from stayline.sinks.batches import KeyHistory
from stayline.sinks.tables import write_table
from stayline.streaming.base import StreamJob

_COUNT_COLUMNS = ("accepted_rows", "duplicate_rows", "invalid_rows", "late_rows")
_INVALID_REASON_EXPR = (
    "CASE WHEN member_id IS NULL THEN 'no_member' WHEN checkin_at IS NULL THEN 'no_time' "
    "WHEN checkin_at > received_at THEN 'clock_ahead' END"
)


class CheckinIngest(StreamJob):
    """Classify the rows of a ``checkins`` stream, in arrival order, as visits, duplicates or invalid rows.

    A gate may resend a check-in months later, beyond any practical watermark, so rows are deduplicated
    against the visits table itself. Only the months present in the batch are read, and only the stored
    visits that could match the batch are shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        counts_schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        self._visits = self._table(
            "visits", f"{TABLE_SCHEMAS['checkins']}, visit_month date"
        )
        self._invalid = self._table(
            "invalid_checkins", f"{TABLE_SCHEMAS['checkins']}, fault string"
        )
        self._counts = self._table(
            "daily_counts", f"client_id string, received_on date, {counts_schema}"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("fault", expr(_INVALID_REASON_EXPR))

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        group_cols = ["client_id", to_date("received_at").alias("received_on")]
        received_df = materialize(
            batch_df.groupBy(*group_cols).agg(
                expr("count(*) AS all_rows"), expr("count(fault) AS invalid_rows")
            )
        )
        (n_rows,) = received_df.selectExpr("coalesce(sum(all_rows), 0)").first()
        visits_df = self._new_visits(batch_df, batch_no, n_rows)
        run_concurrently(
            batch_df.sparkSession,
            lambda: write_table(
                visits_df, self._visits.folder(batch_no), "visit_month"
            ),
            lambda: write_table(
                batch_df.filter("fault IS NOT NULL"), self._invalid.folder(batch_no)
            ),
        )
        accepted_df = (
            self._visits.read_batches([batch_no])
            .groupBy(*group_cols)
            .agg(
                expr("count(*) AS accepted_rows"),
                expr(f"count_if(NOT ({IS_ON_TIME})) AS late_rows"),
            )
        )
        counts_df = received_df.join(
            accepted_df, ["client_id", "received_on"], "left"
        ).fillna(0)
        counts_df = counts_df.withColumn(
            "duplicate_rows", expr("all_rows - invalid_rows - accepted_rows")
        )
        write_table(counts_df.drop("all_rows"), self._counts.folder(batch_no))

    def _new_visits(self, batch_df: DataFrame, batch_no: int, n_rows: int) -> DataFrame:
        valid_df = batch_df.filter("fault IS NULL").withColumn(
            "visit_month", month_start("checkin_at")
        )
        # Co-locate visits by client and day so that partial aggregation leaves few daily counts to shuffle.
        day_key = ["client_id", "visit_day"]
        lists_df = fold_visits(
            valid_df.selectExpr(
                *VISIT_KEY, "received_at", "date(checkin_at) AS visit_day"
            ),
            day_key,
        )
        incoming_df = unfold_visits(lists_df, day_key, n_rows).select(
            *VISIT_KEY, month_start("visit_day").alias("visit_month"), "received_at"
        )
        if batch_no == 0:
            return incoming_df
        (months,) = valid_df.select(collect_set("visit_month")).first()
        history_df = KeyHistory(self._visits, ["visit_month", *VISIT_KEY]).read(
            before=batch_no
        )
        existing_df = history_df.filter(col("visit_month").isin(months))
        return incoming_df.join(
            prefilter_by_keys(existing_df, valid_df, VISIT_KEY),
            [*VISIT_KEY, "visit_month"],
            "left_anti",
        )

    def visits(self) -> DataFrame:
        """Return the deduplicated visits, each with the time it was first received."""
        return self._visits.read().drop("batch_no")

    def invalid_rows(self) -> DataFrame:
        """Return the quarantined rows, with the rejection reason in ``fault``."""
        return self._invalid.read().drop("batch_no")

    def daily_counts(self) -> DataFrame:
        """Return row counts by outcome per client and arrival date. Accepted rows include late rows."""
        totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        return self._counts.read().groupBy("client_id", "received_on").agg(*totals)
