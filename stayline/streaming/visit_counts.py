"""Maintain daily rolling 30-day visit counts for each member."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from stayline.operators.attendance import IS_ON_TIME, MEMBER_KEY, VISIT_KEY, WINDOW_DAYS
from stayline.operators.skew import prefilter_by_keys
from stayline.operators.visit_lists import fold_visits, unfold_visits
from stayline.sinks.batches import KeyHistory, UpsertTable
from stayline.sinks.tables import save
from stayline.streaming.base import StreamJob

_SPAN_SCHEMA = (
    "client_id string, member_id string, first_window_end date, counts array<bigint>"
)
_VISIT_LIST_SCHEMA = "client_id string, member_id string, checkin_at array<timestamp_ntz>, first_span int, last_span int"


def _first_span(timestamp_expr: str) -> str:
    """Return a SQL expression for the index of the earlier of the two spans that contain a timestamp."""
    return f"int(floor(unix_date(date({timestamp_expr})) / {WINDOW_DAYS})) - 1"


class VisitCounts(StreamJob):
    """Count the on-time visits of a ``checkins`` stream over sliding 30-day windows.

    A one-day slide would replicate each visit 30 times. Instead, a 60-day *span* slides by 30 days and stores
    the counts of the 30 windows that end in its second half, so each visit appears only twice.

    Watermarks advance only between micro-batches, so the state store would have to hold every visit in a backlog.
    Instead, each batch is stored as visit lists, and its members' spans are recomputed from the overlapping lists.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._lists = self._table("visit_lists", _VISIT_LIST_SCHEMA)
        self._spans = UpsertTable(
            self._table("visit_counts", _SPAN_SCHEMA), [*MEMBER_KEY, "first_window_end"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = stream_df.filter(f"member_id IS NOT NULL AND {IS_ON_TIME}").select(
            *VISIT_KEY
        )
        return fold_visits(on_time_df, MEMBER_KEY).selectExpr(
            "*",
            f"{_first_span('array_min(checkin_at)')} AS first_span",
            f"{_first_span('array_max(checkin_at)')} + 1 AS last_span",
        )

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        lists_df = save(batch_df, self._lists.folder(batch_no))
        min_span, max_span = map(
            lit, lists_df.selectExpr("min(first_span)", "max(last_span)").first()
        )
        if batch_no > 0:
            history_df = KeyHistory(
                self._lists, ["last_span", "first_span", *VISIT_KEY]
            ).read(before=batch_no)
            overlapping_df = history_df.filter(
                (col("last_span") >= min_span) & (col("first_span") <= max_span)
            )
            # Prefilter false positives are harmless: all of that member's lists pass, so their counts are unchanged.
            lists_df = lists_df.unionByName(
                prefilter_by_keys(overlapping_df, lists_df, MEMBER_KEY)
            )
        (n_visits,) = lists_df.selectExpr("coalesce(sum(size(checkin_at)), 0)").first()
        counts_sql = ", ".join(
            f"count_if(day BETWEEN {day} AND {day + WINDOW_DAYS - 1})"
            for day in range(WINDOW_DAYS)
        )
        first_span_sql = _first_span("checkin_at")
        spans_df = (
            unfold_visits(lists_df.select(*VISIT_KEY), MEMBER_KEY, n_visits)
            .withColumn(
                "span", expr(f"explode(array({first_span_sql}, {first_span_sql} + 1))")
            )
            .filter(col("span").between(min_span, max_span))
            .withColumn(
                "day", expr(f"unix_date(date(checkin_at)) - span * {WINDOW_DAYS}")
            )
            .groupBy(*MEMBER_KEY, "span")
            .agg(expr(f"array({counts_sql}) AS counts"))
            .selectExpr(
                *MEMBER_KEY,
                f"date_from_unix_date((span + 1) * {WINDOW_DAYS}) AS first_window_end",
                "counts",
            )
        )
        self._spans.upsert(spans_df, batch_no)

    def member_windows(self) -> DataFrame:
        """Return each member's ``visits`` in the 30 days before each ``window_end``, including open windows."""
        return _explode_windows(self._spans.read())

    def client_windows(self) -> DataFrame:
        """Aggregate ``member_windows`` by client and window."""
        # Range partitioning co-locates a small client's spans before the 30x explode, but still splits large clients.
        return (
            _explode_windows(
                self._spans.read().repartitionByRange(
                    "client_id", "first_window_end", "member_id"
                )
            )
            .groupBy("client_id", "window_end")
            .agg(
                expr("count(*) AS members"),
                expr("count_if(visits = 1) AS single_visit_members"),
                expr("sum(visits) AS visits"),
                expr("max(visits) AS most_visits"),
            )
        )


def _explode_windows(spans_df: DataFrame) -> DataFrame:
    return (
        spans_df.select("*", posexplode("counts").alias("place", "visits"))
        .filter("visits > 0")
        .selectExpr(
            *MEMBER_KEY, "date_add(first_window_end, place) AS window_end", "visits"
        )
    )
