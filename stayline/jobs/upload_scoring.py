"""Process the queue of pending uploads: screen, validate and score each file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from stayline.models import linear
from stayline.operators.rights import asking_clients, rows_of
from stayline.operators.screening import screen_files
from stayline.operators.skew import join_lookup, filter_files_by_key
from stayline.operators.uploads import IS_PENDING, upload_key
from stayline.session import materialize
from stayline.settings import DEFAULT_SETTINGS, AuditSettings
from stayline.sinks.batches import BatchTable, FileLedger, UpsertTable
from stayline.sinks.tables import save_by_client, write_table
from stayline.sources.member_files import good_member_records

_COUNT_COLUMNS = ["good_rows", "scored_rows", "watchlist_count"]
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
_FILES_SCHEMA = f"object_key string, modified_at timestamp_ntz, {_COUNT_FIELDS}"
_OUTCOMES_SCHEMA = f"upload_id bigint, object_key string, outcome string, {_COUNT_FIELDS}, modified_at timestamp_ntz"
_SCORES_SCHEMA = (
    "object_key string, record_no bigint, client_id string, member_id string, "
    "churn_probability double, risk_level string"
)

# Other outcomes are retried, since a restriction may be lifted or a missing file or model may become available.
FINAL_OUTCOMES = ("scored", "personal_data", "missing_columns")


class UploadScoring:
    """Incremental scoring backed by ``upload_scores``, the ``scored_files`` ledger and ``upload_outcomes``.

    The tables share one folder and are written in that order. On restart, files with recorded scores are not
    rescored, and uploads with a final outcome also skip screening, until their file is replaced or their client
    restricts processing.
    """

    def __init__(
        self, models: DataFrame, folder: str, settings: AuditSettings = DEFAULT_SETTINGS
    ) -> None:
        spark = models.sparkSession
        self._models, self._settings = models, settings
        self._scores = BatchTable(spark, f"{folder}/upload_scores", _SCORES_SCHEMA)
        self._scored = FileLedger(spark, f"{folder}/scored_files", _FILES_SCHEMA)
        self._outcomes = UpsertTable(
            BatchTable(spark, f"{folder}/upload_outcomes", _OUTCOMES_SCHEMA),
            ["upload_id"],
        )

    def run(
        self, upload_log: DataFrame, raw_files: DataFrame, rights_requests: DataFrame
    ) -> DataFrame:
        """Process the unfinished pending uploads in ``upload_log`` and return the outcome of every pending upload."""
        pending = upload_log.filter(IS_PENDING).select(
            "upload_id", expr("client_name AS owner"), upload_key()
        )
        final_outcomes = self._outcomes.read().filter(
            col("outcome").isin(*FINAL_OUTCOMES)
        )
        unchanged = final_outcomes.join(
            raw_files, ["object_key", "modified_at"], "left_semi"
        )
        finished = rows_of(
            unchanged, asking_clients(rights_requests, "restrict"), "left_anti"
        )
        unfinished = pending.join(finished, "upload_id", "left_anti")
        classified = materialize(self._decide(unfinished, raw_files, rights_requests))
        self._score(
            raw_files, _distinct_object_keys(classified.filter("outcome = 'scored'"))
        )

        counts = self._scored.files().selectExpr(
            "object_key", "'scored' AS outcome", *_COUNT_COLUMNS
        )
        outcomes = join_lookup(
            classified,
            counts,
            on=["object_key", "outcome"],
            how="left",
            spread_by=["upload_id"],
        )
        self._outcomes.upsert(outcomes)
        return self.outcomes().join(pending, "upload_id", "left_semi")

    def outcomes(self) -> DataFrame:
        """Return the latest outcome of every processed upload."""
        return self._outcomes.read().drop("modified_at")

    def scores(self) -> DataFrame:
        """Return the scores of every scored file."""
        return self._scored.current_rows(self._scores, "record_no")

    def _decide(
        self, uploads: DataFrame, raw_files: DataFrame, rights_requests: DataFrame
    ) -> DataFrame:
        def left_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
            return join_lookup(
                df, lookup, on=[join_key], how="left", spread_by=["upload_id"]
            )

        paused_clients = asking_clients(rights_requests, "restrict").withColumn(
            "paused", lit(True)
        )
        clients_with_model = self._models.selectExpr(
            "client_id AS owner", "true AS has_model"
        )
        uploads = left_join(
            left_join(uploads, paused_clients, "owner"), clients_with_model, "owner"
        )
        # Do not read files from clients who restricted processing.
        files = filter_files_by_key(
            raw_files, _distinct_object_keys(uploads.filter("paused IS NULL"))
        )
        findings = screen_files(files).selectExpr(
            "object_key", "modified_at", "reason", "true AS has_file"
        )
        outcome_sql = (
            "CASE WHEN paused THEN 'paused' WHEN has_file IS NULL THEN 'no_file' WHEN reason IS NOT NULL THEN reason "
            "WHEN has_model IS NULL THEN 'no_model' ELSE 'scored' END"
        )
        uploads_with_findings = left_join(uploads, findings, "object_key")
        return uploads_with_findings.selectExpr(
            "upload_id", "object_key", "modified_at", f"{outcome_sql} AS outcome"
        )

    def _score(self, raw_files: DataFrame, object_keys: DataFrame) -> None:
        batch_no = self._scored.next_batch()
        version_columns = ["object_key", "modified_at"]
        file_versions = raw_files.select(*version_columns).join(
            object_keys, "object_key", "left_semi"
        )
        unscored = materialize(
            file_versions.join(self._scored.files(), version_columns, "left_anti")
        )
        records = good_member_records(filter_files_by_key(raw_files, unscored))
        records = materialize(records.withColumn("row_id", col("record_no")))
        scored = linear.score(records, self._models)
        scores = save_by_client(
            scored.select(
                "object_key",
                "record_no",
                "client_id",
                "member_id",
                "churn_probability",
                "risk_level",
            ),
            self._scores.folder(batch_no),
        )
        counts = (
            unscored.unionByName(
                records.select("object_key", "record_no"), allowMissingColumns=True
            )
            .unionByName(
                scores.select("object_key", "churn_probability"),
                allowMissingColumns=True,
            )
            .groupBy("object_key")
            .agg(
                expr("max(modified_at) AS modified_at"),
                expr("count(record_no) AS good_rows"),
                expr("count(churn_probability) AS scored_rows"),
                count_if(col("churn_probability") >= self._settings.threshold).alias(
                    "watchlist_count"
                ),
            )
        )
        write_table(counts, self._scored.folder(batch_no))


def _distinct_object_keys(log_rows: DataFrame) -> DataFrame:
    return log_rows.select("object_key").distinct()
