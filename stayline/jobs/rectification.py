"""Maintain one current record per member by upserting CRM exports and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stayline.operators.attendance import MEMBER_KEY
from stayline.operators.memberships import RECORD_ORDER
from stayline.operators.skew import get_latest_per_key, prefilter_by_keys
from stayline.schemas import TABLE_SCHEMAS
from stayline.session import materialize, run_concurrently
from stayline.sinks.batches import BatchTable, UpsertTable
from stayline.sinks.tables import write_table


class MembershipTable:
    """Current memberships, applied record ids and quarantined records, stored under one directory.

    An upsert writes only the affected members. Their batch is written last and acts as the commit,
    so an interrupted upsert leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        record_schema = TABLE_SCHEMAS["memberships"]
        self._changes = BatchTable(
            spark,
            f"{base_dir}/current_memberships",
            f"{record_schema}, versions bigint",
        )
        self._current = UpsertTable(self._changes, MEMBER_KEY)
        self._applied = BatchTable(
            spark, f"{base_dir}/applied_records", "record_id bigint"
        )
        self._set_aside = BatchTable(
            spark, f"{base_dir}/records_without_member", record_schema
        )

    def upsert(self, records: DataFrame) -> None:
        """Upsert a batch, skipping already applied records. Late-arriving older exports never overwrite newer data."""
        batch_no = self._changes.next_batch()
        applied_ids = prefilter_by_keys(
            self._applied.read(before=batch_no), records, ["record_id"]
        )
        new_records = materialize(
            records.distinct().join(applied_ids, "record_id", "left_anti")
        )
        if new_records.isEmpty():
            return
        run_concurrently(
            new_records.sparkSession,
            lambda: write_table(
                new_records.select("record_id"), self._applied.folder(batch_no)
            ),
            lambda: write_table(
                new_records.filter("member_id IS NULL"),
                self._set_aside.folder(batch_no),
            ),
        )
        updates = new_records.filter("member_id IS NOT NULL").withColumn(
            "versions", expr("1L")
        )
        existing = self._current.read(among=updates)
        merged = get_latest_per_key(
            existing.unionByName(updates),
            MEMBER_KEY,
            RECORD_ORDER,
            expr("sum(versions) AS total"),
        )
        self._current.upsert(
            merged.drop("versions").withColumnRenamed("total", "versions"), batch_no
        )

    def current(self) -> DataFrame:
        """Return the latest record for each member, with the number of ``versions`` seen."""
        return self._current.read().selectExpr(
            *MEMBER_KEY, "* EXCEPT (client_id, member_id)"
        )

    def set_aside(self) -> DataFrame:
        """Return the records quarantined for having a null ``member_id``."""
        return self._set_aside.read(before=self._changes.next_batch()).drop("batch_no")
