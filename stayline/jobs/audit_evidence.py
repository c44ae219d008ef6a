"""Persist an audit's model artifacts: the champion models and their holdout metrics."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from stayline.functions.members import is_complete
from stayline.models.candidates import MODEL_KINDS
from stayline.models.tuning import Champions
from stayline.operators.skew import join_lookup
from stayline.session import materialize, run_concurrently
from stayline.sinks.tables import date_partition_path, write_table
from stayline.sources.paths import exists

IMPUTED_AGES_TABLE = "stand_in_ages"
# Fallback for clients with no age data. The value is arbitrary, since models learn nothing from a constant feature.
DEFAULT_AGE = 40


def stand_in_ages(members: DataFrame) -> DataFrame:
    """Compute each client's ``stand_in_age`` for imputation: the mean of non-null ages, rounded to whole years."""
    return members.groupBy("client_id").agg(
        expr(f"coalesce(int(rint(avg(age))), {DEFAULT_AGE}) AS stand_in_age")
    )


def impute_ages(members: DataFrame, age_lookup: DataFrame) -> DataFrame:
    """Fill null ages with the client's ``stand_in_age``."""
    imputed = join_lookup(members, age_lookup, how="left").withColumn(
        "age", coalesce("age", "stand_in_age")
    )
    return imputed.select(*members.columns)


@dataclass(frozen=True)
class AuditEvidence:
    """One date partition of the tables under ``audits/``: models, ``candidates``, ``holdout_reports`` and extras."""

    spark: SparkSession
    output_dir: str
    day: date

    def save(
        self,
        champions: Champions,
        keep_other_clients: bool = False,
        **extra_tables: DataFrame,
    ) -> None:
        """Overwrite this day's partitions, or only the audited clients' rows if ``keep_other_clients`` is set."""
        tables = {
            **{
                MODEL_KINDS[name].table: models
                for name, models in champions.models.items()
            },
            "candidates": champions.results,
            "holdout_reports": champions.holdout_report(),
            **extra_tables,
        }

        def write_partition(name: str) -> None:
            df = tables[name]
            if keep_other_clients and self._has(name):
                other_client_rows = self.read(name).join(
                    champions.training.clients, "client_id", "left_anti"
                )
                df = materialize(df.unionByName(other_client_rows))
            write_table(df, self._path(name))

        run_concurrently(
            self.spark, *(partial(write_partition, name) for name in tables)
        )

    def read(self, name: str) -> DataFrame:
        """Read this day's partition of the named table."""
        return self.spark.read.parquet(self._path(name))

    def score(self, members: DataFrame) -> DataFrame:
        """Score members with the saved champion models, imputing missing ages if the audit did."""
        members = (
            impute_ages(members, self.read(IMPUTED_AGES_TABLE))
            if self._has(IMPUTED_AGES_TABLE)
            else members
        )
        scored = (
            kind.score(members.filter(is_complete()), self.read(kind.table))
            for kind in MODEL_KINDS.values()
        )
        return reduce(DataFrame.unionByName, scored)

    def _path(self, name: str) -> str:
        return date_partition_path(f"{self.output_dir}/audits/{name}", self.day)

    def _has(self, name: str) -> bool:
        return exists(self.spark, f"{self._path(name)}/_SUCCESS")


def format_holdout_lines(champions: Champions) -> Iterator[str]:
    """Yield a console line of holdout F2 and per-class metrics per champion, fetching one partition at a time."""
    format_args = "'precision %.2f, recall %.2f, F1 %.2f of %d', precision_score, recall_score, f1_score, support"
    report = champions.holdout_report("model_name", "test_f2").filter(
        "entry IN ('0', '1')"
    )
    class_rows = report.selectExpr(
        "client_id", "model_name", "test_f2", f"format_string({format_args})"
    ).toLocalIterator()
    # A client's two class rows are generated from the same source row, so they are adjacent.
    for (client, model_name, f2, stayer_metrics), (*_, churner_metrics) in zip(
        class_rows, class_rows
    ):
        yield f"{client}: {model_name}, holdout F2 {f2:.4f}; stayers: {stayer_metrics}; leavers: {churner_metrics}"
