"""Read a member table that an analyst prepared as CSV. Unlike an upload, it is expected to be clean."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace

from stayline.schemas import MEMBER_FIELDS, require_member_columns

_DUPLICATES_PER_STEP = 100_000


def read_member_csv(spark: SparkSession, path: str, client_id: str) -> DataFrame:
    """Read a CSV file of any size in parallel into the ``member_snapshots`` schema.

    Columns are matched by name, and rows without a client default to ``client_id``. Missing columns and
    non-numeric values in numeric columns fail the read.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
    client_columns = ["client_id"] if "client_id" in raw_df.columns else []
    raw_df = raw_df.withColumn("client_id", coalesce(*client_columns, lit(client_id)))
    require_member_columns(raw_df)
    return _with_row_ids(
        raw_df.select(
            "client_id",
            *(
                _cast_column(name, data_type)
                for name, data_type in MEMBER_FIELDS.items()
            ),
        )
    )


def _cast_column(name: str, data_type: str) -> Column:
    # Spreadsheets and pandas write integers as 41.0 in columns with missing values.
    text = regexp_replace(name, r"\.0*$", "") if data_type == "int" else col(name)
    return text.cast(data_type).alias(name)


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``, a hash of the row and its index among duplicates, so row order cannot affect the holdout.

    Duplicates are counted and then exploded back into rows, in two steps to limit array size.
    """
    last_copy_expr = f"least(first_copy + {_DUPLICATES_PER_STEP - 1}, copies)"
    return (
        df.groupBy(*df.columns)
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            "*", f"explode(sequence(1, copies, {_DUPLICATES_PER_STEP})) AS first_copy"
        )
        .selectExpr("*", f"explode(sequence(first_copy, {last_copy_expr})) AS copy")
        .selectExpr(
            f"xxhash64(to_json(struct({', '.join(df.columns)})), copy) AS row_id",
            *df.columns,
        )
    )
