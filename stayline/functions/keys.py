"""Object store keys: ``{client}/raw/{file}`` for uploads, ``{client}/payloads/{file}`` for reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from stayline.functions import Expression, as_column

RAW_FOLDER = "raw"
PAYLOAD_FOLDER = "payloads"

# Each filename in a multipart upload ends with its part number and the total part count.
_PART_SUFFIX_PATTERN = r"_part([1-9][0-9]{0,6})_of_([1-9][0-9]{0,6})\.csv\z"


def raw_key(client: Expression, filename: Expression) -> Column:
    """Build the object key for a client's uploaded file."""
    return concat(as_column(client), lit(f"/{RAW_FOLDER}/"), as_column(filename))


def payload_key(client: Expression, filename: Expression) -> Column:
    """Build the object key for a client's report."""
    return concat(as_column(client), lit(f"/{PAYLOAD_FOLDER}/"), as_column(filename))


def report_filename(run_date: date) -> str:
    """Return the report filename for a date. A rerun on the same day overwrites the earlier report."""
    return f"results_{run_date:%d_%m_%Y}.json"


def client_from_key(key: Expression = "object_key") -> Column:
    """Extract the owning client from the key's first segment."""
    return substring_index(as_column(key), "/", 1)


def key_basename(key: Expression = "object_key") -> Column:
    """Extract the key's last segment."""
    return substring_index(as_column(key), "/", -1)


def raw_filename(key: Expression = "object_key") -> Column:
    """Extract the uploaded filename: everything after the first ``/raw/``."""
    return regexp_extract(as_column(key), f"(?s)/{RAW_FOLDER}/(.*)", 1)


def export_stem(snapshot_day: date) -> str:
    """Return the filename prefix for a snapshot day's derived member files."""
    return f"derived_members_{snapshot_day:%d%m%Y}"


def part_filename(stem: str, part_no_expr: str, part_count_expr: str) -> Column:
    """Return ``{stem}.csv`` for a single-file upload, otherwise a name like ``{stem}_part2_of_3.csv``."""
    suffix = expr(
        f"if({part_count_expr} = 1, '', concat('_part', {part_no_expr}, '_of_', {part_count_expr}))"
    )
    return concat(lit(stem), suffix, lit(".csv"))


def first_part_key(key: Expression = "object_key") -> Column:
    """Return the key of the upload's first part. A key without a part suffix is returned unchanged."""
    return regexp_replace(as_column(key), _PART_SUFFIX_PATTERN, "_part1_of_$2.csv")


def part_no(key: Expression = "object_key") -> Column:
    """Return the file's 1-based part number within its upload."""
    return coalesce(
        regexp_extract(as_column(key), _PART_SUFFIX_PATTERN, 1).try_cast("bigint"),
        lit(1),
    )


def part_count(key: Expression = "object_key") -> Column:
    """Return the expected number of parts in the file's upload."""
    return coalesce(
        regexp_extract(as_column(key), _PART_SUFFIX_PATTERN, 2).try_cast("bigint"),
        lit(1),
    )
