"""Date helpers. All timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, trunc

from stayline.functions import Expression, as_column


def timestamp_literal(value: date | datetime, plus_days: int = 0) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal; a date is treated as midnight."""
    return f"TIMESTAMP_NTZ '{(value + timedelta(days=plus_days)).isoformat()}'"


def month_start(value: Expression) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(value).cast("date"), "month")


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from ``start_date``'s month through ``end_date``'s month."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def parse_report_date(text: Expression) -> Column:
    """Parse ``dd/MM/yyyy`` or the legacy report format ``yyyy-MM-dd``; return null for anything else."""
    iso = regexp_replace(as_column(text), r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return regexp_extract(iso, r"\A\d{4}-\d\d-\d\d\z", 0).try_cast("date")
