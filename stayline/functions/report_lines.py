"""Line layout of report files.

A report is standard JSON whose first line contains the header sections and opens the watchlist array. Each subsequent
line contains one entry, prefixed with a comma unless it is the first, and the last line closes the document.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, from_json, lit

from stayline.functions import Expression, as_column
from stayline.schemas import WATCHLIST_ENTRY_FIELDS, to_ddl

OPEN_LIST = ',"watchlist":['
CLOSE_LIST = "]}"


def parse_entry(line: Expression) -> Column:
    """Parse a line as a watchlist entry. Reports are written atomically, so a malformed line fails the job."""
    return from_json(
        btrim(as_column(line), lit(",")),
        to_ddl(WATCHLIST_ENTRY_FIELDS),
        {"mode": "FAILFAST"},
    )
