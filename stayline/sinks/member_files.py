"""Write member tables as CSV files that the audit accepts as uploads."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, expr, lit

from stayline.functions.csv_text import as_field
from stayline.functions.keys import RAW_FOLDER, part_filename, raw_filename, raw_key
from stayline.operators.skew import Lookup, join_lookup
from stayline.schemas import MEMBER_COLUMNS, MEMBER_FIELDS
from stayline.sinks.objects import write_objects
from stayline.sources.objects import list_objects
from stayline.sources.paths import exists, literal

MEMBERS_PER_FILE = 1_000_000


def write_member_files(
    members: DataFrame,
    store_dir: str,
    stem: str,
    members_per_file: int = MEMBERS_PER_FILE,
) -> None:
    """Write ``{client}/raw/{stem}.csv``, splitting large clients into part files such as ``{stem}_part1_of_3.csv``.

    Stale files with the same stem from earlier runs are truncated to their header, across all clients. This
    happens first, so that a truncated file does not become the client's latest upload.
    """
    spark = members.sparkSession
    part_counts = Lookup.of(
        members.groupBy("client_id").agg(
            expr(f"ceil(count(*) / {members_per_file}) AS parts")
        )
    )
    object_key = raw_key("client_id", part_filename(stem, "part", "parts")).alias(
        "object_key"
    )
    csv_line = concat_ws(
        ",", *(as_field(name, data_type) for name, data_type in MEMBER_FIELDS.items())
    )
    records = (
        join_lookup(members, part_counts, spread_by=["member_id"])
        .withColumn("part", expr("pmod(hash(member_id), parts) + 1"))
        .select(
            object_key, expr("1 AS piece_no"), concat(csv_line, lit("\n")).alias("text")
        )
    )
    output_keys = part_counts.table.withColumn(
        "part", expr("explode(sequence(1, parts))")
    ).select(object_key)
    header = {"piece_no": lit(0), "text": lit(",".join(MEMBER_COLUMNS) + "\n")}
    if exists(spark, literal(store_dir)):
        matches_stem = raw_filename().rlike(
            rf"\A{re.escape(stem)}(_part[0-9]+(_of_[0-9]+)?)?\.csv\z"
        )
        existing_files = list_objects(spark, store_dir, RAW_FOLDER).filter(matches_stem)
        write_objects(
            existing_files.join(output_keys, "object_key", "left_anti").withColumns(
                header
            ),
            store_dir,
        )
    write_objects(output_keys.withColumns(header).unionByName(records), store_dir)
