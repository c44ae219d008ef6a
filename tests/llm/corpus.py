"""Helpers for building small corpora. All texts are synthetic test data."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

_SYLLABLES = (
    "ba be di do fu ga hi ko la le mi mo nu pa re ri sa su ta ti vo wé zo ün".split()
)
_COMMON = "the of and to in is it was for with".split()

# Column names used internally by the operators, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "address blob_id block buckets class_id count digest found gram ids label length node offset overlap part path_id "
    "personal_data piece pieces pivot quality_score rank root row score secrets sequence_id sketch slice span start "
    "tokens toxicity verdict whole _hash _word _bit _root _latest"
).split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a compression ratio similar to natural language."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(_COMMON)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "...",
    "One",
    "nul\x00byte and a hard space 　 too",
    "﻿😀 émoji İ ß 漢字かな 😀",
    "a  b   c \n d\n\n e's 'll <|endoftext|> ",
    "x" * 20_000,
    generate_text(999, 60_000),
]


def table(spark: SparkSession, rows: list[tuple], **types: pa.DataType) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def create_documents_with_ids(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    conflicting_cols = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
        .repartition(3)
        .withColumns(conflicting_cols)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_documents_with_ids(spark, list(enumerate(texts)))


def labels(spark: SparkSession, name: str, values: list[int | None]) -> DataFrame:
    return table(
        spark, list(enumerate(values)), doc_id=pa.int64(), **{name: pa.int32()}
    )


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column or nested field as a list, ordered by ``doc_id``."""
    rows = df.select("doc_id", expr(name).alias("value")).toArrow()
    return rows.sort_by("doc_id")["value"].to_pylist()


def spans_to_tuples(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]
