"""Boundary-value tests for column expressions."""

import csv
import io
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from stayline.functions import json_text, text
from stayline.functions.dates import month_starts, parse_report_date
from stayline.functions.members import risk_level
from stayline.functions.numbers import round_half_even
from stayline.settings import AuditSettings


def evaluate_column(spark, column, values, data_type):
    return [
        row[0]
        for row in spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        )
        .select(column)
        .collect()
    ]


def assert_column_results(spark, column, cases, data_type):
    assert dict(zip(cases, evaluate_column(spark, column, cases, data_type))) == cases


def test_round_half_even_matches_numpy_on_ties(spark):
    values = [0.125, 74.125, 0.375, 1.005, 2.675, -0.125, 1e15 + 0.5]
    assert (
        evaluate_column(spark, round_half_even("x", 2), values, "double")
        == np.round(values, 2).tolist()
    )
    assert (
        evaluate_column(spark, round_half_even(col("x"), 2), values, "double")
        == np.round(values, 2).tolist()
    )


def test_risk_level_assigns_boundary_scores_to_lower_tier(spark):
    tiers = {
        70.0: "MONITOR",
        70.01: "ELEVATED",
        80.0: "ELEVATED",
        80.01: "HIGH",
        90.0: "HIGH",
        90.01: "CRITICAL",
    }
    assert_column_results(spark, risk_level("x"), tiers, "double")


def test_display_formats(spark):
    assert_column_results(
        spark,
        text.format_pounds("x"),
        {1234.5: "£1,234.50", -5.0: "£-5.00", -0.001: "£0.00", None: None},
        "double",
    )
    assert_column_results(
        spark,
        text.format_percent("x"),
        {12.25: "12.2%", 1200.0: "1200.0%", None: None},
        "double",
    )
    assert_column_results(
        spark,
        text.format_signed("x", 3),
        {0.0003: "+0.000", 0.0: "0.000", -1.2345: "-1.234", None: None},
        "double",
    )


def test_report_date_parsing_is_strict(spark):
    valid = dict.fromkeys(["02/05/2026", "2026-05-02"], date(2026, 5, 2))
    invalid = dict.fromkeys(
        ["31/02/2026", "2/5/2026", "2026-05-02T10:00", "2026", "02/05/2026\n", "", None]
    )
    assert_column_results(spark, parse_report_date("x"), valid | invalid, "string")


def test_month_starts_spans_year_boundary():
    assert month_starts(date(2025, 11, 30), date(2026, 1, 2)) == [
        date(2025, 11, 1),
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]


def test_valid_document_requires_single_complete_json_object(spark):
    # Synthetic documents that are intentionally malformed.
    malformed = [
        '{"n":1} x',
        '{"n":1}{"n":2}',
        '{"n":1},{"n":2}',
        '[{"n":1}]',
        '{"n":1}]}',
        '{"n":1,}',
        "{'n':1}",
        "null",
        "3",
        "",
    ]
    raw_df = spark.createDataFrame(
        [(value,) for value in ['{"n":NaN,"s":"a \\" NaN"}', *malformed]], "x string"
    )
    parsed_df = raw_df.select(
        json_text.parse_document("x", "n bigint, s string").alias("parsed")
    )
    documents = [
        row[0]
        for row in parsed_df.select(
            json_text.valid_document_or_null("parsed")
        ).collect()
    ]
    assert documents == [(None, 'a " NaN'), *[None] * len(malformed)]


@pytest.mark.parametrize(
    "wrong", [{"threshold": 101}, {"save_rate": 30}, {"test_size": 1}, {"months": 0}]
)
def test_audit_settings_reject_out_of_range_values(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        AuditSettings(**wrong)
