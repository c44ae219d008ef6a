"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

from stayline import plans
from stayline.plans.catalogue import discover_queries
from tests.comparing import assert_same_rows, run_reference_query

QUERIES = discover_queries()
SQL_QUERY_NAMES = sorted(
    QUERIES.keys() & {path.stem for path in Path(plans.__file__).parent.glob("*/*.sql")}
)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    expected = run_reference_query(name, data_dir)
    assert expected.num_rows
    assert_same_rows(QUERIES[name](spark, data_dir).toArrow(), expected)
