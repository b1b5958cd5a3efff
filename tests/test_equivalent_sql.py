"""Test that every job with a reference SQL query matches that query's schema and rows."""

import pytest

from scoresheet.catalog import load_reference_queries, jobs
from tests.support import assert_same_rows, run_sql

SQL = load_reference_queries()


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_job_matches_sql(spark, folders, data, name):
    folder = folders[data]
    expected = run_sql(folder, SQL[name])
    actual = jobs()[name](spark, folder).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
