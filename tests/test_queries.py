"""Tests that compare each registered query with its reference SQL."""

import re

import pytest

from dockcast.portable_sql import has_statement, load_statement
from dockcast.registry import all_queries
from tests.helpers import assert_same_rows, get_query_plan, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, load_statement(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, large_plans, name):
    expected = run_sql(awkward_dir, load_statement(name))
    assert len(expected) > 0
    result_df = QUERIES[name](spark, awkward_dir)
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_query_plan(result_df)
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir), run_sql(empty_dir, load_statement(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
