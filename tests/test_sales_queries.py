"""Test sales queries against reference SQL, or invariants where SQL cannot determine the result."""

import math

import pytest

from ledgerlex.plans.sales import queries, sql

QUERIES_WITH_SQL = [name for name in vars(queries) if hasattr(sql, name.upper())]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(name, assert_matches_sql):
    assert_matches_sql(getattr(queries, name), getattr(sql, name.upper()))
