"""Tests that each named query with a reference SQL statement returns the same result as that statement."""

import pytest

from lensmood.plans.catalog import discover_queries
from lensmood.plans.specs import get_query_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        get_query_sql(QUERIES_WITH_SQL[name]),
    )
