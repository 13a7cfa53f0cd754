"""Tests that each query with a SQL spec returns the same columns, types and rows as the spec."""

import pytest

from reviewloom.cli import named_queries
from reviewloom.plans.queries import materialize_table
from reviewloom.specs import spec_names, spec_sql
from tests.builders import LARGE_TABLE_CONF, settings, run_concurrently
from tests.compare import assert_matches_sql

QUERIES = {
    name: query for name, query in named_queries().items() if name in spec_names()
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def results(spark, request):
    """Return a data directory and each query's future, forcing large-table plans for odd_dir."""
    data_dir = request.getfixturevalue(request.param)
    with settings(spark, LARGE_TABLE_CONF if request.param == "odd_dir" else {}):
        return data_dir, run_concurrently(
            lambda name: QUERIES[name](spark, data_dir), QUERIES
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(results, name):
    data_dir, futures = results
    assert_matches_sql(futures[name].result(), data_dir, spec_sql(name))


def test_materialized_table_matches_view_spec(spark, odd_dir):
    materialized_df = materialize_table(spark, odd_dir)
    assert_matches_sql(materialized_df, odd_dir, spec_sql("int_joined_product_data"))
