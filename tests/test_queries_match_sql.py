"""Check that each named query with reference SQL matches the DuckDB result exactly."""

import pytest

from registry_lake.plans import sql
from registry_lake.plans.index import get_named_queries
from tests.support import duck


def assert_matches_sql(spark, name, data_dir):
    expected = duck.run_query(data_dir, sql.select(name))
    assert expected.num_rows > 0, "the snapshot does not exercise this query"
    duck.assert_same_rows(get_named_queries()[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", sql.names())
def test_matches_sql_on_edge_cases_with_hot_keys(spark, awkward_dir, as_at_scale, name):
    assert_matches_sql(spark, name, awkward_dir)
