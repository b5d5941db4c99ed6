"""Compare every query that has a SQL equivalent with the result of running that SQL in DuckDB."""

import pytest

from cartcast.queries import all_queries
from cartcast.queries.sql import has_statement
from tests.compare import assert_same_table, expected

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if has_statement(name)
}

# Together, these queries cover every plan that differs for large inputs.
LARGE_PLAN_QUERIES = [
    "feature_vectors",
    "shard_partial_rollups",
    "catalog_scope_report",
    "views_before_first_buy",
    "most_engaged_items",
    "co_purchase_groups",
    "stream_candidate_state",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_data, name):
    assert_same_table(
        QUERIES_WITH_SQL[name](spark, small_data).toArrow(), expected(small_data, name)
    )


@pytest.mark.parametrize("name", LARGE_PLAN_QUERIES)
def test_large_input_plan_matches_reference_sql(spark, small_data, as_if_large, name):
    assert_same_table(
        QUERIES_WITH_SQL[name](spark, small_data).toArrow(), expected(small_data, name)
    )
