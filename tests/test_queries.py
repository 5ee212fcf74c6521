"""Compare named queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.helpers import LARGE_TABLE_CONF, assert_matches_sql, settings
from wordtide.plans.catalog import discover_queries, get_reference_sql

WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(params=WITH_SQL)
def query(request):
    return WITH_SQL[request.param]


def test_query_matches_reference_sql_on_sample_tables(spark, query, sample_dir):
    assert_matches_sql(query(spark, sample_dir), get_reference_sql(query), sample_dir)


def test_query_matches_reference_sql_on_edge_case_tables(spark, query, awkward_dir):
    with settings(spark, LARGE_TABLE_CONF):
        assert_matches_sql(
            query(spark, awkward_dir), get_reference_sql(query), awkward_dir
        )


def test_query_matches_reference_sql_on_empty_tables(spark, query, empty_dir):
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)


def test_only_approximate_model_and_hash_partitioning_queries_lack_reference_sql():
    queries_without_sql = set(discover_queries()) - set(WITH_SQL)
    non_approx_queries = {
        name for name in queries_without_sql if not name.startswith("approx_")
    }
    assert non_approx_queries == {
        "channel_category_accuracy",
        "channel_category_model",
        "channel_topics",
        "chat_topics",
        "partition_update_log",
    }
