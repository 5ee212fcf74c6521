"""Tests for the physical plan properties that the queries rely on to scale."""

import re

import pytest

from tests.helpers import LARGE_TABLE_CONF, executed_plan, create_df, settings
from wordtide.dashboards import compute_clouds
from wordtide.operators.skew import bitmap_prefilter
from wordtide.plans import (
    clouds,
    count_tables,
    dashboards,
    ingest,
    relations,
    trends,
    updates,
)
from wordtide.plans.catalog import discover_queries
from wordtide.sources.landed import read_table

BUILT_IN_ONLY = [
    "approx_word_lookup",
    "channel_clouds",
    "cloud_at_run_end",
    "cloud_timeline",
    "count_regressions",
    "overlong_words",
    "saved_clouds_refresh",
    "update_field_census",
    "word_frequency_spectrum",
]


def test_top_words_read_two_columns_with_one_shuffle_and_no_full_sort(
    spark, sample_dir
):
    plan = executed_plan(clouds.chat_top_words(spark, sample_dir))
    assert "ReadSchema: struct<author:string,content:string>" in plan
    assert "Not(EqualNullSafe(author,bot))" in plan
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query", [clouds.channel_clouds, clouds.phrase_cloud, trends.trending_words]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [count_tables.family_term_metrics, dashboards.cloud_by_row_count]
)
def test_table_prefix_filter_is_pushed_down_to_scan(spark, sample_dir, query):
    assert "StringStartsWith(table_name,words)" in executed_plan(
        query(spark, sample_dir)
    )


@pytest.mark.parametrize("query", [ingest.message_words, ingest.decode_message_log])
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in executed_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query", [updates.count_regressions, updates.update_increments]
)
def test_updates_are_scanned_and_parsed_once(spark, sample_dir, query):
    plan = executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("from_json") == 1


def test_page_rank_shuffles_edges_once_per_iteration(spark, awkward_dir):
    plan = executed_plan(relations.word_graph_rank(spark, awkward_dir))
    assert plan.count("ReusedExchange") == 4


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_plan_has_no_cross_joins_or_python_udfs(spark, awkward_dir, name):
    plan = executed_plan(discover_queries()[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )


def test_content_is_shuffled_only_for_duplicate_messages(spark, sample_dir):
    with settings(spark, LARGE_TABLE_CONF):
        plan = executed_plan(ingest.redelivery_overcount(spark, sample_dir))
    assert "SortMergeJoin" not in plan and plan.count("partial_min_by(content") == 1
    assert (
        "BroadcastHashJoin"
        in plan.partition("partial_min_by")[2].partition("FileScan")[0]
    )
    filtered_df = bitmap_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert (
        filtered_df.where("id % 100 = 0").count() == 1000 and filtered_df.count() < 1020
    )


def test_per_cloud_top_n_filter_is_applied_before_final_shuffle(spark, sample_dir):
    schema = "cloud_name string, table_prefix string, metric_name string, top_n int"
    definitions_df = create_df(
        spark, schema, [("small", "", "sum", 3), ("huge", "none", "sum", 10**9)]
    )
    clouds_df = compute_clouds(
        definitions_df, read_table(spark, sample_dir, "stored_counts")
    )
    upstream_plan = executed_plan(clouds_df).partition("Exchange")[2]
    assert re.search(r"Filter .*place#\d+ <= top_n", upstream_plan)
    assert clouds_df.count() == 3
