"""Tests for saved word clouds and both setup modes, using synthetic count tables."""

import pytest

from tests.helpers import (
    collect_as_dict,
    counts,
    create_df,
    collect_sorted_rows,
    count_scanned_rows,
)
from tests.made_up_tables import EDGE_CASE_NAMES
from wordtide import dashboards
from wordtide.dashboards import MAIN_CLOUD, CloudDefinition, CloudRegistry
from wordtide.sources.count_store import CountStore
from wordtide.sources.schemas import CLOUD_SAVES_SCHEMA, STORED_COUNTS_SCHEMA


@pytest.fixture
def store(folder):
    return CountStore(folder)


def read_main_cloud(store):
    return collect_as_dict(
        CloudRegistry(store).show(MAIN_CLOUD).select("word", "metric")
    )


@pytest.mark.parametrize(
    ("metric", "winner"),
    [("max", ("red", 5)), ("sum", ("blue", 7)), ("count", ("green", 3))],
)
def test_top_word_depends_on_metric(spark, metric, winner):
    tables = {
        "words": {"red": 5, "blue": 4, "green": 1},
        "words-b": {"blue": 3, "green": 1},
        "words-c": {"green": None},
        "other": {"red": 100},
    }
    rows = [
        (name, *count) for name, totals in tables.items() for count in totals.items()
    ]
    cloud_df = CloudDefinition("words", metric, top_n=1).draw(
        create_df(spark, STORED_COUNTS_SCHEMA, rows)
    )
    assert collect_sorted_rows(cloud_df.select("word", "metric")) == [winner]


def test_cloud_set_up_in_advance_includes_new_rows_and_tables(spark, store):
    dashboards.set_up_in_advance(store)
    assert store.table().exists()
    assert read_main_cloud(store) == {}
    store.table().upsert(counts(spark, {"red": 2}))
    store.table("words-new").upsert(counts(spark, {"red": 3}))
    dashboards.set_up_in_advance(store)
    assert read_main_cloud(store) == {"red": 5}


def test_only_set_up_when_ready_overwrites_existing_cloud(spark, store, monkeypatch):
    custom_cloud = CloudDefinition("words", "count", 3)
    CloudRegistry(store).save(MAIN_CLOUD, custom_cloud)
    dashboards.set_up_in_advance(store)
    store.table("words-b").upsert(counts(spark, {"red": 3}))
    assert not dashboards.set_up_when_ready(store)
    assert CloudRegistry(store).find(MAIN_CLOUD) == custom_cloud

    monkeypatch.setattr(
        "time.sleep", lambda _: store.table().upsert(counts(spark, {"red": 2}))
    )
    assert dashboards.set_up_when_ready(store, wait_seconds=300)
    assert read_main_cloud(store) == {"red": 3}


def test_save_requests_respect_existing_clouds(spark, store):
    registry = CloudRegistry(store)
    registry.save("kept", CloudDefinition(top_n=1))
    registry.save("replaced", CloudDefinition(top_n=1))
    requests = [
        (1, "kept", "words", "sum", 2, None),
        (2, "replaced", "words", "sum", 3, True),
        (3, "replaced", "words", "avg", 4, True),
        (4, "new", None, "sum", 5, False),
        (5, "new", "words", "sum", 6, False),
        (6, "new", "words", "sum", 7, False),
    ]
    registry.apply(create_df(spark, CLOUD_SAVES_SCHEMA, requests))
    top_n_by_cloud = collect_as_dict(
        registry.definitions().select("cloud_name", "top_n")
    )
    assert top_n_by_cloud == {"kept": 1, "replaced": 3, "new": 6}


def test_show_all_scans_count_tables_once(spark, store):
    dashboards.set_up_in_advance(store)
    for total in (1, 2):
        store.table().upsert(counts(spark, {f"w{i}": total for i in range(500)}))
    assert (
        1000
        <= count_scanned_rows(spark, lambda: CloudRegistry(store).show_all().collect())
        < 1100
    )


def test_show_all_matches_show_for_empty_tables_and_edge_case_names(spark, store):
    registry = CloudRegistry(store)
    assert collect_sorted_rows(registry.show_all()) == []
    rows = [(name, "red", 1) for name in {*EDGE_CASE_NAMES, "", "words", "語" * 300}]
    store.replace_tables(
        create_df(spark, STORED_COUNTS_SCHEMA, [*rows, ("words", "blue", None)])
    )
    store.table("words-empty").create()
    prefixes = ["", "words", "words-empty", "語"]
    for prefix in prefixes:
        registry.save(prefix, CloudDefinition(prefix, "sum"))
    expected = [
        (prefix, *row)
        for prefix in prefixes
        for row in collect_sorted_rows(registry.show(prefix))
    ]
    assert [row[0] for row in expected] == ["", "words", "語"]
    assert collect_sorted_rows(registry.show_all()) == expected


def test_invalid_and_unknown_clouds_raise_errors(store):
    with pytest.raises(ValueError, match="metric"):
        CloudDefinition(metric_name="avg")
    with pytest.raises(ValueError, match="at least one"):
        CloudDefinition(top_n=0)
    with pytest.raises(KeyError):
        CloudRegistry(store).show("unsaved")
