"""Tests for size-balanced sharding and rebalancing with minimal data movement."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.helpers import executed_plan, create_df, collect_sorted_rows
from tests.llm.made_up_corpus import with_conflicting_columns, write_corpus
from wordtide.llm.queries import document_shards
from wordtide.llm.sharding import SlotMapStore, rebalance, shard_by_bytes, write_shards


def create_records_df(spark, rows):
    return create_df(spark, "doc_id long, size long", rows)


def generate_skewed_sizes(n_rows):
    rng = random.Random(1)
    return [(doc_id, int(rng.lognormvariate(6, 1))) for doc_id in range(n_rows)]


def assert_contiguous_positions(sharded):
    positions_by_shard = defaultdict(list)
    for shard, position in collect_sorted_rows(sharded.select("shard", "position")):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_shards_are_balanced_and_contiguous_without_python_udfs(spark, folder):
    df = create_records_df(spark, generate_skewed_sizes(9000))
    sharded = shard_by_bytes(df, col("size"), 24, SlotMapStore(folder))
    bytes_per_shard = dict(collect_sorted_rows(sharded.groupBy("shard").sum("size")))
    assert sorted(bytes_per_shard) == list(range(24))
    assert max(bytes_per_shard.values()) < 1.01 * min(bytes_per_shard.values())
    assert_contiguous_positions(sharded)
    assert not any(
        node in executed_plan(sharded) for node in ("Python", "Arrow", "Join")
    )


def test_adding_shard_creates_new_version_with_minimal_movement(spark, folder):
    sizes = dict(generate_skewed_sizes(9000))
    store = SlotMapStore(folder)
    df = create_records_df(spark, list(sizes.items()))

    def assign_shards(n_shards):
        return dict(
            collect_sorted_rows(
                shard_by_bytes(df, col("size"), n_shards, store).select(
                    "doc_id", "shard"
                )
            )
        )

    before = assign_shards(8)
    assert assign_shards(8) == before and store.versions() == [1]
    after = assign_shards(9)
    moved_ids = [doc_id for doc_id in sizes if before[doc_id] != after[doc_id]]
    assert store.versions() == [1, 2]
    assert {after[doc_id] for doc_id in moved_ids} == {8}
    assert sum(map(sizes.get, moved_ids)) == pytest.approx(
        sum(sizes.values()) / 9, rel=0.01
    )
    assert (
        dict(collect_sorted_rows(store.load(1).assign(df).select("doc_id", "shard")))
        == before
    )


def test_removing_shard_reassigns_only_its_slots():
    bytes_per_slot = [size for _, size in generate_skewed_sizes(1000)]
    before = rebalance([-1] * 1000, bytes_per_slot, 5)
    after = rebalance(before, bytes_per_slot, 4)
    assert {old for old, new in zip(before, after) if old != new} == {4}


def test_handles_nulls_duplicates_and_conflicting_columns(spark, folder):
    rows = [(None, 5), (None, None), (1, 10**12), (2, 3), (2, 3), (3, None)]
    df = with_conflicting_columns(
        create_records_df(spark, rows), "shard", "position", "virtual_slot"
    )
    sharded = shard_by_bytes(df, col("size"), 3, SlotMapStore(folder))
    assert Counter(collect_sorted_rows(sharded.select("doc_id", "size"))) == Counter(
        rows
    )
    assert sorted(sharded.columns) == sorted(df.columns)
    assert_contiguous_positions(sharded)


def test_hot_key_is_spread_across_all_slots(spark, folder):
    rows = [
        (n if n % 3 else None, size, f"text {n}")
        for n, size in generate_skewed_sizes(9000)
    ]
    df = create_df(spark, "doc_id long, size long, text string", rows)
    store = SlotMapStore(folder)
    sharded = shard_by_bytes(df, col("size"), 24, store)
    bytes_per_shard = dict(collect_sorted_rows(sharded.groupBy("shard").sum("size")))
    assert max(bytes_per_shard.values()) < 1.01 * min(bytes_per_shard.values())
    assert (
        max(n for _, n in collect_sorted_rows(sharded.groupBy("virtual_slot").count()))
        < 20
    )
    assert_contiguous_positions(sharded)
    assert collect_sorted_rows(store.latest().assign(df)) == collect_sorted_rows(
        sharded.drop("position")
    )
    shard_by_bytes(df, col("size"), 24, store)
    assert store.versions() == [1]
    with pytest.raises(ValueError, match="spreads hot keys by"):
        shard_by_bytes(df, col("size"), 24, store, spread_by=["size"])


def test_heavily_duplicated_row_does_not_skew_shards(spark, tmp_path):
    rows = [(n if n % 3 else 0, "the same text", None, None, None) for n in range(9000)]
    sharded = document_shards(spark, write_corpus(tmp_path, documents=rows))
    rows_per_shard = dict(collect_sorted_rows(sharded.groupBy("shard").count()))
    assert sum(rows_per_shard.values()) == 9000 and max(
        rows_per_shard.values()
    ) < 1.01 * min(rows_per_shard.values())
    assert_contiguous_positions(sharded.withColumnRenamed("slot", "position"))


def test_empty_input_produces_balanced_slot_map(spark, folder):
    assert (
        shard_by_bytes(
            create_records_df(spark, []), col("size"), 4, SlotMapStore(folder)
        ).count()
        == 0
    )
    assert set(Counter(SlotMapStore(folder).latest().shards).values()) == {1024}


def test_rejects_slot_map_with_different_slot_count(spark, folder):
    shard_by_bytes(create_records_df(spark, []), col("size"), 4, SlotMapStore(folder))
    with pytest.raises(ValueError, match="4096 slots"):
        shard_by_bytes(
            create_records_df(spark, []),
            col("size"),
            4,
            SlotMapStore(folder),
            n_slots=64,
        )


def test_write_shards_preserves_all_rows(spark, folder):
    sharded = shard_by_bytes(
        create_records_df(spark, generate_skewed_sizes(300)),
        col("size"),
        3,
        SlotMapStore(folder),
    )
    write_shards(sharded, (folder / "out").path)
    reloaded = spark.read.parquet((folder / "out").path)
    assert collect_sorted_rows(
        reloaded.select(*sharded.columns)
    ) == collect_sorted_rows(sharded)
