"""Compare counting, ranking, ordering and skew operators with brute force on synthetic data."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.helpers import (
    LARGE_TABLE_CONF,
    collect_as_dict,
    assert_matches_sql,
    counts,
    executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
    create_text_df,
)
from wordtide.operators.counting import count_neighbours, count_phrases, count_words
from wordtide.operators.messages import split_by_server
from wordtide.operators.ordered import (
    SLICE_COLUMN,
    with_previous,
    with_slice,
    with_reverse_cumulative_sums,
)
from wordtide.operators.ranking import (
    argmax_term,
    top_terms,
    top_terms_per_step,
    word_cloud,
)
from wordtide.operators.skew import lookup_join
from wordtide.plans.clouds import CLOUD_WORD_COMPANIONS_SQL
from wordtide.plans.inputs import read_counted_messages
from wordtide.reports.drill_down import find_cooccurring_words


@pytest.fixture
def skewed_rows():
    """Return ``(key, position, amount)`` rows with large position gaps, about half on one hot key."""
    rng = random.Random(0)
    positions = [base + step for base in (-5, 2**33, 2**50) for step in range(200)]
    return [
        (rng.choice(["hot", str(rng.randrange(40))]), p, rng.randrange(9))
        for p in positions
    ]


def test_words_phrases_and_neighbours_do_not_span_rows(spark):
    texts_df = create_text_df(spark, "a a  a b", "b a", "c", "", None)
    assert collect_as_dict(count_words(texts_df)) == {"a": 4, "b": 2, "c": 1}
    assert collect_sorted_rows(count_neighbours(texts_df)) == [("a", "b", 2)]
    assert collect_as_dict(count_phrases(texts_df).drop("n_words")) == {
        "a a": 2,
        "a b": 1,
        "b a": 1,
        "a a a": 1,
        "a a b": 1,
    }


def test_word_cloud_breaks_ties_by_byte_order_and_excludes_long_words(spark):
    totals_df = counts(
        spark, {"y" * 257: 9, "😀": 5, "￮": 5, "red": 3, "Red": 1, "blue": 1}
    )
    assert collect_sorted_rows(word_cloud(totals_df, size=4)) == [
        ("Red", 4, 1, 18.0),
        ("red", 3, 3, 45.0),
        ("￮", 1, 5, 72.0),
        ("😀", 2, 5, 72.0),
    ]
    assert {row.weight for row in word_cloud(totals_df, size=2).collect()} == {18.0}


def test_top_terms_per_group_are_exact_for_large_sizes(spark):
    df = spark.range(5000).selectExpr(
        "id % 2 AS side", "string(id) AS word", "id AS total"
    )
    top_terms_df = top_terms(df, size=1500, by=["side"])
    assert collect_as_dict(top_terms_df.select("total", "place")) == {
        n: 2500 - n // 2 for n in range(2000, 5000)
    }


def test_argmax_term_ignores_null_terms(spark):
    df = create_df(
        spark,
        "word string, total long",
        [(None, 9), ("b", 2), ("a", 2), ("c", -(2**63))],
    )
    assert collect_sorted_rows(df.agg(argmax_term("word", "total"))) == [("a",)]


def test_top_terms_per_step_matches_brute_force(spark):
    rng = random.Random(0)
    intervals = [
        (f"w{word_index}", rng.randrange(20), start, end)
        for word_index in range(40)
        for start, end in pairwise(sorted(rng.sample(range(71), rng.randint(2, 9))))
    ]
    expected = []
    for step in range(70):
        active_terms = sorted(
            (-total, word)
            for word, total, start, end in intervals
            if start <= step < end
        )
        expected += [
            (step, rank, word)
            for rank, (_, word) in enumerate(active_terms[:5], start=1)
        ]
    df = create_df(
        spark, "word string, total long, first_step long, end_step long", intervals
    )
    assert (
        collect_sorted_rows(
            top_terms_per_step(df, size=5).select("step", "place", "word")
        )
        == expected
    )


def test_slices_are_balanced_despite_gaps(spark, skewed_rows):
    df = create_df(spark, "key string, position long, amount long", skewed_rows)
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(
            with_slice(df, "position", 10)["position", SLICE_COLUMN]
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 0.13 * len(skewed_rows)


@pytest.mark.parametrize("n_slices", [2, 50])
def test_lag_and_reverse_cumulative_sums_are_correct_across_slices(
    spark, skewed_rows, n_slices
):
    df = create_df(spark, "key string, position long, amount long", skewed_rows)
    sliced_df = with_slice(df, "position", n_slices)
    lagged_df = with_previous(sliced_df, ["key"], "position", ["position"])
    cumulative_df = with_reverse_cumulative_sums(
        sliced_df, ["key"], "position", {"above": col("amount")}
    )
    assert collect_as_dict(
        lagged_df.select("position", col("previous.position").alias("before"))
    ) == {
        position: max(
            (p for k, p, _ in skewed_rows if k == key and p < position), default=None
        )
        for key, position, _ in skewed_rows
    }
    assert collect_as_dict(cumulative_df.select("position", "above")) == {
        position: sum(
            amount for k, p, amount in skewed_rows if k == key and p >= position
        )
        for key, position, _ in skewed_rows
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_non_broadcast_lookup_join_matches_plain_join_and_avoids_hot_key_skew(
    spark, how
):
    ids_df = spark.range(30_000, numPartitions=32)
    words_df = ids_df.selectExpr("IF(id % 3 = 0, 'hot', string(id % 999)) AS word")
    lookup_df = words_df.groupBy("word").count().filter("word NOT LIKE '1%'")
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(
            words_df, lookup_df, ["word"], spread_by="word", how=how
        )
        joined_rows = collect_sorted_rows(
            joined_df.withColumn("task", spark_partition_id())
        )
        assert "Broadcast" not in executed_plan(joined_df)
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        words_df.join(lookup_df, "word", how)
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 30_000 / 10


@pytest.mark.parametrize(("limit", "fits"), [("100k", True), ("50k", False)])
def test_channels_are_either_broadcast_or_replicated_but_never_both(
    spark, folder, limit, fits
):
    # The rows occupy 80,000 bytes, while the Parquet file is below both broadcast thresholds.
    channels_df = spark.range(5000).selectExpr(
        "id AS channel_id", "nullif(id % 2, 0) AS server_id"
    )
    channels_df.write.parquet(path := (folder / "channels").path)
    messages_df = spark.range(20_000).selectExpr(
        "id AS seq", "id % 10000 AS channel_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        split_dfs = split_by_server(messages_df, spark.read.parquet(path))
        for plan in map(executed_plan, split_dfs):
            assert ("BroadcastExchange" in plan, "Generate" in plan) == (fits, not fits)
        assert [df.count() for df in split_dfs] == [5000, 15_000]


@pytest.mark.parametrize("n_likely", [0, 100])
def test_cooccurring_words_are_exact_with_too_few_candidates(
    spark, awkward_dir, n_likely
):
    cooccurrences_df = find_cooccurring_words(
        read_counted_messages(spark, awkward_dir), n_likely=n_likely
    )
    assert_matches_sql(cooccurrences_df, CLOUD_WORD_COMPANIONS_SQL, awkward_dir)
