"""Tests for the ML models, using held-out accuracy and synthetic chats with known structure."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_set, expr

from tests.helpers import (
    collect_as_dict,
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    count_shuffled_rows,
    create_text_df,
)
from wordtide.models import categories, profiles, similarity, topics
from wordtide.plans import models
from wordtide.plans.inputs import read_counted_messages
from wordtide.sources.landed import read_table
from wordtide.sources.scratch import materialize

MESSAGES_SCHEMA = "channel_id long, content string"


def test_category_model_beats_majority_baseline_on_held_out_channels(spark, sample_dir):
    evaluation = models.channel_category_accuracy(spark, sample_dir).first()
    assert evaluation.n_test >= 30
    assert evaluation.accuracy >= evaluation.baseline_accuracy + 0.3


def test_predictions_are_independent_of_test_labels_and_row_order(spark, sample_dir):
    messages_df = read_counted_messages(spark, sample_dir)
    channels_df = read_table(spark, sample_dir, "channels")
    relabelled_df = channels_df.withColumn(
        "category", expr("IF(channel_id % 4 = 0, 'leak', category)")
    )
    expected_df = categories.suggest_categories(messages_df, channels_df)
    actual_df = categories.suggest_categories(messages_df.repartition(7), relabelled_df)
    assert collect_as_dict(expected_df["channel_id", "predicted"]) == collect_as_dict(
        actual_df["channel_id", "predicted"]
    )


def test_channels_with_unseen_words_fall_back_to_majority_category(spark):
    message_rows = [
        (1, "goal"),
        (2, "goal"),
        (3, "tune"),
        (4, "tune"),
        (5, "new"),
        (6, " "),
        (99, "goal"),
    ]
    channel_rows = [
        (1, "sports"),
        (2, "sports"),
        (3, "music"),
        (4, "sports"),
        (5, None),
        (6, "food"),
    ]
    messages_df = create_df(spark, MESSAGES_SCHEMA, message_rows)
    channels_df = create_df(spark, "channel_id long, category string", channel_rows)
    assert collect_sorted_rows(
        categories.suggest_categories(messages_df, channels_df)
    ) == [
        (1, "sports", "train", "sports"),
        (2, "sports", "train", "sports"),
        (3, "music", "train", "music"),
        (4, "sports", "test", "music"),
        (5, None, "unfiled", "sports"),
    ]
    untrained_df = categories.suggest_categories(
        messages_df, channels_df.filter("channel_id > 3")
    )
    assert collect_as_dict(untrained_df["channel_id", "predicted"]) == {
        4: None,
        5: None,
    }


def test_topic_clouds_recover_synthetic_topics(spark):
    rng = random.Random(0)
    topic_vocabularies = [
        {f"{name}{n}" for n in range(6)} for name in ("goal", "tune", "soup")
    ]
    common_words = [f"the{n}" for n in range(20)]
    message_rows = [
        (channel, " ".join(rng.choices(words, k=n_words)))
        for channel in range(45)
        for words, n_words in [
            (common_words, 80),
            (sorted(topic_vocabularies[channel % 3]), 30),
        ]
    ]
    clouds_df = topics.topic_clouds(
        create_df(spark, MESSAGES_SCHEMA, message_rows), n_topics=3, size=6
    )
    words_by_topic = collect_as_dict(
        clouds_df.groupBy("topic").agg(collect_set("word"))
    )
    assert sorted(map(sorted, words_by_topic.values())) == sorted(
        map(sorted, topic_vocabularies)
    )


def test_topics_are_recovered_despite_thousands_of_more_common_words(spark):
    rng = random.Random(0)
    common_words = [f"the{n}" for n in range(2000)]
    topic_rows = [
        (n, [f"topic{n % 3}-{rng.randrange(30)}" for _ in range(60)]) for n in range(66)
    ]
    token_rows = (
        topic_rows
        + [(n, rng.sample(common_words, 1200)) for n in range(60)]
        + [(99, ["alone"])]
    )
    messages_df = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(channel, " ".join(words)) for channel, words in token_rows],
    )
    topic_by_channel = collect_as_dict(topics.channel_topics(messages_df, n_topics=3))
    assert topic_by_channel.pop(99) is not None
    assert len(set(topic_by_channel.values())) == 3
    assert topic_by_channel == {
        channel: topic_by_channel[channel % 3] for channel in range(66)
    }


def test_unsupervised_topics_align_with_category_labels(spark, sample_dir):
    assignments_df = models.channel_topics(spark, sample_dir)
    labelled_df = read_table(spark, sample_dir, "channels").filter(
        "category IS NOT NULL"
    )
    pair_counts = Counter(
        collect_sorted_rows(
            assignments_df.join(labelled_df, "channel_id").select("topic", "category")
        )
    )
    majority_counts = {
        topic: n for (topic, _), n in reversed(pair_counts.most_common())
    }
    assert sum(majority_counts.values()) / pair_counts.total() > 0.55


def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir):
    for query in (models.channel_category_model, models.chat_topics):
        assert collect_sorted_rows(query(spark, awkward_dir)) != []
        assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_packed_lookup_join_returns_matches_with_few_shuffled_rows(spark):
    df = materialize(spark.range(3000).selectExpr("nullif(id div 700, 1) AS key", "id"))
    lookup_df = spark.range(4).selectExpr("id AS key", "id + 1 AS topic")
    joined_rows = []

    def run_join():
        joined_rows.extend(
            collect_sorted_rows(topics.packed_lookup_join(df, lookup_df, "key"))
        )

    assert count_shuffled_rows(spark, run_join) < 100
    assert joined_rows == [
        (n // 700, n // 700 + 1, n) for n in range(2800) if n // 700 != 1
    ]


def test_single_channel_yields_one_topic(spark):
    clouds_df = topics.topic_clouds(
        create_df(spark, MESSAGES_SCHEMA, [(1, "only words")])
    )
    assert collect_sorted_rows(clouds_df.select("topic", "word")) == [
        (1, "only"),
        (1, "words"),
    ]


def test_words_with_same_context_are_most_similar(spark):
    pet_texts = [
        f"we {verb} {pet} now" for verb in ("feed", "walk") for pet in ("cat", "dog")
    ]
    drink_texts = [
        f"we {verb} {drink} now"
        for verb in ("brew", "sip")
        for drink in ("tea", "mate")
    ]
    nearest_df = similarity.similar_to_cloud_words(
        create_text_df(spark, *(pet_texts + drink_texts) * 2)
    )
    top_matches = collect_as_dict(
        nearest_df.filter("place = 1").select("word", "similar_word")
    )
    assert (top_matches["cat"], top_matches["tea"], top_matches["feed"]) == (
        "dog",
        "mate",
        "walk",
    )


def test_synonyms_are_found_from_single_cooccurrences(spark):
    rng = random.Random(0)
    noise_texts = [
        " ".join(f"w{rng.randrange(50)}" for _ in range(10)) for _ in range(200)
    ]
    synonym_texts = [
        f"w{n} {word} w{n + 1}" for word in ("sofa", "couch") for n in (3, 11)
    ]
    vectors_df = similarity.word_vectors(
        create_text_df(spark, *noise_texts, *synonym_texts, "w3 stray")
    )
    nearest_df = similarity.find_nearest_words(vectors_df, ["sofa"], size=1)
    assert collect_sorted_rows(nearest_df.select("word", "similar_word")) == [
        ("sofa", "couch")
    ]


def test_similarity_search_shuffles_vectors_once_and_never_their_products(spark):
    entries_df = spark.range(40_000).selectExpr(
        "concat('w', id div 20) AS word",
        "string(id % 20) AS context",
        "1 + id % 7 AS affinity",
    )
    vectors_df = materialize(entries_df)
    query_words = [f"w{n}" for n in range(30)]
    n_shuffled = count_shuffled_rows(
        spark, lambda: similarity.find_nearest_words(vectors_df, query_words).collect()
    )
    assert n_shuffled < 1.5 * 40_000


def test_similarity_search_is_exact_when_vectors_are_split_into_blocks(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "tasks_needed", lambda *_: 70)
    nearest_df = models.similar_words(spark, sample_dir)
    assert_matches_sql(nearest_df, models.SIMILAR_WORDS_SQL, sample_dir)


def test_common_word_pairs_are_shuffled_only_for_aggregation(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "concat('a', id div 100, ' b', id % 100) AS content"
    )
    assert (
        count_shuffled_rows(spark, lambda: similarity.word_vectors(pairs_df).collect())
        < 1.5 * 20_000
    )


def test_word_vectors_are_independent_of_common_word_limit(spark, monkeypatch):
    rng = random.Random(0)
    words = [*(f"w{n}" for n in range(60)), *["long" * 100] * 30]
    texts_df = create_text_df(
        spark, None, *(" ".join(rng.choices(words, k=10)) for _ in range(200))
    )
    expected = collect_sorted_rows(similarity.word_vectors(texts_df))
    assert len(expected) > 500
    for n_common in (0, 20):
        monkeypatch.setattr(similarity, "_COMMON_WORDS", n_common)
        assert collect_sorted_rows(similarity.word_vectors(texts_df)) == expected


def _generate_large_vocabulary_channels(spark):
    """Generate 60 channels with 1,000 distinct words each, half specific to one of 3 topics."""
    message_rows = [
        (n, " ".join(f"the{k} topic{n % 3}-{k}" for k in range(500))) for n in range(60)
    ]
    return create_df(spark, MESSAGES_SCHEMA, message_rows)


def test_topic_clouds_do_not_shuffle_counts_in_every_iteration(spark):
    messages_df = _generate_large_vocabulary_channels(spark)
    assert (
        count_shuffled_rows(
            spark, lambda: topics.topic_clouds(messages_df, 3).collect()
        )
        < 6 * 60_000
    )


def _generate_many_channels(spark):
    """Generate 300 channels, each with 200 distinct words and one of 3 topics."""
    message_rows = [
        (n, " ".join(f"the{k} topic{n % 3}-{k}" for k in range(100)))
        for n in range(300)
    ]
    return create_df(spark, MESSAGES_SCHEMA, message_rows)


def test_topic_clouds_shuffle_fewer_rows_than_channel_word_pairs(spark):
    messages_df = _generate_many_channels(spark)
    assert (
        count_shuffled_rows(
            spark, lambda: topics.topic_clouds(messages_df, 3).collect()
        )
        < 60_000
    )


@pytest.mark.parametrize("n_common", [0, 15, 40])
def test_round_trip_matches_matrix_product_for_any_word_partitioning(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(profiles, "_COMMON_WORDS", n_common)
    monkeypatch.setattr(profiles, "_COUNTS_PER_BLOCK", 300)
    rng = np.random.default_rng(0)
    matrix = np.sqrt(rng.integers(0, 4, (90, 40)))
    points = rng.normal(size=(90, 2))
    nonzero_entries = [
        (*index, value) for index, value in np.ndenumerate(matrix) if value
    ]
    entries_df = create_df(
        spark, "channel_id long, word long, value double", nonzero_entries
    )
    word_stats_df = entries_df.groupBy("word").agg(
        expr("sum(value) mass"), expr("count(*) n_channels")
    )
    point_rows = [(channel, *point) for channel, point in enumerate(points)]
    with profiles.ChannelProfiles(
        entries_df, materialize(word_stats_df)
    ).round_trips() as multiply:
        partial_products_df = multiply(
            create_df(spark, "channel_id long, x double, y double", point_rows)
        )
        actual = collect_sorted_rows(
            partial_products_df.groupBy("channel_id").sum("x", "y")
        )
    expected = (matrix / matrix.sum(axis=0)) @ matrix.T @ points
    np.testing.assert_allclose(np.array(actual)[:, 1:], expected, rtol=0, atol=1e-12)


def test_channel_topics_limit_shuffle_volume_for_large_vocabularies(spark):
    messages_df = _generate_large_vocabulary_channels(spark)
    topic_by_channel = {}

    def assign_topics():
        topic_by_channel.update(
            collect_as_dict(topics.channel_topics(messages_df, n_topics=3))
        )

    assert count_shuffled_rows(spark, assign_topics) < 5 * 60_000
    assert len(set(topic_by_channel.values())) == 3
    assert topic_by_channel == {
        channel: topic_by_channel[channel % 3] for channel in range(60)
    }


def test_channel_topics_shuffle_fewer_rows_than_channel_word_pairs(spark):
    messages_df = _generate_many_channels(spark)
    topic_by_channel = {}

    def assign_topics():
        topic_by_channel.update(
            collect_as_dict(topics.channel_topics(messages_df, n_topics=3))
        )

    assert count_shuffled_rows(spark, assign_topics) < 60_000
    assert len(set(topic_by_channel.values())) == 3
    assert topic_by_channel == {
        channel: topic_by_channel[channel % 3] for channel in range(300)
    }
