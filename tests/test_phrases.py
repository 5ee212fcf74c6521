"""Compare top phrases with a brute-force implementation on synthetic chat data."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import concat, concat_ws, lit

from tests.helpers import collect_sorted_rows, count_shuffled_rows, create_text_df
from wordtide.reports.clouds import get_top_phrases


def brute_force_top_phrases(texts, size):
    rows = []
    for n_words in (2, 3):
        totals = Counter()
        for text in filter(None, texts):
            words = list(filter(None, text.split(" ")))
            totals.update(
                " ".join(words[i : i + n_words])
                for i in range(len(words) - n_words + 1)
            )
        ranked_phrases = sorted(
            (p for p in totals if len(p) <= 256), key=lambda p: (-totals[p], p.encode())
        )
        rows += [
            (n_words, p, rank, totals[p])
            for rank, p in enumerate(ranked_phrases[:size], 1)
        ]
    return sorted(rows)


CHAT_CASES = {
    "no rows": [],
    "odd rows": [
        None,
        "",
        "  ",
        "one",
        " a  b ",
        "a b",
        "a b",
        "a\tb c",
        "😀 x",
        "￮ x",
        "a a a a",
    ],
    "all tied": [" ".join(f"w{i}" for i in range(500))] * 3,
    "overlong ones lead": [f"{'x' * 256} {i} y{'z' * 256}" for i in range(200)] * 2
    + ["a b c"],
}


@pytest.mark.parametrize("name", CHAT_CASES)
def test_top_phrases_are_exact_on_edge_cases(spark, name):
    assert collect_sorted_rows(
        get_top_phrases(create_text_df(spark, *CHAT_CASES[name]), size=4)
    ) == brute_force_top_phrases(CHAT_CASES[name], 4)


@pytest.mark.parametrize("n_buckets", [1, 200, 2000])
def test_top_phrases_are_exact_despite_bucket_collisions(spark, monkeypatch, n_buckets):
    monkeypatch.setattr("wordtide.operators.counting._PHRASE_BUCKETS", n_buckets)
    rng = random.Random(0)
    texts = [" ".join(f"w{rng.randrange(40)}" for _ in range(12)) for _ in range(1000)]
    assert collect_sorted_rows(
        get_top_phrases(create_text_df(spark, *texts), size=3)
    ) == brute_force_top_phrases(texts, 3)


def test_rare_phrases_are_pruned_before_shuffle(spark):
    n_messages, n_rare_words = 80_000, 20
    rare_word_cols = (concat("id", lit(f"-{i}")) for i in range(n_rare_words))
    content_col = concat_ws(" ", lit("good morning all"), *rare_word_cols).alias(
        "content"
    )
    messages_df = spark.range(0, n_messages, 1, 2).select(content_col)
    actual = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(get_top_phrases(messages_df, size=1))
        ),
    )
    assert actual == [
        (2, "good morning", 1, n_messages),
        (3, "good morning all", 1, n_messages),
    ]
    n_rare_phrases = 2 * n_messages * n_rare_words
    assert n_shuffled < n_rare_phrases / 3
