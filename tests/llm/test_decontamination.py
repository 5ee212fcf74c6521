"""Tests for benchmark decontamination against a brute-force n-gram search, on synthetic items."""

import random
import re

import pytest

from tests.helpers import executed_plan, create_df, collect_sorted_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wordtide.llm import decontamination
from wordtide.llm.decontamination import drop_contaminated, find_contamination
from wordtide.sources.scratch import materialize

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items, window_words):
    doc_tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, passage in items:
        item_tokens = tokenize(passage)
        size = min(window_words, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + size]) for i in range(len(item_tokens) - size + 1)
        } - {()}
        for i in range(len(doc_tokens)):
            if tuple(doc_tokens[i : i + size]) in ngrams:
                hit_positions |= set(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(doc_tokens),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("max_automaton_chars", [10**6, 8_000])
def test_contamination_matches_brute_force(spark, max_automaton_chars):
    rng = random.Random(4)
    items = [
        (n, generate_text(rng.randrange(2, 12), n, vocabulary=12)) for n in range(30)
    ]
    items += [
        items[0],
        (None, "w1 w1"),
        (9, "w2, W3!"),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    texts = [generate_text(rng.randrange(60), -n, vocabulary=12) for n in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, "long") + " ONE",
        "none someone ones",
    ]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "found", "n_hit", "spans"
    )
    result = find_contamination(
        docs, create_df(spark, ITEMS_SCHEMA, items), ["text"], 4, max_automaton_chars
    )
    summary = result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert collect_sorted_rows(summary) == [
        (n, *brute_force_contamination(t, items, 4)) for n, t in enumerate(texts)
    ]


def test_span_offsets_refer_to_original_text(spark):
    schema = "item_id string, question string, answer string"
    item_rows = [
        ("q1", "Which river runs by Zürich town?", "The Limmat"),
        ("q2", None, "été"),
    ]
    items = create_df(spark, schema, item_rows)
    text = "(été) 🙂...  WHICH   river\nruns-by Zürich; nothing. Town: the\tLIMMAT!"
    docs = create_df(spark, "doc_id long, text string", [(1, text)])
    result = find_contamination(docs, items, ["question", "answer"], window_words=4)
    passages = [text[span.start : span.end] for span in result.first().spans]
    assert passages == ["été", "WHICH   river\nruns-by Zürich", "the\tLIMMAT"]
    assert "Exchange" not in executed_plan(result)


def test_drops_only_contaminated_rows(spark):
    leaked_text = generate_text(12, "leak")
    nine_words = " ".join(leaked_text.split()[:9])
    rows = [
        (1, leaked_text.upper()),
        (1, "clean"),
        (1, "clean"),
        (None, leaked_text),
        (2, None),
        (3, nine_words),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "found", "contaminated")
    result = drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [(1, leaked_text)]))
    assert result.columns == docs.columns
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        *rows[1:3],
        *rows[4:],
    ]


def test_multi_automaton_benchmark_materializes_only_matches(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(n, generate_text(12, f"item {n}")) for n in range(12)]
    contaminated_rows = [*items, items[0], (None, " ".join(text for _, text in items))]
    clean_rows = [
        *((n, generate_text(30, n)) for n in range(200)),
        (200, None),
        (201, "a"),
        (201, "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated_rows + clean_rows), "key", "found"
    )
    result = drop_contaminated(
        docs, create_df(spark, ITEMS_SCHEMA, items), max_automaton_chars=3_000
    )
    assert result.columns == docs.columns
    assert collect_sorted_rows(result.select("doc_id", "text")) == clean_rows
    assert materialized and all(
        "text" not in df.columns and df.count() <= len(contaminated_rows)
        for df in materialized
    )


def test_preserves_arbitrary_column_types_and_invalid_utf8(spark):
    docs = spark.range(2).selectExpr(
        "id AS doc_id",
        "string(X'61FF62') AS text",
        "timestamp_micros(id) AS seen_at",
        "map('k', array(id, NULL)) AS tags",
        "named_struct('price', 1.5BD, 'day', DATE'2025-03-03') AS details",
        "NULL AS nothing",
    )
    result = drop_contaminated(docs, create_df(spark, ITEMS_SCHEMA, [(1, "other")]))
    assert result.dtypes == docs.dtypes
    assert result.toJSON().collect() == docs.toJSON().collect()


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "a")]), create_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
