"""Tests for importance resampling: held-out accuracy and the sampling distribution."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from wordtide.llm.documents import read_corpus_table
from wordtide.llm.quality import ImportanceResampler
from wordtide.llm.queries import quality_labels


def labels(spark, rows):
    return create_df(spark, "doc_id long, is_good boolean", rows)


def generate_mixed_quality_corpus():
    """Generate texts: half clean, a quarter uppercase with "!!", a quarter with repeated words."""
    formatters = [
        " ".join,
        " ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: " ".join(f"{word} {word} {word}" for word in tokens),
    ]
    return [
        (n, formatters[n % 4](words(20 + n % 90, n, vocabulary=300)))
        for n in range(400)
    ]


def create_sample_labels(spark):
    edge_case_rows = [(None, True), (300, None), (2, True), (0, True)]
    return labels(spark, [*edge_case_rows, *((n, n % 4 < 2) for n in range(120))])


def test_filters_unlabelled_documents_by_quality(spark):
    long_text = generate_text(60_000, "long", vocabulary=300)
    duplicate_text = generate_text(40, "again", vocabulary=300)
    edge_case_rows = [
        (None, long_text),
        (500, duplicate_text),
        (500, duplicate_text),
        (501, None),
        (502, " \n"),
    ]
    edge_case_rows += [(200, "W1!! W2!! W3!!")]
    docs = with_conflicting_columns(
        documents(spark, generate_mixed_quality_corpus() + edge_case_rows),
        "key",
        "is_good",
        "kept",
        "slice",
    )
    selected = ImportanceResampler().select(docs, create_sample_labels(spark))
    assert selected.columns == docs.columns
    expected = [
        row for row in generate_mixed_quality_corpus() if row[0] % 4 < 2
    ] + edge_case_rows[:3]
    assert Counter(collect_sorted_rows(selected.select("doc_id", "text"))) == Counter(
        expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels_df = quality_labels(spark, sample_dir)
    is_held_out = pmod(xxhash64("doc_id"), lit(3)) == 0
    docs = read_corpus_table(spark, sample_dir)
    predictions = ImportanceResampler().classify(docs, labels_df.filter(~is_held_out))
    held_out = predictions.join(labels_df.filter(is_held_out), "doc_id")
    keep_rates = dict(
        collect_sorted_rows(
            held_out.groupBy("is_good").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[True] >= 0.98 and keep_rates[False] <= 0.1


def test_samples_exactly_k_documents_proportionally_to_weight(spark):
    docs = documents(spark, [(n, "red" if n % 2 else "blue") for n in range(40_000)])
    positive_labels = labels(
        spark, [(n, True) for n in range(4000) if n % 2 or n % 6 == 0]
    )
    sampler = ImportanceResampler(n_selected=1000, temperature=1.0)
    sampled = collect_sorted_rows(
        sampler.classify(docs, positive_labels)
        .filter("kept")
        .select("doc_id", "log_weight")
    )
    weights = {doc_id % 2: math.exp(log_weight) for doc_id, log_weight in sampled}
    assert len(sampled) == 1000 and weights[1] / weights[0] == pytest.approx(
        3, rel=0.02
    )
    assert sum(doc_id % 2 for doc_id, _ in sampled) == pytest.approx(750, abs=45)
    repartitioned_sample = sampler.select(docs.repartition(5), positive_labels).select(
        "doc_id"
    )
    assert collect_sorted_rows(repartitioned_sample) == [row[:1] for row in sampled]


def test_keeps_all_non_blank_documents_when_labels_are_empty(spark):
    docs = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    predictions = ImportanceResampler().classify(docs, labels(spark, []))
    assert collect_sorted_rows(predictions.select("doc_id", "kept")) == [
        (n, n > 3) for n in range(len(EDGE_CASE_TEXTS))
    ]


def test_empty_input(spark):
    assert (
        collect_sorted_rows(
            ImportanceResampler().classify(
                documents(spark, []), create_sample_labels(spark)
            )
        )
        == []
    )
