"""Tests for exact deduplication, with and without heavy hitters."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from tests.helpers import collect_sorted_rows, settings
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wordtide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)


def generate_corpus():
    rng = random.Random(2)
    long_text = generate_text(60_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + "x",
        "a b",
        "a\tb",
        "a \n b",
        " a b",
        "a\u00a0b",
    ]
    texts += ["the same"] * 300 + [f"text {rng.randrange(300)}" for _ in range(600)]
    rng.shuffle(texts)
    edge_case_rows = [
        (None, "the same"),
        (None, "no id"),
        (None, "no  id"),
        (0, "a second text"),
    ]
    return [*enumerate(texts), *edge_case_rows, (-1, "the same"), (-1, "the same")]


def expected_duplicate_marks(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids_by_text[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("n_counters", [1, 8, 4096])
def test_heavy_hitter_split_does_not_affect_results(spark, n_counters):
    docs = with_conflicting_columns(
        documents(spark, generate_corpus()), "digest", "winner", "number", "kept"
    )
    expected = expected_duplicate_marks(generate_corpus())
    assert (
        Counter(collect_sorted_rows(mark_exact_duplicates(docs, n_counters)))
        == expected
    )
    deduplicated = drop_exact_duplicates(docs, n_counters)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_sorted_rows(deduplicated.select("doc_id"))) == Counter(
        r[:1] for r in expected if r[3]
    )


def test_finds_all_heavy_hitters_with_exact_counts(spark):
    digest_expr = expr(
        "CASE WHEN id % 3 = 0 THEN 'spread' WHEN id > 7000 THEN 'late' ELSE hex(id) END"
    )
    digests = spark.range(9000).select(
        digest_expr.cast("binary").alias("digest"), expr("id AS place")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        heavy_hitters = collect_sorted_rows(find_heavy_hitters(digests, 6))
    assert heavy_hitters == [(b"late", 7001, 1333), (b"spread", 0, 3000)]


def test_empty_input(spark):
    assert collect_sorted_rows(mark_exact_duplicates(documents(spark, []))) == []
    assert collect_sorted_rows(drop_exact_duplicates(documents(spark, []))) == []
