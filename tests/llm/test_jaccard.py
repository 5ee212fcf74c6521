"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import LARGE_TABLE_CONF, collect_sorted_rows, settings
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from wordtide.llm import documents as document_joins
from wordtide.llm.jaccard import JaccardJoin
from wordtide.llm.signature_tree import SignatureTree, build_bitmap


def shingles(text, n):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, bool(tokens)))
    }


def brute_force_similar_pairs(sets, threshold_pct):
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def expected_components(texts, shingle_words, threshold_pct):
    sets = {doc_id: shingles(text, shingle_words) for doc_id, text in enumerate(texts)}
    roots = {doc_id: doc_id for doc_id in sets}
    for a, b in brute_force_similar_pairs(sets, threshold_pct):
        low, high = sorted([roots[a], roots[b]])
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    component_sizes = Counter(roots.values())
    return [(i, len(sets[i]), roots[i], component_sizes[roots[i]]) for i in sets]


def generate_near_duplicates():
    """Repeatedly edit texts of varying length, so many pairs fall on either side of a threshold."""
    rng, texts = random.Random(7), list(EDGE_CASE_TEXTS)
    for group_id in range(30):
        tokens = words(rng.choice([3, 8, 33, 36, 66, 70, 130, 260, 520]), group_id)
        for _ in range(8):
            texts.append(
                " ".join(tokens + words(12, "shared passage") * (group_id % 2))
            )
            position = rng.randrange(len(tokens))
            n_inserted = rng.randrange(len(tokens) // 16 + 2)
            tokens = (
                tokens[:position]
                + words(n_inserted, rng.random())
                + tokens[position + rng.randrange(2) :]
            )
            tokens = tokens or ["w0"]
    texts += [text.upper() for text in texts[20:30]] + ["ONE", "one two", "two one"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80), (1, 30)])
def test_components_match_brute_force(spark, n, percent):
    texts = generate_near_duplicates()
    components = JaccardJoin(
        documents(spark, list(enumerate(texts))), n, percent / 100
    ).components()
    assert collect_sorted_rows(components) == expected_components(texts, n, percent)


def test_finds_all_links_in_dense_clusters(spark, monkeypatch):
    rng = random.Random(3)
    texts = generate_near_duplicates()
    for variant in range(150):
        tokens = words(60, "crowd")
        for _ in range(1 + variant % 2):
            tokens[rng.choice([0, 1, 58, 59, rng.randrange(60)])] = (
                f"edit{rng.randrange(3)}"
            )
        texts.append(" ".join(tokens))
    monkeypatch.setattr(document_joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, LARGE_TABLE_CONF):
        docs = documents(spark, list(enumerate(texts)))
        join = JaccardJoin(docs, 4, 0.85, chunk_shingles=700, frequency_cells=1)
        assert collect_sorted_rows(join.components()) == expected_components(
            texts, 4, 85
        )
        classes = dict(collect_sorted_rows(join.classes()))
        links = brute_force_similar_pairs(
            {i: shingles(text, 4) for i, text in enumerate(texts)}, 85
        )
        expected = {tuple(sorted([classes[a], classes[b]])) for a, b in links}
        assert collect_sorted_rows(join.class_links()) == sorted(
            (a, b) for a, b in expected if a != b
        )
        link_counts = Counter(doc_id for link in links for doc_id in link)
        assert collect_sorted_rows(join.link_counts()) == [
            (i, classes[i], link_counts[i]) for i in sorted(classes)
        ]


def test_star_shaped_cluster_scales_linearly(spark, monkeypatch):
    original = words(100, "original")
    texts = [
        " ".join(original),
        *(" ".join(original + words(12, n, 10**9)) for n in range(600)),
    ]
    tile_row_counts = []
    find_links = JaccardJoin._links

    def links_spy(self, tiles):
        tile_row_counts.append(tiles.count())
        return find_links(self, tiles)

    monkeypatch.setattr(JaccardJoin, "_links", links_spy)
    join = JaccardJoin(
        documents(spark, list(enumerate(texts))), 4, 0.85, chunk_shingles=8000
    )
    assert {row[2:] for row in collect_sorted_rows(join.components())} == {(0, 601)}
    assert sum(tile_row_counts) < 3 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in zip("aabb", [23, 20, 23, 19])
    ]
    components = JaccardJoin(
        documents(spark, list(enumerate(texts))), 4, 0.85
    ).components()
    assert collect_sorted_rows(components) == [
        (0, 20, 0, 2),
        (1, 17, 0, 2),
        (2, 20, 2, 1),
        (3, 16, 3, 1),
    ]


def test_deduplicates_with_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = generate_text(60_000, "long")
    other_text = generate_text(50, "other")
    same_prefix_text = re.sub(
        r"(?s)(?<=^.{150000}).*", generate_text(30_000, "new ending"), long_text
    )
    rows = [
        (5, long_text),
        (4, long_text + " more"),
        (6, same_prefix_text),
        (None, other_text),
        (9, other_text),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (7, "not the same"),
        (None, "no id"),
        (1, ""),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "digest", "tile", "first"
    )
    deduplicated = JaccardJoin(docs).without_near_duplicates()
    assert deduplicated.columns == docs.columns
    dropped_rows = Counter(rows) - Counter(
        collect_sorted_rows(deduplicated.select("doc_id", "text"))
    )
    assert dropped_rows == Counter([(5, long_text), (None, other_text), (7, "twice")])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    join = JaccardJoin(documents(spark, rows))
    assert collect_sorted_rows(join.components()) == [
        (doc_id, 0, doc_id, 1) for doc_id, _ in rows
    ]
    assert collect_sorted_rows(join.link_counts()) == [
        (doc_id, doc_id, 0) for doc_id, _ in rows
    ]


def test_signature_tree_prunes_dissimilar_pairs():
    sets = [np.arange(100) + 100 * (i // 2) + i % 2 for i in range(64)]
    sizes = np.full(64, 100)
    tree = SignatureTree(
        np.stack([build_bitmap(tokens, 4096) for tokens in sets]), sizes, sizes
    )
    batches = tree.candidates(Fraction(4, 5), np.arange(64))
    candidate_pairs = sorted(
        pair for left, right in batches for pair in zip(left, right)
    )
    assert candidate_pairs == [(i, i + 1) for i in range(0, 64, 2)]
    assert not list(tree.candidates(Fraction(4, 5), np.zeros(64, int)))
