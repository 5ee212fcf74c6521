"""Tests for graph algorithms against brute force, using many partitions to mimic large graphs."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import (
    LARGE_TABLE_CONF,
    collect_as_dict,
    create_df,
    collect_sorted_rows,
    settings,
)
from wordtide.operators.graphs import connected_components, find_roots, page_rank


@pytest.fixture(autouse=True)
def many_tasks(spark):
    with settings(spark, {**LARGE_TABLE_CONF, "spark.sql.shuffle.partitions": "20"}):
        yield


def test_find_roots_handles_chains_stars_and_random_trees(spark):
    rng = random.Random(0)
    chain = {node: node - 3 for node in range(3, 6000, 3)}
    star = dict.fromkeys(range(4, 6000, 3), 1)
    trees = {
        node: rng.randrange(node - 900, node) for node in range(2, 6000, 3) if node % 7
    }
    parents = {**chain, **star, **trees}
    expected = {}
    for node in sorted(parents):
        root, depth = expected.get(parents[node], (parents[node], 0))
        expected[node] = (root, depth + 1)
    roots_df = find_roots(
        create_df(spark, "node long, parent long", list(parents.items()))
    )
    assert collect_sorted_rows(roots_df) == [
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    ]


def test_find_roots_handles_partition_spanning_multiple_arrow_batches(spark):
    chain_df = spark.range(1, 1000).selectExpr("id AS node", "id - 1 AS parent")
    single_row_batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}
    with settings(
        spark, {**single_row_batch_conf, "spark.sql.shuffle.partitions": "1"}
    ):
        assert collect_sorted_rows(find_roots(chain_df)) == [
            (node, 0, node) for node in range(1, 1000)
        ]


def test_connected_components_handles_long_paths_and_stars(spark):
    rng = random.Random(0)
    shuffled_path = rng.sample([f"p{n}" for n in range(300)], 300)
    sorted_path = [f"s{n:03}" for n in range(300)]
    star = [f"h{n}" for n in range(300)] + ["😀"]
    edges = [
        *pairwise(shuffled_path),
        *pairwise(sorted_path),
        *((n, "😀") for n in star[:-1]),
    ]
    edges_df = create_df(
        spark, "a string, b string", [tuple(sorted(edge)) for edge in edges]
    )
    assert collect_as_dict(connected_components(edges_df.repartition(20))) == {
        node: min(component)
        for component in (shuffled_path, sorted_path, star)
        for node in component
    }


def test_page_rank_matches_reference_power_iteration(spark):
    rng = random.Random(0)
    edges = {(0, node): 1 for node in range(1, 40)}
    edges |= {
        tuple(sorted(rng.sample(range(60), 2))): rng.randint(1, 5) for _ in range(60)
    }
    directed_edges = {**edges, **{(b, a): weight for (a, b), weight in edges.items()}}
    out_weights = Counter()
    for (node, _), weight in directed_edges.items():
        out_weights[node] += weight
    scores = dict.fromkeys(out_weights, 1.0)
    for _ in range(7):
        previous_scores = scores
        scores = dict.fromkeys(out_weights, 0.15)
        for (node, neighbour), weight in directed_edges.items():
            scores[neighbour] += (
                0.85 * previous_scores[node] * weight / out_weights[node]
            )
    edges_df = create_df(
        spark,
        "a long, b long, strength long",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    assert collect_as_dict(
        page_rank(edges_df, n_iterations=7).select("node", "score")
    ) == pytest.approx(scores)
