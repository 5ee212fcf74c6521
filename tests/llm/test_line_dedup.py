"""Tests for boilerplate removal, which uses distinct site counts rather than line frequency."""

from collections import Counter

import pytest

from tests.helpers import (
    LARGE_TABLE_CONF,
    executed_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from tests.llm.made_up_corpus import with_conflicting_columns
from wordtide.llm.line_dedup import find_boilerplate, remove_boilerplate

SCHEMA = "doc_id long, source string, text string"


def run_remove_boilerplate(spark, rows, **options):
    docs = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "key", "gone", "site", "n_lines_removed"
    )
    result = remove_boilerplate(docs, **options)
    assert result.columns == docs.columns
    assert not any(
        node in executed_plan(result) for node in ("Python", "Arrow", "Pandas")
    )
    return Counter(
        collect_sorted_rows(result.select("doc_id", "text", "n_lines_removed"))
    )


def test_removes_only_lines_meeting_min_sites(spark):
    cases = [
        (1, "a", "menu\nown\n\nlocal\nmenu\n", "own\n\nlocal\n", 2),
        (2, "b", "  menu\r\n \ntwo\nMenu", " \ntwo\nMenu", 1),
        (3, "", "menu", "", 1),
        (3, "", "menu", "", 1),
        (3, "a", "\nlocal\ntwo\nmenu", "\nlocal\ntwo", 1),
        (None, None, "two\nmenu\n", "two\n", 1),
        (4, "a", "local\nlocal", "local\nlocal", 0),
        (5, "c", None, None, 0),
        (6, "d", "", "", 0),
    ]
    expected = Counter((doc_id, text, n) for doc_id, _, _, text, n in cases)
    assert (
        run_remove_boilerplate(spark, [case[:3] for case in cases], min_sites=3)
        == expected
    )


def test_keep_first_retains_one_copy_of_mirrored_text(spark):
    rows = [(n, f"site {n}", "mirrored\narticle") for n in (4, 2, None, 3)]
    expected = [(2, "mirrored\narticle", 0), (3, "", 2), (4, "", 2), (None, "", 2)]
    assert run_remove_boilerplate(spark, rows, min_sites=3, keep_first=True) == Counter(
        expected
    )


def test_handles_document_with_many_lines(spark):
    content_lines = [f"line {n}" for n in range(50_000)]
    rows = [(1, "a", "\nmenu\n".join(content_lines)), (2, "b", "menu\nline 0")]
    expected = [(1, "\n".join(content_lines[1:]), 50_000), (2, "", 2)]
    with settings(spark, LARGE_TABLE_CONF):
        assert run_remove_boilerplate(spark, rows, min_sites=2) == Counter(expected)


def test_uses_exact_counts_for_estimates_near_threshold(spark):
    site_counts = [20, *range(285, 316), 900]
    texts = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(900)
    ]
    docs = create_df(
        spark, SCHEMA, [(site, f"site {site}", text) for site, text in enumerate(texts)]
    )
    boilerplate = find_boilerplate(docs, min_sites=300, sketch_bits=7)
    *exact_rows, estimated_row = collect_sorted_rows(boilerplate.drop("line_hash"))
    assert exact_rows == [(n, n, True) for n in range(300, 316)]
    assert estimated_row == (900, pytest.approx(900, rel=0.3), False)


def test_empty_input(spark):
    assert not run_remove_boilerplate(spark, [])
