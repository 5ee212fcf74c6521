"""Tests for byte-level BPE and token counts against the reference tokenizer on unsplit text."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import executed_plan, create_df, collect_sorted_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wordtide.llm.byte_bpe import ByteBpe, Codec, read_ranks, split_at_safe_boundaries
from wordtide.llm.queries import BYTE_BPE_FILE, vocabulary_file
from wordtide.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_line_tokens,
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(vocabulary_file(BYTE_BPE_FILE))


def test_token_ids_match_reference_and_round_trip(spark, bpe, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, "long"), "語" * 150_000, "one"]
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "token_ids", "c0"
    )
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    for result_df in (bpe.decode(bpe.encode(docs_df)), bpe.round_trip(docs_df)):
        assert sorted(result_df.columns) == sorted([*docs_df.columns, "decoded"])
        actual = collect_sorted_rows(result_df.select("doc_id", "token_ids", "decoded"))
        assert [row[1:] for row in actual] == expected


@settings(max_examples=500, deadline=None)
@given(
    text=st.text(" \n\t'stlrea1.é語\x1c\u00a0\u0085", max_size=40),
    size=st.integers(1, 5),
)
def test_splitting_at_safe_boundaries_preserves_tokens(library, text, size):
    chunks = list(split_at_safe_boundaries(text, size))
    assert "".join(chunks) == text
    assert sum(map(library.encode_ordinary, chunks), []) == library.encode_ordinary(
        text
    )


def test_very_long_whitespace_run_round_trips(bpe):
    codec = Codec(read_ranks(bpe.rank_file), bpe.piece_chars)
    text = "a" + " " * 1_500_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_decode_returns_raw_bytes_or_null(spark, bpe, library):
    lead_byte_id = library.encode_single_token(b"\xc3")
    input_ids = [
        [lead_byte_id],
        [],
        None,
        [lead_byte_id, None],
        [10**6],
        [-1],
        [lead_byte_id, lead_byte_id],
    ]
    df = create_df(
        spark, "doc_id long, token_ids array<int>", list(enumerate(input_ids))
    )
    actual = [
        row[1]
        for row in collect_sorted_rows(bpe.decode(df.coalesce(1)).drop("token_ids"))
    ]
    assert actual == [b"\xc3", b"", None, None, None, None, b"\xc3\xc3"]


def expected_token_allocation(tokenizer, fields, separator, rule):
    sections = [(field or "") + separator for field in fields[:-1]] + [fields[-1] or ""]
    byte_origins = [
        (n, i)
        for n, s in enumerate(sections)
        for i, c in enumerate(s)
        for _ in c.encode()
    ]
    n_tokens, n_crossing = Counter(), Counter()
    for token in tokenizer.decode_tokens_bytes(
        tokenizer.encode_ordinary("".join(sections))
    ):
        chars_by_section = Counter(
            section for section, _ in sorted(set(byte_origins[: len(token)]))
        )
        del byte_origins[: len(token)]
        largest = max(chars_by_section, key=chars_by_section.get)
        section_by_rule = {
            "first": min(chars_by_section),
            "last": max(chars_by_section),
            "largest": largest,
        }
        n_tokens[section_by_rule[rule]] += 1
        n_crossing[section_by_rule[rule]] += len(chars_by_section) > 1
    return [(n_tokens[n], n_crossing[n], n_tokens.total()) for n in range(len(fields))]


@pytest.mark.parametrize("separator", ["", " "])
@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_fields_follow_allocation_rule(
    spark, bpe, library, rule, separator
):
    records = [
        ("t", "he", " end"),
        ("th", None, "at"),
        ("inter", "nation", "al 🙂"),
        (None,) * 3,
    ]
    records += list(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[3:], EDGE_CASE_TEXTS[::-1]))
    schema = "doc_id long, title string, sections string, start string"
    docs_df = create_df(
        spark, schema, [(n, *record) for n, record in enumerate(records)]
    )
    counts_df = count_field_tokens(
        docs_df, bpe, ["title", "sections", "start"], separator, rule
    )
    actual_df = counts_df.select(
        "doc_id", "section_no", "n_tokens", "n_crossing", "doc_tokens"
    )
    expected = [
        expected_token_allocation(library, record, separator, rule)
        for record in records
    ]
    assert [row[2:] for row in collect_sorted_rows(actual_df)] == sum(expected, [])
    assert "Exchange" not in executed_plan(counts_df)


def test_line_spans_cover_text_and_token_counts_sum_to_total(spark, bpe, library):
    long_text = "\n".join(generate_text(20, line) for line in range(3000))
    rows = [(1, "ab\n\ncd"), (1, "ab\n\ncd"), (None, None), (2, long_text)]
    actual = collect_sorted_rows(count_line_tokens(documents(spark, rows), bpe))
    assert [row[1:4] for row in actual[:6:2]] == [(0, 0, 3), (1, 3, 4), (2, 4, 6)]
    assert actual[-1] == (None, 0, 0, 0, 0, 0, 0)
    assert sum(row[4] for row in actual if row[0] == 2) == len(
        library.encode_ordinary(long_text)
    )


def test_handles_empty_corpus(spark, bpe):
    assert collect_sorted_rows(bpe.round_trip(documents(spark, []))) == []
    assert collect_sorted_rows(count_line_tokens(documents(spark, []), bpe)) == []
