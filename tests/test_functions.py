"""Tests for tokenization, decoding, normalization and UTC periods. All inputs are synthetic."""

from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.helpers import (
    collect_as_dict,
    create_df,
    collect_sorted_rows,
    create_text_df,
)
from wordtide.functions.clock import DAY, shift_timestamp, utc_date, utc_hour
from wordtide.functions.spelling import base_form, split_at_white_space
from wordtide.functions.text import (
    fits_cloud,
    from_strict_utf8,
    from_utf8,
    preview,
    split_words,
    word_count,
)

UTF8_BOUNDARY_BYTES = (
    b" a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe9\xed\xef\xf0\xf1\xf4\xf5\xff"
)


def assert_maps(spark, column_fn, expected):
    assert (
        collect_as_dict(
            create_text_df(spark, *expected).select("content", column_fn("content"))
        )
        == expected
    )


def test_split_words_splits_on_spaces_only(spark):
    expected = {
        "  red  Red red, ": ["red", "Red", "red,"],
        "a\tb c\nd e f": ["a\tb", "c\nd", "e f"],
        "": [],
        None: None,
    }
    assert_maps(spark, split_words, expected)


def test_word_count_is_zero_for_null_and_blank_text(spark):
    assert_maps(spark, word_count, {None: 0, "": 0, "   ": 0, " a  a ": 2})


def test_length_limit_counts_code_points(spark):
    expected = {"x" * 256: True, "x" * 257: False, "😀" * 256: True, "é" * 129: False}
    assert_maps(spark, fits_cloud, expected)


def test_preview_always_appends_ellipsis_and_truncates_at_code_point_boundary(spark):
    assert_maps(
        spark, preview, {"": "...", " hi ": " hi ...", "😀" * 21: "😀" * 20 + "..."}
    )


def test_base_form_normalizes_case_outer_punctuation_and_unicode(spark):
    expected = {
        "«Red!»": "red",
        "AÇÃO": "ação",
        "it's,": "it's",
        "$5+": "$5+",
        "ΟΔΟΣ": "οδος",
        "red.\n": "red.\n",
        "?!": "",
        None: None,
    }
    assert_maps(spark, base_form, expected)


def test_splits_on_unicode_whitespace(spark):
    expected = {"a b\u0085c　d\te": list("abcde"), "a​b\x1fc": ["a​b\x1fc"]}
    assert_maps(spark, split_at_white_space, expected)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES)).map(bytes), min_size=100)
)
def test_utf8_decoding_matches_python(spark, payloads):
    payload_col = col("payload")
    df = create_df(spark, "payload binary", [(value,) for value in payloads])
    for value, lenient, strict in collect_sorted_rows(
        df.select(payload_col, from_utf8(payload_col), from_strict_utf8(payload_col))
    ):
        assert lenient == value.decode(errors="replace")
        assert strict == (lenient if lenient.encode() == value else None)


@pytest.mark.parametrize("year", [1969, 2025])
def test_time_functions_use_utc_before_and_after_epoch(spark, year):
    df = create_df(
        spark, "at timestamp", [(datetime(year, 3, 8, 23, 59, 59, 999999, UTC),)]
    )
    assert collect_sorted_rows(
        df.select(utc_hour("at"), utc_date("at"), shift_timestamp("at", DAY))
    ) == [
        (
            datetime(year, 3, 8, 23, tzinfo=UTC),
            date(year, 3, 8),
            datetime(year, 3, 9, 23, 59, 59, 999999, UTC),
        )
    ]
