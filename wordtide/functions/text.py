"""Column expressions for word tokenization and UTF-8 encoding and decoding."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    concat,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
)

from wordtide.functions.binding import evaluate_once
from wordtide.functions.literals import to_sql_in_list

# Maximum length of a term shown in a cloud, and length of a message preview, in code points.
MAX_TERM_CHARS = 256
PREVIEW_CHARS = 20


def split_words(text: Column | str) -> Column:
    """Split text on U+0020 spaces and drop empty tokens.

    There are no other delimiters and no normalization, so ``red``, ``Red`` and ``red,`` are
    three distinct words, and tabs and line breaks remain part of a word.
    """
    return array_remove(split(text, " "), "")


def filter_words(words_col: str, allowed_words: Iterable[str]) -> Column:
    """Filter an array column to the words in a short allowlist."""
    return expr(
        f"filter({words_col}, word -> word IN ({to_sql_in_list(allowed_words)}))"
    )


def word_frequencies(words: Column) -> Column:
    """Count the occurrences of each distinct word in an array, as ``array<struct<word, n>>``."""

    def run_length_encode(sorted_words: Column) -> Column:
        def mark_run_start(word: Column, i: Column) -> Column:
            return when(~word.eqNullSafe(get(sorted_words, i - 1)), i)

        def encode_runs(starts: Column) -> Column:
            def encode_run(start: Column, i: Column) -> Column:
                end = coalesce(get(starts, i + 1), size(sorted_words))
                return struct(
                    sorted_words[start].alias("word"), (end - start).alias("n")
                )

            return transform(starts, encode_run)

        return evaluate_once(
            array_compact(transform(sorted_words, mark_run_start)), encode_runs
        )

    return evaluate_once(sort_array(words), run_length_encode)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(array_size(split_words(text)), lit(0)).cast("long")


def fits_cloud(term: Column | str) -> Column:
    """Check whether a term is short enough to display. Longer terms are still counted and stored."""
    # The byte length needs no scan and short-circuits the check for nearly every term.
    return (octet_length(term) <= MAX_TERM_CHARS) | (length(term) <= MAX_TERM_CHARS)


def preview(text: Column | str, n_chars: int = PREVIEW_CHARS) -> Column:
    """Return the first ``n_chars`` code points followed by ``...``, even if nothing is truncated."""
    return concat(substring(text, 1, n_chars), lit("..."))


def to_utf8(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def from_utf8(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid byte or truncated sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def from_strict_utf8(payload: Column) -> Column:
    """Decode UTF-8 bytes, returning null if they are malformed."""
    return try_validate_utf8(payload.cast("string"))
