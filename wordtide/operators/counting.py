"""Splitting texts into words and counting them. Every function reads the column ``content``.

All counts are plain aggregates, so each task adds up its own rows before the shuffle and a word
that fills a third of the chat costs one shuffled row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    split,
    struct,
    when,
)

from wordtide.functions.text import split_words
from wordtide.operators.skew import build_salt_count_expr

# The counts of this much text fit a task's memory even if no word comes twice.
_TEXT_BYTES_PER_TASK = 2**23
# The counts of so many buckets take about 10 MB of a task's memory, however much text it reads.
_PHRASE_BUCKETS = 2**17


def explode_words(texts: DataFrame, *keep: Column | str) -> DataFrame:
    """One row per word occurrence: the columns to keep and ``word``. Also works on streams."""
    # Computed columns come first so that they are evaluated per text instead of per word.
    kept = texts.select(*keep, col("content").alias("_text"))
    pieces = kept.select(*kept.columns[:-1], explode(split("_text", " ")).alias("word"))
    return pieces.filter(col("word") != "")


def explode_words_with_position(texts: DataFrame, *keep: str) -> DataFrame:
    """Like ``explode_words``, with ``word_no`` numbering each text's words from 1."""
    words = texts.select(
        *keep, posexplode(split_words("content")).alias("word_no", "word")
    )
    return words.withColumn("word_no", col("word_no") + 1)


def count_words(texts: DataFrame, *by: Column | str) -> DataFrame:
    """The occurrences (``total``) of each word, overall or per group. Also works on streams."""
    words = explode_words(texts, *by)
    return words.groupBy(*words.columns).agg(count("*").alias("total"))


def count_words_repartitioned(texts: DataFrame, key: str) -> DataFrame:
    """Like ``count_words`` per key, for stored texts with many keys, whose counts barely add up.

    The texts go to their key's task, which moves less than a row for each word, and each task's
    counts come sorted by key. Only the words of hot keys are shuffled, so that tasks share those.
    """
    texts = texts.select(key, "content")
    n_bytes = texts.agg(F.sum(octet_length("content"))).first()[0] or 0
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, math.ceil(n_bytes / _TEXT_BYTES_PER_TASK))
    is_hot = build_salt_count_expr(texts, [key], n_tasks) > 1
    in_place = count_words(texts.filter(~is_hot).repartition(n_tasks, key), key)
    shared = count_words(texts.filter(is_hot), key)
    return in_place.sortWithinPartitions(key).union(shared.sortWithinPartitions(key))


def count_phrases(
    texts: DataFrame, lengths: Sequence[int] = (2, 3), buckets: DataFrame | None = None
) -> DataFrame:
    """The occurrences of each run of consecutive words: ``(n_words, phrase, total)``.

    With ``buckets``, some rows of ``count_phrase_buckets``, only the phrases in those are counted.
    """
    phrases = _explode_phrases(texts, lengths)
    if buckets is not None:
        phrases = phrases.join(broadcast(buckets), ["n_words", "bucket"], "left_semi")
    return phrases.groupBy("n_words", "phrase").agg(count("*").alias("total"))


def count_phrase_buckets(
    texts: DataFrame, lengths: Sequence[int] = (2, 3)
) -> DataFrame:
    """The occurrences of phrases per hash bucket: ``(n_words, bucket, total)``.

    No phrase is more frequent than its bucket, and there is a fixed number of buckets per length.
    """
    return (
        _explode_phrases(texts, lengths)
        .groupBy("n_words", "bucket")
        .agg(count("*").alias("total"))
    )


def count_neighbours(texts: DataFrame) -> DataFrame:
    """How often two different words are consecutive, in either order: ``(a, b, strength)``.

    Each pair comes once, with ``a`` before ``b`` in byte order.
    """
    pairs = _explode_word_windows(texts, 2).toDF("word", "next").filter("word <> next")
    ends = [least("word", "next").alias("a"), greatest("word", "next").alias("b")]
    return pairs.groupBy(*ends).agg(count("*").alias("strength"))


def get_word_list(word_lists: DataFrame, list_name: str) -> DataFrame:
    """The distinct non-empty entries of one word list, exactly as written."""
    entries = word_lists.filter((col("list_name") == list_name) & (col("word") != ""))
    return entries.select("word").distinct()


def _explode_phrases(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """One row per occurrence of a phrase: ``(n_words, phrase, bucket)``."""
    runs = _explode_word_windows(texts, max(lengths))

    def phrase_of(n_words: int) -> Column:
        words = runs.columns[:n_words]
        phrase = when(col(words[-1]).isNotNull(), concat_ws(" ", *words))
        return struct(lit(n_words).alias("n_words"), phrase.alias("phrase"))

    phrases = runs.select(inline(array(*map(phrase_of, lengths)))).filter(
        "phrase IS NOT NULL"
    )
    return phrases.withColumn("bucket", pmod(F.hash("phrase"), lit(_PHRASE_BUCKETS)))


def _explode_word_windows(texts: DataFrame, length: int) -> DataFrame:
    """One row per occurrence, with that word and the next in a column each; null past the end."""
    shifted = [
        F.slice("words", i + 1, size("words")).alias(f"word_{i}") for i in range(length)
    ]
    return texts.select(split_words("content").alias("words")).select(
        inline(arrays_zip(*shifted))
    )
