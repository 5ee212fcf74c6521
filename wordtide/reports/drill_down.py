"""Drill-down reports for cloud words: authors, co-occurring words and example messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from wordtide.functions.text import filter_words, preview, split_words
from wordtide.operators.counting import explode_words
from wordtide.operators.ranking import CLOUD_SIZE, argmax_term, top_terms
from wordtide.reports.clouds import top_words
from wordtide.sources.scratch import materialize


def summarize_word_authors(messages: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Return each cloud word's total and bot occurrences, distinct author count and top author."""
    cloud_words = top_words(messages, size).select("word")
    author_counts = (
        explode_words(messages, "author", "from_bot")
        .join(broadcast(cloud_words), "word", "left_semi")
        .groupBy("word", "author")
        .agg(count("*").alias("uses"), count_if("from_bot").alias("bot_uses"))
    )
    return author_counts.groupBy("word").agg(
        F.sum("uses").alias("total"),
        F.sum("bot_uses").alias("bot_total"),
        count("author").alias("n_authors"),
        argmax_term("author", "uses").alias("top_author"),
        F.max(when(col("author").isNotNull(), col("uses"))).alias("top_author_total"),
    )


def find_cooccurring_words(
    messages: DataFrame, size: int = CLOUD_SIZE, top_k: int = 10, n_likely: int = 2000
) -> DataFrame:
    """Return each cloud word's top co-occurring words by Jaccard similarity of their message sets.

    A rare word cannot be very similar to a frequent one, so candidates are first limited to the
    cloud words and the next ``n_likely`` most frequent words, which keeps the shuffle small. The
    result is exact: any cloud word whose ``top_k`` could still include a rarer word is then
    recomputed against the full vocabulary.
    """
    top_rows = top_words(messages, size + n_likely + 1).orderBy("place").collect()
    candidates = [row.word for row in top_rows[: size + n_likely]]
    cloud_words = candidates[:size]
    top_pairs = materialize(_get_top_overlaps(messages, cloud_words, candidates, top_k))
    if len(top_rows) > len(candidates):
        exceeds_pruning_bound = col("overlap") > top_rows[-1].total / col("n_word")
        resolved_rows = top_pairs.filter(
            (col("place") == top_k) & exceeds_pruning_bound
        ).collect()
        if unresolved_words := sorted(
            set(cloud_words).difference(row.word for row in resolved_rows)
        ):
            recomputed = _get_top_overlaps(messages, unresolved_words, None, top_k)
            top_pairs = top_pairs.filter(~col("word").isin(unresolved_words)).union(
                recomputed
            )
    return top_pairs.drop("n_word")


def get_word_examples(
    messages: DataFrame, size: int = CLOUD_SIZE, n_examples: int = 3
) -> DataFrame:
    """Return the most recent message deliveries containing each cloud word.

    The first pass finds the cloud words and a lower bound on ``seq`` for their examples, so the
    second pass scans only the tail of the table and sorts a few rows per word.
    """
    lower_bounds = materialize(
        _compute_example_lower_bounds(messages, size, n_examples)
    )
    recent_messages = messages.filter(
        col("seq") >= lower_bounds.agg(F.min("floor")).scalar()
    )
    example_cols = [
        "seq",
        "message_id",
        "channel_id",
        preview("content").alias("preview"),
    ]
    candidates = (
        explode_words(recent_messages, *example_cols)
        .join(broadcast(lower_bounds), "word")
        .filter(col("seq") >= col("floor"))
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("word").orderBy(desc("seq")))
    examples = candidates.withColumn("place", rank).filter(col("place") <= n_examples)
    return examples.select(
        "word", "place", "seq", "message_id", "channel_id", "preview"
    )


def _get_top_overlaps(
    messages: DataFrame,
    cloud_words: list[str],
    candidates: list[str] | None,
    top_k: int,
) -> DataFrame:
    """Return each cloud word's ``top_k`` Jaccard matches and its message count, ``n_word``.

    Matches are drawn from ``candidates``, or from the full vocabulary if it is ``None``.

    A message's words are paired only with the cloud words it contains, so the cost per message is
    linear in its length. Each word is also paired with a null sentinel to count its messages in
    the same pass.
    """
    tokenized = messages.select(array_distinct(split_words("content")).alias("words"))
    anchors = array_append(filter_words("words", cloud_words), lit(None).cast("string"))
    context_words = (
        col("words") if candidates is None else filter_words("words", candidates)
    )
    pair_counts = materialize(
        tokenized.select(anchors.alias("anchors"), context_words.alias("companions"))
        .select("companions", explode_outer("anchors").alias("word"))
        .select("word", explode_outer("companions").alias("companion"))
        .groupBy("word", "companion")
        .agg(count("*").alias("n_shared"))
    )
    anchor_counts = pair_counts.filter("word = companion").select(
        "word", col("n_shared").alias("n_word")
    )
    # Each window partition has at most one row per cloud word; its sentinel row holds the maximum.
    n_companion = F.max("n_shared").over(Window.partitionBy("companion"))
    similarities = (
        pair_counts.withColumn("n_companion", n_companion)
        .filter("word <> companion")
        .join(broadcast(anchor_counts), "word")
        .withColumn("overlap", expr("n_shared / (n_word + n_companion - n_shared)"))
    )
    top_pairs = top_terms(similarities, "overlap", top_k, by=["word"], term="companion")
    return top_pairs.select(
        "word", "companion", "place", "n_shared", "overlap", "n_word"
    )


def _compute_example_lower_bounds(
    messages: DataFrame, size: int, n_examples: int
) -> DataFrame:
    """Return a lower bound (``floor``) on each cloud word's ``n_examples`` highest ``seq`` values.

    Deliveries are hashed into buckets. The bucket maxima are distinct deliveries, so the n-th
    largest is a valid lower bound. A word in too few buckets falls back to its minimum ``seq``.
    """
    n_buckets = 2 * n_examples
    bucket = pmod(xxhash64("seq"), lit(n_buckets)).alias("lane")
    bucket_maxima = [
        F.max(when(col("lane") == i, col("seq"))) for i in range(n_buckets)
    ]
    nth_largest = sort_array(array(*bucket_maxima), asc=False)[n_examples - 1]
    word_stats = (
        explode_words(messages, "seq", bucket)
        .groupBy("word")
        .agg(
            count("*").alias("total"),
            coalesce(nth_largest, F.min("seq")).alias("floor"),
        )
    )
    return top_terms(word_stats, size=size).select("word", "floor")
