"""Per-channel, per-server, normalized and phrase-level word clouds of chat messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, desc, explode, row_number

from wordtide.functions.spelling import base_form, split_at_white_space
from wordtide.operators.counting import count_phrase_buckets, count_phrases, count_words
from wordtide.operators.ranking import CLOUD_SIZE, top_terms, word_cloud
from wordtide.operators.skew import lookup_join
from wordtide.sources.scratch import materialize

# Hash buckets to scan per requested rank, set high enough that a third pass is rarely needed.
_BUCKETS_PER_RANK = 20


def top_words(messages: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Return the most frequent words as ``(word, place, total)``."""
    return top_terms(count_words(messages), size=size).select("word", "place", "total")


def build_channel_clouds(
    messages: DataFrame, channels: DataFrame, size: int = CLOUD_SIZE
) -> DataFrame:
    """Build a weighted cloud for each channel with words; ``channel_name`` is null if unknown."""
    clouds = word_cloud(
        count_words(messages, "channel_id"), size=size, by=["channel_id"]
    )
    enriched = clouds.join(
        channels.select("channel_id", "channel_name"), "channel_id", "left"
    )
    return enriched.select(
        "channel_id", "channel_name", "word", "place", "total", "weight"
    )


def build_cleaned_cloud(
    messages: DataFrame, stop_words: DataFrame, size: int = CLOUD_SIZE
) -> DataFrame:
    """Build a weighted cloud of normalized, whitespace-delimited tokens, excluding ``stop_words``.

    Raw words are counted first, so normalization runs once per spelling, not once per occurrence.
    Stop words are unioned in as rows with a null total so that they are normalized the same way.
    """
    raw_counts = count_words(messages).unionByName(
        stop_words.select("word"), allowMissingColumns=True
    )
    tokens = raw_counts.select(
        explode(split_at_white_space("word")).alias("piece"), "total"
    )
    counts = (
        tokens.select(base_form("piece").alias("word"), "total")
        .filter(col("word") != "")
        .groupBy("word")
        .agg(
            F.sum("total").alias("total"),
            bool_or(col("total").isNull()).alias("is_muted"),
        )
    )
    return word_cloud(counts.filter(~col("is_muted")), size=size)


def get_top_phrases(
    messages: DataFrame, lengths: Sequence[int] = (2, 3), size: int = CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent n-grams of each length as ``(n_words, phrase, place, total)``.

    Most phrases occur once, and counting them all would exceed task memory. The first pass counts
    hash buckets, and the second counts the phrases in the largest buckets. The result is exact: a
    third pass covers any other bucket whose total is at least that of the last-ranked phrase.
    """

    def select_top_phrases(counts: DataFrame) -> DataFrame:
        return top_terms(counts, size=size, by=["n_words"], term="phrase")

    bucket_window = Window.partitionBy("n_words").orderBy(desc("total"), "bucket")
    is_top_bucket = row_number().over(bucket_window) <= size * _BUCKETS_PER_RANK
    buckets = materialize(
        count_phrase_buckets(messages, lengths).withColumn("is_full", is_top_bucket)
    )
    candidates = materialize(
        select_top_phrases(count_phrases(messages, lengths, buckets.filter("is_full")))
    )

    thresholds = candidates.filter(col("place") == size).selectExpr(
        "n_words", "total AS needed"
    )
    fallback_buckets = (
        buckets.filter("NOT is_full")
        .join(broadcast(thresholds), "n_words", "left")
        .filter("needed IS NULL OR total >= needed")
    )
    counts = candidates.drop("place")
    if not fallback_buckets.isEmpty():
        counts = counts.unionByName(count_phrases(messages, lengths, fallback_buckets))
    return select_top_phrases(counts).select("n_words", "phrase", "place", "total")


def get_server_keywords(
    messages: DataFrame, channels: DataFrame, size: int = 10
) -> DataFrame:
    """Return each server's top words by ``score``: server count times share of overall count."""
    server_lookup = channels.filter(col("server_id").isNotNull()).select(
        "channel_id", "server_id"
    )
    enriched = lookup_join(messages, server_lookup, ["channel_id"], spread_by="content")
    counts = materialize(count_words(enriched, "server_id"))
    overall_counts = materialize(
        counts.groupBy("word").agg(F.sum("total").alias("overall_total"))
    )
    scored = lookup_join(
        counts, overall_counts, ["word"], spread_by="server_id"
    ).withColumn(
        "score", col("total").cast("double") * col("total") / col("overall_total")
    )
    top = top_terms(scored, "score", size, by=["server_id"])
    return top.select("server_id", "word", "place", "total", "overall_total", "score")
