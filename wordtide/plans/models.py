"""Queries that train models on chat messages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wordtide.models import categories, similarity, topics
from wordtide.plans.inputs import read_counted_messages
from wordtide.plans.sql_parts import (
    CHAT_CTE,
    CHAT_CLOUD_CTE,
    build_cooccurrence_cte,
    top,
)
from wordtide.sources.landed import read_table

logger = logging.getLogger(__name__)


def channel_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each channel's category from its words and log the held-out accuracy."""
    suggestions_df = _build_category_suggestions(spark, data_dir)
    logger.info(
        "channel categories: %s", categories.evaluate(suggestions_df).first().asDict()
    )
    return suggestions_df


def channel_category_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category model's accuracy on held-out channels with a baseline."""
    return categories.evaluate(_build_category_suggestions(spark, data_dir))


def channel_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each channel to one of eight topics learned from word counts."""
    return topics.channel_topics(read_counted_messages(spark, data_dir))


def chat_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into eight topics by their words and build a cloud for each topic."""
    return topics.topic_clouds(read_counted_messages(spark, data_dir))


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words with the most similar context vectors for each cloud word."""
    return similarity.similar_to_cloud_words(read_counted_messages(spark, data_dir))


SIMILAR_WORDS_SQL = f"""
WITH {CHAT_CTE}, {CHAT_CLOUD_CTE}, {build_cooccurrence_cte("chat")},
margins AS (
    SELECT *, sum(strength) OVER () AS of_all, sum(strength) OVER (PARTITION BY a) AS of_a,
           sum(strength) OVER (PARTITION BY b) AS of_b
    FROM edges),
affinities AS (
    SELECT a AS word, b AS context,
           (1000 * ln(strength * of_all / of_a / of_b) * strength / (strength + 1)
                 * least(of_a, of_b) / (least(of_a, of_b) + 1))::BIGINT AS affinity
    FROM margins),
vectors AS (
    SELECT *, sqrt(sum(affinity * affinity) OVER (PARTITION BY word)) AS norm
    FROM affinities WHERE affinity > 0),
cosines AS (
    SELECT own.word, other.word AS similar_word, count(*) AS n_shared_contexts,
           sum(own.affinity * other.affinity) / (own.norm * other.norm)
               * (count(*) / (count(*) + 3)) AS similarity
    FROM vectors own JOIN cloud USING (word) JOIN vectors other USING (context)
    WHERE own.word <> other.word GROUP BY own.word, other.word, own.norm, other.norm),
{top("cosines", "similarity", 10, by="word", term="similar_word")}
SELECT word, similar_word, place, similarity, n_shared_contexts FROM top
"""


def _build_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    channels_df = read_table(spark, data_dir, "channels")
    return categories.suggest_categories(
        read_counted_messages(spark, data_dir), channels_df
    )
