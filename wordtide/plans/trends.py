"""Queries on word frequency trends over time."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.inputs import read_counted_messages, read_message_log_texts
from wordtide.plans.sql_parts import CHAT_CTE, MESSAGE_LOG_CTE, top
from wordtide.reports import trends


def daily_cloud_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 50 words with their previous-day rank and count."""
    return trends.compute_daily_rank_changes(read_counted_messages(spark, data_dir))


DAILY_CLOUD_MOVERS_SQL = f"""
WITH {CHAT_CTE},
counts AS (SELECT sent_at::DATE AS sent_date, word, count(*) AS total FROM chat_words GROUP BY ALL),
{top("counts", by="sent_date")}
SELECT today.sent_date, today.word, today.place, today.total,
       ranked.place AS previous_place, coalesce(counted.total, 0) AS previous_total
FROM top today
LEFT JOIN top ranked ON ranked.word = today.word AND ranked.sent_date = today.sent_date - 1
LEFT JOIN counts counted ON counted.word = today.word AND counted.sent_date = today.sent_date - 1
"""


def cloud_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative word cloud as of the end of each hour in the message log."""
    return trends.build_cumulative_clouds(read_message_log_texts(spark, data_dir))


CLOUD_TIMELINE_SQL = f"""
WITH {MESSAGE_LOG_CTE},
hours AS (SELECT DISTINCT date_trunc('hour', logged_at) AS hour_start FROM log_records),
hourly AS (
    SELECT date_trunc('hour', logged_at) AS used, word, count(*) AS n FROM log_words GROUP BY ALL),
counts AS (
    SELECT hour_start, word, sum(n)::BIGINT AS total
    FROM hours JOIN hourly ON used <= hour_start GROUP BY ALL),
{top("counts", by="hour_start")}
SELECT hour_start, word, place, total FROM top
"""


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten words by lift relative to the preceding 24 hours."""
    return trends.compute_hourly_trends(read_counted_messages(spark, data_dir))


TRENDING_WORDS_SQL = f"""
WITH {CHAT_CTE},
hourly AS (
    SELECT date_trunc('hour', sent_at) AS hour_start, word, count(*) AS total
    FROM chat_words GROUP BY ALL),
compared AS (
    SELECT now.*, coalesce(sum(past.total), 0)::BIGINT AS prior_total
    FROM hourly now LEFT JOIN hourly past ON past.word = now.word
     AND past.hour_start < now.hour_start AND past.hour_start >= now.hour_start - INTERVAL 24 HOUR
    WHERE now.total >= 3 GROUP BY ALL),
candidates AS (SELECT *, 24 * total / (prior_total + 1) AS lift FROM compared WHERE lift >= 3),
{top("candidates", "lift", 10, by="hour_start")}
SELECT hour_start, word, place, total, prior_total, lift FROM top
"""
