"""Queries on the ingestion of chat events into the message log."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import explode_words_with_position
from wordtide.plans.inputs import read_counted_messages, read_message_log_texts
from wordtide.plans.sql_parts import CHAT_CTE, MESSAGE_LOG_CTE
from wordtide.reports import ingest
from wordtide.reports.lateness import compute_watermark_losses
from wordtide.sources.landed import read_table, stream_table
from wordtide.sources.logs import FileLog
from wordtide.sources.schemas import MESSAGE_LOG_SCHEMA
from wordtide.sources.scratch import create_workspace
from wordtide.streaming.collector import collector


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the chat through the collector and return the text and size of each logged record."""
    workspace = create_workspace(spark)
    message_log = FileLog(workspace / "message-log", MESSAGE_LOG_SCHEMA)
    events_df = stream_table(spark, data_dir, "chat_messages")
    collector(
        events_df, message_log, workspace / "unsent", workspace / "checkpoint"
    ).drain()
    return ingest.audit_payloads(message_log.read()).select("content", "n_bytes")


PUBLISH_MESSAGES_SQL = f"""
WITH {CHAT_CTE}
SELECT content, strlen(content) AS n_bytes FROM chat WHERE content IS NOT NULL
"""


def message_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's audit trail: a preview of each message it publishes."""
    return ingest.get_published_previews(read_table(spark, data_dir, "chat_messages"))


MESSAGE_PREVIEWS_SQL = f"""
WITH {CHAT_CTE}
SELECT seq, author, left(content, 20) || '...' AS preview FROM chat WHERE content IS NOT NULL
"""


def decode_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message log to text and flag records with malformed payloads."""
    return ingest.audit_payloads(read_table(spark, data_dir, "message_log"))


DECODE_MESSAGE_LOG_SQL = f"""
WITH {MESSAGE_LOG_CTE}
SELECT log_offset, content, octet_length(payload) AS n_bytes,
       try(decode(payload)) IS NOT NULL AS is_valid
FROM log_texts
"""


def message_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat word occurrence with its delivery's ``seq`` and position in the message."""
    return explode_words_with_position(read_counted_messages(spark, data_dir), "seq")


MESSAGE_WORDS_SQL = f"""
WITH {CHAT_CTE}
SELECT seq, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word FROM chat
"""


def ingest_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery outcomes by hour, with the volume and lateness of sent messages."""
    return ingest.summarize_hourly_deliveries(
        read_table(spark, data_dir, "chat_messages")
    )


INGEST_HOURLY_REPORT_SQL = """
WITH deliveries AS (
    SELECT *, CASE WHEN author = 'bot' THEN 'own' WHEN content IS NULL THEN 'failed'
                   ELSE 'sent' END AS fate
    FROM chat_messages)
SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start,
       count(*) AS n_rows,
       count(*) FILTER (fate = 'own') AS n_own,
       count(*) FILTER (fate = 'failed') AS n_failed,
       count(*) FILTER (fate = 'sent') AS n_sent,
       coalesce(sum(strlen(content)) FILTER (fate = 'sent'), 0)::BIGINT AS n_bytes,
       count(*) FILTER (fate = 'sent' AND replace(content, ' ', '') = '') AS n_wordless,
       count(*) FILTER (fate = 'sent' AND epoch_us(received_at) - epoch_us(sent_at) > 600000000)
           AS n_late
FROM deliveries GROUP BY ALL
"""


def redelivery_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate deliveries inflate each word's count."""
    return ingest.find_overcounted_words(read_counted_messages(spark, data_dir))


REDELIVERY_OVERCOUNT_SQL = f"""
WITH {CHAT_CTE},
numbered AS (SELECT words, row_number() OVER (PARTITION BY message_id ORDER BY seq) AS n FROM chat)
SELECT word, count(*) AS delivered_total, count(*) FILTER (n = 1) AS once_total,
       count(*) FILTER (n > 1) AS excess
FROM (SELECT n, unnest(words) AS word FROM numbered) GROUP BY word HAVING excess > 0
"""


def late_arrival_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of chat and log word occurrences that each watermark delay would drop."""
    chat_loss_df = compute_watermark_losses(
        read_counted_messages(spark, data_dir), "seq", "sent_at"
    )
    log_loss_df = compute_watermark_losses(
        read_message_log_texts(spark, data_dir), "log_offset", "logged_at"
    )
    return chat_loss_df.selectExpr("'chat' AS source", "*").union(
        log_loss_df.selectExpr("'log'", "*")
    )


LATE_ARRIVAL_LOSS_SQL = f"""
WITH {CHAT_CTE}, {MESSAGE_LOG_CTE},
arrivals AS (
    SELECT 'chat' AS source, seq AS arrival, sent_at AS instant, len(words) AS n_words FROM chat
    UNION ALL SELECT 'log', log_offset, logged_at, len(words) FROM log_records),
lags AS (
    SELECT *, max(instant) OVER (PARTITION BY source ORDER BY arrival) AS latest FROM arrivals),
delays AS (
    SELECT source, unnest([0, 1, 10, 60, 360, 1440, 4320]) AS delay_minutes
    FROM (VALUES ('chat'), ('log')) sources(source)),
judged AS (
    SELECT *, instant < latest - to_minutes(delay_minutes) AS is_dropped
    FROM delays LEFT JOIN lags USING (source))
SELECT source, delay_minutes, coalesce(sum(n_words), 0)::BIGINT AS n_occurrences,
       count(*) FILTER (is_dropped) AS dropped_rows,
       coalesce(sum(n_words) FILTER (is_dropped), 0)::BIGINT AS dropped_occurrences,
       coalesce(dropped_occurrences / nullif(n_occurrences, 0), 0) AS dropped_share
FROM judged GROUP BY source, delay_minutes
"""


def approx_message_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of message length and delivery latency."""
    return ingest.estimate_daily_percentiles(read_counted_messages(spark, data_dir))
