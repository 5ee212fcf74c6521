"""Queries that run a windowing, sessionization or alerting streaming job over a full table."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import get_word_list
from wordtide.operators.messages import decode_messages, drop_own_messages
from wordtide.plans.sql_parts import CHAT_CTE, MESSAGE_LOG_CTE, top
from wordtide.sources.landed import read_table, stream_table
from wordtide.sources.scratch import create_workspace
from wordtide.streaming import alerts, sessions, windows
from wordtide.streaming.replay import replay_table


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and late-arriving word counts per event-time hour."""
    workspace = create_workspace(spark)
    table = windows.hourly_counts_table(workspace / "hourly-counts")
    messages = drop_own_messages(stream_table(spark, data_dir, "chat_messages"))
    windows.hourly_counter(messages, table, workspace / "checkpoint").drain()
    return table.read()


STREAM_HOURLY_COUNTS_SQL = f"""
WITH {CHAT_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, word, count(*) AS total,
       count(*) FILTER (received_at > date_trunc('hour', sent_at) + INTERVAL 70 MINUTE)
           AS late_total
FROM chat_words GROUP BY 1, 2
"""


def stream_sliding_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 words per 60-minute window, sliding every 15 minutes."""
    workspace = create_workspace(spark)
    table = windows.sliding_clouds_table(workspace / "sliding-clouds")
    messages = decode_messages(stream_table(spark, data_dir, "message_log"))
    windows.sliding_clouds(messages, table, workspace / "checkpoint").drain()
    return table.read()


STREAM_SLIDING_CLOUD_SQL = f"""
WITH {MESSAGE_LOG_CTE},
placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start, word
    FROM log_words),
counts AS (SELECT window_start, word, count(*) AS total FROM placed GROUP BY ALL),
{top("counts", by="window_start")}
SELECT window_start, word, place, total FROM top
"""


def stream_expiring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each word's occurrences, closing a session after more than 24 hours idle."""
    workspace = create_workspace(spark)
    table = sessions.spells_table(workspace / "spells")
    messages = decode_messages(stream_table(spark, data_dir, "message_log"))
    sessions.word_spells(messages, table, workspace / "checkpoint").drain()
    return table.read()


STREAM_EXPIRING_COUNTS_SQL = f"""
WITH {MESSAGE_LOG_CTE},
marked AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY word ORDER BY logged_at)
                          + INTERVAL 24 HOUR AS after_gap
    FROM log_words),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY word ORDER BY logged_at) AS spell
    FROM marked)
SELECT word, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS total
FROM numbered GROUP BY word, spell
"""


def stream_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each channel's messages, closing a session after more than 30 minutes idle."""
    workspace = create_workspace(spark)
    table = sessions.sessions_table(workspace / "sessions")
    messages = drop_own_messages(stream_table(spark, data_dir, "chat_messages"))
    sessions.channel_sessions(messages, table, workspace / "checkpoint").drain()
    return table.read()


STREAM_CHANNEL_SESSIONS_SQL = f"""
WITH {CHAT_CTE},
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY channel_id ORDER BY sent_at)
                        + INTERVAL 30 MINUTE AS after_gap
    FROM chat),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY channel_id ORDER BY sent_at) AS burst
    FROM marked),
leaders AS (
    SELECT channel_id, burst, word AS top_word
    FROM (SELECT channel_id, burst, unnest(words) AS word FROM numbered)
    GROUP BY channel_id, burst, word
    QUALIFY row_number() OVER (PARTITION BY channel_id, burst ORDER BY count(*) DESC, word) = 1)
SELECT channel_id, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_rows,
       sum(len(words))::BIGINT AS n_occurrences, top_word
FROM numbered LEFT JOIN leaders USING (channel_id, burst) GROUP BY channel_id, burst, top_word
"""


def stream_word_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log offset at which each word's running total reached each power of ten."""
    workspace = create_workspace(spark)
    table = alerts.milestones_table(workspace / "milestones")
    columns = ["log_offset", "payload"]
    replay = replay_table(spark, data_dir, "message_log", columns, workspace / "replay")
    messages = decode_messages(replay.stream())
    replay.run(alerts.word_milestones(messages, table, workspace / "checkpoint"))
    return table.read()


STREAM_WORD_MILESTONES_SQL = f"""
WITH {MESSAGE_LOG_CTE},
running AS (
    SELECT word, log_offset,
           (sum(count(*)) OVER (PARTITION BY word ORDER BY log_offset))::BIGINT AS total
    FROM log_words GROUP BY word, log_offset),
milestones AS (SELECT (10 ** exponent)::BIGINT AS milestone FROM range(16) powers(exponent))
SELECT word, milestone, min(log_offset) AS log_offset, min(total) AS total
FROM running JOIN milestones ON total >= milestone GROUP BY word, milestone
"""


def stream_watched_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per message and matching watched word, enriched with channel and server."""
    workspace = create_workspace(spark)
    table = alerts.open_alerts_table(workspace / "alerts")
    watchlist = get_word_list(read_table(spark, data_dir, "word_lists"), "watched")
    channels = read_table(spark, data_dir, "channels")
    columns = ["seq", "message_id", "channel_id", "author", "content"]
    replay = replay_table(
        spark, data_dir, "chat_messages", columns, workspace / "replay"
    )
    messages = drop_own_messages(replay.stream())
    replay.run(
        alerts.create_watched_word_alerts_job(
            messages, watchlist, channels, table, workspace / "checkpoint"
        )
    )
    return table.read()


STREAM_WATCHED_WORDS_SQL = f"""
WITH {CHAT_CTE},
deliveries AS (SELECT DISTINCT seq, message_id, channel_id, words FROM chat),
hits AS (
    SELECT message_id, word, seq, count(*) AS n_hits, channel_id
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM deliveries)
    WHERE word IN (SELECT word FROM word_lists WHERE list_name = 'watched') GROUP BY ALL)
SELECT hits.*, server_id FROM hits LEFT JOIN channels USING (channel_id)
QUALIFY seq = min(seq) OVER (PARTITION BY message_id, word)
"""
