"""Queries on reply threads and the co-occurrence graph of adjacent words."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans.inputs import read_counted_messages, read_message_log_texts
from wordtide.plans.sql_parts import CHAT_CTE, MESSAGE_LOG_CTE, build_cooccurrence_cte
from wordtide.reports import relations
from wordtide.sources.landed import read_table


def reply_thread_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and most frequent word of each reply thread."""
    return relations.summarize_reply_threads(
        read_table(spark, data_dir, "chat_messages")
    )


REPLY_THREAD_WORDS_SQL = """
WITH RECURSIVE
messages AS (
    SELECT * FROM chat_messages
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq) = 1),
replies AS (
    SELECT message_id, reply_to_id FROM messages
    WHERE reply_to_id < message_id AND reply_to_id IN (SELECT message_id FROM messages)),
members AS (
    SELECT message_id, message_id AS root_id, 0::BIGINT AS depth
    FROM messages ANTI JOIN replies USING (message_id)
    UNION ALL
    SELECT replies.message_id, root_id, depth + 1
    FROM members JOIN replies ON reply_to_id = members.message_id),
threads AS (
    SELECT root_id, count(*) AS n_messages, max(depth) AS depth
    FROM members GROUP BY root_id HAVING count(*) > 1),
counts AS (
    SELECT root_id, word, count(*) AS n
    FROM (SELECT root_id, unnest(string_split(content, ' ')) AS word
          FROM members JOIN messages USING (message_id) WHERE author IS DISTINCT FROM 'bot')
    WHERE word <> '' GROUP BY ALL)
SELECT root_id, n_messages, depth, coalesce(sum(n), 0)::BIGINT AS n_occurrences,
       first(word ORDER BY n DESC, word) AS top_word
FROM threads LEFT JOIN counts USING (root_id) GROUP BY root_id, n_messages, depth
"""


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word's centrality in the co-occurrence graph with ten PageRank iterations."""
    return relations.compute_text_rank(read_message_log_texts(spark, data_dir))


WORD_GRAPH_RANK_SQL = f"""
WITH RECURSIVE {MESSAGE_LOG_CTE}, {build_cooccurrence_cte("log_records")},
shares AS (SELECT a, b, strength / sum(strength) OVER (PARTITION BY a) AS share FROM edges),
scores AS (
    SELECT 0 AS iteration, a AS word, count(*) AS n_neighbours, 1::DOUBLE AS score
    FROM edges GROUP BY a
    UNION ALL
    SELECT iteration + 1, b, count(*), 0.15 + 0.85 * sum(score * share)
    FROM scores JOIN shares ON a = word WHERE iteration < 10 GROUP BY iteration, b)
SELECT word, n_neighbours, score FROM scores WHERE iteration = 10
"""


def word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently adjacent words, such as common phrases."""
    return relations.find_phrase_groups(read_counted_messages(spark, data_dir))


WORD_GROUPS_SQL = f"""
WITH RECURSIVE {CHAT_CTE}, {build_cooccurrence_cte("chat")},
counts AS (SELECT word, count(*) AS n FROM chat_words GROUP BY word),
links AS (
    SELECT a, b FROM edges JOIN counts x ON x.word = a JOIN counts y ON y.word = b
    WHERE strength >= 3 AND 5 * strength >= greatest(x.n, y.n)),
reachable AS (
    SELECT a AS word, a AS other FROM links
    UNION SELECT word, b FROM reachable JOIN links ON a = other)
SELECT word, min(other) AS group_word, count(*) AS group_size FROM reachable GROUP BY word
"""
