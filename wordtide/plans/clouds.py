"""Queries that build word clouds directly from chat messages and drill down into their words."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import get_word_list
from wordtide.plans.inputs import read_counted_messages
from wordtide.plans.sql_parts import CHAT_CTE, CHAT_CLOUD_CTE, top
from wordtide.reports import clouds, drill_down
from wordtide.sources.landed import read_table


def chat_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent chat words, excluding the collector's own messages."""
    return clouds.top_words(read_counted_messages(spark, data_dir))


CHAT_TOP_WORDS_SQL = f"""
WITH {CHAT_CTE}, counts AS (SELECT word, count(*) AS total FROM chat_words GROUP BY word),
{top("counts")}
SELECT word, place, total FROM top
"""


def archive_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in the document archive, as a preview before import."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    return clouds.top_words(documents_df.withColumnRenamed("text", "content"))


ARCHIVE_TOP_WORDS_SQL = f"""
WITH pieces AS (SELECT unnest(string_split(text, ' ')) AS word FROM documents),
counts AS (SELECT word, count(*) AS total FROM pieces WHERE word <> '' GROUP BY word),
{top("counts")}
SELECT word, place, total FROM top
"""


def channel_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-word cloud for each channel."""
    channels_df = read_table(spark, data_dir, "channels")
    return clouds.build_channel_clouds(
        read_counted_messages(spark, data_dir), channels_df
    )


CHANNEL_CLOUDS_SQL = f"""
WITH {CHAT_CTE}, counts AS (SELECT channel_id, word, count(*) AS total FROM chat_words GROUP BY ALL),
{top("counts", by="channel_id")}
SELECT channel_id, channel_name, word, place, total, weight
FROM top LEFT JOIN channels USING (channel_id)
"""


def cleaned_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cloud with spellings normalized and muted words excluded."""
    muted_words = get_word_list(read_table(spark, data_dir, "word_lists"), "muted")
    return clouds.build_cleaned_cloud(
        read_counted_messages(spark, data_dir), muted_words
    )


CLEANED_CLOUD_SQL = rf"""
WITH {CHAT_CTE},
texts AS (
    SELECT false AS is_muted, content FROM chat
    UNION ALL SELECT true, word FROM word_lists WHERE list_name = 'muted'),
pieces AS (
    SELECT is_muted, unnest(string_split_regex(content, '[\t-\r\x85\pZ]')) AS piece FROM texts),
cleaned AS (
    SELECT is_muted, regexp_replace(lower(nfc_normalize(piece)), '^\pP+|\pP+$', '', 'g') AS word
    FROM pieces),
counts AS (
    SELECT word, count(*) AS total FROM cleaned
    WHERE word <> '' AND word NOT IN (SELECT word FROM cleaned WHERE is_muted) GROUP BY word),
{top("counts")}
SELECT word, place, total, weight FROM top
"""


def phrase_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 bigrams and top 50 trigrams by frequency."""
    return clouds.get_top_phrases(read_counted_messages(spark, data_dir))


PHRASE_CLOUD_SQL = f"""
WITH {CHAT_CTE},
runs AS (SELECT unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c FROM chat),
phrases AS (
    SELECT 2 AS n_words, a || ' ' || b AS phrase FROM runs
    UNION ALL SELECT 3, a || ' ' || b || ' ' || c FROM runs),
counts AS (SELECT n_words, phrase, count(*) AS total FROM phrases GROUP BY ALL),
{top("counts", by="n_words", term="phrase")}
SELECT n_words, phrase, place, total FROM top
"""


def server_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive words for each chat server."""
    channels_df = read_table(spark, data_dir, "channels")
    return clouds.get_server_keywords(
        read_counted_messages(spark, data_dir), channels_df
    )


SERVER_KEYWORDS_SQL = f"""
WITH {CHAT_CTE},
counts AS (
    SELECT server_id, word, count(*) AS total,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS overall_total
    FROM chat_words JOIN channels USING (channel_id)
    WHERE server_id IS NOT NULL GROUP BY server_id, word),
scores AS (SELECT *, total * total / overall_total AS score FROM counts),
{top("scores", "score", 10, by="server_id")}
SELECT server_id, word, place, total, overall_total, score FROM top
"""


def cloud_word_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cloud word's bot usage, distinct author count and top author."""
    return drill_down.summarize_word_authors(read_counted_messages(spark, data_dir))


CLOUD_WORD_DRIVERS_SQL = f"""
WITH {CHAT_CTE}, {CHAT_CLOUD_CTE},
uses AS (SELECT * FROM chat_words JOIN cloud USING (word)),
top_authors AS (
    SELECT word, author AS top_author, count(*) AS top_author_total
    FROM uses WHERE author IS NOT NULL GROUP BY word, author
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, author) = 1)
SELECT word, count(*) AS total, count(*) FILTER (from_bot) AS bot_total,
       count(DISTINCT author) AS n_authors, top_author, top_author_total
FROM uses LEFT JOIN top_authors USING (word) GROUP BY ALL
"""


def cloud_word_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cloud word's top ten co-occurring words by Jaccard similarity over messages."""
    return drill_down.find_cooccurring_words(read_counted_messages(spark, data_dir))


CLOUD_WORD_COMPANIONS_SQL = f"""
WITH {CHAT_CTE}, {CHAT_CLOUD_CTE},
holdings AS (SELECT list_distinct(words) AS words, unnest(list_distinct(words)) AS word FROM chat),
sizes AS (SELECT word, count(*) AS n FROM holdings GROUP BY word),
shared AS (
    SELECT word, companion, count(*) AS n_shared
    FROM (SELECT word, unnest(words) AS companion FROM holdings JOIN cloud USING (word))
    WHERE word <> companion GROUP BY ALL),
scores AS (
    SELECT shared.*, n_shared / (own.n + other.n - n_shared) AS overlap
    FROM shared JOIN sizes own USING (word) JOIN sizes other ON other.word = companion),
{top("scores", "overlap", 10, by="word", term="companion")}
SELECT word, companion, place, n_shared, overlap FROM top
"""


def cloud_word_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most recently delivered messages containing each cloud word."""
    return drill_down.get_word_examples(read_counted_messages(spark, data_dir))


CLOUD_WORD_EXAMPLES_SQL = f"""
WITH {CHAT_CTE}, {CHAT_CLOUD_CTE},
hits AS (
    SELECT DISTINCT word, seq, message_id, channel_id, left(content, 20) || '...' AS preview
    FROM chat_words JOIN cloud USING (word))
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY seq DESC))::INT AS place,
       seq, message_id, channel_id, preview
FROM hits QUALIFY place <= 3
"""
