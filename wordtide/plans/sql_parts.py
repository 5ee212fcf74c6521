"""Common table expressions (CTEs) shared by the DuckDB versions of the queries."""

CHAT_CTE = """
chat AS (
    SELECT * REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at,
                      make_timestamp(epoch_us(received_at)) AS received_at),
           list_filter(string_split(coalesce(content, ''), ' '), lambda w: w <> '') AS words
    FROM chat_messages WHERE author IS DISTINCT FROM 'bot'),
chat_words AS (SELECT * EXCLUDE (words), unnest(words) AS word FROM chat)"""

CHAT_CLOUD_CTE = """
cloud AS (
    SELECT word FROM chat_words WHERE length(word) <= 256
    GROUP BY word ORDER BY count(*) DESC, word LIMIT 50)"""

# Matches a hex-encoded UTF-8 character, the longest truncated prefix of one, or any other byte.
_UTF8_CHAR_HEX_PATTERN = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?|E0(?:[AB].(?:[89AB].)?)?|ED(?:[89].(?:[89AB].)?)?"
    "|E.(?:[89AB].){0,2}|F0(?:[9AB].(?:[89AB].){0,2})?|F4(?:8.(?:[89AB].){0,2})?"
    "|F[1-3](?:[89AB].){0,3}|.."
)

MESSAGE_LOG_CTE = f"""
log_texts AS (
    SELECT log_offset, make_timestamp(epoch_us(logged_at)) AS logged_at, payload,
           coalesce(try(decode(payload)), array_to_string(list_transform(
               regexp_extract_all(hex(payload), '{_UTF8_CHAR_HEX_PATTERN}'),
               lambda c: coalesce(try(decode(unhex(c))), chr(65533))), '')) AS content
    FROM message_log),
log_records AS (
    SELECT log_offset, logged_at,
           list_filter(string_split(coalesce(content, ''), ' '), lambda w: w <> '') AS words
    FROM log_texts),
log_words AS (SELECT log_offset, logged_at, unnest(words) AS word FROM log_records)"""

# DuckDB's JSON parser accepts trailing commas, NaN and infinity, which standard JSON disallows.
UPDATES_CTE = r"""
update_objects AS (
    SELECT log_offset, run_no, batch_no, body,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
           THEN body END AS object
    FROM (SELECT *, try(decode(payload)) AS body FROM update_log)),
update_fields AS (
    SELECT log_offset, field.key AS name, arg_max(field.value::VARCHAR, field.id) AS source
    FROM update_objects, json_each(object) AS field GROUP BY ALL),
update_values AS (
    SELECT o.*, nullif(w.source, 'null') AS word_source, nullif(c.source, 'null') AS total_source,
           CASE WHEN starts_with(w.source, '"') THEN w.source::JSON ->> '$'
                WHEN regexp_full_match(w.source, '-?\d+') THEN w.source END AS word,
           CASE WHEN regexp_full_match(c.source, '-?\d+')
                THEN try_cast(c.source AS BIGINT) END AS total
    FROM update_objects o
    LEFT JOIN update_fields w ON w.log_offset = o.log_offset AND w.name = 'palavra'
    LEFT JOIN update_fields c ON c.log_offset = o.log_offset AND c.name = 'count'),
update_records AS (
    SELECT log_offset, run_no, batch_no, word, total,
           CASE WHEN body IS NULL THEN 'undecodable'
                WHEN object IS NULL OR (word_source IS NOT NULL AND word IS NULL)
                     OR (total_source IS NOT NULL AND total IS NULL) THEN 'malformed'
                WHEN coalesce(word, '') = '' THEN 'missing_word'
                WHEN total IS NULL THEN 'missing_count'
                ELSE 'ok' END AS status
    FROM update_values),
updates AS (SELECT * EXCLUDE (status) FROM update_records WHERE status = 'ok')"""

FAMILY_CTE = (
    "family AS (SELECT * FROM stored_counts WHERE starts_with(table_name, 'words'))"
)

MAIN_COUNTS_CTE = (
    "main_counts AS (SELECT word, total FROM stored_counts WHERE table_name = 'words')"
)


def top(
    source: str,
    metric: str = "total",
    size: int | str = 50,
    by: str = "",
    term: str = "word",
) -> str:
    """Build the ``top`` CTE: the top N terms within the length limit, with rank and weight."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"""
top AS (
    SELECT *, 18 + coalesce(54 * ({metric} - min({metric}) OVER cloud)::DOUBLE
              / nullif(max({metric}) OVER cloud - min({metric}) OVER cloud, 0), 0) AS weight
    FROM (SELECT *, (row_number() OVER ({partition_clause} ORDER BY {metric} DESC, {term}))::INT AS place
          FROM {source} WHERE length({term}) <= 256 AND {metric} IS NOT NULL)
    WHERE place <= {size} WINDOW cloud AS ({partition_clause}))"""


def build_cooccurrence_cte(source: str) -> str:
    """Build the ``edges`` CTE: adjacent word pair counts in both directions, without self-loops."""
    return f"""
pairs AS (SELECT unnest(words[:-2]) AS a, unnest(words[2:]) AS b FROM {source}),
edges AS (
    SELECT a, b, count(*) AS strength
    FROM (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs) WHERE a <> b GROUP BY ALL)"""
