"""Queries on the stored count tables."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.operators.counting import count_words
from wordtide.plans.inputs import (
    import_count_store,
    read_message_log_texts,
    main_counts,
)
from wordtide.plans.sql_parts import FAMILY_CTE, MESSAGE_LOG_CTE, MAIN_COUNTS_CTE
from wordtide.reports import count_tables
from wordtide.sources.count_store import MAIN_TABLE
from wordtide.sources.landed import read_table

EXPECTED_TABLES = (MAIN_TABLE, f"{MAIN_TABLE}-next")


def count_family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all count tables prefixed with the main table's name into one DataFrame."""
    return import_count_store(spark, data_dir).read_family(MAIN_TABLE)


COUNT_FAMILY_SCAN_SQL = f"WITH {FAMILY_CTE} SELECT table_name, word, total FROM family"


def count_table_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each existing or expected count table and whether it has data."""
    return count_tables.check_table_readiness(
        read_table(spark, data_dir, "stored_counts"), EXPECTED_TABLES
    )


COUNT_TABLE_READINESS_SQL = """
SELECT table_name, count(word) AS n_rows, count(*) FILTER (length(word) > 256) AS n_too_long,
       count(word) > 0 AS has_data
FROM stored_counts FULL JOIN (VALUES ('words'), ('words-next')) expected(table_name)
USING (table_name) GROUP BY 1
"""


def family_term_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's maximum total, summed total and row count across the table family."""
    counts_df = read_table(spark, data_dir, "stored_counts")
    return count_tables.compute_term_metrics(count_tables.family(counts_df, MAIN_TABLE))


FAMILY_TERM_METRICS_SQL = f"""
WITH {FAMILY_CTE}
SELECT word, max(total) AS max_total, sum(total)::BIGINT AS sum_total, count(*) AS n_rows
FROM family WHERE length(word) <= 256 GROUP BY word
"""


def overlong_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored words that exceed the cloud's word length limit and where they would rank."""
    return count_tables.find_overlong_words(
        read_table(spark, data_dir, "stored_counts")
    )


OVERLONG_WORDS_SQL = """
SELECT table_name, word, length(word)::INT AS n_chars, total,
       CASE WHEN total IS NOT NULL THEN (
           SELECT count(*) FROM stored_counts shown
           WHERE shown.table_name = hidden.table_name AND length(shown.word) <= 256
             AND shown.total > hidden.total) END AS n_higher
FROM stored_counts hidden WHERE length(word) > 256
"""


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the main table's words per frequency, with their cumulative share of occurrences."""
    return count_tables.compute_frequency_spectrum(main_counts(spark, data_dir))


WORD_FREQUENCY_SPECTRUM_SQL = f"""
WITH {MAIN_COUNTS_CTE},
levels AS (SELECT total, count(*) AS n_words FROM main_counts WHERE total > 0 GROUP BY total)
SELECT total, n_words, (sum(n_words) OVER downwards)::BIGINT AS n_words_at_least,
       sum(total::HUGEINT * n_words) OVER downwards / sum(total::HUGEINT * n_words) OVER ()
           AS coverage
FROM levels WINDOW downwards AS (ORDER BY total DESC)
"""


def word_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in the main table that differ only in case, punctuation or Unicode form."""
    return count_tables.find_spelling_variants(main_counts(spark, data_dir))


WORD_SPELLING_VARIANTS_SQL = rf"""
WITH {MAIN_COUNTS_CTE},
spellings AS (
    SELECT word, coalesce(total, 0) AS uses,
           regexp_replace(lower(nfc_normalize(word)), '^\pP+|\pP+$', '', 'g') AS base_word
    FROM main_counts)
SELECT base_word, count(*) AS n_spellings, sum(uses)::BIGINT AS total,
       first(word ORDER BY uses DESC, word) AS top_spelling
FROM spellings WHERE base_word <> '' GROUP BY base_word HAVING count(*) > 1
"""


def reconcile_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the main table and a recount of the message log."""
    recount_df = count_words(read_message_log_texts(spark, data_dir))
    return count_tables.find_count_mismatches(main_counts(spark, data_dir), recount_df)


RECONCILE_COUNT_TABLE_SQL = f"""
WITH {MESSAGE_LOG_CTE}, {MAIN_COUNTS_CTE}, recount AS (SELECT word, count(*) AS n FROM log_words GROUP BY word)
SELECT word, coalesce(n, 0) AS log_total, total AS stored_total,
       CASE WHEN main_counts.word IS NULL THEN 'missing' WHEN total IS NULL THEN 'no_total'
            WHEN n IS NULL THEN 'unexpected' WHEN total < n THEN 'too_low'
            ELSE 'too_high' END AS finding
FROM recount FULL JOIN main_counts USING (word) WHERE total IS DISTINCT FROM coalesce(n, 0)
"""
