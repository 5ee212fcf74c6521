"""Vocabulary size queries and approximate queries backed by fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.clock import utc_date
from wordtide.operators.counting import explode_words, get_word_list
from wordtide.operators.messages import decode_messages
from wordtide.operators.sketches import CountMin, MisraGriesSummary
from wordtide.plans.inputs import read_counted_messages, read_message_log_texts
from wordtide.plans.sql_parts import MESSAGE_LOG_CTE
from wordtide.reports import vocabulary
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.landed import read_table, stream_table
from wordtide.sources.scratch import create_workspace
from wordtide.streaming.summaries import frequent_words, summary_table

_GROWTH_CTE = """
debuts AS (
    SELECT hour_start, count(*) AS n_new, sum(strlen(word)) AS n_bytes
    FROM (SELECT word, date_trunc('hour', min(logged_at)) AS hour_start FROM log_words GROUP BY 1)
    GROUP BY hour_start),
hours AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, sum(len(words))::BIGINT AS n_occurrences
    FROM log_records GROUP BY 1),
growth AS (
    SELECT hour_start, n_occurrences, coalesce(n_new, 0) AS n_new,
           coalesce(sum(n_new) OVER so_far, 0)::BIGINT AS vocabulary,
           coalesce(sum(n_bytes) OVER so_far, 0)::BIGINT AS vocabulary_bytes
    FROM hours LEFT JOIN debuts USING (hour_start) WINDOW so_far AS (ORDER BY hour_start))"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vocabulary growth, which drives the counter's state size."""
    return vocabulary.compute_hourly_growth(read_message_log_texts(spark, data_dir))


VOCABULARY_GROWTH_SQL = f"WITH {MESSAGE_LOG_CTE}, {_GROWTH_CTE} SELECT * FROM growth"


def vocabulary_growth_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Heaps' law to vocabulary growth and forecast the size at ten times the traffic."""
    return vocabulary.fit_heaps_law(
        vocabulary.compute_hourly_growth(read_message_log_texts(spark, data_dir))
    )


VOCABULARY_GROWTH_FIT_SQL = f"""
WITH {MESSAGE_LOG_CTE}, {_GROWTH_CTE},
points AS (
    SELECT sum(n_occurrences) OVER (ORDER BY hour_start) AS n, vocabulary AS v
    FROM growth WHERE n_occurrences > 0),
fit AS (
    SELECT count(*) AS n_points, max(n) AS last_n,
           CASE WHEN count(*) > 1 THEN exp(regr_intercept(ln(v), ln(n))) END AS factor,
           CASE WHEN count(*) > 1 THEN regr_slope(ln(v), ln(n)) END AS exponent
    FROM points)
SELECT n_points, factor, exponent, factor * pow(10 * last_n, exponent) AS forecast_words FROM fit
"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's words and estimate the daily and all-time vocabulary sizes."""
    sketch_table = KeyedTable(create_workspace(spark), ["log_date"])
    sketch_table.upsert(
        vocabulary.build_daily_sketches(read_message_log_texts(spark, data_dir))
    )
    return vocabulary.estimate_vocabulary_sizes(sketch_table.read())


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log in fixed memory and report heavy hitters above 0.1% of occurrences."""
    workspace = create_workspace(spark)
    sketch = MisraGriesSummary()
    table = summary_table(workspace / "summary")
    messages = decode_messages(stream_table(spark, data_dir, "message_log"))
    frequent_words(messages, table, workspace / "checkpoint", sketch).drain()
    return sketch.report(table.read())


def approx_word_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Count-Min sketch per day and estimate the frequency of each watched word."""
    sketch = CountMin()
    words = explode_words(
        read_message_log_texts(spark, data_dir), utc_date("logged_at").alias("log_date")
    )
    sketch_table = KeyedTable(create_workspace(spark), ["log_date", "counter"])
    sketch_table.replace(sketch.summarize(words, "log_date"))
    watchlist = get_word_list(read_table(spark, data_dir, "word_lists"), "watched")
    return sketch.look_up(sketch_table.read(), watchlist, "log_date")


def approx_word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's occurrence count and approximate distinct author and channel counts."""
    return vocabulary.estimate_word_reach(read_counted_messages(spark, data_dir))
