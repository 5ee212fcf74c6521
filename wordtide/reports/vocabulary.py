"""Reports on vocabulary cardinality, which determines the size of the counter's state.

The running sums here use windows over one row per hour or day, regardless of data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    octet_length,
    regr_intercept,
    regr_slope,
    when,
    xxhash64,
)

from wordtide.functions.clock import utc_date, utc_hour
from wordtide.functions.text import fits_cloud, word_count
from wordtide.operators.counting import explode_words

# HyperLogLog sketches have 2 ** precision registers, giving errors of about 0.8% and 1.1%.
_DAILY_PRECISION = 14
_REACH_PRECISION = 13


def compute_hourly_growth(texts: DataFrame) -> DataFrame:
    """Return occurrences, new words and cumulative vocabulary size for each hour with a record."""
    hour = utc_hour("logged_at").alias("hour_start")
    word_counts = texts.select(hour, word_count("content").alias("n_words"))
    first_seen = (
        explode_words(texts, hour)
        .groupBy("word")
        .agg(F.min("hour_start").alias("hour_start"))
        .select("hour_start", octet_length("word").alias("new_bytes"))
    )
    hourly_stats = (
        word_counts.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            F.sum("n_words").alias("n_occurrences"),
            count("new_bytes").alias("n_new"),
            coalesce(F.sum("new_bytes"), lit(0)).alias("new_bytes"),
        )
    )
    cumulative_window = Window.orderBy("hour_start")
    return hourly_stats.select(
        "hour_start",
        "n_occurrences",
        "n_new",
        F.sum("n_new").over(cumulative_window).alias("vocabulary"),
        F.sum("new_bytes").over(cumulative_window).alias("vocabulary_bytes"),
    )


def fit_heaps_law(growth: DataFrame, volume_multiplier: float = 10) -> DataFrame:
    """Fit Heaps' law, ``V = factor * N ** exponent``, to the output of ``compute_hourly_growth``.

    Hours without words are excluded. ``forecast_words`` is the predicted vocabulary size at
    ``volume_multiplier`` times the current number of occurrences.
    """
    log_n = log(F.sum("n_occurrences").over(Window.orderBy("hour_start")))
    points = growth.filter(col("n_occurrences") > 0).select(
        log_n.alias("log_n"), log("vocabulary").alias("log_v")
    )
    exponent = regr_slope("log_v", "log_n")
    log_factor = regr_intercept("log_v", "log_n")
    log_forecast_n = F.max("log_n") + log(lit(volume_multiplier))
    return points.agg(
        count("*").alias("n_points"),
        exp(log_factor).alias("factor"),
        exponent.alias("exponent"),
        exp(log_factor + exponent * log_forecast_n).alias("forecast_words"),
    )


def build_daily_sketches(texts: DataFrame) -> DataFrame:
    """Return exact ``n_occurrences`` and a fixed-size HLL ``sketch`` for each day with words."""
    return (
        explode_words(texts, utc_date("logged_at").alias("log_date"))
        .groupBy("log_date")
        .agg(
            count("*").alias("n_occurrences"),
            _build_hll_sketch("word", _DAILY_PRECISION).alias("sketch"),
        )
    )


def estimate_vocabulary_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from ``build_daily_sketches`` output."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("log_date"))
    return sketches.select(
        "log_date",
        "n_occurrences",
        hll_sketch_estimate("sketch").alias("daily_words"),
        hll_sketch_estimate(cumulative_sketch).alias("words_so_far"),
    )


def estimate_word_reach(messages: DataFrame) -> DataFrame:
    """Estimate distinct authors and channels per cloud-eligible word, with its exact ``total``."""
    return (
        explode_words(messages, "author", "channel_id")
        .filter(fits_cloud("word"))
        .groupBy("word")
        .agg(
            count("*").alias("total"),
            *(
                hll_sketch_estimate(_build_hll_sketch(column, _REACH_PRECISION)).alias(
                    name
                )
                for name, column in {
                    "n_authors": "author",
                    "n_channels": "channel_id",
                }.items()
            ),
        )
    )


def _build_hll_sketch(column: str, precision: int) -> Column:
    # Hash the values first because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), precision)
