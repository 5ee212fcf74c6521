"""Reports on how word clouds change over time.

Words are pre-aggregated by period, so a window partitioned by word has at most one row per hour or
day, regardless of the word's frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, row_number, unix_date

from wordtide.functions.clock import HOUR, period_number, utc_date, utc_hour
from wordtide.operators.counting import count_words
from wordtide.operators.ranking import CLOUD_SIZE, top_terms, top_terms_per_step


def compute_daily_rank_changes(
    messages: DataFrame, size: int = CLOUD_SIZE
) -> DataFrame:
    """Return each day's top words, with their total and rank on the previous calendar day."""
    previous_day_window = (
        Window.partitionBy("word").orderBy(unix_date("sent_date")).rangeBetween(-1, -1)
    )
    counts = count_words(messages, utc_date("sent_at").alias("sent_date")).withColumn(
        "previous_total", coalesce(F.max("total").over(previous_day_window), lit(0))
    )
    return top_terms(counts, size=size, by=["sent_date"]).select(
        "sent_date",
        "word",
        "place",
        "total",
        F.max("place").over(previous_day_window).alias("previous_place"),
        "previous_total",
    )


def compute_hourly_trends(
    messages: DataFrame,
    size: int = 10,
    lookback_hours: int = 24,
    min_total: int = 3,
    min_lift: float = 3,
) -> DataFrame:
    """Return each hour's top words by ``lift`` over their usage in the prior ``lookback_hours``."""
    lookback_window = (
        Window.partitionBy("word")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(-lookback_hours, -1)
    )
    candidates = (
        count_words(messages, utc_hour("sent_at").alias("hour_start"))
        .withColumn(
            "prior_total", coalesce(F.sum("total").over(lookback_window), lit(0))
        )
        .withColumn("lift", col("total") * lookback_hours / (col("prior_total") + 1))
        .filter((col("total") >= min_total) & (col("lift") >= min_lift))
    )
    top_words = top_terms(candidates, "lift", size, by=["hour_start"])
    return top_words.select(
        "hour_start", "word", "place", "total", "prior_total", "lift"
    )


def build_cumulative_clouds(texts: DataFrame, size: int = CLOUD_SIZE) -> DataFrame:
    """Return the top words by cumulative total at the end of each hour that has a record.

    Totals never decrease, so a word in any hour's cloud also ranked near the top among the words
    used in the hour it last occurred. Only those top candidates per hour are carried forward.
    """
    hour = utc_hour("logged_at").alias("hour_start")
    word_window = Window.partitionBy("word").orderBy("hour_start")
    running_totals = count_words(texts, hour).select(
        "word",
        "hour_start",
        F.sum("total").over(word_window).alias("total"),
        lead("hour_start").over(word_window).alias("next_use"),
    )
    # The unpartitioned windows process one row per calendar hour, regardless of data volume.
    hours = (
        texts.select(hour)
        .distinct()
        .withColumn(
            "step", row_number().over(Window.orderBy("hour_start")).cast("long") - 1
        )
        .withColumn("n_steps", count("*").over(Window.partitionBy()))
    )
    end_steps = hours.select(
        col("hour_start").alias("next_use"), col("step").alias("end_step")
    )
    intervals = (
        top_terms(running_totals, size=size, by=["hour_start"])
        .join(hours.withColumnRenamed("step", "first_step"), "hour_start")
        .join(end_steps, "next_use", "left")
        .select(
            "word",
            "total",
            "first_step",
            coalesce("end_step", "n_steps").alias("end_step"),
        )
    )
    clouds = top_terms_per_step(intervals, size=size).join(hours, "step")
    return clouds.select("hour_start", "word", "place", "total")
