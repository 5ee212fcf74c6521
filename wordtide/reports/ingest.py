"""Collector ingestion reports: received and published messages, and the impact of duplicates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    percentile_approx,
    trim,
    unix_micros,
    when,
)

from wordtide.functions.clock import shift_timestamp, utc_date, utc_hour
from wordtide.functions.text import from_strict_utf8, from_utf8, preview, word_count
from wordtide.operators.counting import explode_words
from wordtide.operators.messages import (
    OWN_ACCOUNT,
    deduplicate_messages,
    is_own_message,
    drop_own_messages,
)
from wordtide.operators.skew import bitmap_prefilter

LATENESS_THRESHOLD = timedelta(minutes=10)

# Approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def get_published_previews(
    messages: DataFrame, own_account: str = OWN_ACCOUNT
) -> DataFrame:
    """Return ``(seq, author, preview)`` for every delivery that the collector publishes."""
    published = drop_own_messages(messages, own_account).filter(
        col("content").isNotNull()
    )
    return published.select("seq", "author", preview("content").alias("preview"))


def audit_payloads(records: DataFrame) -> DataFrame:
    """Return the decoded text, byte size and UTF-8 validity of each message log record."""
    payload = col("payload")
    return records.select(
        "log_offset",
        from_utf8(payload).alias("content"),
        octet_length(payload).cast("long").alias("n_bytes"),
        from_strict_utf8(payload).isNotNull().alias("is_valid"),
    )


def summarize_hourly_deliveries(
    messages: DataFrame,
    own_account: str = OWN_ACCOUNT,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> DataFrame:
    """Count own, failed and sent deliveries per hour, with additional metrics for those sent."""
    is_own = is_own_message(own_account)
    is_sent = ~is_own & col("content").isNotNull()
    is_late = col("received_at") > shift_timestamp("sent_at", late_after)
    return messages.groupBy(utc_hour("received_at").alias("hour_start")).agg(
        count("*").alias("n_rows"),
        count_if(is_own).alias("n_own"),
        count_if(~is_own & ~is_sent).alias("n_failed"),
        count_if(is_sent).alias("n_sent"),
        F.sum(when(is_sent, octet_length("content")).otherwise(0)).alias("n_bytes"),
        count_if(is_sent & (trim("content") == "")).alias("n_wordless"),
        count_if(is_sent & is_late).alias("n_late"),
    )


def estimate_daily_percentiles(
    messages: DataFrame, pcts: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of words per message and of delivery delay, per received date."""
    quantiles = [pct / 100 for pct in pcts]
    delay = unix_micros("received_at") - unix_micros("sent_at")
    message_metrics = messages.select(
        utc_date("received_at").alias("received_date"),
        word_count("content").alias("n_words"),
        delay.alias("delay_micros"),
    )
    daily_stats = message_metrics.groupBy("received_date").agg(
        count("*").alias("n_rows"),
        arrays_zip(
            lit(list(pcts)).alias("pct"),
            percentile_approx("n_words", quantiles, _PERCENTILE_ACCURACY).alias(
                "n_words"
            ),
            percentile_approx("delay_micros", quantiles, _PERCENTILE_ACCURACY).alias(
                "delay_micros"
            ),
        ).alias("percentiles"),
    )
    exploded = daily_stats.select("received_date", "n_rows", inline("percentiles"))
    return exploded.select("received_date", "pct", "n_rows", "n_words", "delay_micros")


def find_overcounted_words(messages: DataFrame) -> DataFrame:
    """Find the words whose counts are inflated by duplicate deliveries.

    Only redelivered messages contribute any excess. They are identified by id, so all other message
    bodies are counted map-side and never shuffled.
    """
    duplicate_ids = messages.groupBy("message_id").count().filter("count > 1")
    duplicates = bitmap_prefilter(messages, duplicate_ids, "message_id")
    weighted = (
        messages.selectExpr("content", "1 AS delivered", "0 AS extra")
        .union(duplicates.selectExpr("content", "0", "1"))
        .union(
            deduplicate_messages(duplicates, "content").selectExpr("content", "0", "-1")
        )
    )
    totals = (
        explode_words(weighted, "delivered", "extra")
        .groupBy("word")
        .agg(
            F.sum("delivered").alias("delivered_total"), F.sum("extra").alias("excess")
        )
    )
    return totals.filter("excess > 0").selectExpr(
        "word", "delivered_total", "delivered_total - excess AS once_total", "excess"
    )
