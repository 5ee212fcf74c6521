"""Late data report: the rows and words that each watermark delay would drop."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wordtide.functions.clock import to_micros
from wordtide.functions.text import word_count
from wordtide.operators.ordered import SLICE_COLUMN, running_max, with_slice

WATERMARK_DELAY_MINUTES = (0, 1, 10, 60, 360, 1440, 4320)


def compute_watermark_losses(
    texts: DataFrame,
    arrival_col: str,
    event_time_col: str,
    delay_minutes: Sequence[int] = WATERMARK_DELAY_MINUTES,
) -> DataFrame:
    """Count dropped rows and word occurrences, with one row per delay even for empty input.

    A row is dropped if its ``event_time_col`` is more than the delay behind the maximum among rows
    with an earlier ``arrival_col``. Texts are reduced to word counts before any shuffle.
    """
    row_metrics = texts.select(
        arrival_col,
        unix_micros(event_time_col).alias("time"),
        word_count("content").alias("n_words"),
    )
    sliced = with_slice(row_metrics, arrival_col)
    # Pre-aggregate duplicate arrivals so that a large number of them cannot skew a slice.
    arrivals = sliced.groupBy(SLICE_COLUMN, arrival_col, "time").agg(
        count("*").alias("n_rows"), F.sum("n_words").alias("n_words")
    )
    with_lag = arrivals.withColumn(
        "lag", running_max(sliced, arrival_col, "time") - col("time")
    )

    def build_loss_metrics(minutes: int) -> Column:
        is_dropped = col("lag") > to_micros(timedelta(minutes=minutes))
        return struct(
            lit(minutes).alias("delay_minutes"),
            _total(col("n_words")).alias("n_occurrences"),
            _total(when(is_dropped, col("n_rows"))).alias("dropped_rows"),
            _total(when(is_dropped, col("n_words"))).alias("dropped_occurrences"),
        )

    losses = with_lag.agg(
        array(*map(build_loss_metrics, delay_minutes)).alias("losses")
    )
    dropped_share = coalesce(
        try_divide("dropped_occurrences", "n_occurrences"), lit(0.0)
    )
    return losses.select(inline("losses")).withColumn("dropped_share", dropped_share)


def _total(column: Column) -> Column:
    return coalesce(F.sum(column), lit(0))
