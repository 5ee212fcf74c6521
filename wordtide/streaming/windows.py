"""Word counts over event-time windows, updated as late events arrive.

By default, late events are never dropped.
"""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    timestamp_micros,
    window,
)

from wordtide.functions.clock import HOUR, to_micros, period_number, shift_timestamp
from wordtide.operators.counting import count_words, explode_words
from wordtide.operators.ranking import CLOUD_SIZE, top_terms
from wordtide.sources.folder import Folder
from wordtide.sources.keyed_table import KeyedTable
from wordtide.sources.period_counts import PeriodCounts, collect_distinct_periods
from wordtide.sources.schemas import TIMESTAMP, INT, LONG, STRING, build_schema
from wordtide.streaming.counter import create_upsert_job
from wordtide.streaming.job import MicroBatch, StreamJob, computed_once


def hourly_counts_table(folder: Folder) -> KeyedTable:
    """Return the output table for ``hourly_counter``."""
    schema = build_schema(
        hour_start=TIMESTAMP, word=STRING, total=LONG, late_total=LONG
    )
    return KeyedTable(folder, ["hour_start", "word"], schema)


def hourly_counter(
    messages: DataFrame,
    table: KeyedTable,
    checkpoint: Folder,
    late_after: timedelta = timedelta(minutes=10),
    max_delay: str | None = None,
) -> StreamJob:
    """Create a job that counts words per UTC hour of ``sent_at``.

    ``late_total`` counts occurrences received more than ``late_after`` past the end of the hour.
    State is retained for every hour unless ``max_delay`` (e.g. ``"3 days"``) sets a watermark,
    which drops events delayed beyond it.
    """
    events = (
        messages if max_delay is None else messages.withWatermark("sent_at", max_delay)
    )
    hourly = events.withColumn("hour", window("sent_at", "1 hour"))
    is_late = col("received_at") > shift_timestamp("hour.end", late_after)
    counts = (
        explode_words(hourly, "hour", is_late.alias("is_late"))
        .groupBy("hour", "word")
        .agg(count("*").alias("total"), count_if("is_late").alias("late_total"))
        .select(col("hour.start").alias("hour_start"), "word", "total", "late_total")
    )
    return create_upsert_job(counts, table, checkpoint)


def sliding_clouds_table(folder: Folder) -> KeyedTable:
    """Return the output table for ``sliding_clouds``."""
    schema = build_schema(window_start=TIMESTAMP, word=STRING, place=INT, total=LONG)
    return KeyedTable(folder, ["window_start", "place"], schema)


def sliding_clouds(
    texts: DataFrame,
    table: KeyedTable,
    checkpoint: Folder,
    length: timedelta = HOUR,
    step: timedelta = timedelta(minutes=15),
    size: int = CLOUD_SIZE,
) -> StreamJob:
    """Create a job that maintains a table of ranked top words per sliding window of ``logged_at``.

    Words are counted once, per pane: the longest period that aligns with all window boundaries.
    Pane counts are stored in an auxiliary table, so Spark holds no state. Totals only increase, so
    the only candidates for a window are its previous top words and the words in the batch, whose
    pane counts are summed. A batch reads panes and rankings only for the windows it affects.
    """
    pane_micros = math.gcd(to_micros(length), to_micros(step))
    n_panes = to_micros(length) // pane_micros
    stride = to_micros(step) // pane_micros
    pane_counts = PeriodCounts(table.folder / "_pane-counts")
    period = period_number("logged_at", timedelta(microseconds=pane_micros)).alias(
        "period"
    )
    start_panes_expr = (
        f"filter(sequence(period - {n_panes - 1}, period), n -> n % {stride} = 0)"
    )

    def update_rankings(batch_df: DataFrame, batch: MicroBatch) -> None:
        with (
            table.segments.listed_once(),
            pane_counts.segments.listed_once(),
            computed_once(count_words(batch_df, period)) as counts,
        ):
            pane_counts.add(counts, batch.token)
            candidate_starts = {
                pane - n
                for pane in collect_distinct_periods(counts)
                for n in range(n_panes)
            }
            if start_panes := sorted(
                start for start in candidate_starts if start % stride == 0
            ):
                table.upsert(
                    compute_top_words(start_panes, counts.select("word").distinct()),
                    batch.token,
                )

    def compute_top_words(
        start_panes: list[int], updated_words: DataFrame
    ) -> DataFrame:
        """Recompute top words for windows starting at these panes, given the words whose totals grew."""
        window_starts = ", ".join(
            f"timestamp_micros({start * pane_micros}L)" for start in start_panes
        )
        is_affected = f"window_start IN ({window_starts})"
        updated_totals = (
            pane_counts.read(
                {start + n for start in start_panes for n in range(n_panes)}
            )
            .join(updated_words, "word", "left_semi")
            .withColumn("first", explode(expr(start_panes_expr)))
            .withColumn("window_start", timestamp_micros(col("first") * pane_micros))
            .filter(is_affected)
            .groupBy("window_start", "word")
            .agg(F.sum("total").alias("total"))
        )
        unchanged_totals = (
            table.read()
            .filter(is_affected)
            .drop("place")
            .join(updated_words, "word", "left_anti")
        )
        return top_terms(
            unchanged_totals.unionByName(updated_totals), size=size, by=["window_start"]
        )

    return StreamJob(texts.select("logged_at", "content"), update_rankings, checkpoint)
