"""Incremental gap-based sessionization that handles arbitrarily late events.

Spark's session windows either drop late events or rewrite every session in every batch. Here,
activity spans are stored in a table keyed by group and ``last_at``, and batches emit only changes.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
)

from wordtide.functions.clock import period_number, shift_timestamp
from wordtide.sources.keyed_table import DELETED


def pre_aggregate_spans(
    events_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    gap: timedelta,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events to one ``(keys, first_at, last_at, measures)`` row per key and time bucket.

    Buckets are ``gap`` long, so a key's events in one bucket always belong to the same span. The
    row count per key is bounded by the number of buckets, regardless of event volume.
    """
    partial_spans_df = events_df.groupBy(
        *keys, period_number(timestamp_col, gap).alias("_period")
    ).agg(
        F.min(timestamp_col).alias("first_at"),
        F.max(timestamp_col).alias("last_at"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    return partial_spans_df.drop("_period")


def compute_span_changes(
    stored_df: DataFrame,
    partial_spans_df: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
) -> DataFrame:
    """Merge new partial spans into stored spans with the same schema and return the changes.

    The result has an upsert for each new or updated span, and a tombstone marked ``deleted`` for
    each stored ``last_at`` that no longer ends a span. Inactivity of exactly ``gap`` does not end
    a span.
    """
    measure_cols = [
        name for name in stored_df.columns if name not in (*keys, "first_at", "last_at")
    ]
    combined_df = stored_df.withColumn("stored_end", col("last_at")).unionByName(
        partial_spans_df, allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = combined_df.withColumn(
        "after_gap", col("first_at") > shift_timestamp(prev_max_end, gap)
    ).withColumn("span_no", count_if("after_gap").over(window))
    merged_df = numbered_df.groupBy(*keys, "span_no").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("end"),
        *(F.sum(name).alias(name) for name in measure_cols),
        collect_list("stored_end").alias("stored_ends"),
        bool_or(col("stored_end").isNull()).alias("is_touched"),
    )
    span_ends = explode(array_union("stored_ends", array("end")))
    changes_df = merged_df.filter("is_touched").withColumn("last_at", span_ends)
    return changes_df.select(
        *stored_df.columns, (col("last_at") != col("end")).alias(DELETED)
    )
