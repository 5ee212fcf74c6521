"""Ordered window operations for groups that are too large for one task.

A window partitioned by word would send all rows of a frequent word to one task. Instead, rows are
first split into range slices of the ordering column with roughly equal row counts. Windows run per
key and slice, and a second window over one or two rows per slice propagates values between slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from wordtide.functions.literals import array_literal
from wordtide.operators.skew import sample_values
from wordtide.session import get_shuffle_partitions

SLICE_COLUMN = "slice"

_MIN_LONG = -(2**63)


def with_slice(df: DataFrame, order_col: str, n_slices: int | None = None) -> DataFrame:
    """Add ``slice``, a range index that is non-decreasing in the integer column ``order_col``.

    Boundaries are sampled from that column, so the input should be cheap to scan.
    They affect only load balancing, never the results.
    """
    n_slices = max(n_slices or get_shuffle_partitions(df.sparkSession), 2)
    sample = np.sort(sample_values(df, col(order_col), n_slices))
    positions = np.arange(1, n_slices) * len(sample) // n_slices
    bounds = np.unique(sample[positions]).tolist() if len(sample) else [0]
    return df.withColumn(SLICE_COLUMN, _search_sorted_bounds(col(order_col), bounds))


def with_previous(
    sliced: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none.

    The ordering column must be non-null and unique within each key.
    """
    values = struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_col)
    lagged = sliced.select(
        "*",
        lag(values).over(slice_window).alias("previous"),
        lead(order_col).over(slice_window).isNull().alias("_closes_slice"),
    )
    is_slice_start = col("previous").isNull()
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    slice_starts = (
        lagged.filter(is_slice_start | col("_closes_slice"))
        .withColumn("_carried", lag(values).over(key_window))
        .filter(is_slice_start)
        .select(*sliced.columns, col("_carried").alias("previous"))
    )
    return (
        lagged.filter(~is_slice_start).drop("_closes_slice").unionByName(slice_starts)
    )


def with_reverse_cumulative_sums(
    sliced: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a column per named amount, summed over the key's rows at or above this ``order_col``."""
    higher_slices = (
        Window.partitionBy(*keys)
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = slice_totals.withColumns(
        {name: coalesce(F.sum(name).over(higher_slices), lit(0)) for name in amounts}
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(desc(order_col))
    return sliced.join(offsets, [*keys, SLICE_COLUMN]).withColumns(
        {
            name: col(name) + F.sum(amount).over(slice_window)
            for name, amount in amounts.items()
        }
    )


def with_ordinal(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row number per key, ordered by a unique integer column."""
    sliced = with_slice(df.withColumn("_falling", bitwise_not(order_col)), "_falling")
    counted = with_reverse_cumulative_sums(
        sliced, keys, "_falling", {"_n_so_far": lit(1)}
    )
    return counted.withColumn(output_col, col("_n_so_far") - 1).drop(
        "_falling", "_n_so_far", SLICE_COLUMN
    )


def running_max(sliced: DataFrame, order_col: str, value_col: str) -> Column:
    """Return the global running maximum of an integer column, ordered by ``order_col``.

    Collects one maximum per slice to the driver and propagates it to later slices.
    """
    max_by_slice = dict(sliced.groupBy(SLICE_COLUMN).max(value_col).collect())
    maxima = (
        max_by_slice.get(i, _MIN_LONG) for i in range(max(max_by_slice, default=0))
    )
    prefix_max = get(
        array_literal(accumulate(maxima, max, initial=_MIN_LONG)), col(SLICE_COLUMN)
    )
    return greatest(
        prefix_max,
        F.max(value_col).over(Window.partitionBy(SLICE_COLUMN).orderBy(order_col)),
    )


def _search_sorted_bounds(value: Column, bounds: list[int]) -> Column:
    """Count the sorted bounds less than or equal to ``value``, using binary search."""
    bound_array = array_literal(bounds)
    steps = lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(position: Column, step: Column) -> Column:
        can_advance = get(bound_array, position + step - 1) <= value
        return when(can_advance, position + step).otherwise(position)

    return aggregate(steps, lit(0), advance)
