"""Helpers for reading a corpus and joining narrow result tables back to its documents."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from wordtide.functions.literals import array_literal
from wordtide.operators.ordered import SLICE_COLUMN
from wordtide.sources.landed import get_table_folder

# About 100 MB in memory for rows with a few fixed-size columns.
MAX_BROADCAST_ROWS = 500_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``.

    A single file, which Spark may be unable to split, is repartitioned across all cores. A
    directory of files is read without repartitioning.
    """
    folder = get_table_folder(spark, data_dir, name)
    df = spark.read.parquet(folder.path)
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if folder.is_file()
        else df
    )


def whole_text(text: Column | str = "text") -> Column:
    """Make text safe for Python workers: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key() -> Column:
    """Build a key that distinguishes documents with duplicate or null ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(docs: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to a materialized table of fixed-size columns whose ``key`` is a ``row_key``.

    Tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling document text.
    Above that, both sides are shuffled.
    """
    join_key = unique_column_name(docs, "key")
    right = lookup.withColumnRenamed("key", join_key)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        right = broadcast(right)
    return (
        docs.withColumn(join_key, row_key()).join(right, join_key, how).drop(join_key)
    )


def slice_prefix_sum(sliced: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over all preceding slices, as assigned by ``with_slice``.

    Add it to a per-slice window sum to get a global running total without a single-partition window.
    """
    slice_sums = dict(sliced.groupBy(SLICE_COLUMN).agg(F.sum(value)).collect())
    ordered_sums = (
        slice_sums.get(slice_id, 0) for slice_id in range(max(slice_sums, default=0))
    )
    return get(array_literal(accumulate(ordered_sums, initial=0)), col(SLICE_COLUMN))
