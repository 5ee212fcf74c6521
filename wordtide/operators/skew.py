"""Joins that handle data skew on keys such as word or channel."""

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from wordtide.functions.literals import to_sql_in_list
from wordtide.session import get_shuffle_partitions

_SAMPLES_PER_PART = 200
_MAX_STREAM_SALTS = 64
_PREFILTER_BITMAP_WORDS = 2**20
_ROWS_PER_RUN = 2**9
_BROADCAST_THRESHOLD_CONF_KEY = "spark.sql.autoBroadcastJoinThreshold"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    The lookup table is broadcast if it fits the session's broadcast threshold. Otherwise the join
    is salted: each hot key's rows are distributed by the ``spread_by`` column, and only the lookup
    rows for hot keys are replicated. Sizing the table and detecting hot keys rescan the inputs, so
    both should be materialized. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    return salted_join(
        rows, lookup_df, keys, spread_by, build_salt_count_expr(rows, keys), how
    )


def packed_lookup_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Like ``lookup_join``, but pack consecutive rows with the same key before any shuffle."""
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key)

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = np.asarray(batch[key])
            is_run_start = np.arange(len(batch)) % _ROWS_PER_RUN == 0
            is_run_start[1:] |= keys[1:] != keys[:-1]
            starts = np.flatnonzero(is_run_start)
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            runs = pa.ListArray.from_arrays(offsets, batch["_run"])
            yield pa.record_batch({key: batch[key].take(starts), "_run": runs})

    keyed_df = rows.dropna(subset=key).select(
        key, struct(*rows.drop(key).columns).alias("_run")
    )
    schema = keyed_df.withColumn("_run", array("_run")).schema.toNullable()
    joined_df = lookup_join(
        keyed_df.mapInArrow(pack_runs, schema), lookup_df, [key], spread_by="_run"
    )
    return joined_df.select(*lookup_df.columns, inline("_run"))


def stream_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, but salt every key because hot keys are not known in advance.

    A lookup table within the broadcast threshold is broadcast unsalted. A larger one is replicated
    and forced into a sort-merge join: Spark would otherwise estimate its size from before
    replication and could collect all the copies in one process for a broadcast.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    n_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_STREAM_SALTS)
    return salted_join(
        rows, lookup_df.hint("merge"), keys, spread_by, lit(n_salts), how
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    n_salts: Column,
    how: str = "inner",
) -> DataFrame:
    """Join with each key split into ``n_salts`` buckets, given as an expression over the keys."""
    # Hashing the partition ID separates even identical rows and is stable across task retries.
    salted_df = rows.withColumn(
        "_salt", assign_salt(n_salts, spread_by, spark_partition_id())
    )
    replicated_df = lookup_df.withColumn("_salt", explode_salts(n_salts))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


@contextmanager
def repeated_join(
    rows: DataFrame, keys: list[str], spread_by: str, n_tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Repartition rows once and yield a function that joins to them without reshuffling them.

    Hot keys are salted. The rows are persisted to executor disk and lost partitions are recomputed.
    Each partition of a lookup table must fit in task memory.
    """
    n_salts = build_salt_count_expr(rows, keys, n_tasks)
    salted_df = rows.withColumn("_salt", assign_salt(n_salts, spread_by))
    partitioned_df = salted_df.repartition(n_tasks, *keys, "_salt").persist(
        StorageLevel.DISK_ONLY
    )

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated_df = lookup_df.withColumn("_salt", explode_salts(n_salts))
        return partitioned_df.join(
            replicated_df.hint("shuffle_hash"), [*keys, "_salt"]
        ).drop("_salt")

    try:
        # The planner only uses a cached DataFrame's partitioning once it is materialized.
        partitioned_df.count()
        yield join
    finally:
        partitioned_df.unpersist()


def bitmap_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter rows to the keys in ``keys_df`` without shuffling them, allowing false positives.

    The keys are hashed into a fixed-size bitmap, which is broadcast. Use this to prune wide rows
    before an exact match. The false positive rate climbs with tens of millions of keys.
    """
    key_hash = f"xxhash64({key})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_PREFILTER_BITMAP_WORDS})")
    bitmask = expr(f"shiftleft(1L, int(pmod({key_hash}, 64)))")
    bitmap_df = keys_df.groupBy(word_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined_df = rows.withColumn("_cell", word_index).join(broadcast(bitmap_df), "_cell")
    return joined_df.filter(col("_bits").bitwiseAND(bitmask) != 0).drop(
        "_cell", "_bits"
    )


def tasks_needed(rows: DataFrame, rows_per_task: int) -> int:
    """Return the task count for about ``rows_per_task`` rows each, with at least one per core."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, math.ceil(rows.count() / rows_per_task))


def build_salt_count_expr(
    rows: DataFrame, keys: list[str], n_tasks: int | None = None
) -> Column:
    """Detect hot keys from a sample and return an expression for each key's salt count.

    Each salt bucket holds at most about half of an average task's rows. With P tasks (by default,
    one per shuffle partition), fewer than 2P keys get multiple salts, regardless of data size.
    """
    n_buckets = 2 * (n_tasks or get_shuffle_partitions(rows.sparkSession))
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes, n_rows = np.unique(
        sample_values(rows, expr(key_hash), n_buckets), return_counts=True
    )
    # Round salt counts up to powers of two so each row is checked against only a few IN lists.
    exponents = np.ceil(np.log2(n_rows * n_buckets / n_rows.sum())).astype(int)
    cases = [
        f"WHEN {key_hash} IN ({to_sql_in_list(hashes[exponents == n].tolist())}) THEN {2**n}"
        for n in np.unique(exponents[exponents > 0])
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END" if cases else "1")


def assign_salt(n_salts: Column, *spread_by: Column | str) -> Column:
    """Hash the ``spread_by`` columns to a salt in ``[0, n_salts)``."""
    return pmod(xxhash64(*spread_by), n_salts).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Return an expression that generates one row per salt."""
    return explode(sequence(lit(0), n_salts - 1))


def sample_values(rows: DataFrame, value_col: Column, n_parts: int) -> np.ndarray:
    """Sample enough non-null numeric values to split the rows into ``n_parts`` equal buckets."""
    fraction = min(1.0, _SAMPLES_PER_PART * n_parts / max(rows.count(), 1))
    return (
        rows.select(value_col.alias("n"))
        .dropna()
        .sample(fraction, 0)
        .toArrow()["n"]
        .to_numpy()
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and check it against the session's broadcast threshold."""
    threshold = df.sparkSession.conf.get(_BROADCAST_THRESHOLD_CONF_KEY).strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    if int(amount) <= 0:
        return False
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    concatenated = concat_ws(
        "", *(df[name].cast("string") for name in non_numeric_cols)
    )
    n_bytes = (
        df.agg(F.sum(octet_length(concatenated) + 8 * len(df.columns))).first()[0] or 0
    )
    return n_bytes <= int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
