"""Sparse matrix products that project channel coordinates onto words and back.

Counts are packed into rows of one channel each. The sums for a fixed number of common words are
broadcast, so their rows, which hold most of the counts, are not shuffled. The remaining words are
partitioned into blocks of bounded size, and their sums stay local to each block's task.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, row_number

from wordtide.operators.skew import assign_salt, repeated_join, tasks_needed
from wordtide.sources.scratch import materialize

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMMON_WORDS = 2**16
_COMMON_BLOCK = -1

_COUNTS_PER_ROW = 2**9
_COUNTS_PER_SORT = 2**20
_COUNTS_PER_BLOCK = 2**22
# Each task emits one sum per common word and holds its rows' channel coordinates in memory.
_ROWS_PER_TASK = 2**18


class ChannelProfiles:
    """A sparse channel-word matrix built from ``(channel_id, word, value)`` entries.

    ``words`` holds the vocabulary as materialized ``(word, mass, n_channels)`` rows. Words are
    integer ids. Packing is most efficient when entries are clustered by channel.
    """

    def __init__(self, entries: DataFrame, words: DataFrame):
        sort_keys = [desc("mass"), "word"]
        word_index = row_number().over(Window.orderBy(*sort_keys)).cast("long") - 1
        top_words = words.orderBy(*sort_keys).limit(_COMMON_WORDS)
        common_words = materialize(top_words.withColumn("number", word_index))
        self._masses = common_words.toArrow().sort_by("number")["mass"].to_numpy()

        self_weight_expr = "value * value / mass AS own"
        common_entries = entries.join(broadcast(common_words), "word").selectExpr(
            "channel_id",
            f"{_COMMON_BLOCK} AS block",
            "number AS word",
            "value",
            self_weight_expr,
        )
        rare_words = words.join(broadcast(common_words), "word", "left_anti")
        n_rare_entries = rare_words.agg(F.sum("n_channels")).first()[0] or 1
        block = assign_salt(lit(math.ceil(n_rare_entries / _COUNTS_PER_BLOCK)), "word")
        rare_entries = (
            entries.join(broadcast(common_words), "word", "left_anti")
            .join(words.hint("shuffle_hash"), "word")
            .withColumn("block", block)
            .selectExpr(
                "channel_id",
                "block",
                "word",
                "value / sqrt(mass) AS value",
                self_weight_expr,
            )
            .repartition(
                math.ceil(n_rare_entries / _COUNTS_PER_SORT), "channel_id", "block"
            )
            .sortWithinPartitions("channel_id", "block")
        )
        schema = (
            f"channel_id {entries.schema['channel_id'].dataType.simpleString()}, block int, "
            "words array<long>, values array<double>, own double"
        )
        self._rows = materialize(
            common_entries.union(rare_entries).mapInArrow(_packed, schema)
        )

    def own_shares(self) -> DataFrame:
        """Return ``(channel_id, own)``: each channel's diagonal entry in the round-trip matrix."""
        return self._rows.groupBy("channel_id").agg(F.sum("own").alias("own"))

    @contextmanager
    def round_trips(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that projects channel coordinates onto words and back.

        It takes ``channel_id`` and coordinate columns and returns partial sums to aggregate by
        channel. Both projections are weighted by ``value``; each word's sum is divided by its mass.
        """
        packed_df = self._rows.drop("own")
        is_common = col("block") == _COMMON_BLOCK
        n_tasks = tasks_needed(packed_df, _ROWS_PER_TASK)
        with repeated_join(
            packed_df, ["channel_id"], "words", n_tasks
        ) as join_on_channel:

            def project_round_trip(coords_df: DataFrame) -> DataFrame:
                names = coords_df.columns[1:]
                joined_df = join_on_channel(coords_df)
                word_coords = (
                    _project_to_words(
                        joined_df.filter(is_common), names, len(self._masses)
                    )
                    / self._masses
                )

                def project_common_words(
                    batches: Iterator[pa.RecordBatch],
                ) -> Iterator[pa.RecordBatch]:
                    for batch in batches:
                        yield from _SparseEntries(pa.table(batch)).inward(
                            word_coords, names
                        ).to_batches()

                def project_rare_block(block: pa.Table) -> pa.Table:
                    entries = _SparseEntries(block, renumber=True)
                    return entries.inward(
                        (entries.outward(name) for name in names), names
                    )

                rare_blocks = joined_df.filter(~is_common).groupBy("block")
                common_sums = packed_df.filter(is_common).mapInArrow(
                    project_common_words, coords_df.schema.toNullable()
                )
                return common_sums.union(
                    rare_blocks.applyInArrow(project_rare_block, common_sums.schema)
                )

            yield project_round_trip


class _SparseEntries:
    """Packed rows as flat arrays. Word ids are used as zero-based indices unless renumbered."""

    def __init__(self, rows: pa.Table, renumber: bool = False):
        word_lists = rows["words"].combine_chunks()
        words = word_lists.flatten()
        self.rows = rows
        self.lengths = word_lists.value_lengths().to_numpy()
        self.words = np.asarray(
            words.dictionary_encode().indices if renumber else words, np.int64
        )
        self.values = rows["values"].combine_chunks().flatten().to_numpy()

    def outward(self, name: str, n_words: int = 0) -> np.ndarray:
        """Return the weighted sum of coordinate column ``name`` for each word."""
        contributions = np.repeat(self.rows[name].to_numpy(), self.lengths)
        contributions *= self.values
        return np.bincount(self.words, contributions, n_words)

    def inward(self, word_coords: Iterable[np.ndarray], names: list[str]) -> pa.Table:
        """Return each row's weighted sums of word coordinates, given one array per column name."""
        starts = np.cumsum(self.lengths) - self.lengths
        sums = [
            np.add.reduceat(axis[self.words] * self.values, starts)
            for axis in word_coords
        ]
        return pa.table([self.rows["channel_id"], *sums], names=["channel_id", *names])


def _project_to_words(
    packed_df: DataFrame, names: list[str], n_words: int
) -> np.ndarray:
    """Project packed rows' coordinates onto common words, returning one array per coordinate."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), n_words))
        for batch in batches:
            entries = _SparseEntries(pa.table(batch))
            sums += [entries.outward(name, n_words) for name in names]
        nonzero_words = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_words, *sums[:, nonzero_words]], names=["word", *names]
        )

    partial_sums = packed_df.mapInArrow(
        sum_partition, ", ".join(["word long", *(f"{name} double" for name in names)])
    )
    totals = (
        partial_sums.groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in names))
        .toArrow()
    )
    word_sums = np.zeros((len(names), n_words))
    word_sums[:, totals["word"].to_numpy()] = [
        totals[name].to_numpy() for name in names
    ]
    return word_sums


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive entries with the same channel and block into a row, splitting long runs."""
    for batch in filter(len, batches):
        is_row_start = np.arange(len(batch)) % _COUNTS_PER_ROW == 0
        for name in ("channel_id", "block"):
            keys = np.asarray(batch[name])
            is_row_start[1:] |= keys[1:] != keys[:-1]
        starts = np.flatnonzero(is_row_start)
        offsets = pa.array(np.append(starts, len(batch)), pa.int32())
        yield pa.record_batch(
            {
                "channel_id": batch["channel_id"].take(starts),
                "block": batch["block"].take(starts),
                "words": pa.ListArray.from_arrays(offsets, batch["word"]),
                "values": pa.ListArray.from_arrays(offsets, batch["value"]),
                "own": np.add.reduceat(batch["own"].to_numpy(), starts),
            }
        )
