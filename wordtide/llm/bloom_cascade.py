"""Bloom filter cascade for exact membership tests over a known universe of keys.

The first level contains the included keys. The second contains the first level's false positives
from the universe, the third contains the included keys that are false positives of the second, and
so on until a level has no false positives. A key is included if it passes an odd number of levels
before the first one that rejects it. See Larisch et al., "CRLite" (2017).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    bit_or,
    sha2,
    substring,
    unhex,
)

from wordtide.llm.batches import sizes_to_offsets, slice_batches, unpack
from wordtide.sources.scratch import materialize

MAX_CASCADE_BYTES = 256 * 2**20
# Enough for all levels even if the universe is a trillion times as large as the included set.
MAX_BYTES_PER_KEY = 10

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fingerprint(key: Column) -> Column:
    """Return a 128-bit fingerprint of the key (truncated SHA-256)."""
    return unhex(substring(sha2(key, 256), 1, 32))


@dataclass(frozen=True)
class _BloomLayout:
    """Size and hash parameters that map fingerprints to bit positions in one level."""

    depth: int
    n_bytes: int
    n_probes: int

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the byte indices and bit masks of all fingerprints, one probe at a time."""
        low, high = fingerprints.T
        for probe in range(self.n_probes):
            hashes = (low + np.uint64(self.depth << 32 | probe)) * _HASH_MULTIPLIER
            hashes = (hashes ^ (hashes >> 32) ^ high) * _HASH_MULTIPLIER
            yield (hashes >> 8) % self.n_bytes, (1 << (hashes >> 61)).astype(np.uint8)


Level = tuple[_BloomLayout, np.ndarray]


class BloomCascade:
    """A Bloom filter cascade whose bit arrays are broadcast to the executors."""

    def __init__(self, spark: SparkSession, levels: Sequence[Level]):
        self.n_levels = len(levels)
        self.n_bytes = sum(layout.n_bytes for layout, _ in levels)
        self._layouts = [layout for layout, _ in levels]
        self._bits = spark.sparkContext.broadcast([bits for _, bits in levels])

    def contains(self, fingerprints: Column) -> Column:
        """Map an array of fingerprints to an array of boolean membership flags."""
        layouts = self._layouts
        broadcast_bits = self._bits

        @arrow_udf("array<boolean>")
        def check_membership(arrays: pa.Array) -> pa.Array:
            levels = list(zip(layouts, broadcast_bits.value))
            is_member = (
                _count_levels_passed(levels, _split_fingerprints(arrays.flatten())) % 2
                == 1
            )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(arrays.value_lengths().to_numpy()), is_member
            )

        return check_membership(fingerprints)


def build_cascade(
    included_keys: DataFrame,
    universe: DataFrame,
    first_error_rate: float | None = None,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomCascade:
    """Build a cascade from two DataFrames with a ``fingerprint`` column. Duplicates are allowed.

    Membership is exact for all keys in either input. The universe is scanned, but only the few keys
    that pass the first level are shuffled. That level's default error rate yields about as many
    false positives as there are included keys, so the size scales with the included set, at a few
    bytes per key. Raises ``ValueError`` before building a level that would take the cascade over
    ``max_bytes``.
    """
    spark = included_keys.sparkSession
    positives = materialize(included_keys.distinct())
    negatives = universe
    levels: list[Level] = []
    while n_keys := positives.count():
        if levels:
            error_rate = 0.25
        else:
            error_rate = first_error_rate or n_keys / (
                2 * n_keys + _approx_distinct_count(universe)
            )
        n_probes = max(1, round(-math.log2(error_rate)))
        layout = _BloomLayout(
            len(levels), math.ceil(n_keys * n_probes / math.log(2) / 8) + 8, n_probes
        )
        if layout.n_bytes + sum(len(bits) for _, bits in levels) > max_bytes:
            raise ValueError(f"the cascade would take more than {max_bytes} bytes")
        levels.append((layout, _build_level_bits(positives, layout)))
        passes_level = BloomCascade(spark, levels[-1:]).contains(array("fingerprint"))[
            0
        ]
        false_positives = negatives.filter(passes_level).distinct()
        if len(levels) == 1:
            false_positives = false_positives.subtract(positives)
        positives, negatives = materialize(false_positives), positives
    return BloomCascade(spark, levels)


def _approx_distinct_count(keys: DataFrame) -> int:
    return keys.agg(approx_count_distinct("fingerprint")).first()[0]


def _build_level_bits(keys: DataFrame, layout: _BloomLayout) -> np.ndarray:
    """Build one level's bit array, aggregated on the executors and collected as 64-bit words."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for byte_idx, mask in layout.probes(
                _split_fingerprints(batch["fingerprint"])
            ):
                bits = mask.astype(np.uint64) << (8 * (byte_idx % 8))
                yield pa.record_batch(
                    {"word": (byte_idx // 8).view("i8"), "bits": bits.view("i8")}
                )

    bits_by_word = keys.mapInArrow(set_bits, "word long, bits long").groupBy("word")
    nonzero_words = bits_by_word.agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(layout.n_bytes // 8 + 1, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)[: layout.n_bytes]


def _split_fingerprints(fingerprints: pa.BinaryArray) -> np.ndarray:
    return unpack(fingerprints, np.uint64)[0].reshape(-1, 2)


def _count_levels_passed(
    levels: Sequence[Level], fingerprints: np.ndarray
) -> np.ndarray:
    n_passed = np.zeros(len(fingerprints), np.int64)
    active_idx = np.arange(len(fingerprints))
    for layout, bits in levels:
        hits = [
            bits[byte_idx] & mask
            for byte_idx, mask in layout.probes(fingerprints[active_idx])
        ]
        active_idx = active_idx[np.all(hits, axis=0)]
        n_passed[active_idx] += 1
    return n_passed
