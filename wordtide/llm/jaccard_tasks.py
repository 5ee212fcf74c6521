"""Executor-side logic for the Jaccard join: text profiling, candidate filtering and verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash

from wordtide.llm.batches import as_objects, sizes_to_offsets, slice_batches
from wordtide.llm.ngrams import shingle_sets
from wordtide.llm.signature_tree import SignatureTree, build_bitmap, is_similar

PROFILE_SCHEMA = "n_shingles long, digest binary, bitmap binary, classes array<int>, prefix array<long>"

_MIN_SIZE_CLASS = 5
_STORED_BITS_PER_SHINGLE = 2
_LOCAL_BITS_PER_SHINGLE = 16
_ROWS_PER_BATCH = 10_000
# Sentinel labels. Sets that share a label are not compared with each other.
_CORE, _PROMISING = -1, -2


@dataclass(frozen=True)
class Matcher:
    """Matches texts by the Jaccard similarity of their shingle sets.

    With ``every_link``, all similar pairs are emitted. Otherwise, only enough edges are emitted to
    preserve the connected components.
    """

    shingle_words: int
    threshold: Fraction
    every_link: bool

    def cells(self, texts: pa.Array, n_cells: int) -> np.ndarray:
        """Return the frequency histogram bucket of each shingle in each text."""
        return _bucket_shingles(
            np.concatenate(shingle_sets(texts, self.shingle_words)), n_cells
        )

    def profile(self, texts: pa.Array, frequencies: np.ndarray) -> list[pa.Array]:
        """Compute the ``PROFILE_SCHEMA`` columns for a batch of texts.

        Similar sets share a size class and at least one prefix shingle. This holds for any fixed
        shingle ordering; sorting rare shingles first reduces the number of candidate pairs.
        """
        sets = shingle_sets(texts, self.shingle_words)
        bitmaps, classes, prefixes = [], [], []
        for shingles in sets:
            size = len(shingles)
            min_overlap = math.ceil(len(shingles) * self.threshold)
            freq_order = np.argsort(
                frequencies[_bucket_shingles(shingles, len(frequencies))], kind="stable"
            )
            prefixes.append(
                shingles[freq_order[: size - min_overlap + 1]].view(np.int64)
            )
            classes.append(range(_size_class(min_overlap), _size_class(size) + 1))
            n_bits = _STORED_BITS_PER_SHINGLE << _size_class(size)
            bitmaps.append(build_bitmap(shingles, n_bits).tobytes())
        return [
            pa.array([len(shingles) for shingles in sets], pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            ),
            pa.array(bitmaps, pa.binary()),
            pa.array(classes, pa.list_(pa.int32())),
            pa.array(prefixes, pa.list_(pa.int64())),
        ]

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter ``(tile, size, digest, bitmap, in_core)`` rows to the sets that may have a match.

        Pairs within a tile's core are already known to be connected and do not count as matches.
        """
        candidates = (
            (tile[0], digests[idx])
            for tile, sizes, digests, bitmaps, in_core in _iter_tiles(batches)
            for idx in self._promising(np.array(sizes), bitmaps, np.array(in_core))
        )
        return _to_record_batches(candidates, ["tile", "digest"])

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build exactly verified ``(a, b)`` digest pairs from ``(tile, digest, text)`` rows."""
        edges = (
            sorted([digests[i], digests[j]])
            for _, digests, texts in _iter_tiles(batches)
            for i, j in self._links(shingle_sets(pa.array(texts), self.shingle_words))
        )
        return _to_record_batches(edges, ["a", "b"])

    def _promising(
        self, sizes: np.ndarray, bitmaps: tuple[bytes, ...], in_core: np.ndarray
    ) -> np.ndarray:
        # Widths are powers of two, so wider bitmaps can be OR-folded to the narrowest width.
        n_words = min(map(len, bitmaps)) // 8
        chunks = [
            np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
        ]
        tree = SignatureTree(
            np.stack([np.bitwise_or.reduce(x) for x in chunks]), sizes, sizes
        )
        labels = np.where(in_core, _CORE, np.arange(len(sizes)))
        is_candidate = np.zeros(len(sizes), bool)
        for pairs in tree.candidates(self.threshold, labels):
            indices = np.concatenate(pairs)
            is_candidate[indices] = True
            labels[indices[~in_core[indices]]] = _PROMISING
        return np.flatnonzero(is_candidate)

    def _links(self, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
        # Near-duplicates usually share a minimum hash, so sorting by it groups them in one subtree.
        order = sorted(range(len(sets)), key=lambda idx: sets[idx][0])
        sets = [sets[idx] for idx in order]
        labels = np.arange(len(sets))
        for left, right in _build_shared_shingle_tree(sets).candidates(
            self.threshold, labels
        ):
            for i, j in zip(left.tolist(), right.tolist()):
                if labels[i] != labels[j] and self._verified(sets[i], sets[j]):
                    yield order[i], order[j]
                    if not self.every_link:
                        labels[labels == labels[j]] = labels[i]

    def _verified(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return is_similar(overlap, len(left) + len(right), self.threshold)


def _build_shared_shingle_tree(sets: list[np.ndarray]) -> SignatureTree:
    """Build a signature tree from only the shingles in two or more sets, for tighter bounds."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, inverse, n_sets = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = n_sets > 1
    bit_ids = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[inverse]
    shared_ids = [
        ids[ids >= 0] for ids in np.split(bit_ids, sizes_to_offsets(sizes)[1:-1])
    ]
    n_bits = 64 * (
        1 + min(is_shared.sum(), _LOCAL_BITS_PER_SHINGLE * sizes.max()) // 64
    )
    bitmaps = np.stack([build_bitmap(ids, n_bits) for ids in shared_ids])
    return SignatureTree(bitmaps, np.array([len(ids) for ids in shared_ids]), sizes)


def _size_class(size: int) -> int:
    """Return ``ceil(log2(size))``, with a lower bound of ``_MIN_SIZE_CLASS``."""
    return max((size - 1).bit_length(), _MIN_SIZE_CLASS)


def _bucket_shingles(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    return ((shingles >> 32) * n_cells >> 32).view(np.int64)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Group consecutive rows by tile (the first column) and yield each group's columns."""
    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(*map(as_objects, batch.columns))
    )
    return (zip(*tile_rows) for _, tile_rows in groupby(rows, itemgetter(0)))


def _to_record_batches(
    rows: Iterator[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch_rows)], names=names
        )
