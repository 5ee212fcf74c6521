"""Bitmap signature tree for finding candidate pairs of similar sets within a task.

Each leaf stores a set's size and token bitmap. Each internal node stores the bitwise OR of its
children's bitmaps and their size range, giving an upper bound on the overlap between sets in any
two subtrees. A self-join over the tree prunes node pairs whose bound cannot meet the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_FANOUT = 4
_WORDS_PER_STEP = 2**16


def build_bitmap(tokens: np.ndarray, n_bits: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with bit ``token % n_bits`` set for each token."""
    bits = np.zeros(n_bits, bool)
    bits[tokens % n_bits] = True
    return np.packbits(bits).view(np.uint64)


def is_similar(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree level. ``hidden`` is each node's maximum bit collisions per set."""

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        offsets = np.arange(0, len(self.hidden), _FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, offsets),
            np.maximum.reduceat(self.hidden, offsets),
            np.minimum.reduceat(self.smallest, offsets),
            np.maximum.reduceat(self.largest, offsets),
        )

    def max_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common_bits = _popcount(self.bitmaps[left] & self.bitmaps[right])
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )


class SignatureTree:
    """Indexes sets in input order. Pruning is most effective when similar sets are adjacent."""

    def __init__(self, bitmaps: np.ndarray, n_encoded: np.ndarray, sizes: np.ndarray):
        """Each bitmap encodes ``n_encoded`` tokens; omitted tokens must be unique to their set."""
        self.levels = [_Level(bitmaps, n_encoded - _popcount(bitmaps), sizes, sizes)]
        while len(self.levels[-1].hidden) > 1:
            self.levels.append(self.levels[-1].parents())

    def candidates(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate pairs whose labels differ.

        Between batches, the caller may assign sets the same label to skip the pairs among them.
        """
        batch_size = max(1, _WORDS_PER_STEP // self.levels[0].bitmaps.shape[1])
        left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, root)]
        while stack:
            height, left, right = stack.pop()
            left, right = self._prune(height, left, right, threshold, labels)
            if height == 0:
                yield left, right
                continue
            left = (left[:, None] * _FANOUT + left_child).ravel()
            right = (right[:, None] * _FANOUT + right_child).ravel()
            is_valid = (left <= right) & (right < len(self.levels[height - 1].hidden))
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), batch_size):
                batch = slice(start, start + batch_size)
                stack.append((height - 1, left[batch], right[batch]))

    def _prune(
        self,
        height: int,
        left: np.ndarray,
        right: np.ndarray,
        threshold: Fraction,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.arange(0, len(labels), _FANOUT**height)
        min_label = np.minimum.reduceat(labels, offsets)
        max_label = np.maximum.reduceat(labels, offsets)
        labels_differ = (min_label[left] != max_label[right]) | (
            max_label[left] != min_label[right]
        )
        left = left[labels_differ]
        right = right[labels_differ]
        level = self.levels[height]
        min_summed_sizes = level.smallest[left] + level.smallest[right]
        is_candidate = is_similar(
            level.max_overlap(left, right), min_summed_sizes, threshold
        )
        return left[is_candidate], right[is_candidate]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
