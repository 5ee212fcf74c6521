"""Canonical, length-limited Huffman coding, vectorised over batches of id sequences.

Bits are written MSB first, and every sequence is byte-aligned. A checkpoint is the bit offset of a
block of ids within its sequence. Blocks decode independently, so all blocks in a batch are decoded
in lockstep, with one table lookup per id.
"""

import numpy as np
import pyarrow as pa

from wordtide.llm.batches import sizes_to_offsets, pack, unpack

# A code starting at any bit of a byte must fit in the 32-bit window starting at that byte.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot get codes of at most {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights = counts[ids_by_count]
    items, leaf_flags = weights[:0], []
    for _ in range(max_bits):
        packages = items[0:-1:2] + items[1::2]
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        items = items[order]
        leaf_flags.append(order < len(weights))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_flags):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_count[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self._block_ids = block_ids
        self._lengths = lengths
        self._width = max(int(lengths.max()), 1)
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        n_entries = 1 << (self._width - lengths[sorted_ids].astype(np.int64))
        # Codes are left-aligned in 64 bits. The index of a code's first table entry is the code itself.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[sorted_ids] = sizes_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        self._table_ids = np.zeros(2**self._width, np.uint32)
        self._table_ids[: n_entries.sum()] = np.repeat(sorted_ids, n_entries)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Encode each sequence ``ids[offsets[i]:offsets[i + 1]]`` into a bitstream and checkpoints."""
        n_ids = np.diff(offsets)
        bit_offsets = sizes_to_offsets(self._lengths.take(ids))
        seq_bit_offsets = bit_offsets[offsets]
        byte_offsets = sizes_to_offsets((np.diff(seq_bit_offsets) + 7) // 8)
        positions = np.repeat(8 * byte_offsets[:-1] - seq_bit_offsets[:-1], n_ids)
        positions += bit_offsets[:-1]
        # Write each code to a 64-bit window at its 32-bit word; the low half carries into the next word.
        windows = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        shifts = (positions & 31).view(np.uint64)
        np.add.at(windows, positions >> 5, self._codes.take(ids) >> shifts)
        words = windows >> 32
        words[1:] |= windows[:-1] & 0xFFFFFFFF
        block_offsets, seq_idx, block_starts = self._blocks(n_ids)
        checkpoints = (
            bit_offsets[offsets[seq_idx] + block_starts] - seq_bit_offsets[seq_idx]
        )
        bits = pack(words.astype(">u4").view(np.uint8), byte_offsets)
        return bits, pa.ListArray.from_arrays(block_offsets, checkpoints)

    def decode(
        self, bits: pa.BinaryArray, checkpoints: pa.ListArray, n_ids: np.ndarray
    ) -> np.ndarray:
        """Decode ``n_ids`` ids per sequence, starting at its first checkpoint, into one flat array."""
        data, byte_offsets = unpack(bits, np.uint8)
        # Partial blocks read past their end; the extra ids are dropped after decoding.
        padded = np.concatenate(
            [data, np.zeros(self._block_ids * self._width // 8 + 8, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        _, seq_idx, block_starts = self._blocks(n_ids)
        positions = 8 * byte_offsets[seq_idx] + checkpoints.flatten().to_numpy()
        ids = np.empty((self._block_ids, len(positions)), np.uint32)
        for step_ids in ids:
            lookahead = windows.take(positions >> 3) << (positions & 7).astype(
                np.uint32
            )
            self._table_ids.take(
                lookahead >> (32 - self._width), out=step_ids, mode="clip"
            )
            positions += self._lengths.take(step_ids)
        return ids.T[
            np.arange(self._block_ids) < (n_ids[seq_idx] - block_starts)[:, None]
        ]

    def _blocks(self, n_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-sequence block offsets, each block's sequence index and its start in that sequence."""
        n_blocks = -(-n_ids // self._block_ids)
        offsets = sizes_to_offsets(n_blocks)
        seq_idx = np.repeat(np.arange(len(n_ids)), n_blocks)
        return (
            offsets,
            seq_idx,
            (np.arange(offsets[-1]) - offsets[seq_idx]) * self._block_ids,
        )
