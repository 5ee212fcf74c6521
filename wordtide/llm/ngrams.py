"""Vectorized 64-bit hashing of words and word n-grams."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wordtide.llm.batches import as_objects, pack, unpack

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.BinaryArray]
) -> pa.BinaryArray:
    """Split texts on ASCII whitespace, encode each word and concatenate the bytes per text.

    ``encode`` receives each distinct word once. It must map the empty string to empty bytes.
    """
    words = pc.ascii_split_whitespace(texts)
    dict_array = words.flatten().dictionary_encode()
    data, offsets = unpack(
        encode(dict_array.dictionary).take(dict_array.indices), np.uint8
    )
    return pack(data, offsets[words.offsets.to_numpy()])


def hash_words(texts: pa.Array) -> pa.BinaryArray:
    """Return the concatenated 8-byte word hashes of each text."""

    def compute_digests(words: pa.Array) -> pa.BinaryArray:
        word_bytes = as_objects(words.cast(pa.binary()))
        return pa.array(
            [word and xxhash.xxh3_64_digest(word) for word in word_bytes], pa.binary()
        )

    return map_words(texts, compute_digests)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` consecutive word hashes."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(n):
        hashes += word_hashes[offset : offset + n_ngrams]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

    A text shorter than ``n_words`` words produces one shingle; a text with no words produces none.
    """
    word_hashes, offsets = unpack(hash_words(pc.ascii_lower(texts)), np.uint64)
    shingles = ngram_hashes(word_hashes, n_words)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= n_words:
            hashes = np.sort(shingles[start : end - n_words + 1])
            sets.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
        else:
            sets.append(ngram_hashes(word_hashes[start:end], max(end - start, 1)))
    return sets
