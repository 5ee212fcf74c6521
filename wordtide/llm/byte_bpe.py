"""Byte-level BPE tokenization using tiktoken and a local rank file. Requires no shuffle."""

import base64
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wordtide.llm.batches import as_objects, sizes_to_offsets, with_computed_columns
from wordtide.llm.documents import whole_text

# Pre-tokenization pattern: BPE merges apply within a match, never across matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A SPLIT_PATTERN match always ends where whitespace follows non-whitespace or a non-letter follows
# a letter. That pattern has no lookbehind, so splitting there does not change its matches.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t-\r]|(?<=[A-Za-z])[!-@\[-`{-~]")


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer. The rank file is read on the driver and broadcast, so executors need no copy.

    Texts longer than ``piece_chars`` characters are encoded in pieces, with the same result.
    """

    rank_file: str
    piece_chars: int = 2**16

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize the full ``text`` into ``token_ids``, which is empty for null or empty text.

        Special tokens are encoded as ordinary text. Invalid UTF-8 is replaced with U+FFFD.
        """
        return self.apply(docs, [whole_text()], _encode, "token_ids array<int>")

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the raw bytes of ``token_ids``, which may end mid-character.

        The result is null if the array is null or contains a null or out-of-vocabulary id.
        """
        return self.apply(df, [col("token_ids")], _decode, "decoded binary")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode`` in a single pass through the Python workers."""
        return self.apply(
            docs, [whole_text()], _round_trip, "token_ids array<int>, decoded binary"
        )

    def apply(
        self,
        df: DataFrame,
        inputs: Sequence[Column],
        transform: Callable[..., list[pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Add the columns that ``transform`` computes from a ``Codec`` and the input Arrow arrays."""
        ranks = df.sparkSession.sparkContext.broadcast(read_ranks(self.rank_file))
        piece_chars = self.piece_chars
        return with_computed_columns(
            df,
            inputs,
            lambda: partial(transform, Codec(ranks.value, piece_chars)),
            schema,
        )


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """Per-task wrapper around a tiktoken encoding."""

    def __init__(self, ranks: dict[bytes, int], piece_chars: int):
        self._ranks = ranks
        self._piece_chars = piece_chars
        self._encoding = self._with_pattern(SPLIT_PATTERN)

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, holding only one piece's ids as Python objects at a time."""
        pieces = split_at_safe_boundaries(text, self._piece_chars)
        return np.concatenate(
            [np.array(self._encode_piece(piece), np.int32) for piece in pieces]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        size = self._piece_chars
        pieces = (
            ids[start : start + size].tolist() for start in range(0, len(ids), size)
        )
        try:
            return b"".join(map(self._encoding.decode_bytes, pieces))
        except (KeyError, OverflowError):
            return None

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token id."""
        lengths = np.zeros(self._encoding.n_vocab, np.int64)
        lengths[list(self._ranks.values())] = [len(token) for token in self._ranks]
        return lengths

    def _encode_piece(self, piece: str) -> list[int]:
        if len(piece) <= 2 * self._piece_chars:
            return self._encoding.encode_ordinary(piece)
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        matches = regex.finditer(SPLIT_PATTERN, piece)
        return [
            token_id
            for match in matches
            for token_id in self._unsplit.encode_ordinary(match[0])
        ]

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._with_pattern("(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + piece_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
    ids = [codec.encode(text) for text in as_objects(texts)]
    return [
        pa.ListArray.from_arrays(
            sizes_to_offsets([len(row) for row in ids]), np.concatenate(ids)
        )
    ]


def _decode(codec: Codec, arrays: pa.Array) -> list[pa.Array]:
    decoded = [
        (
            codec.decode(row.values.to_numpy())
            if row.is_valid and not row.values.null_count
            else None
        )
        for row in arrays
    ]
    return [pa.array(decoded, pa.binary())]


def _round_trip(codec: Codec, texts: pa.Array) -> list[pa.Array]:
    (ids,) = _encode(codec, texts)
    return [ids, *_decode(codec, ids)]
