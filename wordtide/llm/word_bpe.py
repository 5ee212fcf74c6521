"""Encode text as byte-packed token ids using a ``tokenizers`` vocabulary file."""

import os
import re
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wordtide.llm.batches import as_objects, with_computed_columns
from wordtide.llm.documents import whole_text
from wordtide.llm.ngrams import map_words

_MAX_CACHED_WORDS = 2**19
_TEXTS_PER_CALL = 1024
# Added tokens are matched before normalization; _normalize_words leaves this form unchanged.
_BRACKETED_TOKEN_PATTERN = re.compile(r"[<\[]\S+[>\]]")
# Lowercase Latin, Greek and Cyrillic letters, and trailing punctuation that is safe to split off.
_LETTERS = "a-zß-öø-ÿα-ωа-я"
_PUNCTUATION = '!"#$%&()*+,./:;=?@_|~'
_PLAIN_WORD_PATTERN = re.compile(f"[{_LETTERS}]+")
_PROBE_TEXT = " The QUICK fox's  den,\tisn't\n\nit?! Café ÉTÉ: 1984... a-b (x). Quick** größe. σας да! "


class WordBpe:
    """A tokenizer whose vocabulary file is read on the driver and broadcast to executors."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, docs: DataFrame, end_id: int) -> DataFrame:
        """Return ``(doc_id, ids)``: each text's ids followed by ``end_id``, packed as ``id_type``.

        The tokenizer adds no special tokens. Null text is empty; invalid UTF-8 becomes U+FFFD.
        """
        if not 0 <= end_id < self.n_ids:
            raise ValueError(f"the end id must be from 0 to {self.n_ids - 1}")
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(self._definition)
        dtype = id_type(self.n_ids)
        return with_computed_columns(
            docs.select("doc_id", "text"),
            [whole_text()],
            lambda: partial(
                _Encoder(tokenizer_broadcast.value, dtype).encode, end_id=end_id
            ),
            "ids binary",
            drop=["text"],
        )


def id_type(n_ids: int) -> np.dtype:
    """Return the little-endian dtype used to pack token ids for a vocabulary of this size."""
    return np.dtype("<u2" if n_ids <= 2**16 else "<u4")


class _Encoder:
    """Per-task wrapper around ``tokenizers.Tokenizer``.

    A tokenizer that ignores case and whitespace and splits letters from punctuation encodes words
    independently of context, so each word is encoded once and cached. A probe text checks for this
    behavior; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._type_code = dtype.char
        self._remembered: dict[str, bytes] = {}
        letters = filter(_PLAIN_WORD_PATTERN.match, map(chr, range(0x80, 0x500)))
        self._spellings = {ord(letter): self._spelling(letter) for letter in letters}
        probe = pa.array([_PROBE_TEXT, "".join(map(chr, self._spellings))])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        encodings_match = self._by_word(probe).equals(self._by_text(probe))
        self._goes_by_word = encodings_match and all(
            map(_BRACKETED_TOKEN_PATTERN.fullmatch, added_tokens)
        )

    def encode(self, texts: pa.Array, end_id: int) -> list[pa.Array]:
        ids = self._by_word(texts) if self._goes_by_word else self._by_text(texts)
        return [pc.binary_join_element_wise(ids, self._packed([end_id]), b"")]

    def _by_text(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(self._through_library(as_objects(texts).tolist()), pa.binary())

    def _by_word(self, texts: pa.Array) -> pa.BinaryArray:
        return map_words(
            texts, lambda words: map_words(_normalize_words(words), self._recall)
        )

    def _recall(self, distinct_words: pa.Array) -> pa.BinaryArray:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        words = as_objects(distinct_words).tolist()
        packed_ids = list(map(self._remembered.get, words))
        tokenize = self._tokenizer.model.tokenize
        fallback_indices = []
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            word = words[index]
            if _PLAIN_WORD_PATTERN.fullmatch(word):
                # A run of letters is a single pre-token, so pass it directly to the model.
                tokens = tokenize(
                    word if word.isascii() else word.translate(self._spellings)
                )
                packed_ids[index] = self._remembered[word] = self._packed(
                    [t.id for t in tokens]
                )
            else:
                fallback_indices.append(index)
        for index, ids in zip(
            fallback_indices,
            self._through_library([words[i] for i in fallback_indices]),
        ):
            packed_ids[index] = self._remembered[words[index]] = ids
        return pa.array(packed_ids, pa.binary())

    def _spelling(self, letter: str) -> str:
        """Return a letter's representation after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _through_library(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield self._packed(encoding.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self._type_code, ids).tobytes()


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,`` so that variants of a word share one cache entry."""
    is_word = pc.utf8_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION))
    lowercased = pc.ascii_lower(words)
    normalized = pc.replace_substring_regex(
        lowercased, f"([{_LETTERS}])([{_PUNCTUATION}])", r"\1 \2"
    )
    return pc.if_else(is_word, normalized, words)
