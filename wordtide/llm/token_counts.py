"""Per-field and per-section token counts that sum to the document's total token count.

Tokenizing sections separately miscounts tokens that cross section boundaries. Instead, each
document is encoded once, its tokens' character spans are joined to the section spans, and a token
that overlaps several sections is assigned to one by an allocation rule. Both sides of this interval
join are sorted and in the same row, so it runs as a merge within the task, without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    length,
    lit,
    posexplode,
    size,
    split,
    transform,
    when,
)

from wordtide.llm.batches import as_objects, sizes_to_offsets
from wordtide.llm.byte_bpe import ByteBpe, Codec
from wordtide.llm.documents import whole_text

ALLOCATION_RULES = ("first", "last", "largest")

_SECTION_FIELDS = ["start", "end", "n_tokens", "n_crossing"]


def count_section_tokens(
    docs: DataFrame,
    bpe: ByteBpe,
    sections: Column,
    separator: str = "",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per section, where each document is ``sections`` joined by ``separator``.

    Returns one row per section with ``doc_id``, a zero-based ``section_no``, the character span
    ``start`` and ``end`` (including the trailing separator), ``n_tokens``, ``n_crossing`` (how many
    of those tokens overlap another section) and ``doc_tokens``. A token spanning several sections
    is assigned to the ``first``, the ``last``, or the one with the ``largest`` character overlap,
    with ties going to the earlier section.

    Null sections are treated as empty, and a null or empty array as a single empty section. Each
    row is counted independently, even if its id is null or duplicated.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {ALLOCATION_RULES}")
    sections_or_default = when(size(sections) > 0, sections).otherwise(array(lit("")))
    sections_df = docs.select(
        "doc_id",
        transform(sections_or_default, lambda x: whole_text(x)).alias("sections"),
    )
    inputs = [
        array_join("sections", separator),
        transform("sections", lambda x: length(x)),
    ]
    fields_ddl = ", ".join(f"`{name}` long" for name in _SECTION_FIELDS)
    count_batch = partial(
        _count_batch_tokens, separator_chars=len(separator), rule=rule
    )
    counts_df = bpe.apply(
        sections_df,
        inputs,
        count_batch,
        f"sections array<struct<{fields_ddl}>>, doc_tokens long",
    )
    exploded_sections = posexplode("sections").alias("section_no", "section")
    return counts_df.select("doc_id", exploded_sections, "doc_tokens").select(
        "doc_id", "section_no", "section.*", "doc_tokens"
    )


def count_line_tokens(
    docs: DataFrame, bpe: ByteBpe, rule: str = "largest"
) -> DataFrame:
    """Count tokens per line of ``text``. See ``count_section_tokens``."""
    return count_section_tokens(docs, bpe, split(whole_text(), "\n"), "\n", rule)


def count_field_tokens(
    docs: DataFrame,
    bpe: ByteBpe,
    fields: list[str],
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per text column, with its name in ``field``. See ``count_section_tokens``."""
    counts_df = count_section_tokens(docs, bpe, array(*fields), separator, rule)
    return counts_df.withColumn("field", get(lit(fields), col("section_no")))


def _count_batch_tokens(
    codec: Codec, texts: pa.Array, lengths: pa.Array, separator_chars: int, rule: str
) -> list[pa.Array]:
    doc_stats = []
    for text, section_chars in zip(as_objects(texts), as_objects(lengths)):
        boundaries = np.minimum(
            sizes_to_offsets(section_chars + separator_chars), len(text)
        )
        section_ids, is_crossing = _assign_tokens_to_sections(
            *_token_spans(codec, text), boundaries, rule
        )
        counts = (
            np.bincount(x, minlength=len(section_chars))
            for x in (section_ids, section_ids[is_crossing])
        )
        doc_stats.append(np.stack([boundaries[:-1], boundaries[1:], *counts]))
    sections = pa.StructArray.from_arrays(list(np.hstack(doc_stats)), _SECTION_FIELDS)
    return [
        pa.ListArray.from_arrays(
            sizes_to_offsets(lengths.value_lengths().to_numpy()), sections
        ),
        pa.array([n_tokens.sum() for _, _, n_tokens, _ in doc_stats], pa.int64()),
    ]


def _token_spans(codec: Codec, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span, including partially covered multi-byte characters."""
    byte_offsets = sizes_to_offsets(codec.token_bytes[codec.encode(text)])
    continuation_offsets = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
    )
    starts, ends = byte_offsets[:-1], byte_offsets[1:]
    return starts - continuation_offsets.searchsorted(
        starts, "right"
    ), ends - continuation_offsets.searchsorted(ends)


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether it crosses a section boundary."""
    first = boundaries.searchsorted(starts, "right") - 1
    last = boundaries.searchsorted(ends) - 1
    is_crossing = first < last
    section_ids = last if rule == "last" else first.copy()
    if rule == "largest":
        for token in np.flatnonzero(is_crossing):
            clipped = boundaries[first[token] : last[token] + 2].clip(
                starts[token], ends[token]
            )
            section_ids[token] += np.diff(clipped).argmax()
    return section_ids, is_crossing
