"""Tests for Huffman coding and round-tripping tokenizer output through token files."""

import heapq
from fractions import Fraction
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import create_df, collect_sorted_rows
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from wordtide.llm.batches import sizes_to_offsets
from wordtide.llm.huffman import CanonicalCode, compute_code_lengths
from wordtide.llm.queries import WORD_BPE_FILE, vocabulary_file
from wordtide.llm.token_files import read_token_files, write_token_files
from wordtide.llm.word_bpe import WordBpe


def ids_by_start(df):
    rows = sorted(collect_sorted_rows(df.select("start", "n_tokens", "doc_id", "ids")))
    return [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for start, _, doc_id, ids in rows
    ]


@given(counts=st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_non_binding_length_limit_matches_standard_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(np.array(counts), 24) @ np.array(counts) == cost


def test_length_limited_code_is_optimal():
    counts = np.array([1, 0, 1, 2, 4, 8, 16, 32])
    valid_lengths = (
        x
        for x in product(range(1, 5), repeat=7)
        if sum(Fraction(1, 2**n) for n in x) <= 1
    )
    lengths = compute_code_lengths(counts, 4)
    assert lengths[1] == 0 and lengths.max() == 4
    assert lengths @ counts == min(
        np.array(x) @ counts[counts > 0] for x in valid_lengths
    )
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(counts, 2)


def test_codes_are_canonical():
    code = CanonicalCode(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    bits, checkpoints = code.encode(np.array([0, 1, 2, 3, 1]), np.array([0, 5]))
    assert bits.to_pylist() == [bytes([0b10_0_110_11, 0b1_0_000000])]
    assert checkpoints.to_pylist() == [[0, 3, 9]]


@settings(deadline=None, max_examples=50)
@given(
    sequences=st.lists(st.lists(st.integers(0, 29)), min_size=1),
    block_ids=st.integers(1, 9),
)
def test_encode_decode_round_trip(sequences, block_ids):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(30), 22), block_ids)
    ids = np.array(sum(sequences, []), int)
    sizes = np.array([len(x) for x in sequences])
    assert (
        code.decode(*code.encode(ids, sizes_to_offsets(sizes)), sizes).tolist()
        == ids.tolist()
    )


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_token_files_store_reference_tokenizer_ids_in_order(spark, folder, name):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice(list("aSt'.,!é\u0301Σ1< \n"), 30)) for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(60_000, "long"), *random_texts]
    rows = [
        (None, "no id"),
        *enumerate(texts),
        (len(texts), "twice"),
        (len(texts), "twice"),
    ]
    bpe = WordBpe(vocabulary_file(name))
    reference = Tokenizer.from_file(vocabulary_file(name))
    docs_df = with_conflicting_columns(
        documents(spark, rows[::-1]), "ids", "start", "slice"
    )
    write_token_files(bpe.encode(docs_df, end_id=1), bpe.n_ids, folder)
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids + [1]
        for _, text in rows
    ]
    offsets = sizes_to_offsets([len(x) for x in ids]).tolist()
    doc_ids = [doc_id for doc_id, _ in rows]
    assert ids_by_start(read_token_files(folder)) == list(zip(doc_ids, offsets, ids))
    parts = [
        pq.read_table(path)
        for path in sorted(Path(folder.path).glob("parts/*/*.parquet"))
    ]
    assert (
        len(parts) > 1
        and sum((part["doc_id"].to_pylist() for part in parts), []) == doc_ids
    )
    assert sum(part["bits"].nbytes for part in parts) < 1.2 * offsets[-1]


def test_reads_token_range_from_checkpoints(spark, folder):
    ids = np.arange(70_000, 70_100, dtype="<u4")
    rows = [
        (1, ids[:37].tobytes()),
        (2, None),
        (3, ids[37:45].tobytes()),
        (4, ids[45:].tobytes()),
    ]
    write_token_files(
        create_df(spark, "doc_id long, ids binary", rows), 80_000, folder, block_ids=8
    )
    for start, end in [
        (0, 1),
        (17, 19),
        (16, 61),
        (37, 45),
        (99, 500),
        (50, 50),
        (100, None),
    ]:
        actual = ids_by_start(read_token_files(folder, start, end))
        assert (
            sum((token_ids for *_, token_ids in actual), []) == ids[start:end].tolist()
        )
        assert all(
            token_ids[0] == 70_000 + offset
            for _, offset, token_ids in actual
            if token_ids
        )


@pytest.mark.parametrize("rows", [[], [(3, None), (4, "")]])
def test_handles_empty_corpus_and_empty_documents(spark, folder, rows):
    bpe = WordBpe(vocabulary_file(WORD_BPE_FILE))
    write_token_files(bpe.encode(documents(spark, rows), end_id=1), bpe.n_ids, folder)
    expected = [(doc_id, start, [1]) for start, (doc_id, _) in enumerate(rows)]
    assert ids_by_start(read_token_files(folder)) == expected
