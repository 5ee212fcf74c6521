"""Compare corpus queries to DuckDB or reference libraries on sample, edge-case and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import TABLES
from wordtide.llm import queries


def run_sql(sql, corpus_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


@pytest.fixture
def texts(corpus_dir):
    return collect_sorted_rows(
        run_sql("SELECT doc_id, coalesce(text, '') FROM documents", corpus_dir)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_documents, queries.SIMILAR_DOCUMENTS_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (
            queries.documents_without_boilerplate,
            queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
        ),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    actual = query(spark, corpus_dir).toArrow()
    expected = run_sql(sql, corpus_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_every_document_has_unique_shard_position(spark, corpus_dir, texts):
    actual = collect_sorted_rows(queries.document_shards(spark, corpus_dir))
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes")
        for i, text in texts
    ]
    assert [row[:4] for row in actual] == expected
    rows_per_shard = Counter(row[4] for row in actual)
    assert {row[4:6] for row in actual} == {
        (s, n) for s in range(24) for n in range(rows_per_shard[s])
    }


def test_token_ids_and_counts_match_tiktoken(spark, corpus_dir, texts, library):
    encoded = [(doc_id, library.encode_ordinary(text), text) for doc_id, text in texts]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(t))
        for i, ids, t in encoded
    ]
    assert (
        collect_sorted_rows(queries.byte_bpe_round_trip(spark, corpus_dir)) == expected
    )
    tokens_per_line = queries.line_token_counts(spark, corpus_dir)
    assert collect_sorted_rows(tokens_per_line.groupBy("doc_id").sum("n_tokens")) == [
        row[:2] for row in expected
    ]


def test_token_files_match_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(queries.vocabulary_file(queries.WORD_BPE_FILE))
    expected, offset = [], 0
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_rows(queries.token_file_checksums(spark, corpus_dir)) == expected
    )


def test_every_document_has_quality_prediction(spark, corpus_dir, texts):
    predictions = collect_sorted_rows(
        queries.document_quality(spark, corpus_dir).select("doc_id", "kept")
    )
    assert [doc_id for doc_id, is_kept in predictions if is_kept is not None] == [
        i for i, _ in texts
    ]
