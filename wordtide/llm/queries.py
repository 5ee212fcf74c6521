"""Queries that run each corpus operator on a full table with production settings.

Each query takes a session and a directory of ``<table>.parquet``: ``documents (doc_id, text,
source)``, ``pages (page_id, url)``, ``labels (doc_id, quality)`` and ``benchmark (item_id, text)``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
)

from wordtide.llm.byte_bpe import ByteBpe
from wordtide.llm.decontamination import find_contamination
from wordtide.llm.documents import read_corpus_table
from wordtide.llm.exact_dedup import mark_exact_duplicates
from wordtide.llm.jaccard import JaccardJoin
from wordtide.llm.line_dedup import remove_boilerplate
from wordtide.llm.quality import ImportanceResampler
from wordtide.llm.sharding import SlotMapStore, shard_by_bytes
from wordtide.llm.token_counts import count_line_tokens
from wordtide.llm.token_files import read_token_files, write_token_files
from wordtide.llm.url_filter import classify_urls
from wordtide.llm.word_bpe import WordBpe
from wordtide.sources.scratch import materialize, create_workspace

N_SHARDS = 24
RECORD_HEADER_BYTES = 8
END_OF_DOCUMENT_ID = 1
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
# URL filter rules for crawled pages, as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

# Used by the DuckDB reference SQL, which defines the expected output of the adjacent queries.
_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path to a vocabulary file."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(vocab_dir, name)


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, is_good)`` for the manually labelled documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.selectExpr("doc_id", "quality = 1 AS is_good")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 byte-balanced shards and a position (``slot``) within it.

    Texts are scanned once: sizes and checksums are materialized with a row number to salt hot ids.
    """
    text = coalesce("text", lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    numbered = materialize(records.withColumn("row_no", monotonically_increasing_id()))
    map_store = SlotMapStore(create_workspace(spark))
    sharded = shard_by_bytes(
        numbered, col("size"), N_SHARDS, map_store, spread_by=["row_no"]
    )
    return sharded.selectExpr(
        *records.columns,
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components (Jaccard >= 0.85 on 4-word shingles)."""
    docs = read_corpus_table(spark, data_dir)
    return JaccardJoin(docs, shingle_words=4, threshold=0.85).components()


SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_ASCII}), '[^ \x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1:i + 4], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared.n >= 85 * (one.n + other.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rule_array)).toDF("verdict", "host", "path")
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT parts.*, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    bpe = ByteBpe(vocabulary_file(BYTE_BPE_FILE, tokenizer_dir))
    # Serialize through JSON to avoid allocating a string object per token id.
    ids_as_text = substring_index(
        substring_index(to_json("token_ids"), "[", -1), "]", 1
    )
    return bpe.round_trip(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens per line when each document is tokenized as a whole."""
    bpe = ByteBpe(vocabulary_file(BYTE_BPE_FILE, tokenizer_dir))
    return count_line_tokens(read_corpus_table(spark, data_dir), bpe)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the canonical id of its exact-duplicate group."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[ \x09-\x0D]+', ' ', 'g'))
                 AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def token_file_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to encoded token files, read them back and checksum their token ids."""
    bpe = WordBpe(vocabulary_file(WORD_BPE_FILE, tokenizer_dir))
    folder = create_workspace(spark)
    encoded = bpe.encode(read_corpus_table(spark, data_dir), END_OF_DOCUMENT_ID)
    write_token_files(encoded, bpe.n_ids, folder)
    return read_token_files(folder).withColumn("ids_crc32", crc32("ids")).drop("ids")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources from each document."""
    docs = read_corpus_table(spark, data_dir)
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines_removed")


DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)),
trimmed AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS core FROM lines),
judged AS (
    SELECT *, core <> '' AND count(DISTINCT source) OVER (PARTITION BY core) >= 5 AS goes
    FROM trimmed),
cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_gone,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id)
SELECT doc_id, cleaned.text, coalesce(n_gone, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good and flag whether it is selected."""
    docs = read_corpus_table(spark, data_dir)
    return ImportanceResampler().classify(docs, quality_labels(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), {_LOWER_ASCII}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND words <> []),
runs AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest(list_transform(range(len(words) - width + 1),
                                 lambda i: array_to_string(words[i + 1:i + width], ' '))) AS run
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
           unnest(range(doc.place, doc.place + doc.width)) AS hit
    FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY 1, 2
"""
