"""Corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. Every stage except the last preserves the input schema. See the operators in
``wordtide.llm`` for how nulls, duplicate rows and empty tables are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wordtide.llm.byte_bpe import ByteBpe
from wordtide.llm.decontamination import drop_contaminated
from wordtide.llm.documents import read_corpus_table, unique_column_name
from wordtide.llm.jaccard import JaccardJoin
from wordtide.llm.line_dedup import remove_boilerplate
from wordtide.llm.quality import ImportanceResampler
from wordtide.llm.queries import BYTE_BPE_FILE, quality_labels, vocabulary_file
from wordtide.session import get_or_create_session
from wordtide.sources.folder import Folder
from wordtide.sources.scratch import create_workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return ImportanceResampler().select(docs, quality_labels(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each line shared by five or more sources from all but its first document.

    Documents that become blank are dropped. ``n_chars`` is recomputed for modified texts.
    """
    removed_count_col = unique_column_name(docs, "n_lines_removed")
    cleaned = remove_boilerplate(docs, keep_first=True, count_column=removed_count_col)
    is_unchanged = col(removed_count_col) == 0
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(n_chars)
        )
    return cleaned.filter(is_unchanged | col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).without_near_duplicates()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``(doc_id, token_ids, n_tokens, is_lossless)``.

    ``is_lossless`` is true if the token ids decode back to the original text.
    """
    encoded = ByteBpe(vocabulary_file(BYTE_BPE_FILE)).round_trip(
        docs.select("doc_id", "text")
    )
    return encoded.selectExpr(
        "doc_id",
        "token_ids",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "decoded = CAST(coalesce(text, '') AS binary) AS is_lossless",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the persisted output of the previous stage.

    Results are written to ``<output>/<stage>``, by default in the shared scratch folder. Stages
    whose output already exists are skipped, so an interrupted run can be resumed.
    """
    output_dir = create_workspace(spark) if output is None else Folder(spark, output)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir.draft()
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output_dir / name)
        docs = spark.read.parquet((output_dir / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of every stage")
    args = parser.parse_args()
    run(get_or_create_session("wordtide corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
