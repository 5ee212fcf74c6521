"""Read and write token ids compressed with a single corpus-wide Huffman code.

A dataset is a folder with two entries:

``parts/part=<n>/``
    Parquet files sorted by ``doc_id`` within and across partitions. Each row has ``doc_id``,
    ``start`` (the token count of all preceding documents), ``n_tokens``, the encoded ``bits`` and
    its block ``checkpoints``. Parquet is only a container that makes task retries idempotent.
``code.json``
    The code length of every id, the number of ids per block and the longest document's token
    count. It is written last, so it also serves as the commit marker.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, octet_length

from wordtide.llm.batches import (
    sizes_to_offsets,
    compute_histogram,
    pack,
    unpack,
    with_computed_columns,
)
from wordtide.llm.documents import slice_prefix_sum
from wordtide.llm.huffman import CanonicalCode, compute_code_lengths
from wordtide.llm.word_bpe import id_type
from wordtide.operators.ordered import SLICE_COLUMN, with_slice
from wordtide.sources.folder import Folder
from wordtide.sources.scratch import create_workspace

_CODE_METADATA_FILE = "code.json"
_PART_SCHEMA = (
    "doc_id long, start long, n_tokens long, bits binary, checkpoints array<long>"
)


def write_token_files(
    tokens_df: DataFrame,
    n_ids: int,
    folder: Folder,
    max_code_bits: int = 20,
    block_ids: int = 128,
) -> None:
    """Write ``(doc_id, ids)`` rows, packed as ``id_type(n_ids)``, to a new dataset.

    The ids are staged to avoid recomputation, and their frequencies are counted across all
    documents. Encoding happens before sorting, so only the compressed bits are shuffled.

    Null ``ids`` are treated as empty. Null ``doc_id`` values sort first, and duplicates are ordered
    by their encoded bits. Empty input produces a valid, empty dataset.
    """
    spark = tokens_df.sparkSession
    dtype = id_type(n_ids)
    ids = coalesce("ids", lit(b""))
    n_tokens = (octet_length(ids) / dtype.itemsize).cast("long").alias("n_tokens")
    prepared_df = tokens_df.select(
        col("doc_id").cast("long"), n_tokens, ids.alias("ids")
    )
    staging_path = (create_workspace(spark) / "ids").path
    prepared_df.write.parquet(staging_path, compression="zstd")
    staged_df = with_slice(
        spark.read.schema(prepared_df.schema).parquet(staging_path), "doc_id"
    )

    counts = compute_histogram(
        staged_df.select("ids"), lambda packed: unpack(packed, dtype)[0], n_ids
    )
    code_lengths = compute_code_lengths(counts, max_code_bits)
    encoded_df = with_computed_columns(
        staged_df,
        ["ids"],
        lambda: partial(_encode, CanonicalCode(code_lengths, block_ids), dtype),
        "bits binary, checkpoints array<long>",
        drop=["ids"],
    )
    window = Window.partitionBy(SLICE_COLUMN).orderBy("doc_id", "bits")
    running_total = F.sum("n_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        slice_prefix_sum(staged_df, col("n_tokens")) + running_total - col("n_tokens")
    )
    output_df = encoded_df.withColumn("start", start).withColumnRenamed(
        SLICE_COLUMN, "part"
    )
    writer = output_df.sortWithinPartitions(
        "part", "doc_id", "start"
    ).write.partitionBy("part")
    writer.parquet((folder / "parts").path)
    max_doc_tokens = staged_df.agg(F.max("n_tokens")).first()[0] or 0
    metadata = {
        "block_ids": block_ids,
        "longest": max_doc_tokens,
        "lengths": code_lengths.tolist(),
    }
    folder.write_note(_CODE_METADATA_FILE, metadata)


def read_token_files(
    folder: Folder, first: int = 0, end: int | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` rows, with ids packed as little-endian uint32.

    ``first`` and ``end`` restrict the result to that range of corpus-wide token offsets, and the
    other columns then describe the selected part of each document. Files outside the range are
    skipped using Parquet statistics, and only blocks that overlap it are decoded.
    """
    metadata = folder.read_note(_CODE_METADATA_FILE)
    code_lengths = np.array(metadata["lengths"], np.uint8)
    block_ids = metadata["block_ids"]
    df = folder.spark.read.schema(_PART_SCHEMA).parquet((folder / "parts").path)
    if first > 0:
        df = df.filter(
            f"start >= {first - metadata['longest']} AND start + n_tokens > {first}"
        )
    if end is not None:
        clipped_length = least("n_tokens", end - col("start"))
        df = df.filter(f"start < {end} AND {first} < {end}").withColumn(
            "n_tokens", clipped_length
        )
    n_skipped = f"greatest({first} - start, 0)"
    first_block = f"{n_skipped} DIV {block_ids}"
    n_blocks = f"ceil(n_tokens / {block_ids}) - {first_block}"
    selected_df = df.selectExpr(
        "doc_id",
        f"start + {n_skipped} AS start",
        f"n_tokens - {n_skipped} AS n_tokens",
        "bits",
        f"slice(checkpoints, {first_block} + 1, {n_blocks}) AS checkpoints",
        f"{n_skipped} % {block_ids} AS n_leading",
    )
    encoding_columns = ["bits", "checkpoints", "n_leading"]
    return with_computed_columns(
        selected_df,
        [*encoding_columns, "n_tokens"],
        lambda: partial(_decode, CanonicalCode(code_lengths, block_ids)),
        "ids binary",
        drop=encoding_columns,
    )


def _encode(code: CanonicalCode, dtype: np.dtype, packed: pa.Array) -> list[pa.Array]:
    return list(code.encode(*unpack(packed, dtype)))


def _decode(
    code: CanonicalCode,
    bits: pa.Array,
    checkpoints: pa.Array,
    n_leading: pa.Array,
    n_tokens: pa.Array,
) -> list[pa.Array]:
    """Decode from each row's first checkpoint and drop the ``n_leading`` ids before the range."""
    skip_counts = n_leading.to_numpy()
    token_counts = n_tokens.to_numpy()
    ids = code.decode(bits, checkpoints, skip_counts + token_counts)
    offsets = sizes_to_offsets(skip_counts + token_counts)
    for row in np.flatnonzero(skip_counts)[::-1]:
        ids = np.delete(ids, slice(offsets[row], offsets[row] + skip_counts[row]))
    return [pack(ids.astype("<u4", copy=False), sizes_to_offsets(token_counts))]
